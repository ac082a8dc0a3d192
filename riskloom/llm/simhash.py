"""Near-duplicate document detection using SimHash fingerprints of word shingles."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    coalesce,
    col,
    count,
    length,
    max_by,
    struct,
    xxhash64,
)

from riskloom.llm.batches import iter_utf8_bytes, set_default_arrow_batch_size
from riskloom.llm.pivot_links import FINGERPRINT_BITS, cluster_fingerprints
from riskloom.operators.skew import lookup_join
from riskloom.sources.scratch import stage

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
TILE_SIZE = 512

_SEED = 42

# Per-batch bit counts must fit in a uint16.
_SHINGLE_BATCH_SIZE = 1 << 15


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash as a long: the bits set in over half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace, with A-Z lowercased. Repeated shingles count every time. A
    text with fewer than ``shingle_words`` words is a single shingle; a null text or one without
    words has fingerprint 0.
    """

    @arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_simhash(value, shingle_words)
                for value in iter_utf8_bytes(texts)
            ],
            pa.int64(),
        )

    return simhash_udf(text)


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, its cluster's smallest id.

    Fingerprints are connected when they differ in at most ``max_distance`` bits. They are
    deduplicated before the search, so exact duplicates add no comparisons. ``tile_size`` only
    controls how the work is partitioned.

    Null and empty texts are clustered like any other. Rows with a null id are clustered too, but
    never supply the ``component_id``, which is null for a cluster of only such rows. Duplicate
    rows are preserved, and empty input yields no rows. Texts are never truncated, and other
    columns are ignored.
    """
    set_default_arrow_batch_size(docs.sparkSession)
    fingerprint = simhash(col("text"), shingle_words).alias("fingerprint")
    doc_fingerprints = stage(docs.select("doc_id", fingerprint), "fingerprints")
    min_ids = doc_fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id")
    )
    distinct_fingerprints = stage(min_ids, "distinct-fingerprints")
    roots = cluster_fingerprints(distinct_fingerprints, max_distance, tile_size)

    with_roots = distinct_fingerprints.join(roots, "fingerprint", "left")
    with_roots = stage(
        with_roots.withColumn("root", coalesce("root", "fingerprint")), "roots"
    )
    component_ids = stage(
        with_roots.groupBy("root").agg(F.min("first_id").alias("component_id")), "names"
    )
    assignments = lookup_join(with_roots, component_ids, "root").select(
        "fingerprint", "component_id"
    )
    return lookup_join(doc_fingerprints, stage(assignments, "groups"), "fingerprint")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each cluster from :func:`cluster_near_duplicates`.

    All columns are preserved. If several rows share a retained id, the one with the longest text
    is kept. Rows with a null id cannot be identified, so all of them are kept.
    """
    clusters = cluster_near_duplicates(docs, shingle_words, max_distance)
    is_canonical = bool_or(col("doc_id") == col("component_id")).alias("names_group")
    id_flags = clusters.groupBy("doc_id").agg(
        is_canonical, (count("*") > 1).alias("is_repeated")
    )
    canonical_ids = stage(id_flags.filter("names_group"), "chosen")
    rows = docs.select("doc_id", struct("*").alias("row"))
    deduplicated = rows.join(
        canonical_ids.filter("NOT is_repeated"), "doc_id", "left_semi"
    )

    # Selecting one row per id sorts the full texts, so do it only for duplicate ids.
    duplicate_ids = canonical_ids.filter("is_repeated")
    if not duplicate_ids.isEmpty():
        sort_key = struct(length("row.text"), xxhash64("row.text"))
        candidates = lookup_join(rows, duplicate_ids, "doc_id", "inner")
        deduplicated = deduplicated.union(
            candidates.groupBy("doc_id").agg(max_by("row", sort_key))
        )
    return deduplicated.select("row.*").union(docs.filter(col("doc_id").isNull()))


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), ">u8")
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )
