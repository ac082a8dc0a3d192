"""Sequence packing of tokenised documents using the Karmarkar-Karp differencing method."""

import heapq
import math
import zlib
from bisect import insort
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    least,
    lit,
    octet_length,
    pmod,
    rpad,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from riskloom.llm.batches import (
    batch_rows,
    coalesce_batches,
    set_default_arrow_batch_size,
)
from riskloom.llm.vocabulary import Vocabulary

MAX_SEQUENCE_LENGTH = 2048
EOS_TOKEN_ID = 1

# Token ids are stored as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

# Larger batches avoid re-encoding more repeated words, but use more memory.
_ENCODE_BATCH_BYTES = 16 << 20

_CHUNK_KEY = ("doc_id", "start", "length", "ids_crc32", "doc_tokens")

# A bin's total token count and the indices of its chunks.
Bin = tuple[int, list[int]]


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = MAX_SEQUENCE_LENGTH,
    eos_id: int = EOS_TOKEN_ID,
    *,
    with_ids: bool = True,
    group_pieces: int = 2048,
) -> DataFrame:
    """Tokenise documents, append ``eos_id`` to each and pack them into sequences of ``capacity``.

    A document is split only if it exceeds ``capacity``, into full-length chunks and a remainder.
    Returns one row per chunk: ``doc_id``, ``start`` in the document, ``length``, ``ids_crc32``,
    ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence and, if ``with_ids``, the ``ids``.

    Chunks are hash-partitioned into groups of up to about ``group_pieces``, and each group is
    packed by :func:`pack_balanced_bins`. The result does not depend on how ``docs`` is partitioned.

    A null or empty text yields only ``eos_id``. Rows with a null or duplicate id are each packed
    in full, and duplicate rows are distributed round-robin across the groups. Empty input yields
    no chunks. Chunks of equal length are ordered by document id, and other columns are ignored.
    """
    # Each token covers at least one byte, so the groups can be sized without tokenising.
    max_chunks = F.sum(floor(coalesce(octet_length("text"), lit(0)) / capacity) + 1)
    doc_stats = docs.groupBy("doc_id").agg(
        max_chunks.alias("pieces"), count("*").alias("rows")
    )
    n_chunks, has_duplicate_ids = doc_stats.agg(
        F.sum("pieces"), F.max("rows") > 1
    ).first()
    n_groups = math.ceil((n_chunks or 1) / group_pieces)
    chunks = _tokenize_and_chunk(docs, vocabulary, capacity, eos_id, with_ids)
    chunks = (
        _with_copy_index(chunks, group_pieces)
        if has_duplicate_ids
        else chunks.withColumn("copy", lit(0))
    )

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([(name, "ascending") for name in _CHUNK_KEY])
        lengths = group["length"].to_pylist()
        bin_ids, offsets = np.zeros((2, len(lengths)), np.int64)
        for bin_id, chunk_indices in enumerate(pack_balanced_bins(lengths, capacity)):
            offset = 0
            for chunk_idx in chunk_indices:
                bin_ids[chunk_idx], offsets[chunk_idx] = bin_id, offset
                offset += lengths[chunk_idx]
        sequence_ids = bin_ids * n_groups + group["group"].to_numpy()
        return group.append_column("sequence_id", [sequence_ids]).append_column(
            "offset", [offsets]
        )

    base_group = pmod(xxhash64(*_CHUNK_KEY), lit(n_groups))
    grouped = chunks.withColumn("group", (base_group + col("copy")) % n_groups).drop(
        "copy"
    )
    schema = StructType([*grouped.schema, *_long_fields("sequence_id", "offset")])
    packed = grouped.groupBy("group").applyInArrow(pack_group, schema)
    return packed.select(
        *_CHUNK_KEY, "sequence_id", "offset", *(["ids"] if with_ids else [])
    )


def assemble_sequences(
    chunks: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``n_tokens``, chunk ``offsets`` and ``ids``.

    The ids are padded to ``capacity`` unless the token count is a power of two.
    """
    sequences = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
    )
    n_tokens = col("n_tokens")
    ids = aggregate("pieces.ids", lit(b""), lambda acc, chunk: concat(acc, chunk))
    n_bytes = (
        when(bit_count(n_tokens) == 1, n_tokens).otherwise(capacity)
        * TOKEN_ID_DTYPE.itemsize
    )
    padded = rpad(
        ids, n_bytes.cast("int"), lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes())
    )
    return sequences.select(
        "sequence_id",
        n_tokens,
        col("pieces.offset").alias("offsets"),
        padded.alias("ids"),
    )


def pack_balanced_bins(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack chunks into few, evenly loaded bins of ``capacity`` and return each bin's chunk indices.

    Partitioning starts from a lower bound on the bin count and is retried with more bins until
    none overflows.
    """
    full_bins = [[idx] for idx, length in enumerate(lengths) if length >= capacity]
    remaining = {idx: length for idx, length in enumerate(lengths) if length < capacity}
    if not remaining:
        return full_bins
    n_over_half = sum(2 * length > capacity for length in remaining.values())
    n_bins = max(math.ceil(sum(remaining.values()) / capacity), n_over_half, 1)
    while True:
        bins = karmarkar_karp_partition(remaining, n_bins)
        overflow = sum(max(load - capacity, 0) for load, _ in bins)
        if not overflow:
            return full_bins + [sorted(chunk_indices) for _, chunk_indices in bins]
        n_bins += math.ceil(overflow / capacity / 2)


def karmarkar_karp_partition(lengths: Mapping[int, int], n_bins: int) -> list[Bin]:
    """Return the non-empty bins of a Karmarkar-Karp multiway partition, in ascending load order.

    Each chunk starts as its own partition. The two most imbalanced partitions are merged, pairing
    the heaviest bins of one with the lightest bins of the other, until one partition remains.
    """
    heap = [(-length, idx, [(length, [idx])]) for idx, length in lengths.items()]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, idx, larger), (_, _, smaller) = heapq.heappop(heap), heapq.heappop(heap)
        if len(larger) < len(smaller):
            larger, smaller = smaller, larger
        # The heaviest bins on each side pair with empty bins, so only the lightest need merging.
        n_pairs = max(len(larger) + len(smaller) - n_bins, 0)
        bin_pairs = zip(larger[:n_pairs], reversed(smaller[:n_pairs]))
        merged_bins = [
            (left[0] + right[0], left[1] + right[1]) for left, right in bin_pairs
        ]
        del larger[:n_pairs]
        for new_bin in merged_bins + smaller[n_pairs:]:
            insort(larger, new_bin)
        min_load = larger[0][0] if len(larger) == n_bins else 0
        heapq.heappush(heap, (min_load - larger[-1][0], idx, larger))
    return heap[0][2]


def _long_fields(*names: str) -> list[StructField]:
    return [StructField(name, LongType()) for name in names]


def _with_copy_index(chunks: DataFrame, batch_size: int) -> DataFrame:
    """Add a zero-based ``copy`` index that distinguishes identical chunks.

    To avoid skew, duplicates are counted before the shuffle and re-expanded in batches, so no
    single task processes all of them.
    """
    first_idx = col("first")
    last_idx = col("count") - 1
    batches = (
        chunks.groupBy(*chunks.columns)
        .count()
        .withColumn("first", explode(sequence(lit(0), last_idx, lit(batch_size))))
        .repartition(*_CHUNK_KEY, "first")
    )
    copy_indices = sequence(first_idx, least(first_idx + (batch_size - 1), last_idx))
    return batches.select(*chunks.columns, explode(copy_indices).alias("copy"))


def _tokenize_and_chunk(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int, eos_id: int, with_ids: bool
) -> DataFrame:
    set_default_arrow_batch_size(docs.sparkSession)
    texts = docs.select("doc_id", "text")
    schema = StructType(
        [texts.schema[0], *_long_fields("start", "length", "ids_crc32", "doc_tokens")]
    )
    if with_ids:
        schema.add("ids", BinaryType())
    arrow_schema = to_arrow_schema(schema)

    def iter_chunk_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        encode = vocabulary.batch_encoder()
        for batch in coalesce_batches(batches, _ENCODE_BATCH_BYTES):
            for doc_id, encoded in zip(
                batch["doc_id"].to_pylist(), encode(batch["text"])
            ):
                ids = np.append(encoded, eos_id).astype(TOKEN_ID_DTYPE)
                for start in range(0, len(ids), capacity):
                    chunk = ids[start : start + capacity].tobytes()
                    yield {
                        "doc_id": doc_id,
                        "start": start,
                        "length": len(chunk) // TOKEN_ID_DTYPE.itemsize,
                        "ids_crc32": zlib.crc32(chunk),
                        "doc_tokens": len(ids),
                        "ids": chunk,
                    }

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return batch_rows(
            iter_chunk_rows(batches), arrow_schema, lambda row: row["length"]
        )

    return texts.mapInArrow(chunk_partition, schema)
