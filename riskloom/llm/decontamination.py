"""Detect benchmark contamination in documents with an Aho-Corasick automaton.

Texts are normalised to words: runs of any characters except ASCII punctuation, whitespace and
control characters, with A-Z lowercased. The automaton holds every benchmark n-gram padded with a
space on each side, so one pass over a normalised document finds all whole-word matches.
"""

import math
import re
import string
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import islice

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    sha2,
    size,
    struct,
    transform,
    translate,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from riskloom.llm.arrays import indices, bind_once
from riskloom.llm.batches import iter_utf8_bytes, set_default_arrow_batch_size
from riskloom.operators.skew import lookup_join
from riskloom.sources.scratch import stage

NGRAM_SIZE = 10

# An automaton uses about 50 bytes of memory per byte of n-gram text.
MAX_NGRAM_BYTES = 4 << 20

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_NORMALISATION_TABLE = bytes(
    c if re.match(_WORD_PATTERN, chr(c)) else 0x20 for c in range(256)
).lower()
_SPAN_TYPE = pa.struct(
    {name: pa.int64() for name in ("start", "end", "first_word", "end_word")}
)
_MATCHES_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "spans": pa.list_(_SPAN_TYPE),
    }
)


def build_benchmark_ngrams(
    items_df: DataFrame,
    text_columns: Sequence[str] = ("text",),
    window_words: int = NGRAM_SIZE,
) -> DataFrame:
    """Return the distinct pairs of normalised word n-gram (``window``) and string ``item_id``.

    Each of ``text_columns``, such as a question and its answer, is processed separately. A text
    shorter than ``window_words`` yields one n-gram, and a text that is null or has no words yields
    none.
    """

    def build_ngrams(words: Column) -> Column:
        ngram_count = greatest(
            size(words) - (window_words - 1), least(size(words), lit(1))
        )
        return transform(
            indices(ngram_count),
            lambda i: array_join(F.slice(words, i + 1, window_words), " "),
        )

    item_id = col("item_id").cast("string").alias("item_id")
    texts_df = items_df.select(item_id, explode(array(*text_columns)).alias("text"))
    text = coalesce("text", lit(""))
    lowercased = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    ngrams = bind_once(
        regexp_extract_all(lowercased, lit(_WORD_PATTERN), 0), build_ngrams
    )
    return texts_df.select(explode(ngrams).alias("window"), "item_id").distinct()


def find_contamination(
    docs_df: DataFrame, ngrams_df: DataFrame, max_ngram_bytes: int = MAX_NGRAM_BYTES
) -> DataFrame:
    """Match each document's full text against the n-grams from :func:`build_benchmark_ngrams`.

    Returns ``doc_id``; ``n_words``; ``n_hit``, the number of words covered by any match; the sorted
    ``item_ids``; and the ``spans`` of consecutive matched words, as code point offsets into the
    original text and as word indices. An item with a null id still matches, but is not listed.

    A null text has no words. Null and duplicate ids pass through, an empty benchmark matches
    nothing, and empty input returns no rows. A benchmark larger than ``max_ngram_bytes`` is split
    into shards of that size, one scan each, with the same result. There is no limit on text length
    or match count, and other columns are ignored.
    """
    df = docs_df.select("doc_id", "text")
    return _with_ngram_matches(df, ngrams_df, max_ngram_bytes).select(
        "doc_id", "findings.*"
    )


def drop_contaminated(
    docs_df: DataFrame, ngrams_df: DataFrame, max_ngram_bytes: int = MAX_NGRAM_BYTES
) -> DataFrame:
    """Return the rows of ``docs_df`` in which :func:`find_contamination` finds no match."""
    df = docs_df.select(struct("*").alias("row"), "text")
    with_matches_df = _with_ngram_matches(df, ngrams_df, max_ngram_bytes)
    return with_matches_df.where(col("findings.n_hit") == 0).select("row.*")


def _with_ngram_matches(
    df: DataFrame, ngrams_df: DataFrame, max_ngram_bytes: int
) -> DataFrame:
    set_default_arrow_batch_size(df.sparkSession)
    ngrams_df = stage(ngrams_df, "benchmark-windows")
    total_bytes = F.sum(octet_length(concat_ws(" ", "window", "item_id")))
    n_shards = math.ceil((ngrams_df.agg(total_bytes).first()[0] or 1) / max_ngram_bytes)
    shard = pmod(xxhash64("window", "item_id"), lit(n_shards))
    null_matches = lit(None).cast(from_arrow_type(pa.list_(_MATCHES_TYPE)))
    if n_shards == 1:
        return df.withColumn("findings", _match_ngrams(ngrams_df, null_matches))

    # Stage only the matches of the other shards; the final scan (shard 0) merges them with its own.
    keyed_df = df.withColumn("digest", sha2("text", 256))

    def scan_shard(shard_id: int) -> DataFrame:
        matches = _match_ngrams(ngrams_df.where(shard == shard_id), null_matches).alias(
            "findings"
        )
        return stage(
            keyed_df.select("digest", matches).where("findings.n_hit > 0"), "leaks"
        )

    shard_matches_df = reduce(DataFrame.union, map(scan_shard, range(1, n_shards)))
    prior_matches_df = shard_matches_df.groupBy("digest").agg(
        collect_set("findings").alias("earlier")
    )
    joined_df = lookup_join(
        keyed_df, stage(prior_matches_df, "earlier-leaks"), "digest"
    )
    return joined_df.withColumn(
        "findings", _match_ngrams(ngrams_df.where(shard == 0), col("earlier"))
    )


def _match_ngrams(ngrams_df: DataFrame, prior_matches: Column) -> Column:
    """Match the ``text`` column against ``ngrams_df`` and merge the result with ``prior_matches``.

    The n-grams are collected into one broadcast automaton, so the caller must bound their size.
    """
    item_ids_by_ngram = defaultdict(set)
    for ngram, item_id in ngrams_df.collect():
        item_ids_by_ngram[ngram].add(item_id)
    automaton = ahocorasick.Automaton()
    for ngram, item_ids in item_ids_by_ngram.items():
        entry = ngram.count(" ") + 1, frozenset(item_ids - {None})
        automaton.add_word(f" {ngram} ".encode().decode("latin-1"), entry)
    automaton.make_automaton()
    broadcast_automaton = ngrams_df.sparkSession.sparkContext.broadcast(
        automaton if item_ids_by_ngram else None
    )

    @arrow_udf(from_arrow_type(_MATCHES_TYPE))
    def search(texts: pa.Array, priors: pa.Array) -> pa.Array:
        pairs = zip(iter_utf8_bytes(texts), priors.to_pylist())
        return pa.array(
            [
                _search_text(text, broadcast_automaton.value, prior or ())
                for text, prior in pairs
            ],
            _MATCHES_TYPE,
        )

    return search("text", prior_matches)


def _search_text(
    text: bytes, automaton: ahocorasick.Automaton | None, prior_matches: Sequence[dict]
) -> dict:
    words = text.translate(_NORMALISATION_TABLE).split()
    normalised = b" ".join([b"", *words, b""]).decode("latin-1")
    ranges = [
        (span["first_word"], span["end_word"])
        for prior in prior_matches
        for span in prior["spans"]
    ]
    item_id_sets = {frozenset(prior["item_ids"]) for prior in prior_matches}
    prev_offset = end_word = 0
    for end_offset, (ngram_size, item_ids) in (
        automaton.iter(normalised) if automaton else ()
    ):
        end_word += normalised.count(" ", prev_offset, end_offset)
        prev_offset = end_offset
        ranges.append((end_word - ngram_size, end_word))
        item_id_sets.add(item_ids)
    merged_ranges = _merge_ranges(ranges)
    return {
        "n_words": len(words),
        "n_hit": sum(end - start for start, end in merged_ranges),
        "item_ids": sorted(frozenset().union(*item_id_sets)),
        "spans": _map_to_original_spans(text, merged_ranges) if merged_ranges else [],
    }


def _merge_ranges(ranges: Iterable[tuple[int, int]]) -> list[list[int]]:
    merged: list[list[int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _map_to_original_spans(
    text: bytes, word_ranges: Iterable[Sequence[int]]
) -> list[tuple[int, ...]]:
    """Map word ranges to spans of the original text. Normalisation preserves word indices."""
    words = re.finditer(_WORD_PATTERN, text.decode(errors="replace"))
    n_consumed = 0
    spans = []
    for start, end in word_ranges:
        span_words = list(islice(words, start - n_consumed, end - n_consumed))
        spans.append((span_words[0].start(), span_words[-1].end(), start, end))
        n_consumed = end
    return spans
