"""Deduplicate lines or paragraphs across a corpus, keeping the first occurrence of each."""

import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    get,
    inline,
    isnull,
    least,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from riskloom.llm.arrays import indices, bind_once
from riskloom.llm.spans import segments_to_spans, merge_spans, replace_spans, span
from riskloom.operators.skew import lookup_join
from riskloom.sources.scratch import stage

# Each pattern's matches cover the whole text; a unit includes its trailing delimiter.
_UNIT_PATTERNS = {"line": r"[^\n]+\n*|\n+", "paragraph": r"(?s).+?(?:\n\s*\n|\z)"}
_SENTENCE_PATTERN = r"(?s).+?(?:[.!?]\s+|[。！？]\s*|\z)"
_CLAUSE_PATTERN = r"(?s).+?(?:[,;:]\s+|[，；]\s*|\z)"
_WORD_PATTERN = r"\S+\s*|\s+"
_TEN_WORDS_PATTERN = r"(?:\S+\s*){1,10}|\s+"

# A phrase starts at a word whose hash is a strict local minimum within this many words each side.
_PHRASE_BOUNDARY_RADIUS = 3

_DIGEST_COLUMNS = ["digest", "digest_rest"]
_DOCUMENT_KEY = ["doc_id", "text_hash"]


@dataclass(frozen=True)
class LineDedupConfig:
    """The unit of comparison and the minimum length of a duplicate to remove.

    ``unit`` is ``line`` or ``paragraph``. A unit longer than ``max_unit_chars`` is split into
    sentences, then clauses, then phrases as needed, because a passage pasted into a long line
    changes the hash of the whole line. None disables splitting.

    Duplicate units are removed when a contiguous run of them has at least ``min_chars`` characters.
    The default removes copied passages but leaves a document unchanged if it shares only a stock
    phrase or a short notice. To strip such boilerplate too, lower it and disable splitting.
    """

    unit: str = "line"
    max_unit_chars: int | None = 120
    min_chars: int = 120


def find_duplicate_units(
    docs_df: DataFrame,
    config: LineDedupConfig = LineDedupConfig(),
    rank_by: Sequence[str] = (),
) -> DataFrame:
    """Return every occurrence of a unit except its first in the corpus.

    Comparison ignores differences in case and whitespace. Occurrences are ordered by the
    ``rank_by`` columns (nulls last), then by ``doc_id`` and offset. Each row has ``doc_id``,
    ``text_hash``, ``start`` and ``end`` as code point offsets into the original text, and the first
    occurrence's ``first_doc_id`` and ``first_start``. Duplicate input rows count once.
    """
    units_df = stage(_hash_units(docs_df, config, rank_by), "units")
    occurrence = struct(*(["rank"] if rank_by else []), *_DOCUMENT_KEY, "start")
    counts_df = units_df.groupBy(*_DIGEST_COLUMNS).agg(
        F.min(occurrence).alias("first"), count("*").alias("n")
    )
    duplicate_keys_df = stage(
        counts_df.filter(col("n") > 1).drop("n"), "repeated-units"
    )
    duplicates_df = lookup_join(
        units_df, duplicate_keys_df, _DIGEST_COLUMNS, "inner"
    ).filter(occurrence != col("first"))
    return duplicates_df.select(
        *_DOCUMENT_KEY,
        "start",
        (col("start") + col("length")).alias("end"),
        col("first.doc_id").alias("first_doc_id"),
        col("first.start").alias("first_start"),
    )


def remove_duplicate_units(
    docs_df: DataFrame,
    config: LineDedupConfig = LineDedupConfig(),
    rank_by: Sequence[str] = (),
) -> DataFrame:
    """Return each row's ``doc_id`` and its ``text`` with duplicate units removed.

    Removes runs of :func:`find_duplicate_units` results that reach ``config.min_chars``.
    ``removed_spans`` holds their offsets in the original text, ``n_removed`` their count and
    ``removed_chars`` their total length.

    Null, empty and blank texts are unchanged. Rows with a null id are also unchanged and are
    excluded from matching. Rows with the same id, text and rank count as one document, and each
    gets its result. Empty input returns no rows. Texts are never truncated, and other columns are
    ignored.
    """

    def span_length(text_span: Column) -> Column:
        return text_span["end"] - text_span["start"]

    duplicate_spans = collect_list(span(col("start"), col("end")))
    long_spans = F.filter(
        merge_spans(duplicate_spans), lambda s: span_length(s) >= config.min_chars
    )
    # Repartition first to shuffle raw rows: partial collect_list aggregation does not reduce the
    # data, and the partial lists take more space.
    duplicates_df = find_duplicate_units(docs_df, config, rank_by).repartition(
        *_DOCUMENT_KEY
    )
    removals_df = stage(
        duplicates_df.groupBy(*_DOCUMENT_KEY).agg(long_spans.alias("cuts")), "repeats"
    )

    texts_df = docs_df.select("doc_id", "text", F.hash("text").alias("text_hash"))
    removed_spans = coalesce("cuts", array())
    removed_chars = aggregate(
        removed_spans, lit(0).cast("long"), lambda acc, s: acc + span_length(s)
    )
    return texts_df.join(removals_df, _DOCUMENT_KEY, "left").select(
        "doc_id",
        size(removed_spans).cast("long").alias("n_removed"),
        removed_chars.alias("removed_chars"),
        removed_spans.alias("removed_spans"),
        replace_spans(col("text"), removed_spans).alias("text"),
    )


def _deduplicate_docs(docs_df: DataFrame, rank_by: Sequence[str]) -> DataFrame:
    """Drop rows with a null id, and duplicate rows, whose units would all land in one task.

    Text is shuffled only if there are duplicate ids.
    """
    columns = dict.fromkeys(["doc_id", "text", *rank_by])
    df = docs_df.filter(col("doc_id").isNotNull()).select(*columns)
    duplicate_ids_df = df.groupBy("doc_id").count().filter(col("count") > 1)
    return df if duplicate_ids_df.isEmpty() else df.distinct()


def _hash_units(
    docs_df: DataFrame, config: LineDedupConfig, rank_by: Sequence[str]
) -> DataFrame:
    """Return one narrow row per non-blank unit, with its position and a 96-bit digest."""

    def split_long_segments(
        texts: Column, splitter: Callable[[Column], Column]
    ) -> Column:
        def split_if_long(text: Column) -> Column:
            is_long = length(text) > lit(config.max_unit_chars)
            return when(is_long, splitter(text)).otherwise(array(text))

        return flatten(transform(texts, split_if_long))

    sort_keys = [key for name in rank_by for key in (isnull(name), col(name))]
    rank_cols = [
        struct(*(key.alias(f"by_{i}") for i, key in enumerate(sort_keys))).alias("rank")
    ]
    keyed_df = _deduplicate_docs(docs_df, rank_by).select(
        *(rank_cols if rank_by else []),
        "doc_id",
        F.hash("text").alias("text_hash"),
        "text",
    )
    key_cols = keyed_df.columns[:-1]
    units_df = keyed_df.select(
        *key_cols,
        explode(
            segments_to_spans(
                _split_by_pattern(_UNIT_PATTERNS[config.unit], col("text"))
            )
        ).alias("whole"),
    )
    splitters = (
        partial(_split_by_pattern, _SENTENCE_PATTERN),
        partial(_split_by_pattern, _CLAUSE_PATTERN),
        _split_into_phrases,
    )
    segments = reduce(split_long_segments, splitters, array("whole.text"))
    base_offset = col("whole.start").alias("base")
    segments_df = units_df.select(
        *key_cols, base_offset, inline(segments_to_spans(segments))
    )
    normalised_text = trim(regexp_replace(lower("text"), r"\s{2,}|[\t-\r]", " "))
    return (
        segments_df.filter(col("text").rlike(r"\S"))
        .withColumn("normal", normalised_text)
        .select(
            *key_cols,
            (col("base") + col("start")).alias("start"),
            (col("end") - col("start")).alias("length"),
            xxhash64("normal").alias("digest"),
            F.hash("normal").alias("digest_rest"),
        )
    )


def _split_by_pattern(pattern: str, text: Column) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def _split_into_phrases(text: Column) -> Column:
    """Split ``text`` into phrases of at most ten words, without relying on punctuation.

    Uses content-defined chunking: boundaries depend only on nearby words, so the interior of a
    passage is split the same way wherever it is pasted.
    """

    def find_phrase_starts(hashes: Column) -> Column:
        def is_local_minimum(i: Column) -> Column:
            offsets = (
                offset
                for offset in range(
                    -_PHRASE_BOUNDARY_RADIUS, _PHRASE_BOUNDARY_RADIUS + 1
                )
                if offset
            )
            has_full_window = i.between(
                _PHRASE_BOUNDARY_RADIUS, size(hashes) - _PHRASE_BOUNDARY_RADIUS - 1
            )
            return has_full_window & (
                hashes[i] < least(*(get(hashes, i + offset) for offset in offsets))
            )

        return F.filter(indices(size(hashes)), lambda i: (i == 0) | is_local_minimum(i))

    def build_phrases(words: Column, starts: Column) -> Column:
        def split_chunk(start: Column, chunk_index: Column) -> Column:
            last = coalesce(get(starts, chunk_index + 1), size(words)) - 1
            chunk_words = transform(sequence(start, last), lambda i: words[i])
            return _split_by_pattern(_TEN_WORDS_PATTERN, array_join(chunk_words, ""))

        return flatten(transform(starts, split_chunk))

    def words_to_phrases(words: Column) -> Column:
        whitespace = lit(string.whitespace)
        hashes = transform(words, lambda word: F.hash(lower(btrim(word, whitespace))))
        return bind_once(
            bind_once(hashes, find_phrase_starts),
            lambda starts: build_phrases(words, starts),
        )

    return bind_once(_split_by_pattern(_WORD_PATTERN, text), words_to_phrases)
