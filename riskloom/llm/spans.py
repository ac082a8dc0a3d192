"""Utilities for finding, merging and replacing text spans, using only built-in functions.

A span is a struct of zero-based code point offsets: ``start`` (inclusive) and ``end`` (exclusive).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    decode,
    encode,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from riskloom.llm.arrays import indices, bind_once, prefix_scan

FIXED_WIDTH_CHARSET = "UTF-32"
BYTES_PER_CHAR = 4

# The decoder strips one leading byte-order mark, so prepend one to preserve any in the text.
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def span(start: Column, end: Column, *extra_fields: Column) -> Column:
    """Build a span struct of ``start``, ``end`` and any ``extra_fields``."""
    return struct(start.alias("start"), end.alias("end"), *extra_fields)


def segments_to_spans(segments: Column) -> Column:
    """Convert an array of consecutive text segments to spans with a ``text`` field."""
    return bind_once(
        segments,
        lambda texts: _build_spans(texts, transform(texts, lambda t: length(t))),
    )


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return spans, with ``text``, for the leftmost non-overlapping matches of a Java regex.

    ``pattern`` must not match the empty string. A null text has no matches.
    """

    def locate_matches(matches: Column) -> Column:
        end_deltas = bind_once(
            split(text, pattern),
            lambda gaps: transform(
                matches, lambda match, i: length(gaps[i]) + length(match)
            ),
        )
        return when(size(matches) > 0, _build_spans(matches, end_deltas)).otherwise(
            array()
        )

    return bind_once(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent ``spans`` into sorted, disjoint spans."""

    def merge_sorted(sorted_spans: Column, max_ends: Column) -> Column:
        def is_group_start(i: Column) -> Column:
            return (i == 0) | (sorted_spans[i]["start"] > get(max_ends, i - 1))

        def merge_group(group_starts: Column, group_idx: Column) -> Column:
            next_group_start = coalesce(
                get(group_starts, group_idx + 1), size(sorted_spans)
            )
            return span(
                sorted_spans[group_starts[group_idx]]["start"],
                max_ends[next_group_start - 1],
            )

        return bind_once(
            F.filter(indices(size(sorted_spans)), is_group_start),
            lambda group_starts: transform(
                group_starts, lambda _, i: merge_group(group_starts, i)
            ),
        )

    return bind_once(
        sort_array(transform(spans, lambda s: span(s["start"], s["end"]))),
        lambda ordered: bind_once(
            prefix_scan(ordered["end"], greatest),
            lambda ends: merge_sorted(ordered, ends),
        ),
    )


def replace_spans(text: Column, spans: Column, replacement: str = "") -> Column:
    """Replace each span in ``text`` with ``replacement``. Pass spans from :func:`merge_spans`.

    The remaining text is sliced from a fixed-width encoding, so seeking to an offset needs no scan.
    """

    def extract_segment_before(
        span_idx: Column, merged_spans: Column, encoded: Column
    ) -> Column:
        start_byte = coalesce(
            get(merged_spans, span_idx - 1)["end"] * BYTES_PER_CHAR, lit(0)
        )
        end_byte = coalesce(
            get(merged_spans, span_idx)["start"] * BYTES_PER_CHAR, length(encoded)
        )
        segment = substring(encoded, start_byte + 1, end_byte - start_byte)
        return decode(concat(lit(_BYTE_ORDER_MARK), segment), FIXED_WIDTH_CHARSET)

    def rebuild_text(merged_spans: Column) -> Column:
        segments = bind_once(
            encode(text, FIXED_WIDTH_CHARSET),
            lambda encoded: transform(
                indices(size(merged_spans) + 1),
                lambda i: extract_segment_before(i, merged_spans, encoded),
            ),
        )
        return when(
            size(merged_spans) > 0, array_join(segments, replacement)
        ).otherwise(text)

    return bind_once(spans, rebuild_text)


def _build_spans(texts: Column, end_deltas: Column) -> Column:
    ends = prefix_scan(end_deltas, lambda acc, delta: acc + delta)
    return zip_with(
        texts, ends, lambda text, end: span(end - length(text), end, text.alias("text"))
    )
