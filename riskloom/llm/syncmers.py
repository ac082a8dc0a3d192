"""Document fingerprinting with closed syncmers, using only built-in functions.

A k-mer (a substring of k characters) is a closed syncmer if its first or last s-mer has the
smallest hash (Edgar, PeerJ 2021). Selection depends only on the k-mer itself, so it is an *anchor*
in every text that contains it, and at least one of any k - s consecutive k-mers is selected.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    array_union,
    coalesce,
    col,
    concat,
    encode,
    exists,
    flatten,
    get,
    greatest,
    least,
    length,
    lit,
    lpad,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from riskloom.llm.arrays import indices, bind_once, prefix_scan
from riskloom.llm.spans import BYTES_PER_CHAR, FIXED_WIDTH_CHARSET, span

_GAP_BITS = 8
_MAX_GAP = (1 << _GAP_BITS) - 1


@dataclass(frozen=True)
class ClosedSyncmers:
    """Column expressions for closed syncmers, with lengths ``k`` and ``s`` in code points."""

    k: int = 48
    s: int = 5

    def __post_init__(self) -> None:
        if not 1 <= self.s <= self.k - 3 or self.k - self.s > _MAX_GAP:
            raise ValueError(f"s must be positive, and 3 to {_MAX_GAP} less than k")

    def fingerprint(self, text: Column) -> Column:
        """Return a text's anchors in order, as 40-bit integers; see :func:`locate_anchors`.

        Each packs a 32-bit hash followed by the gap from the previous anchor, so moving a passage
        changes only the value of its first anchor. A text too short to contain a syncmer has a
        single anchor, the hash of the whole text. This includes empty text, and null is treated
        as empty. If s-mer hashes tie, a minimum at either end of the k-mer is sufficient.
        """

        def pack_anchor(kmer: Column, gap: Column) -> Column:
            return shiftleft(F.hash(kmer).bitwiseAND(0xFFFFFFFF), _GAP_BITS) + gap

        def build_anchors(encoded: Column, starts: Column) -> Column:
            def build_anchor(start: Column, i: Column) -> Column:
                kmer = substring(
                    encoded, start * BYTES_PER_CHAR + 1, self.k * BYTES_PER_CHAR
                )
                return pack_anchor(kmer, start - coalesce(get(starts, i - 1), lit(0)))

            fallback = array(pack_anchor(encoded, lit(0)))
            return when(size(starts) > 0, transform(starts, build_anchor)).otherwise(
                fallback
            )

        def fingerprint_encoded(encoded: Column) -> Column:
            smer_bytes = self.s * BYTES_PER_CHAR
            max_start_byte = greatest(length(encoded) - (smer_bytes - 1), lit(1))
            smer_hashes = transform(
                sequence(lit(1), max_start_byte, lit(BYTES_PER_CHAR)),
                lambda start_byte: F.hash(substring(encoded, start_byte, smer_bytes)),
            )
            return bind_once(
                bind_once(smer_hashes, self._starts),
                lambda starts: build_anchors(encoded, starts),
            )

        return bind_once(
            encode(coalesce(text, lit("")), FIXED_WIDTH_CHARSET), fingerprint_encoded
        )

    def of_documents(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and the ``fingerprint`` of its full, untruncated text.

        Null and duplicate ids pass through, other columns are ignored, and empty input yields no rows.
        """
        return docs.select("doc_id", self.fingerprint(col("text")).alias("fingerprint"))

    def shared_passages(self, left: Column, right: Column) -> Column:
        """Return shared passages as spans in ``left``, each with its ``other_start`` in ``right``.

        Anchors that occur exactly once in each fingerprint are matched, and overlapping matches
        with the same shift are merged into one passage.
        """

        def tag_anchors(fingerprint: Column, side: int) -> Column:
            return transform(
                locate_anchors(fingerprint),
                lambda a: struct(
                    a["hash"].alias("hash"),
                    lit(side).alias("side"),
                    a["start"].alias("start"),
                ),
            )

        def find_unique_matches(anchors: Column) -> Column:
            def has_same_hash(i: Column, j: Column) -> Column:
                return get(anchors, i)["hash"].eqNullSafe(get(anchors, j)["hash"])

            def is_match(i: Column) -> Column:
                sides_differ = anchors[i]["side"] < anchors[i + 1]["side"]
                return (
                    sides_differ
                    & has_same_hash(i, i + 1)
                    & ~has_same_hash(i - 1, i)
                    & ~has_same_hash(i + 1, i + 2)
                )

            def build_match(i: Column) -> Column:
                shift = anchors[i + 1]["start"] - anchors[i]["start"]
                return struct(shift.alias("shift"), anchors[i]["start"].alias("start"))

            return sort_array(
                transform(F.filter(indices(size(anchors) - 1), is_match), build_match)
            )

        def merge_matches(matches: Column) -> Column:
            def is_passage_end(i: Column) -> Column:
                match = get(matches, i)
                next_match = get(matches, i + 1)
                overlaps = next_match["start"] <= match["start"] + self.k
                return ~coalesce(
                    (match["shift"] == next_match["shift"]) & overlaps, lit(False)
                )

            def build_passage(first_idx: Column, last_idx: Column) -> Column:
                start = matches[first_idx]["start"]
                other_start = (start + matches[first_idx]["shift"]).alias("other_start")
                return span(start, matches[last_idx]["start"] + self.k, other_start)

            match_indices = indices(size(matches))
            first_indices = F.filter(match_indices, lambda i: is_passage_end(i - 1))
            return sort_array(
                zip_with(
                    first_indices,
                    F.filter(match_indices, is_passage_end),
                    build_passage,
                )
            )

        sorted_anchors = sort_array(concat(tag_anchors(left, 0), tag_anchors(right, 1)))
        return bind_once(bind_once(sorted_anchors, find_unique_matches), merge_matches)

    def _starts(self, smer_hashes: Column) -> Column:
        """Return the syncmer start positions, given the hashes of all s-mers.

        The hashes are split into blocks, sized so that a k-mer's window fully covers the block
        next to either endpoint. Only *candidate* hashes, those no greater than a neighbouring
        block's minimum, can therefore be a minimal endpoint or rule one out.
        """
        max_offset = self.k - self.s
        block_size = (max_offset + 1) // 2

        def get_block_minimum(start: Column) -> Column:
            return least(
                *(get(smer_hashes, start + offset) for offset in range(block_size))
            )

        def find_candidates(minima: Column, block_idx: Column) -> Column:
            positions = sequence(
                block_idx * block_size,
                block_idx * block_size + (block_size - 1),
                lit(1),
            )
            threshold = greatest(get(minima, block_idx - 1), get(minima, block_idx + 1))
            return bind_once(
                threshold,
                lambda limit: F.filter(
                    positions, lambda pos: get(smer_hashes, pos) <= limit
                ),
            )

        def select_starts(minima: Column, candidates: Column) -> Column:
            def is_window_minimum(pos: Column, direction: int) -> Column:
                def is_smaller_in_window(other_pos: Column) -> Column:
                    distance = (other_pos - pos) * direction
                    return (
                        (smer_hashes[other_pos] < smer_hashes[pos])
                        & (distance > 0)
                        & (distance <= max_offset)
                    )

                block_idx = (pos / block_size).cast("int")
                far_candidates = coalesce(
                    get(candidates, block_idx + 2 * direction), array()
                )
                return (
                    (smer_hashes[pos] <= get(minima, block_idx + direction))
                    & get(smer_hashes, pos + direction * max_offset).isNotNull()
                    & ~exists(candidates[block_idx], is_smaller_in_window)
                    & ~exists(far_candidates, is_smaller_in_window)
                )

            first_smers = F.filter(
                flatten(candidates), lambda pos: is_window_minimum(pos, 1)
            )
            last_smers = F.filter(
                flatten(candidates), lambda pos: is_window_minimum(pos, -1)
            )
            return sort_array(
                array_union(
                    first_smers, transform(last_smers, lambda pos: pos - max_offset)
                )
            )

        def find_starts(minima: Column) -> Column:
            candidates_by_block = transform(
                minima, lambda _, block_idx: find_candidates(minima, block_idx)
            )
            return bind_once(
                candidates_by_block,
                lambda candidates: select_starts(minima, candidates),
            )

        return bind_once(
            transform(indices(size(smer_hashes), block_size), get_block_minimum),
            find_starts,
        )


def locate_anchors(fingerprint: Column) -> Column:
    """Decode a fingerprint into each anchor's ``start`` (in code points) and ``hash``."""

    def unpack_anchors(anchors: Column) -> Column:
        gaps = transform(
            anchors, lambda anchor: anchor.bitwiseAND(_MAX_GAP).cast("int")
        )
        return zip_with(
            prefix_scan(gaps, lambda acc, gap: acc + gap),
            anchors,
            lambda start, anchor: struct(
                start.alias("start"), shiftright(anchor, _GAP_BITS).alias("hash")
            ),
        )

    return bind_once(fingerprint, unpack_anchors)


def anchor_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints. Anchors must match on both hash and gap."""
    return size(array_intersect(left, right)) / size(array_union(left, right))


def fingerprint_to_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as a string of ten hex digits per anchor."""
    return array_join(
        transform(fingerprint, lambda anchor: lpad(F.hex(anchor), 10, "0")), ""
    )
