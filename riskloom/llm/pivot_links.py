"""Exact clustering of 64-bit fingerprints by Hamming distance.

A pivot table stores each fingerprint's distances to fixed reference fingerprints. By the triangle
inequality, the largest difference between two fingerprints' pivot distances is a lower bound on
their distance. Pairs are pruned on that bound, and only the remaining ones are compared bitwise.

Pivot filtering alone would still check every pair, so candidate pairs are generated only within
*buckets*: with the bits split into blocks, two fingerprints within distance d differ in at most
d blocks, and therefore share the bucket keyed on their matching blocks.
"""

import hashlib
from collections.abc import Iterator
from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from riskloom.llm.components import connected_components
from riskloom.operators.skew import lookup_join
from riskloom.sources.scratch import stage

FINGERPRINT_BITS = 64
N_PIVOTS = 32
PIVOTS = np.frombuffer(hashlib.shake_128(b"pivots").digest(8 * N_PIVOTS), "<u8")

_MAX_MATCHING_BLOCKS = 4
_TILE_BATCH_SIZE = 1024


def cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int, tile_size: int
) -> DataFrame:
    """Map each ``fingerprint`` to its ``root``, the smallest one in its connected component.

    Roots themselves are omitted. ``fingerprints`` must be a materialised table of distinct values.
    Buckets are split into *tiles* of about ``tile_size`` fingerprints, and each task emits only a
    spanning forest of the edges it finds.
    """
    masks = build_bucket_masks(fingerprints.count(), max_distance)
    bucket_keys = (
        xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask)) for mask in masks
    )
    entries = fingerprints.select(
        "fingerprint", explode(array(*bucket_keys)).alias("bucket")
    )
    tile_counts = entries.groupBy("bucket").agg(
        ceil(F.count("*") / tile_size).alias("n_tiles")
    )
    skewed_buckets = stage(tile_counts.filter(col("n_tiles") > 1), "crowded-buckets")
    tiled_entries = lookup_join(entries, skewed_buckets, "bucket").withColumn(
        "tile", _assign_tile("n_tiles")
    )

    tiles = (
        _collect_tiles(tiled_entries)
        .filter(size("members") > 1)
        .withColumn("n_probes", size("members"))
    )
    roots = connected_components(_find_edges(tiles, max_distance))
    if not skewed_buckets.isEmpty():
        skewed_entries = stage(
            tiled_entries.filter(col("n_tiles") > 1), "crowded-entries"
        )
        cross_tile_edges = _find_edges(
            _build_cross_tiles(skewed_entries, roots, tile_size), max_distance
        )
        roots = connected_components(roots.union(cross_tile_edges))
    return roots.withColumnRenamed("node", "fingerprint")


def build_bucket_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Build signed bit masks such that fingerprints within ``max_distance`` match on at least one.

    Larger inputs get more and wider masks, which keeps unrelated fingerprints in separate buckets.
    """

    def key_bits(n_matching: int) -> float:
        return FINGERPRINT_BITS * n_matching / (n_matching + max_distance)

    candidates = range(2, _MAX_MATCHING_BLOCKS + 1)
    n_matching = next(
        (n for n in candidates if 2 ** key_bits(n) >= n_fingerprints), candidates[-1]
    )
    n_blocks = n_matching + max_distance
    blocks = [
        sum(1 << bit for bit in range(start, FINGERPRINT_BITS, n_blocks))
        for start in range(n_blocks)
    ]
    masks = np.array(
        [sum(subset) for subset in combinations(blocks, n_matching)], np.uint64
    )
    return masks.view(np.int64).tolist()


def compute_pivot_distances(fingerprints: np.ndarray) -> np.ndarray:
    """Return the Hamming distance from each unsigned fingerprint (row) to each pivot (column)."""
    columns = [np.bitwise_count(fingerprints ^ pivot) for pivot in PIVOTS]
    return np.stack(columns, axis=1).view(np.int8)


def _assign_tile(n_tiles_col: str) -> Column:
    return pmod(xxhash64("bucket", "fingerprint"), coalesce(col(n_tiles_col), lit(1)))


def _collect_tiles(tiled_entries: DataFrame) -> DataFrame:
    return tiled_entries.groupBy("bucket", "tile").agg(
        collect_list("fingerprint").alias("members")
    )


def _build_cross_tiles(
    skewed_entries: DataFrame, roots: DataFrame, tile_size: int
) -> DataFrame:
    """Build the remaining cross-tile comparisons for buckets that span multiple tiles.

    A skewed bucket is usually dominated by one cluster of near-duplicates, already connected by
    the within-tile pass. Any edge that merges components has an endpoint outside that cluster, so
    only those fingerprints are replicated to the other tiles as probes.
    """
    with_roots = lookup_join(
        skewed_entries, roots.withColumnRenamed("node", "fingerprint"), "fingerprint"
    )
    labelled = stage(
        with_roots.withColumn("root", coalesce("root", "fingerprint")), "crowded-roots"
    )
    largest_components = (
        labelled.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(struct("count", "root"))["root"].alias("main_root"),
            (floor((F.sum("count") - F.max("count")) / tile_size) + 1).alias(
                "n_parties"
            ),
        )
    )
    probe_groups = (
        lookup_join(labelled, largest_components, "bucket")
        .filter(col("root") != col("main_root"))
        .groupBy("bucket", "n_tiles", _assign_tile("n_parties"))
        .agg(collect_list("fingerprint").alias("probes"))
        .withColumn("tile", explode(sequence(lit(0), col("n_tiles") - 1)))
    )
    return probe_groups.join(_collect_tiles(skewed_entries), ["bucket", "tile"]).select(
        concat("probes", "members").alias("members"), size("probes").alias("n_probes")
    )


def _find_edges(tiles: DataFrame, max_distance: int) -> DataFrame:
    """Return edges connecting each tile's first ``n_probes`` members to nearby later members."""

    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _TILE_BATCH_SIZE):
                yield _find_spanning_edges(
                    batch.slice(start, _TILE_BATCH_SIZE), max_distance
                )

    return tiles.select("members", "n_probes").mapInArrow(
        find_partition_edges, "node long, root long"
    )


def _find_spanning_edges(tiles: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    sizes = tiles["members"].value_lengths().to_numpy()
    signed, node_ids = np.unique(
        tiles["members"].flatten().to_numpy(), return_inverse=True
    )
    unsigned = signed.view(np.uint64)
    pivot_distances = compute_pivot_distances(unsigned)
    roots = np.arange(len(unsigned))

    ends = np.cumsum(sizes)
    tile_end = np.repeat(ends, sizes)
    probes_end = np.repeat(ends - sizes + tiles["n_probes"].to_numpy(), sizes)
    probes = np.flatnonzero(np.arange(len(node_ids)) < probes_end)
    for offset in count(1):
        probes = probes[probes + offset < tile_end[probes]]
        if not len(probes):
            break
        pairs = np.stack([node_ids[probes], node_ids[probes + offset]])
        pairs = pairs[
            :,
            np.abs(pivot_distances[pairs[0]] - pivot_distances[pairs[1]]).max(axis=1)
            <= max_distance,
        ]
        pairs = pairs[
            :, np.bitwise_count(unsigned[pairs[0]] ^ unsigned[pairs[1]]) <= max_distance
        ]
        roots = _union_pairs(roots, pairs)

    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.record_batch(
        {"node": signed[non_roots], "root": signed[roots[non_roots]]}
    )


def _union_pairs(roots: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Merge the components of each pair (vectorised union-find) and return the updated ``roots``."""
    while len((pairs := pairs[:, roots[pairs[0]] != roots[pairs[1]]])[0]):
        pair_roots = roots[pairs]
        np.minimum.at(roots, pair_roots.max(axis=0), pair_roots.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
