import random
import re

import numpy as np
import pytest
import xxhash

from riskloom.llm.components import connected_components
from riskloom.llm.jobs import group_near_copies
from riskloom.llm.pivot_links import (
    build_bucket_masks,
    cluster_fingerprints,
    compute_pivot_distances,
)
from riskloom.llm.simhash import drop_near_duplicates, cluster_near_duplicates
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
)
from tests.support import read_parquet_records, force_skew_handling


def reference_simhash(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def reference_groups(fingerprints):
    """Cluster fingerprints within Hamming distance 4 by brute-force pairwise comparison."""
    groups = []
    for value in set(fingerprints):
        matching_groups = [
            g for g in groups if any(((value ^ v) % 2**64).bit_count() <= 4 for v in g)
        ]
        groups = [group for group in groups if group not in matching_groups] + [
            {value}.union(*matching_groups)
        ]
    return groups


def reference_result(rows):
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    component_by_fingerprint = {
        value: min(
            (
                doc_id
                for doc_id, fingerprint in doc_fingerprints
                if fingerprint in group and doc_id is not None
            ),
            default=None,
        )
        for group in reference_groups(value for _, value in doc_fingerprints)
        for value in group
    }
    return [
        (doc_id, value, component_by_fingerprint[value])
        for doc_id, value in doc_fingerprints
    ]


def test_job_matches_brute_force(spark, small_dir):
    rows = [
        (doc["doc_id"], doc["text"])
        for doc in read_parquet_records(small_dir, "documents")
    ]
    expected = [
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in reference_result(rows)
    ]
    assert collect_sorted_tuples(group_near_copies(spark, small_dir)) == sort_rows(
        expected
    )


def test_clusters_and_deduplicates_edge_cases_and_near_duplicates(spark):
    base_text = generate_text(1, 1500)
    rows = EDGE_CASE_DOCUMENTS + [
        (5, base_text),
        (4, base_text.upper()),
        (3, base_text + " and a few more words"),
    ]
    docs_df = make_documents_df(spark, rows)
    actual = cluster_near_duplicates(docs_df).collect()
    unsigned_rows = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ]
    assert sort_rows(unsigned_rows) == sort_rows(reference_result(rows))

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected_ids = [3, 101, 104, 105, 106, None, -(2**63), 2**63 - 1]
    assert collect_sorted_tuples(deduplicated_df.select("doc_id")) == sort_rows(
        (doc_id,) for doc_id in expected_ids
    )


def test_empty_table_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_tiling_skewed_buckets_preserves_all_edges(spark):
    rng = random.Random(3)

    def flip_random_bits(base, bits, num_flips):
        return base ^ sum(1 << bit for bit in rng.sample(bits, num_flips))

    # Half of the bits are constant, so all fingerprints fall into a few buckets, similar or not.
    variable_bits = [bit for bit in range(63) if bit % 6 < 4]
    fingerprints = {
        flip_random_bits(-77, variable_bits, rng.randint(0, 3)) for _ in range(150)
    }
    for _ in range(60):
        outlier = flip_random_bits(-77, variable_bits, 20)
        fingerprints |= {outlier, outlier ^ 0b1111, outlier ^ (0b1111 << 6 | 1 << 12)}
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    expected = {
        v: min(group)
        for group in reference_groups(fingerprints)
        for v in group
        if v != min(group)
    }
    assert (
        dict(cluster_fingerprints(fingerprints_df, 4, tile_size=16).collect())
        == expected
    )


@pytest.mark.parametrize("n_fingerprints", [10, 10**7, 10**11])
def test_at_least_one_mask_excludes_any_four_flipped_bits(n_fingerprints):
    rng = random.Random(4)
    masks = build_bucket_masks(n_fingerprints, 4)
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(flipped_bits & mask == 0 for mask in masks)


def test_pivots_lower_bound_hamming_distance_and_prune_dissimilar_pairs():
    left, right = np.random.default_rng(5).integers(0, 2**64, (2, 5000), np.uint64)
    lower_bound = np.abs(
        compute_pivot_distances(left) - compute_pivot_distances(right)
    ).max(axis=1)
    assert (lower_bound <= np.bitwise_count(left ^ right)).all() and (
        lower_bound > 4
    ).all()


def test_connected_components_of_chain_and_skewed_star_graphs(spark):
    chain = random.Random(6).sample(range(1, 20), 19)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 300)),
        (7, 7),
        (900, 900),
    ]
    with force_skew_handling(spark):
        roots = dict(
            connected_components(
                spark.createDataFrame(edges, "a long, b long")
            ).collect()
        )
    assert roots == dict.fromkeys(range(2, 20), 1) | dict.fromkeys(
        [*range(101, 300), 500], 100
    )
