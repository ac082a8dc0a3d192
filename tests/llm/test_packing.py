import random
import zlib
from collections import Counter, defaultdict

import numpy as np

from riskloom.llm.jobs import pack_training_sequences
from riskloom.llm.packing import (
    assemble_sequences,
    pack_balanced_bins,
    karmarkar_karp_partition,
    pack_documents,
)
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_text,
    collect_sorted_tuples,
)
from tests.support import read_parquet_records


def check_packing_and_get_lengths(chunks, rows, encode, capacity):
    """Assert that every token is packed exactly once and return the token count per sequence."""
    expected = Counter()
    for doc_id, text in rows:
        token_ids = np.array([*encode(text), 1], "<u4")
        for start in range(0, len(token_ids), capacity):
            chunk = token_ids[start : start + capacity]
            expected[
                doc_id, start, len(chunk), zlib.crc32(chunk.tobytes()), len(token_ids)
            ] += 1
    assert Counter(chunk[:5] for chunk in chunks) == expected
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda row: row.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) <= capacity
    return sequence_lengths


def test_job_packs_all_tokens_with_little_padding(spark, small_dir, plain_ids):
    rows = [
        (doc["doc_id"], doc["text"])
        for doc in read_parquet_records(small_dir, "documents")
    ]
    sequence_lengths = check_packing_and_get_lengths(
        pack_training_sequences(spark, small_dir).collect(), rows, plain_ids, 2048
    )
    assert sum(sequence_lengths.values()) >= 0.95 * 2048 * len(sequence_lengths)


def test_packs_edge_cases_independently_of_partitioning(spark, vocabulary, plain_ids):
    rows = EDGE_CASE_DOCUMENTS + [(n, generate_text(n, n)) for n in range(60)]
    docs_df = make_documents_df(spark, rows)
    packed_df = pack_documents(docs_df, vocabulary, 128, group_pieces=300)
    check_packing_and_get_lengths(packed_df.collect(), rows, plain_ids, 128)
    single_partition_df = pack_documents(
        docs_df.coalesce(1), vocabulary, 128, group_pieces=300
    )
    assert collect_sorted_tuples(packed_df) == collect_sorted_tuples(
        single_partition_df
    )
    assert pack_documents(make_documents_df(spark, []), vocabulary).collect() == []


def test_duplicate_rows_are_distributed_evenly_across_groups(
    spark, vocabulary, plain_ids
):
    rows = [(7, "again")] * 610 + [(None, None)] * 390
    chunks = pack_documents(
        make_documents_df(spark, rows), vocabulary, 16, group_pieces=100
    ).collect()
    check_packing_and_get_lengths(chunks, rows, plain_ids, 16)
    assert Counter(chunk.sequence_id % 10 for chunk in chunks) == dict.fromkeys(
        range(10), 100
    )


def test_karmarkar_karp_matches_textbook_partitions():
    lengths = dict(enumerate([8, 7, 6, 5, 4]))
    assert [load for load, _ in karmarkar_karp_partition(lengths, 2)] == [14, 16]
    assert [load for load, _ in karmarkar_karp_partition(lengths, 3)] == [8, 11, 11]


def test_bins_are_added_until_none_exceeds_capacity():
    assert len(pack_balanced_bins([4] * 10, 10)) == 5
    rng = random.Random(7)
    for _ in range(200):
        lengths = [rng.randint(1, 20) for _ in range(rng.randint(0, 40))]
        bins = pack_balanced_bins(lengths, 20)
        assert sorted(sum(bins, [])) == list(range(len(lengths)))
        assert all(
            0 < sum(lengths[index] for index in bin_indices) <= 20
            for bin_indices in bins
        )


def test_sequences_are_padded_unless_length_is_a_power_of_two(spark):
    rows = [(0, 2, [7]), (0, 0, [5, 6]), (1, 0, [1, 2, 3, 4])]
    chunks_df = spark.createDataFrame(
        [
            (sequence_id, offset, len(ids), np.array(ids, "<u4").tobytes())
            for sequence_id, offset, ids in rows
        ],
        "sequence_id long, offset long, length long, ids binary",
    )
    actual = sorted(assemble_sequences(chunks_df, 8, pad_id=9).collect())
    assert [
        (row.offsets, np.frombuffer(row.ids, "<u4").tolist()) for row in actual
    ] == [
        ([0, 2], [5, 6, 7, 9, 9, 9, 9, 9]),
        ([0], [1, 2, 3, 4]),
    ]
