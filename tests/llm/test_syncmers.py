import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, encode

from riskloom.llm.syncmers import (
    ClosedSyncmers,
    fingerprint_to_hex,
    anchor_similarity,
    locate_anchors,
)
from tests.llm.support import EDGE_CASE_DOCUMENTS, make_documents_df, generate_text
from tests.support import physical_plan


def compute_hashes(spark, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.select("text", F.hash(encode("text", "UTF-32"))).collect())


def compute_fingerprints(spark, pairs):
    df = spark.createDataFrame(pairs, "one string, other string")
    return df.select(
        *(ClosedSyncmers().fingerprint(df[c]).alias(c) for c in df.columns)
    )


@pytest.mark.parametrize("k, s", [(48, 5), (9, 3), (4, 1)])
def test_anchors_match_brute_force_closed_syncmers(spark, k, s):
    texts = [
        generate_text(1, 400),
        "ab" * 60,
        "😀é" + generate_text(2, 40) + "漢",
        "z" * 70,
    ]
    texts += [generate_text(3, 40)[:size] for size in range(0, 100, 3)]
    smer_hashes = compute_hashes(
        spark, {text[i : i + s] for text in texts for i in range(len(text))}
    )
    anchors_col = locate_anchors(ClosedSyncmers(k, s).fingerprint(col("text")))
    for doc_id, anchors in (
        make_documents_df(spark, enumerate(texts))
        .select("doc_id", anchors_col)
        .collect()
    ):
        text, expected_starts = texts[doc_id], []
        for start in range(len(text) - k + 1):
            window = [
                smer_hashes[text[i : i + s]] for i in range(start, start + k - s + 1)
            ]
            if min(window) in (window[0], window[-1]):
                expected_starts.append(start)
        assert [anchor.start for anchor in anchors] == (expected_starts or [0])
        kmer_hash_pairs = {
            (text[anchor.start :][:k], anchor.hash) for anchor in anchors
        }
        assert (
            len(kmer_hash_pairs)
            == len(dict(kmer_hash_pairs))
            == len({kmer_hash for _, kmer_hash in kmer_hash_pairs})
        )


def test_similarity_reflects_fraction_of_shared_text(spark):
    text = generate_text(4, 600)
    unrelated = generate_text(5, 600)
    edited = unrelated[:500] + text[: len(text) * 3 // 4]
    pairs = [(text, text), (text, edited), (text, unrelated), (None, ""), ("a", "b")]
    scores_df = compute_fingerprints(spark, pairs).select(
        anchor_similarity(col("one"), col("other"))
    )
    assert [row[0] for row in scores_df.collect()] == [
        1,
        pytest.approx(0.66, abs=0.06),
        0,
        1,
        0,
    ]


def test_locates_reordered_passages(spark):
    first = generate_text(6, 150)
    second = generate_text(7, 150)
    left, right = f"{first}|{generate_text(8, 50)}|{second}", f"😀{second}#{first}"
    passages_col = ClosedSyncmers().shared_passages(col("one"), col("other"))
    matched_row, null_text_row = (
        compute_fingerprints(spark, [(left, right), (left, None)])
        .select(passages_col)
        .collect()
    )
    assert len(matched_row[0]) == 2 and null_text_row[0] == []
    for (start, end, right_start), passage in zip(matched_row[0], (first, second)):
        assert left[start:end] == right[right_start:][: end - start]
        assert left[start:end] in passage and end - start >= len(passage) - 2 * 48


def test_fingerprints_edge_cases_without_python_udfs(spark):
    fingerprint = fingerprint_to_hex(ClosedSyncmers().fingerprint(col("text")))
    result_df = make_documents_df(spark, EDGE_CASE_DOCUMENTS).select(
        "text", fingerprint
    )
    assert not re.search("Python|Arrow", physical_plan(result_df))
    actual = {(text or "", hex_value) for text, hex_value in result_df.collect()}
    assert (
        len(actual)
        == len(dict(actual))
        == len({hex_value for _, hex_value in actual})
        == 8
    )
    assert ClosedSyncmers().of_documents(make_documents_df(spark, [])).collect() == []
