import hashlib

import sentencepiece
from pyspark.sql.functions import lower

from riskloom.llm.jobs import COUNTING_TOKENIZER, count_document_tokens
from riskloom.llm.token_counts import CACHE_SCHEMA, count_tokens
from riskloom.llm.vocabulary import Vocabulary
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    sort_rows,
    collect_sorted_tuples,
)
from tests.support import read_parquet_records

COUNTING_VOCABULARY = Vocabulary.load(COUNTING_TOKENIZER)


def expected_token_counts(rows):
    encode = sentencepiece.SentencePieceProcessor(
        model_proto=COUNTING_VOCABULARY.content
    ).encode
    return [
        (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text in rows
    ]


def test_job_matches_sentencepiece_token_counts(spark, small_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_parquet_records(small_dir, "documents")
    ]
    expected = [(*row, row[2] > 4096) for row in expected_token_counts(rows)]
    assert collect_sorted_tuples(count_document_tokens(spark, small_dir)) == sort_rows(
        expected
    )


def test_handles_edge_cases_and_empty_input(spark):
    counts_df = count_tokens(
        make_documents_df(spark, EDGE_CASE_DOCUMENTS), COUNTING_VOCABULARY
    )
    assert collect_sorted_tuples(counts_df) == sort_rows(
        expected_token_counts(EDGE_CASE_DOCUMENTS)
    )
    assert (
        count_tokens(make_documents_df(spark, []), COUNTING_VOCABULARY).collect() == []
    )


def test_appends_only_distinct_cache_misses_per_tokenizer(spark, tmp_path, vocabulary):
    def run_and_get_cache_size(texts, tokenizer):
        count_tokens(
            make_documents_df(spark, enumerate(texts)), tokenizer, str(tmp_path)
        )
        return spark.read.parquet(str(tmp_path)).count()

    assert run_and_get_cache_size(["a", "a", None, ""], COUNTING_VOCABULARY) == 2
    assert run_and_get_cache_size(["a", "b c", "b c"], COUNTING_VOCABULARY) == 3
    assert run_and_get_cache_size(["a"], vocabulary) == 4


def test_uses_cached_count_despite_duplicate_cache_entries(spark, tmp_path):
    entry = (hashlib.sha256(b"known").digest(), 999, COUNTING_VOCABULARY.version)
    cache_df = spark.createDataFrame([entry, entry], CACHE_SCHEMA)
    cache_df.write.partitionBy("tokenizer_digest").parquet(str(tmp_path / "cache"))
    docs_df = make_documents_df(spark, [(1, "KNOWN")])
    assert collect_sorted_tuples(
        count_tokens(docs_df, COUNTING_VOCABULARY, str(tmp_path / "cache"), lower)
    ) == [(1, 5, 999)]
