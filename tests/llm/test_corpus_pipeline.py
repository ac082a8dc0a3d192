import random

import corpus_pipeline
from riskloom.sources.scratch import stage
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    collect_sorted_tuples,
)
from tests.support import read_parquet_records


def test_each_stage_takes_effect_and_preserves_clean_documents(spark, small_dir):
    corpus = read_parquet_records(small_dir, "documents")
    benchmark_text = read_parquet_records(small_dir, "benchmark")[0]["text"]
    clean_rows = []
    for doc in corpus:
        # Shuffled words keep the language but leave no duplicates, benchmark passages
        # or credential assignments.
        words = [word for word in doc["text"].split() if word.isalpha()]
        random.Random(doc["doc_id"]).shuffle(words)
        if len(set(words)) > 300:
            clean_rows.append((1000 + doc["doc_id"], " ".join(words), doc["lang"]))
    base_text = clean_rows[0][1]
    dirty_rows = [
        (2001, "1234 5678 !!!"),
        (2002, base_text.replace(" ", "\n")),
        (2003, f"{base_text[:900]} {benchmark_text}"),
        # Fake credential.
        (2004, f"{base_text[900:1500]} password: hunter2hunter2"),
    ]
    docs_df, ids_by_stage = (
        make_documents_df(spark, clean_rows + dirty_rows + EDGE_CASE_DOCUMENTS),
        [],
    )
    columns = docs_df.columns
    for name, transform in corpus_pipeline.STAGES[:-1]:
        docs_df = stage(transform(spark, docs_df, small_dir), name)
        assert docs_df.columns == columns
        ids_by_stage.append({row.doc_id for row in docs_df.select("doc_id").collect()})

    assert [ids & {101, 102, 2001, 2002, 2003, 2004} for ids in ids_by_stage] == [
        {2002, 2003, 2004},
        {2003, 2004},
        {2004},
        {2004},
    ]
    assert {doc_id for doc_id, *_ in clean_rows} <= ids_by_stage[-1]
    redacted = docs_df.filter("doc_id = 2004").first()
    assert redacted.text.endswith(" [REDACTED]") and redacted.n_chars == len(
        redacted.text
    )
    chunks_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, small_dir)
    assert {row.doc_id for row in chunks_df.select("doc_id").collect()} == ids_by_stage[
        -1
    ]


def test_unlabelled_corpus_drops_only_documents_without_letters(spark, small_dir):
    docs_df = make_documents_df(spark, EDGE_CASE_DOCUMENTS)
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs_df, small_dir)
    assert collect_sorted_tuples(filtered_df) == [
        row for row in collect_sorted_tuples(docs_df) if row[0] not in (101, 102, 103)
    ]


def test_empty_corpus_returns_no_rows(spark, small_dir, tmp_path):
    for name in ("documents", "benchmark"):
        empty_df = spark.read.parquet(f"{small_dir}/{name}.parquet").limit(0)
        empty_df.write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
