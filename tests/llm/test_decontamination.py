import pytest

from riskloom.llm.decontamination import (
    MAX_NGRAM_BYTES,
    build_benchmark_ngrams,
    drop_contaminated,
    find_contamination,
)
from riskloom.llm.jobs import find_benchmark_leaks
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    run_corpus_sql_definition,
    make_documents_df,
    table,
)
from tests.support import assert_same_rows

# Synthetic benchmark items.
QUESTION = "one two three four five six seven eight nine ten eleven twelve"
BENCHMARK_ITEMS = [
    (10, QUESTION, "Été à Rome"),
    (9, QUESTION, None),
    (9, QUESTION, None),
    (3, "?!", ""),
    (None, "nameless item", None),
]


def make_benchmark_windows(spark, items):
    benchmark_df = table(spark, "item_id long, question string, answer string", items)
    return build_benchmark_ngrams(benchmark_df, ["question", "answer"])


def test_job_matches_sql_definition(spark, small_dir):
    expected = run_corpus_sql_definition("find_benchmark_leaks", small_dir)
    assert any(row["contaminated"] for row in expected)
    assert_same_rows(find_benchmark_leaks(spark, small_dir).drop("spans"), expected)


@pytest.mark.parametrize("max_window_bytes", [MAX_NGRAM_BYTES, 130])
def test_match_spans_map_to_original_text(spark, max_window_bytes):
    leaked_text = "TWO, three\tfour--five_six seven eight nine\n\nten Eleven twelve"
    rows = [
        (1, f"😀 zero {leaked_text}! then Été  à ROME."),
        (2, "one two three four five six seven eight nine tennis; été à rome"),
        (3, "a nameless item nameless item"),
    ]
    docs_df = make_documents_df(spark, rows + EDGE_CASE_DOCUMENTS)
    result = find_contamination(
        docs_df, make_benchmark_windows(spark, BENCHMARK_ITEMS), max_window_bytes
    ).collect()
    rows_by_id = {row.doc_id: row for row in result}
    assert len(result) == len(rows + EDGE_CASE_DOCUMENTS)
    assert rows_by_id[1][1:4] == (17, 14, ["10", "9"])
    assert [rows[0][1][span.start : span.end] for span in rows_by_id[1].spans] == [
        leaked_text,
        "Été  à ROME",
    ]
    assert rows_by_id[3][1:] == (5, 4, [], [(2, 29, 1, 5)])
    assert {doc_id for doc_id, row in rows_by_id.items() if row.n_hit} == {1, 3}
    assert [rows_by_id[doc_id].n_words for doc_id in (101, 102, 103, 2**63 - 1)] == [
        0,
        0,
        0,
        40_000,
    ]


def test_drops_only_contaminated_documents(spark):
    docs_df = make_documents_df(spark, [(1, QUESTION), *EDGE_CASE_DOCUMENTS])
    clean_df = drop_contaminated(
        docs_df, make_benchmark_windows(spark, BENCHMARK_ITEMS)
    )
    assert clean_df.columns == docs_df.columns
    assert docs_df.select("doc_id").exceptAll(clean_df.select("doc_id")).collect() == [
        (1,)
    ]


def test_handles_empty_tables(spark):
    assert (
        drop_contaminated(
            make_documents_df(spark, [(1, QUESTION)]), make_benchmark_windows(spark, [])
        ).count()
        == 1
    )
    assert (
        find_contamination(
            make_documents_df(spark, []), make_benchmark_windows(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
