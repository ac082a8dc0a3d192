import zlib

from riskloom.llm.jobs import identify_languages
from riskloom.llm.language_id import fit_language_model
from tests.llm.support import EDGE_CASE_DOCUMENTS, make_documents_df, generate_text
from tests.support import index_by_key, read_parquet_records

# Synthetic languages with real language codes. Languages in a family share most syllables.
SYLLABLES = {
    "es": "la mo re ci ta ña ón",
    "pt": "la mo re ci ta ão nh",
    "it": "la mo re ci ta zz gli",
    "de": "ver ge st en sch",
    "nl": "ver ge st en ij",
    "xx": "ки ро ма ту",
}


def test_classifies_held_out_documents_accurately(spark, medium_dir):
    predictions_by_id = index_by_key(identify_languages(spark, medium_dir), "doc_id")
    is_correct = []
    for doc in read_parquet_records(medium_dir, "documents"):
        row = predictions_by_id[doc["doc_id"]]
        assert row["held_out"] == (zlib.crc32(str(doc["doc_id"]).encode()) % 3 == 1)
        assert 0 <= row["score"] <= 1
        if row["held_out"]:
            is_correct.append(row["lang_pred"] == doc["lang"])
    assert sum(is_correct) / len(is_correct) >= 0.99


def test_distinguishes_similar_languages_within_a_family(spark):
    rows = [
        (n, generate_text(n, 60, syllables), code)
        for code, syllables in SYLLABLES.items()
        for n in range(30)
    ]
    docs_df = make_documents_df(
        spark, rows + EDGE_CASE_DOCUMENTS + [(1, None, "zz"), (2, "123", "zz")]
    )
    model = fit_language_model(docs_df, max_per_language=20)
    assert {
        family: classifier.labels for family, classifier in model.languages.items()
    } == {
        "germanic": ["de", "nl"],
        "romance": ["es", "it", "pt"],
        "only xx": ["xx"],
    }
    for code, syllables in SYLLABLES.items():
        assert {
            model.classify(generate_text(seed, 25, syllables))[0]
            for seed in range(100, 130)
        } == {code}
    repartitioned_model = fit_language_model(
        docs_df.repartition(5), max_per_language=20
    )
    assert (repartitioned_model.families.weights == model.families.weights).all()


def test_edge_cases_with_single_language_and_empty_models(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_DOCUMENTS)
    predictions = (
        fit_language_model(make_documents_df(spark, [(1, "words", "en")]))
        .identify(docs_df)
        .collect()
    )
    assert len(predictions) == len(EDGE_CASE_DOCUMENTS)
    for row in predictions:
        assert row[1:] == (
            ("und", 0.0) if row.doc_id in (101, 102, 103) else ("en", 1.0)
        )

    empty_model = fit_language_model(make_documents_df(spark, []))
    assert {row[1:] for row in empty_model.identify(docs_df).collect()} == {
        ("und", 0.0)
    }
    assert empty_model.identify(make_documents_df(spark, [])).collect() == []
