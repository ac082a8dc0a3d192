"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input data directory.
Every stage except the last preserves the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from riskloom.llm.decontamination import build_benchmark_ngrams, drop_contaminated
from riskloom.llm.jobs import TRAINING_TOKENIZER
from riskloom.llm.language_id import fit_language_model
from riskloom.llm.packing import pack_documents
from riskloom.llm.randomness import RandomnessModel, generate_labelled_samples
from riskloom.llm.secret_scan import SecretScanner
from riskloom.llm.simhash import drop_near_duplicates
from riskloom.llm.tables import read_corpus_table
from riskloom.llm.vocabulary import Vocabulary
from riskloom.sources.scratch import stage

MIN_LANGUAGE_SCORE = 0.1


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, contains no letters, or has an ambiguous language.

    The model is trained on documents with a ``lang`` label and applied to labelled and unlabelled
    documents alike. If there are no labels, every document containing a letter is kept.
    """
    return fit_language_model(docs).accepted(docs, MIN_LANGUAGE_SCORE)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate to the lowest id per SimHash cluster; null and empty texts form one cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark word 10-gram, or a shorter benchmark item in full.

    Null and empty texts are kept. If the benchmark is empty, no documents are dropped.
    """
    return drop_contaminated(
        docs, build_benchmark_ngrams(read_corpus_table(spark, sf_dir, "benchmark"))
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars``. No documents are dropped."""
    scanner = SecretScanner(RandomnessModel.fit(generate_labelled_samples(docs)))
    return scanner.redact(docs).withColumn("n_chars", length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the segments of 2048-token sequences with their ids, treating null text as empty."""
    return pack_documents(docs, Vocabulary.load(TRAINING_TOKENIZER))


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply :data:`STAGES` to the documents in ``sf_dir``, materializing each result as Parquet."""
    df = read_corpus_table(spark, sf_dir, "documents")
    for name, transform in STAGES:
        df = stage(transform(spark, df, sf_dir), name)
    return df
