"""Job entry points for the corpus operators. Each takes a SparkSession and a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    sha1,
    sha2,
    size,
    transform,
)

from riskloom.llm import (
    content_archive,
    decontamination,
    line_dedup,
    packing,
    simhash,
    warc,
)
from riskloom.llm.chat_trees import TREE_CHARS, build_prefix_trees
from riskloom.llm.language_id import fit_language_model
from riskloom.llm.randomness import RandomnessModel, generate_labelled_samples
from riskloom.llm.secret_scan import RANDOM_KIND, SECRET_RULES, SecretScanner
from riskloom.llm.syncmers import ClosedSyncmers
from riskloom.llm.tables import read_corpus_table
from riskloom.llm.token_counts import count_tokens
from riskloom.llm.vocabulary import Vocabulary
from riskloom.sources.scratch import create_scratch_folder

COUNTING_TOKENIZER = "piece_bpe_32k.model"
TRAINING_TOKENIZER = "byte_bpe_50k.json"


def count_document_tokens(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = COUNTING_TOKENIZER,
    cache_dir: str | None = None,
    token_limit: int = 4096,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those too long for a context window.

    Each distinct text is tokenised only once across runs that share a ``cache_dir``.
    """
    docs_df = read_corpus_table(spark, data_dir, "documents")
    counts_df = count_tokens(docs_df, Vocabulary.load(tokenizer), cache_dir)
    return counts_df.withColumn("over_limit", col("n_tokens") > token_limit)


def scan_for_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, and their spans as ``kind:start:end``.

    ``base_sha256`` hashes only the fixed-pattern spans, which do not depend on the trained model.
    """
    docs_df = read_corpus_table(spark, data_dir, "documents")
    scanner = SecretScanner(RandomnessModel.fit(generate_labelled_samples(docs_df)))

    def count_secrets(kind: str) -> Column:
        secrets_of_kind = F.filter("secrets", lambda secret: secret["kind"] == kind)
        return size(secrets_of_kind).cast("long").alias(f"n_{kind}")

    def format_spans(secrets: Column) -> Column:
        span_strings = transform(
            secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(span_strings, ",")

    pattern_secrets = F.filter("secrets", lambda secret: secret["kind"] != RANDOM_KIND)
    return scanner.scan(docs_df).select(
        "doc_id",
        *(count_secrets(rule.kind) for rule in SECRET_RULES),
        sha2(format_spans(pattern_secrets), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        count_secrets(RANDOM_KIND),
    )


def archive_web_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Archive pages as WARC records with deduplicated payloads, and read back their metadata."""
    output_dir = archive_dir or create_scratch_folder(spark, "archive")
    content_archive.archive_pages(
        read_corpus_table(spark, data_dir, "pages"), output_dir
    )
    record = col("record")
    return content_archive.restore_records(spark, output_dir).select(
        warc.parse_page_id(warc.get_header_field(record, "WARC-Record-ID")).alias(
            "page_id"
        ),
        length("payload").cast("long").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
        warc.get_header_field(record, "WARC-Type").alias("record_type"),
        warc.parse_page_id(warc.get_header_field(record, "WARC-Refers-To")).alias(
            "refers_to"
        ),
    )


def identify_languages(
    spark: SparkSession, data_dir: str, max_per_language: int = 1000
) -> DataFrame:
    """Predict each document's language and score, holding out a third of them from training."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    is_held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    model = fit_language_model(docs_df.filter(~is_held_out), max_per_language)
    return model.identify(docs_df).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def group_near_copies(
    spark: SparkSession,
    data_dir: str,
    shingle_words: int = simhash.SHINGLE_WORDS,
    max_distance: int = simhash.MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate cluster."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    clusters_df = simhash.cluster_near_duplicates(docs_df, shingle_words, max_distance)
    return clusters_df.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def find_benchmark_leaks(
    spark: SparkSession, data_dir: str, window_words: int = decontamination.NGRAM_SIZE
) -> DataFrame:
    """Report benchmark contamination per document: matched word count, items and spans."""
    items_df = read_corpus_table(spark, data_dir, "benchmark")
    ngrams_df = decontamination.build_benchmark_ngrams(
        items_df, window_words=window_words
    )
    matches_df = decontamination.find_contamination(
        read_corpus_table(spark, data_dir, "documents"), ngrams_df
    )
    return matches_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        "spans",
    )


def pack_training_sequences(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = TRAINING_TOKENIZER,
    capacity: int = packing.MAX_SEQUENCE_LENGTH,
    end_id: int = packing.EOS_TOKEN_ID,
    with_ids: bool = False,
) -> DataFrame:
    """Pack tokenised documents into nearly full training sequences and return chunk positions."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    vocabulary = Vocabulary.load(tokenizer)
    return packing.pack_documents(
        docs_df, vocabulary, capacity, end_id, with_ids=with_ids
    )


def format_conversations(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = TRAINING_TOKENIZER,
    tree_chars: int = TREE_CHARS,
) -> DataFrame:
    """Format conversations as tokenised prefix trees, with positions, loss mask and attention."""
    conversations_df = read_corpus_table(spark, data_dir, "conversations")
    return build_prefix_trees(
        conversations_df, Vocabulary.load(tokenizer), tree_chars=tree_chars
    )


def fingerprint_documents(
    spark: SparkSession, data_dir: str, syncmers: ClosedSyncmers = ClosedSyncmers()
) -> DataFrame:
    """Return each document's syncmer anchors, used to compare texts and locate shared passages."""
    return syncmers.of_documents(read_corpus_table(spark, data_dir, "documents"))


def remove_repeated_lines(
    spark: SparkSession,
    data_dir: str,
    rules: line_dedup.LineDedupConfig = line_dedup.LineDedupConfig(),
) -> DataFrame:
    """Deduplicate lines and passages, keeping first occurrences, and report the removed spans."""
    return line_dedup.remove_duplicate_units(
        read_corpus_table(spark, data_dir, "documents"), rules
    )
