"""Token counting with a cache keyed by content digest and tokenizer digest."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    first,
    lit,
    octet_length,
    sha2,
    unhex,
)

from riskloom.llm.batches import iter_texts, set_default_arrow_batch_size
from riskloom.llm.vocabulary import Vocabulary
from riskloom.operators.skew import lookup_join
from riskloom.sources.folders import make_folder
from riskloom.sources.scratch import create_scratch_folder, stage

CACHE_SCHEMA = "content_digest binary, n_tokens long, tokenizer_digest string"


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    cache_dir: str | None = None,
    normalise: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each document's full normalised text.

    Only distinct texts missing from the cache in ``cache_dir`` for this tokenizer are encoded, and
    their counts are appended to it. Runs may share a cache; duplicate entries are harmless.
    Without ``cache_dir``, the cache starts empty and lasts for the lifetime of the application.

    Null text is treated as an empty string, which has no tokens. Any further normalisation would
    change the counts, so it is left to ``normalise``, whose result is both hashed and encoded.
    Each input row produces one output row, even with a null or duplicate id, and empty input
    produces empty output. Texts are never truncated, and other columns are ignored.
    """
    spark = docs.sparkSession
    set_default_arrow_batch_size(spark)
    cache_path = (
        make_folder(spark, cache_dir)
        if cache_dir
        else create_scratch_folder(spark, "token-cache")
    )

    def read_cache() -> DataFrame:
        entries = spark.read.schema(CACHE_SCHEMA).parquet(cache_path)
        return entries.filter(col("tokenizer_digest") == vocabulary.version)

    text = coalesce(normalise(col("text")) if normalise else col("text"), lit(""))
    texts = docs.select(
        "doc_id", text.alias("text"), unhex(sha2(text, 256)).alias("content_digest")
    )
    n_bytes = octet_length("text").cast("long").alias("n_bytes")
    doc_keys = stage(texts.select("doc_id", n_bytes, "content_digest"), "token-keys")

    # Staging gives Spark a known table size. If the cache misses are small enough to broadcast,
    # they filter the scan and no cached text is shuffled. Either way, duplicates are combined
    # before the shuffle.
    distinct_digests = doc_keys.select("content_digest").distinct()
    cache_misses = stage(
        distinct_digests.join(read_cache(), "content_digest", "left_anti"),
        "token-misses",
    )
    if not cache_misses.isEmpty():
        distinct_texts = texts.groupBy("content_digest").agg(
            first("text").alias("text")
        )
        distinct_texts.join(cache_misses, "content_digest", "left_semi").select(
            "content_digest",
            _make_token_count_udf(vocabulary)("text").alias("n_tokens"),
            lit(vocabulary.version).alias("tokenizer_digest"),
        ).write.mode("append").partitionBy("tokenizer_digest").parquet(cache_path)

    token_counts = (
        read_cache().groupBy("content_digest").agg(F.min("n_tokens").alias("n_tokens"))
    )
    docs_with_counts = lookup_join(
        doc_keys, stage(token_counts, "token-counts"), "content_digest"
    )
    return docs_with_counts.select("doc_id", "n_bytes", "n_tokens")


def _make_token_count_udf(vocabulary: Vocabulary) -> Callable[[str], Column]:
    @arrow_udf("long")
    def token_count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = vocabulary.encoder()
        for texts in batches:
            yield pa.array(
                [len(encode(text)) for text in iter_texts(texts)], pa.int64()
            )

    return token_count
