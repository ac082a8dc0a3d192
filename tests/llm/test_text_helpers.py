import random
import re
from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from riskloom.llm.arrays import prefix_scan
from riskloom.llm.sampling import bounded_sample, bounded_sample_by
from riskloom.llm.spans import find_match_spans, merge_spans, replace_spans
from riskloom.llm.vocabulary import Vocabulary


def test_prefix_scan_computes_cumulative_sums_for_various_lengths(spark):
    arrays = [list(range(3, 3 + size)) for size in (*range(10), 16, 17, 1000)]
    df = spark.createDataFrame([(values,) for values in arrays], "values array<int>")
    actual = df.select(prefix_scan(col("values"), lambda a, b: a + b)).collect()
    assert [row[0] for row in actual] == [list(accumulate(values)) for values in arrays]


def test_matches_and_replacements_use_code_point_offsets(spark):
    texts = ["12😀\ufeff345 é6\ufeff", "7", "none", ""]
    df = spark.createDataFrame([(text,) for text in [*texts, None]], "text string")
    spans_col = find_match_spans(col("text"), r"\d+")
    *actual, null_text_row = df.select(
        spans_col, replace_spans(col("text"), merge_spans(spans_col), "#")
    ).collect()
    for text, (spans, replaced_text) in zip(texts, actual):
        assert [tuple(span) for span in spans] == [
            (*match.span(), match[0]) for match in re.finditer(r"\d+", text)
        ]
        assert replaced_text == re.sub(r"\d+", "#", text)
    assert tuple(null_text_row) == ([], None)


def test_merges_nested_overlapping_and_adjacent_spans(spark):
    spans = [(20, 22), (0, 10), (2, 3), (5, 12), (12, 13), (20, 22), (15, 16)]
    df = spark.createDataFrame([(spans,)], "spans array<struct<start int, end int>>")
    assert df.select(merge_spans(col("spans"))).first()[0] == [
        (0, 13),
        (15, 16),
        (20, 22),
    ]


def test_samples_are_bounded_and_independent_of_partitioning(spark):
    df = spark.range(3000).withColumn(
        "label", when(col("id") < 7, "rare").otherwise("usual")
    )
    sample = bounded_sample(df, 50).collect()
    assert (
        len(sample) == 50 and sample == bounded_sample(df.repartition(5), 50).collect()
    )
    stratified_df = bounded_sample_by(df, "label", {"rare": 7, "usual": 2993}, 50)
    assert dict(stratified_df.groupBy("label").count().collect()) == {
        "rare": 7,
        "usual": 50,
    }


def test_per_word_encoding_preserves_token_ids(vocabulary, plain_ids):
    fragments = [
        *"  \n\t\r\x1c\x85\xa0\u2003\u180e's.1é😀",
        "the",
        "'ll",
        "<|endoftext|>",
    ]
    rng = random.Random(0)
    encode = vocabulary.batch_encoder()
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(3000)]
    column = pa.chunked_array([[None] * 600 + [""], texts])
    for batch in (column, column[1000:1010], column[599:601]):
        assert [list(ids) for ids in encode(batch)] == list(
            map(plain_ids, batch.to_pylist())
        )


def test_rejects_unsupported_tokenizer_formats():
    with pytest.raises(ValueError, match="neither"):
        Vocabulary.load("byte_bpe_50k.tiktoken")


def test_splitting_before_punctuation_preserves_token_ids(vocabulary, plain_ids):
    rng = random.Random(1)
    fragments = [*".,;:!?\n '1é\t", "s", "'ll", "word", "...", "\n\n", "<|endoftext|>"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(20_000)
    ]
    actual = vocabulary.batch_encoder()(pa.chunked_array([texts]))
    assert [list(ids) for ids in actual] == [plain_ids(text) for text in texts]
