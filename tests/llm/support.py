"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from riskloom.llm.tables import CORPUS_TABLES
from riskloom.sql_definitions import sql_definition
from tests.support import make_df

# Column names the operators use internally, added to test inputs to catch name collisions.
CLASHING_NAMES = """
    row place digest content_digest n_tokens secrets found findings earlier fingerprint root group
    start end length ids tree turns payload address size head text_hash cuts whole normal score
    count _salt a.b
""".split()


def generate_text(
    seed: int, n_words: int, syllables: str = "ka lo mi ne su ta ri po ve du"
) -> str:
    """Generate ``n_words`` pseudo-words, deterministically for a given seed."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    )


EDGE_CASE_DOCUMENTS = [
    (101, None),
    (102, ""),
    (103, " \t\r\n"),
    (104, "x"),
    (105, "Ünï 😀 漢字 İ \ufeff\x00 e\u0301 <|endoftext|> <s>  two\n \n  spaces "),
    (106, generate_text(106, 30)),
    (106, generate_text(106, 30)),
    (None, generate_text(107, 30)),
    (-(2**63), "z" * 5_000),
    (2**63 - 1, generate_text(108, 40_000)),
]


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a three-partition DataFrame from ``rows``, plus the :data:`CLASHING_NAMES` columns."""
    struct_type = StructType.fromDDL(schema)
    rows = make_df(
        spark, (dict(zip(struct_type.names, row)) for row in rows), struct_type
    )
    return rows.repartition(3).select(
        "*", *(lit("x").alias(name) for name in CLASHING_NAMES)
    )


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame with :func:`table`. Omitted trailing values default to null."""
    return table(spark, CORPUS_TABLES["documents"], rows)


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    return sort_rows(map(tuple, df.collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)


def run_corpus_sql(query: str, folder: str) -> list[dict]:
    with duckdb.connect() as connection:
        for name in CORPUS_TABLES:
            connection.read_parquet(str(Path(folder) / f"{name}.parquet")).create_view(
                name
            )
        return connection.sql(query).to_arrow_table().to_pylist()


def run_corpus_sql_definition(name: str, folder: str) -> list[dict]:
    """Run the SQL definition ``name`` against the corpus tables in ``folder``."""
    return run_corpus_sql(sql_definition(name), folder)
