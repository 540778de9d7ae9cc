"""Shared test data and simple reference implementations for the text operator tests."""

import random
import re
import string

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import assert_rows_equal

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def prose(seed: int, n_words: int) -> str:
    """Generate synthetic text that shares no word sequences with text from other seeds."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("etaoinshrdlu", k=rng.randint(3, 8)))
        for _ in range(n_words)
    )


LONG_TEXT = prose(0, 400_000)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "x",
    "a\0b \x1c c\xa0d\N{LINE SEPARATOR}e",
    "ÉÀ İ ß 𝔘 👍 漢字",
    *["same row"] * 2,
]


def table(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame from the rows, coalesced to two partitions."""
    struct_type = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(arrow_table, struct_type).coalesce(2)


def create_documents_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return table(spark, list(enumerate(texts)))


def collect_sorted(df: DataFrame) -> list:
    """Collect the rows and sort them by the first column."""
    return sorted(df.collect(), key=lambda row: row[0])


def tokenize_lowercase(
    text: str | None, pattern: str = r"[^\x20\x09-\x0D]+"
) -> list[str]:
    """Lowercase ASCII letters only and return all matches of ``pattern``."""
    return re.findall(pattern, (text or "").translate(_ASCII_LOWER))


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_matches_corpus_sql(actual_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the columns and rows match the result of running ``sql`` on the corpus in DuckDB."""
    connection = duckdb.connect()
    for name in ("documents", "pages", "benchmark"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    expected = connection.sql(sql)
    assert actual_df.columns == list(expected.columns)
    assert_rows_equal(actual_df, expected.fetchall())
