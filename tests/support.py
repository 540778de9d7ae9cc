"""Test helpers for reading and writing small input tables and comparing results."""

import csv
import math
from collections.abc import Callable, Iterable
from copy import copy
from functools import cache
from pathlib import Path
from types import SimpleNamespace
from typing import Self

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Row, SparkSession

from fundlake.sinks.keyed import read_current_snapshot
from fundlake.sources.tables import SCHEMAS

Expression = Callable[[Column], Column]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}


class CollectedResult:
    """The schema and rows of a DataFrame, collected eagerly for later assertions."""

    def __init__(self, rows: DataFrame):
        self.columns = rows.columns
        self.dtypes = rows.dtypes
        self._rows = rows.collect()

    def collect(self) -> list[Row]:
        return self._rows

    def only(self, predicate: Callable[[Row], bool]) -> Self:
        filtered = copy(self)
        filtered._rows = list(filter(predicate, self._rows))
        return filtered


def write_rows(path: Path, table: str, rows: Iterable[dict]) -> None:
    """Write rows of an input table to a single Parquet file, filling missing columns with null."""
    fields = [field.split() for field in SCHEMAS[table].split(",")]
    schema = pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in fields])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables and return their directory. Omitted tables are written empty."""
    for table in SCHEMAS:
        write_rows(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def read_dicts(path: str | Path) -> list[dict]:
    """Read a Parquet file or directory as dicts, without inferring partition columns."""
    return pq.read_table(path, partitioning=None).to_pylist()


def read_keyed(out_dir: str, name: str) -> list[dict]:
    """Read the current snapshot of a keyed table as dicts."""
    return [
        row.asDict()
        for row in read_current_snapshot(
            SparkSession.active(), f"{out_dir}/tables/{name}"
        ).collect()
    ]


@cache
def distinct_rows(data_dir: str, table: str) -> list[SimpleNamespace]:
    """Return the deduplicated rows of an input table."""
    rows = read_dicts(f"{data_dir}/{table}.parquet")
    return [SimpleNamespace(**row) for row in {repr(row): row for row in rows}.values()]


def read_report(out_dir: str, name: str) -> list[dict]:
    """Read the records of a CSV report in file path order."""
    records = []
    for path in sorted(Path(out_dir, "reports", name).rglob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            records += csv.DictReader(file)
    return records


def read_files(folder: str | Path) -> dict[str, bytes]:
    """Return the contents of every file under a directory, keyed by relative path."""
    return {
        str(path.relative_to(folder)): path.read_bytes()
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def run_sql(data_dir: str, sql: str) -> duckdb.DuckDBPyRelation:
    """Run DuckDB SQL over the input tables."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return connection.sql(sql)


def _row_sort_key(row: tuple) -> list:
    """Build a sort key from the non-float values followed by the rounded floats, ignoring nulls."""
    exact_values = [
        repr(value)
        for value in row
        if not isinstance(value, float) and value is not None
    ]
    return [
        exact_values,
        [f"{value + 0.0:.5g}" for value in row if isinstance(value, float)],
    ]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right


def assert_rows_equal(
    actual: DataFrame | CollectedResult, expected: Iterable[tuple]
) -> None:
    """Assert that the rows match in any order, comparing floats with a tolerance of 1e-9."""
    actual_rows = sorted(map(tuple, actual.collect()), key=_row_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_row_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"{actual.columns}\n{row}\n!=\n{expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(
    actual: DataFrame | CollectedResult, data_dir: str, sql: str
) -> None:
    """Assert that the columns and rows match the result of the SQL query."""
    expected = run_sql(data_dir, sql)
    assert actual.columns == list(expected.columns)
    assert_rows_equal(actual, expected.fetchall())


def evaluate(
    spark: SparkSession,
    expression: Expression,
    values: Iterable,
    data_type: str = "string",
) -> list:
    """Evaluate a column expression on each value and return the results in input order."""
    df = spark.createDataFrame(
        [(value,) for value in values], f"value {data_type}"
    ).coalesce(1)
    return [row[0] for row in df.select(expression(df.value)).collect()]


def assert_maps(
    spark: SparkSession, expression: Expression, cases: dict, data_type: str = "string"
) -> None:
    """Assert that the expression maps each key of ``cases`` to its value."""
    assert dict(zip(cases, evaluate(spark, expression, cases, data_type))) == cases


def read_quarantine_reasons(out_dir: str, name: str) -> list[str]:
    """Return the sorted rejection reasons from a quarantine table."""
    return sorted(row["reason"] for row in read_dicts(f"{out_dir}/quarantine/{name}"))
