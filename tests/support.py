"""Test data builders and assertion helpers. All records built here are synthetic."""

import csv
import io
import math
from contextlib import contextmanager
from datetime import datetime, timedelta
from functools import cache
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from yieldlens.frames import create_literal_df
from yieldlens.queries.sql import resolve_sql_steps
from yieldlens.schema import (
    CLEAN_LOG_SCHEMA,
    CSV_HEADERS,
    FEED_SCHEMA,
    FILES_SCHEMA,
    RAW_LOG_SCHEMA,
)

START_TIME = datetime(2025, 1, 1)

DEFAULT_RUN = {
    "ts": START_TIME,
    "device_id": "D1",
    "batch_id": "B1",
    "test_name": "Scan",
    "voltage": 1.05,
    "temperature": 65.0,
    "frequency": 2.4,
    "result": "PASS",
    "error_code": "",
    "execution_time": 150.0,
}
CSV_HEADER_LINE = ",".join(CSV_HEADERS)

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def at(**offset) -> datetime:
    """Return ``START_TIME`` plus an offset, e.g. ``at(days=1, minutes=5)``."""
    return START_TIME + timedelta(**offset)


def run(**changes) -> dict:
    """Build a valid PASS record with optional field overrides."""
    return DEFAULT_RUN | changes


def fail(**changes) -> dict:
    """Build a valid FAIL record with optional field overrides."""
    return run(result="FAIL", error_code="ERR_T01") | changes


def runs(total: int, failures: int, **changes) -> list[dict]:
    """Build ``total`` records that differ only in outcome, of which ``failures`` fail."""
    return [fail(**changes)] * failures + [run(**changes)] * (total - failures)


def as_text(record: dict) -> list[str | None]:
    return [None if value is None else str(value) for value in record.values()]


def create_log_df(spark, records) -> DataFrame:
    return create_literal_df(
        spark, [list(record.values()) for record in records], CLEAN_LOG_SCHEMA
    )


def create_raw_log_df(spark, records) -> DataFrame:
    return create_literal_df(spark, map(as_text, records), RAW_LOG_SCHEMA)


def create_feed_df(spark, messages) -> DataFrame:
    """Create a raw feed DataFrame from (message ID, received timestamp, record) tuples."""
    return create_literal_df(
        spark,
        [(*metadata, *as_text(record)) for *metadata, record in messages],
        FEED_SCHEMA,
    )


def to_csv_text(records) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(
        [CSV_HEADERS, *map(as_text, records)]
    )
    return buffer.getvalue()


def create_deliveries_df(spark, csv_texts) -> DataFrame:
    """Create a deliveries DataFrame with one row per CSV string and file IDs starting at 0."""
    rows = [
        (file_id, f"file{file_id}.csv", START_TIME, text)
        for file_id, text in enumerate(csv_texts)
    ]
    return create_literal_df(spark, rows, FILES_SCHEMA)


def create_file_stream(df: DataFrame, base_dir: Path) -> DataFrame:
    """Append ``df`` to a landing directory and return a stream over it, including rows from earlier calls."""
    df.write.parquet(str(base_dir / "landing"), mode="append")
    return df.sparkSession.readStream.schema(df.schema).parquet(
        str(base_dir / "landing")
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, nulls first."""
    return sort_rows(map(tuple, df.select(*columns or ["*"]).collect()))


def sort_rows(tuples) -> list[tuple]:
    def sort_key(row):
        return [
            (v is not None, float(f"{v:.7g}") if isinstance(v, float) else v)
            for v in row
        ]

    return sorted(tuples, key=sort_key)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that the rows match in any order, comparing doubles with a relative tolerance."""
    actual, expected = (
        rows(x) if isinstance(x, DataFrame) else sort_rows(x)
        for x in (actual, expected)
    )

    def values_match(a, b) -> bool:
        if isinstance(a, float) and b is not None:
            return math.isclose(a, b, rel_tol=tolerance, abs_tol=1e-12)
        return a == b

    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    mismatches = [
        (a, b)
        for a, b in zip(actual, expected)
        if len(a) != len(b) or not all(map(values_match, a, b))
    ]
    assert not mismatches, f"{len(mismatches)} rows differ, such as {mismatches[:3]}"


@cache
def duckdb_over(data_dir) -> duckdb.DuckDBPyConnection:
    """Return a cached in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        source = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.read_parquet(str(source)).create_view(table_path.stem)
    return connection


def run_reference_sql(query_name: str, data_dir) -> duckdb.DuckDBPyRelation:
    """Run the named reference query on ``data_dir``. Each step is materialized and reused by later calls."""
    connection = duckdb_over(data_dir)
    for step_name, sql in resolve_sql_steps(query_name).items():
        connection.execute(f"CREATE TABLE IF NOT EXISTS {step_name} AS {sql}")
    return connection.table(query_name)


def assert_matches_sql(
    df: DataFrame, query_name: str, data_dir, allow_empty: bool = True
) -> None:
    """Assert that ``df`` has the same columns, types and rows as the named reference query."""
    expected = run_reference_sql(query_name, data_dir)
    expected_types = [
        _SPARK_TYPES.get(str(duckdb_type), str(duckdb_type).lower())
        for duckdb_type in expected.types
    ]
    assert df.dtypes == list(zip(expected.columns, expected_types))
    expected_rows = expected.fetchall()
    assert (
        expected_rows or allow_empty
    ), "the data gives the comparison nothing to compare"
    # The reference SQL computes p-values by numerical integration, so they need a looser tolerance.
    assert_same_rows(df, expected_rows, 1e-6 if "p_value" in df.columns else 1e-9)


@contextmanager
def setting(spark, key: str, value: str):
    """Temporarily override a Spark session config value."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)
