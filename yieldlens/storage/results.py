"""Write result tables, each to a directory named after the table."""

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from yieldlens.frames import create_literal_df, union_all
from yieldlens.storage import files

T = TypeVar("T")

# Supported formats, with the options needed to round-trip strings unchanged.
FORMAT_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": {},
    "csv": {
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "nullValue": "#N/A",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}

_SPARK_OUTPUT_GLOB = "{_SUCCESS,_temporary,part-*}"
_MAX_CONCURRENT_JOBS = 8


def run_concurrently(
    spark: SparkSession, jobs: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run independent Spark actions concurrently so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        wrap_target = inheritable_thread_target(spark)
        futures = {
            name: pool.submit(copy_context().run, wrap_target(job))
            for name, job in jobs.items()
        }
        return {name: future.result() for name, future in futures.items()}


def write_table(
    df: DataFrame,
    folder: str,
    name: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write ``df`` to ``folder/name``, overwriting any existing table, and return a DataFrame that reads it back.

    The rest of ``folder`` is left untouched. Raises ``FileExistsError`` if the target is a non-empty directory
    that was not written by Spark.
    """
    if file_format not in FORMAT_OPTIONS:
        raise ValueError(
            f"unknown format {file_format!r}; choose one of {', '.join(FORMAT_OPTIONS)}"
        )
    if not name.isidentifier():
        raise ValueError(f"{name!r} is not a table name")
    path = files.join(folder, name)
    options = FORMAT_OPTIONS[file_format]
    spark = df.sparkSession
    if files.exists(spark, files.join(path, "*")) and not files.exists(
        spark, files.join(path, _SPARK_OUTPUT_GLOB)
    ):
        raise FileExistsError(f"{path} is not a table and will not be replaced")
    df.write.save(
        path,
        format=file_format,
        mode="overwrite",
        partitionBy=list(partition_by) or None,
        **options,
    )
    return spark.read.load(path, format=file_format, schema=df.schema, **options)


def write_tables(
    tables: Mapping[str, DataFrame], folder: str, file_format: str = "parquet"
) -> dict[str, DataFrame]:
    """Write all tables concurrently with :func:`write_table`."""
    spark = next(iter(tables.values())).sparkSession
    return run_concurrently(
        spark,
        {
            name: partial(write_table, df, folder, name, file_format)
            for name, df in tables.items()
        },
    )


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``table_name`` and ``row_count`` of every table, including empty ones."""
    spark = next(iter(tables.values())).sparkSession
    zero_counts_df = create_literal_df(
        spark, [(name, 0) for name in tables], "table_name string, rows int"
    )
    row_dfs = [
        df.select(lit(name).alias("table_name"), lit(1).alias("rows"))
        for name, df in tables.items()
    ]
    return (
        union_all([zero_counts_df, *row_dfs])
        .groupBy("table_name")
        .agg(F.sum("rows").alias("row_count"))
    )
