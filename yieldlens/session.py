"""Spark session setup for the CLI. The library itself works with any session it is given."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    # Joins on batch or device rely on adaptive query execution to split partitions skewed by a hot key.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Lets a task write a table's few partitions concurrently instead of first sorting rows by partition column.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A full analysis has several hundred generated classes, many of them used by more than one table.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# For sample data on one machine: spread small files across cores, and allocate memory in small pages.
LOCAL_SETTINGS = {
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn1g",
    "spark.buffer.pageSize": "2m",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("yieldlens").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
