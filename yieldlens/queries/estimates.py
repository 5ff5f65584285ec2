"""Approximate queries that are much cheaper than their exact equivalents on large logs."""

from pyspark.sql import DataFrame, SparkSession

from yieldlens.operators import sketches
from yieldlens.queries.inputs import load_clean_log


def approx_device_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of tested and failed devices by test and month, with subtotals."""
    return sketches.approx_device_counts(load_clean_log(spark, data_dir))


def approx_rolling_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of tested and failed devices over a trailing 7-day window for each date."""
    return sketches.approx_rolling_devices(load_clean_log(spark, data_dir))


def approx_reading_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of each reading by test, separately for passing and failing runs."""
    return sketches.approx_reading_quantiles(load_clean_log(spark, data_dir))


def approx_frequent_failing_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find devices that each account for more than 0.2% of all failures."""
    return sketches.approx_frequent_failing_devices(load_clean_log(spark, data_dir))
