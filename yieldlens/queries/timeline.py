"""Jobs that analyze trends in failure rates and readings over time."""

from pyspark.sql import DataFrame, SparkSession

from yieldlens.operators import changepoints, trends
from yieldlens.plans.analysis import Analysis
from yieldlens.queries.inputs import load_clean_log, resolve_output_dir
from yieldlens.storage.results import write_tables
from yieldlens.storage.scratch import temporary_tables


@temporary_tables()
def trend_analysis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the daily, weekly and batch failure rates, and return the daily rates with their rolling means."""
    tables = Analysis(
        load_clean_log(spark, data_dir).select("ts", "batch_id", "test_name", "result")
    ).trend_tables()
    return write_tables(tables, resolve_output_dir(spark, output_dir))["trend_analysis"]


def chronological_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to all clean records in timestamp order."""
    return trends.chronological_log(load_clean_log(spark, data_dir))


def daily_failure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the failure rate for each date that has runs."""
    return trends.daily_failure_rate(load_clean_log(spark, data_dir))


def rolling_failure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling means of the daily failure rate over 7 and 14 observed dates, without writing output."""
    return trends.rolling_failure_rate(daily_failure_rate(spark, data_dir))


def weekly_failure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the failure rate per ISO week."""
    return trends.weekly_failure_rate(load_clean_log(spark, data_dir))


def weekly_rate_by_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the failure rate per test and week number, pooled across years."""
    return trends.weekly_rate_by_test(load_clean_log(spark, data_dir))


def rising_failure_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the failure trend as rising, falling or flat, per test and overall."""
    return trends.rising_failure_tests(load_clean_log(spark, data_dir))


def reading_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each test's weekly mean readings with its baseline and flag drift."""
    return trends.reading_drift(load_clean_log(spark, data_dir))


def failure_rate_changepoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment the timeline into periods of stable failure rate; the changepoints indicate process changes."""
    return changepoints.failure_rate_changepoints(load_clean_log(spark, data_dir))
