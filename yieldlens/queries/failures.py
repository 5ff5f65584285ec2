"""Jobs that extract, classify and summarize test failures."""

from pyspark.sql import DataFrame, SparkSession

from yieldlens.operators import coverage, errors
from yieldlens.queries.inputs import (
    load_classified_failures,
    load_clean_log,
    resolve_output_dir,
)
from yieldlens.storage.results import write_table, write_tables


def extract_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failed runs."""
    return errors.extract_failures(load_clean_log(spark, data_dir))


def classify_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failed runs classified with the built-in taxonomy, without writing any output."""
    return errors.classify_failures(extract_failures(spark, data_dir))


def error_analysis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the classified failures and their error and category summaries, and return the failures."""
    target_dir = resolve_output_dir(spark, output_dir)
    failures_df = write_table(
        load_classified_failures(spark, data_dir), target_dir, "error_analysis"
    )
    summaries = {
        "error_summary": errors.error_summary(failures_df),
        "category_summary": errors.category_summary(failures_df),
    }
    write_tables(summaries, target_dir)
    return failures_df


def error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the failure count and average test conditions by error code and test."""
    return errors.error_summary(load_classified_failures(spark, data_dir))


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, share and average test conditions of each failure category."""
    return errors.category_summary(load_classified_failures(spark, data_dir))


def top_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 15 most frequent combinations of error code and test."""
    return errors.top_errors(error_summary(spark, data_dir))


def error_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all error codes and flag the top codes that account for 80% of failures."""
    return errors.error_pareto(load_classified_failures(spark, data_dir))


def cofailing_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure failure co-occurrence on the same devices for each pair of tests."""
    return coverage.cofailing_tests(load_clean_log(spark, data_dir))


def greedy_test_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order the tests greedily to detect failing devices as early as possible."""
    return coverage.greedy_test_order(load_clean_log(spark, data_dir))
