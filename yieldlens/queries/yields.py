"""Jobs that analyze batch yield and device outcomes across all tests."""

from pyspark.sql import DataFrame, SparkSession

from yieldlens.operators import batches, check_units, devices
from yieldlens.operators.cleaning import clean_logs
from yieldlens.queries.inputs import load_clean_log, materialize_clean_log
from yieldlens.schema import IDENTIFIER_COLUMNS
from yieldlens.sources.parquet import read_table
from yieldlens.storage.scratch import materialize, temporary_tables


def batch_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each batch's devices that pass all tests, before and after retests."""
    return batches.batch_yield(load_clean_log(spark, data_dir))


def batch_over_batch_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each batch's failure rate with that of the previous batch."""
    return batches.batch_over_batch_change(load_clean_log(spark, data_dir))


def batch_test_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the failure rates into batch effects and test effects."""
    return batches.batch_test_effects(load_clean_log(spark, data_dir))


def retest_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often and how soon failed devices pass on retest, per test."""
    return devices.retest_recovery(load_clean_log(spark, data_dir))


def time_to_first_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the survival curve: the share of devices with no failure yet, by hours since their first run."""
    return devices.time_to_first_failure(load_clean_log(spark, data_dir))


def error_code_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per error code whether retests fail with the same code, fail with a different code or pass."""
    return devices.error_code_persistence(load_clean_log(spark, data_dir))


def failure_rate_after_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each test's failure rate after passed and after failed check unit runs."""
    log = materialize_clean_log(spark, data_dir, "ts", *IDENTIFIER_COLUMNS, "result")
    return check_units.failure_rate_after_checks(log, check_units.find_check_units(log))


@temporary_tables()
def tester_fault_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tests to rerun because their latest result came from a tester whose previous or next check failed."""
    runs = clean_logs(read_table(spark, data_dir, "tester_logs"))
    log = materialize(
        runs.select("run_id", "tester_id", "ts", *IDENTIFIER_COLUMNS, "result")
    )
    return materialize(
        check_units.runs_to_recall(log, check_units.find_check_units(log)), outlive=True
    )


@temporary_tables()
def stop_on_fail_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per test how much time stopping at a device's first failure would save, and what it would miss."""
    return materialize(
        devices.stop_on_fail_savings(load_clean_log(spark, data_dir)), outlive=True
    )
