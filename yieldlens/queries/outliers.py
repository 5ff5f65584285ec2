"""Jobs that detect anomalous batches, devices, days and readings."""

from pyspark.sql import DataFrame, SparkSession

from yieldlens.operators import (
    anomalies,
    batches,
    clipping,
    devices,
    distributions,
    errors,
    rates,
    similarity,
    spikes,
)
from yieldlens.plans.analysis import Analysis
from yieldlens.queries.inputs import (
    load_binned_log,
    load_classified_failures,
    load_clean_log,
    resolve_output_dir,
    materialize_clean_log,
    taxonomy,
)
from yieldlens.schema import IDENTIFIER_COLUMNS
from yieldlens.storage.results import write_tables
from yieldlens.storage.scratch import materialize, temporary_tables


@temporary_tables()
def anomaly_analysis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the results of the batch, device and spike detectors, and return all flagged anomalies."""
    log = materialize_clean_log(spark, data_dir, "ts", *IDENTIFIER_COLUMNS, "result")
    return write_tables(
        Analysis(log).anomaly_tables(), resolve_output_dir(spark, output_dir)
    )["anomaly_analysis"]


def anomalous_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each batch's failure rate against the other batches and flag outliers."""
    return anomalies.anomalous_batches(load_clean_log(spark, data_dir))


def anomalous_batch_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute the excess failures of each flagged batch to tests and failure categories."""
    return batches.anomalous_batch_causes(
        load_clean_log(spark, data_dir), taxonomy(spark, data_dir)
    )


@temporary_tables()
def similar_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each anomalous batch, return the five batches with the most similar failure profiles."""
    counts = materialize(
        rates.aggregate_failure_counts(
            load_clean_log(spark, data_dir), "batch_id", "test_name", "error_code"
        )
    )
    flagged = anomalies.anomalous_batches(counts, flagged_only=True)
    return materialize(similarity.similar_batches(counts, flagged), outlive=True)


def condition_adjusted_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each batch after adjusting for its mix of tests and conditions."""
    return batches.condition_adjusted_batches(load_binned_log(spark, data_dir))


def batch_control_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each batch against control limits that are wider for small batches."""
    return batches.batch_control_limits(load_clean_log(spark, data_dir))


def iterative_batch_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag batches iteratively, excluding those already flagged, to also detect milder outliers."""
    return clipping.iterative_batch_screening(load_clean_log(spark, data_dir))


def outlier_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the failure rate of each device with at least three runs and flag outliers."""
    return anomalies.outlier_devices(load_clean_log(spark, data_dir))


def outlier_device_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the failure history of each flagged device."""
    log = materialize_clean_log(
        spark, data_dir, "ts", *IDENTIFIER_COLUMNS, "result", "error_code"
    )
    flagged = anomalies.outlier_devices(log, flagged_only=True)
    return devices.device_history(log, flagged, taxonomy(spark, data_dir))


def daily_failure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures for every calendar day from the first failure to the last."""
    return spikes.daily_failure_counts(
        errors.extract_failures(load_clean_log(spark, data_dir))
    )


def error_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily failure counts with rolling 7-day and 14-day thresholds."""
    return spikes.error_spikes(errors.extract_failures(load_clean_log(spark, data_dir)))


def trailing_error_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily failure counts with a threshold from the prior seven days, which a spike itself cannot inflate."""
    return spikes.error_spikes(
        errors.extract_failures(load_clean_log(spark, data_dir)),
        [7],
        include_current=False,
    )


def error_code_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which an error code's count far exceeds its baseline from the previous week."""
    return spikes.error_code_spikes(load_classified_failures(spark, data_dir))


def reading_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's temperature z-score over the whole log and flag outliers."""
    return anomalies.add_zscore(
        materialize_clean_log(
            spark, data_dir, "ts", *IDENTIFIER_COLUMNS, "temperature"
        ),
        "temperature",
    )


def duration_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's duration z-score within its test, to detect hangs and early aborts."""
    runs = materialize_clean_log(
        spark, data_dir, "ts", *IDENTIFIER_COLUMNS, "execution_time"
    )
    return anomalies.add_zscore(runs, "execution_time", by=["test_name"])


def batch_reading_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings of passing runs that are outliers within their batch and test."""
    return distributions.batch_reading_outliers(load_clean_log(spark, data_dir))


def sigma_clipped_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive three-sigma limits per test and reading from passing runs, with outliers clipped."""
    return clipping.sigma_clipped_limits(load_clean_log(spark, data_dir))
