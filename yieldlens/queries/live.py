"""Streaming jobs that process all available data and stop. Rerun with the same ``output_dir`` to resume."""

from pyspark.sql import DataFrame, SparkSession

from yieldlens.queries.inputs import load_clean_log, resolve_output_dir, taxonomy
from yieldlens.schema import FEED_SCHEMA, FILES_SCHEMA
from yieldlens.sources.parquet import stream_table
from yieldlens.streaming import ingest, monitors, trackers


def stream_file_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append clean records from incoming CSV deliveries to a table and return daily ingestion statistics."""
    job = ingest.FileIngest(spark, resolve_output_dir(spark, output_dir))
    return job.catch_up(stream_table(spark, data_dir, "log_files", FILES_SCHEMA))


def stream_clean_logs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate, clean, classify and write feed messages, quarantining invalid ones."""
    job = ingest.MessageIngest(
        spark, resolve_output_dir(spark, output_dir), taxonomy(spark, data_dir)
    )
    return job.catch_up(_read_feed_stream(spark, data_dir))


def stream_daily_failure_rate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the feed's daily failure rate, counting late-arriving records under their event date."""
    return monitors.DailyRateMonitor(
        spark, resolve_output_dir(spark, output_dir)
    ).catch_up(_read_feed_stream(spark, data_dir))


def stream_category_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count feed failures by category in one-day windows that slide every six hours."""
    job = monitors.CategoryMonitor(
        spark, resolve_output_dir(spark, output_dir), taxonomy(spark, data_dir)
    )
    return job.catch_up(_read_feed_stream(spark, data_dir))


def stream_batch_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score feed batches that are still under test against the baseline of archived batches."""
    job = monitors.BatchMonitor(
        spark, resolve_output_dir(spark, output_dir), load_clean_log(spark, data_dir)
    )
    return job.catch_up(_read_feed_stream(spark, data_dir))


def stream_temperature_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain hourly temperature and failure metrics, and flag high-temperature hours."""
    job = monitors.TemperatureMonitor(spark, resolve_output_dir(spark, output_dir))
    return job.catch_up(_read_feed_stream(spark, data_dir))


def stream_device_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain an alert for each streak of three or more consecutive failures on a device."""
    return trackers.DeviceAlerts(spark, resolve_output_dir(spark, output_dir)).catch_up(
        _read_feed_stream(spark, data_dir)
    )


def stream_failure_bursts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track bursts of three or more failures in a batch, with gaps of at most 30 minutes."""
    return trackers.FailureBursts(
        spark, resolve_output_dir(spark, output_dir)
    ).catch_up(_read_feed_stream(spark, data_dir))


def stream_retest_tracking(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match each feed failure to its retest, if one occurred within a day."""
    return trackers.RetestTracker(
        spark, resolve_output_dir(spark, output_dir)
    ).catch_up(_read_feed_stream(spark, data_dir))


def _read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "log_feed", FEED_SCHEMA)
