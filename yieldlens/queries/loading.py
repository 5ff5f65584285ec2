"""Jobs that ingest CSV files and update stored tables incrementally."""

from pyspark.sql import DataFrame, SparkSession

from yieldlens.operators.cleaning import COUNTER_COLUMNS
from yieldlens.operators.extras import failures_by_extra_value
from yieldlens.plans import file_reloads, intake
from yieldlens.plans.feed_merges import DailyRates, DeviceStatus, FeedMerge
from yieldlens.plans.increments import split_by_arrival
from yieldlens.queries.inputs import resolve_output_dir, load_raw_log
from yieldlens.sources import deliveries
from yieldlens.sources.parquet import read_table
from yieldlens.storage.results import write_table


def read_logs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read all CSV deliveries into one raw log, and write and log the rejected files with their reasons."""
    output_path = resolve_output_dir(spark, output_dir)
    parsed = write_table(
        deliveries.parse_files(read_table(spark, data_dir, "log_files")),
        output_path,
        "raw_records",
    )
    intake.log_rejected_files(
        write_table(deliveries.refused_files(parsed), output_path, "refused_files")
    )
    return deliveries.select_raw_records(parsed, ["file_id"])


def process_log_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the clean records of all CSV deliveries, and return ingestion statistics per file."""
    parsed = deliveries.parse_files(read_table(spark, data_dir, "log_files"))
    _, file_stats = intake.process_log_files(
        parsed, resolve_output_dir(spark, output_dir)
    )
    return file_stats.select(
        "file_id", "file_name", "accepted", "rows_read", *COUNTER_COLUMNS
    )


def extra_column_analysis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the clean records with their files' extra columns, and analyze failures and batches per value."""
    parsed = deliveries.parse_files(
        read_table(spark, data_dir, "log_files"), extras=True
    )
    log, _ = intake.process_log_files(
        parsed, resolve_output_dir(spark, output_dir), carried=["extras"]
    )
    return failures_by_extra_value(log)


def reload_changed_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    increments: int = 2,
) -> DataFrame:
    """Update the stored clean records to match the latest accepted delivery of each file name."""
    current_files = file_reloads.CurrentFiles(
        spark, resolve_output_dir(spark, output_dir)
    )
    for increment in split_by_arrival(
        read_table(spark, data_dir, "log_files"), increments
    ):
        current_files.apply(increment)
    return current_files.read()


def file_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unchanged, added and removed records of each redelivered file."""
    return file_reloads.file_revisions(read_table(spark, data_dir, "log_files"))


def daily_rate_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    increments: int = 2,
) -> DataFrame:
    """Initialize the stored daily rates per test from the archive, then merge the feed into them."""
    return _apply_increments(
        DailyRates(spark, resolve_output_dir(spark, output_dir)),
        spark,
        data_dir,
        increments,
    )


def device_status_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    increments: int = 2,
) -> DataFrame:
    """Initialize the stored latest results per device from the archive, then upsert the feed into them."""
    return _apply_increments(
        DeviceStatus(spark, resolve_output_dir(spark, output_dir)),
        spark,
        data_dir,
        increments,
    )


def _apply_increments(
    summary: FeedMerge, spark: SparkSession, data_dir: str, increments: int
) -> DataFrame:
    summary.load_archive(load_raw_log(spark, data_dir))
    for increment in split_by_arrival(
        read_table(spark, data_dir, "log_feed"), increments
    ):
        summary.merge(increment)
    return summary.read()
