"""Jobs for the individual cleaning steps, the full cleaning pipeline and data quality audits of the archive."""

from pyspark.sql import DataFrame, SparkSession

from yieldlens.operators import audits, cleaning, units
from yieldlens.queries.inputs import load_clean_log, resolve_output_dir, load_raw_log
from yieldlens.sources.parquet import read_table
from yieldlens.storage.results import write_table


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the four readings of each raw record; non-numeric values become null."""
    return cleaning.coerce_numeric(load_raw_log(spark, data_dir))


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw records with a missing or non-numeric value in any of the four readings."""
    return cleaning.drop_missing(coerce_numeric(spark, data_dir))


def filter_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the raw records whose four readings all lie within their valid ranges."""
    return cleaning.filter_ranges(coerce_numeric(spark, data_dir))


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse timestamps and drop raw records without a valid one."""
    return cleaning.parse_timestamps(load_raw_log(spark, data_dir))


def normalize_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize results to PASS or FAIL and drop raw records that match neither."""
    return cleaning.normalize_result(load_raw_log(spark, data_dir))


def fill_error_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing error codes in the raw records with the empty error code."""
    return cleaning.fill_error_code(load_raw_log(spark, data_dir))


def clean_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the raw archive into the typed, validated log."""
    return load_clean_log(spark, data_dir)


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rejected records by reason, and the valid records that remain."""
    return cleaning.cleaning_report(load_raw_log(spark, data_dir))


def rejected_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine rejected records for repair, with their raw values and rejection reason."""
    rejected = cleaning.rejected_rows(load_raw_log(spark, data_dir))
    return write_table(rejected, resolve_output_dir(spark, output_dir), "rejected_rows")


def standardize_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert readings to standard units, then clean the archive; ``converted`` marks the recovered records."""
    return cleaning.clean_logs(units.standardize_units(load_raw_log(spark, data_dir)))


def reading_limit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid values per test and sensor, using the limits in ``reading_limits``."""
    return audits.reading_limit_audit(
        load_raw_log(spark, data_dir), read_table(spark, data_dir, "reading_limits")
    )


def repeated_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs with duplicate records, and report whether the duplicates conflict."""
    return audits.repeated_run_audit(load_clean_log(spark, data_dir))


def identifier_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs, test names and codes that are spelling variants of a more common value."""
    return audits.identifier_variants(load_clean_log(spark, data_dir))


def logging_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps of more than six hours in which nothing was logged."""
    return audits.logging_gaps(load_clean_log(spark, data_dir))
