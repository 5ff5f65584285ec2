"""Jobs for the engineering report, its individual findings, the dashboard and the end-to-end analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from yieldlens.defaults import BIN_EDGES
from yieldlens.frames import union_all
from yieldlens.operators import anomalies, cleaning, errors, findings, rates, spikes
from yieldlens.operators.reshaping import with_shuffle_reuse
from yieldlens.plans import analysis, dashboard, full_run, report
from yieldlens.queries.inputs import (
    load_binned_log,
    load_clean_log,
    resolve_output_dir,
    load_raw_log,
    materialize_clean_log,
    taxonomy,
)
from yieldlens.schema import LOG_COLUMNS, READING_COLUMNS
from yieldlens.sources.deliveries import parse_files
from yieldlens.sources.parquet import read_table
from yieldlens.storage.results import row_counts, write_tables
from yieldlens.storage.scratch import materialize, temporary_tables

_TEMPERATURE_EDGES = {"temperature": BIN_EDGES["temperature"]}


def full_analysis_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the tables, chart data and report from the CSV deliveries, and return an inventory of the main tables."""
    parsed = parse_files(read_table(spark, data_dir, "log_files"))
    run = full_run.run_full_analysis(
        parsed, resolve_output_dir(spark, output_dir), taxonomy(spark, data_dir)
    )
    return run.inventory()


@temporary_tables()
def analyze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the archive's error, pattern, anomaly and trend tables, and return their row counts."""
    tables = analysis.analyze(
        load_clean_log(spark, data_dir), taxonomy(spark, data_dir)
    )
    return materialize(row_counts(tables), outlive=True)


@temporary_tables()
def dashboard_datasets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one dataset for each of the ten charts, and return their union."""
    results = analysis.Analysis(
        materialize_clean_log(spark, data_dir, *LOG_COLUMNS), taxonomy(spark, data_dir)
    )
    return union_all(
        write_tables(
            dashboard.build_chart_datasets(results),
            resolve_output_dir(spark, output_dir),
        ).values()
    )


@temporary_tables()
def write_report_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the twelve report sections, overwriting the previous report, and return their sizes."""
    validated = materialize(cleaning.validate_records(load_raw_log(spark, data_dir)))
    log = validated.filter(col("reject_reason").isNull()).drop("reject_reason")
    sections = report.build_report_sections(
        analysis.Analysis(log, taxonomy(spark, data_dir)),
        validated.agg(*cleaning.cleaning_counters()),
    )
    return report.table_of_contents(
        write_tables(sections, resolve_output_dir(spark, output_dir))
    )


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, date range and overall failure rate of the log."""
    return findings.executive_summary(load_clean_log(spark, data_dir))


def worst_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name the test that fails most often."""
    return rates.worst_test(load_clean_log(spark, data_dir))


def top_outlier_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten flagged devices by failure rate, and count all flagged devices."""
    return anomalies.top_outlier_devices(
        anomalies.outlier_devices(load_clean_log(spark, data_dir))
    )


def first_spike_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five days that exceed their 14-day threshold, with the total number of spike days."""
    failures = errors.extract_failures(load_clean_log(spark, data_dir))
    return spikes.first_spike_days(
        spikes.error_spikes(failures, [spikes.ALERT_WINDOW_DAYS])
    )


def elevated_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the temperature bins whose failure rate exceeds 1.5 times the overall rate."""
    counts = with_shuffle_reuse(
        rates.aggregate_failure_counts(
            load_binned_log(spark, data_dir), "temperature_bin"
        )
    )
    bin_rates = rates.failure_by_condition(counts, _TEMPERATURE_EDGES)
    return findings.elevated_bins(bin_rates, rates.pooled_rate(counts))


def batch_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all batches, flagging those whose failure rate exceeds twice the overall rate."""
    return findings.batch_comparison(load_clean_log(spark, data_dir))


def rate_vs_group_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the batches and temperature bins whose failure rate exceeds twice their group mean."""
    counts = with_shuffle_reuse(
        rates.aggregate_failure_counts(
            load_binned_log(spark, data_dir), "batch_id", "temperature_bin"
        )
    )
    bin_rates = rates.failure_by_condition(counts, _TEMPERATURE_EDGES)
    return findings.rate_vs_group_mean(
        rates.failure_patterns(counts, bin_rates, ["batch_id"])
    )


@temporary_tables()
def key_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return findings and recommendations on tests, temperature, batches and correlations."""
    log = load_clean_log(spark, data_dir).select(
        "batch_id", "test_name", "result", *READING_COLUMNS
    )
    return materialize(report.key_findings(analysis.Analysis(log)), outlive=True)
