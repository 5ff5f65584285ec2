"""End-to-end analysis pipeline, from CSV files to result tables, chart datasets and the report."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from yieldlens.defaults import ERROR_TAXONOMY
from yieldlens.frames import union_all
from yieldlens.operators.cleaning import DEFAULT_RULES, CleaningRules
from yieldlens.operators.errors import Taxonomy
from yieldlens.plans.analysis import Analysis, Tables
from yieldlens.plans.dashboard import build_chart_datasets
from yieldlens.plans.intake import process_log_files, sum_cleaning_counters
from yieldlens.plans.report import build_report_sections
from yieldlens.storage import files
from yieldlens.storage.results import run_concurrently, row_counts, write_tables
from yieldlens.storage.scratch import temporary_tables

# Tables listed in a run's inventory. The other output tables are subsets of these or ingestion audit tables.
MAIN_TABLES = (
    "clean_logs",
    "cleaning_report",
    "error_analysis",
    "error_summary",
    "category_summary",
    "pattern_analysis",
    "feature_correlations",
    "anomalous_batches",
    "error_spikes",
    "outlier_devices",
    "trend_analysis",
    "weekly_failure_rate",
    "weekly_rate_by_test",
    "batch_comparison",
    "dashboard_datasets",
    "key_findings",
)


class StoredRun(NamedTuple):
    """The outputs a run wrote to the ``tables``, ``charts`` and ``report`` directories."""

    tables: Tables
    charts: Tables
    report: Tables

    def inventory(self) -> DataFrame:
        """Return the ``table_name`` and written ``row_count`` of each table in ``MAIN_TABLES``."""
        return row_counts({name: self.tables[name] for name in MAIN_TABLES})


@temporary_tables()
def run_full_analysis(
    parsed: DataFrame,
    output_dir: str,
    taxonomy: Taxonomy = ERROR_TAXONOMY,
    rules: CleaningRules = DEFAULT_RULES,
    report_format: str = "parquet",
) -> StoredRun:
    """Clean and analyze parsed CSV files, writing all results under ``output_dir``.

    The CSV text is parsed once; all analyses read the persisted clean table. Every run overwrites the same set
    of tables, including empty ones, so a rerun leaves no stale output, even after an interrupted run.
    """
    tables_dir = files.join(output_dir, "tables")
    log, file_stats_df = process_log_files(parsed, tables_dir, rules)
    analysis = Analysis(log, taxonomy)
    results = analysis.tables()

    def write_charts() -> Tables:
        return write_tables(
            build_chart_datasets(analysis), files.join(output_dir, "charts")
        )

    def write_report() -> Tables:
        sections = build_report_sections(analysis, sum_cleaning_counters(file_stats_df))
        return write_tables(sections, files.join(output_dir, "report"), report_format)

    jobs = {
        "tables": partial(write_tables, results, tables_dir),
        "charts": write_charts,
        "report": write_report,
    }
    run = StoredRun(**run_concurrently(parsed.sparkSession, jobs))
    summary_tables = {
        "cleaning_report": run.report["cleaning_report"],
        "key_findings": run.report["key_findings"],
        "dashboard_datasets": union_all(run.charts.values()),
    }
    run.tables.update(
        write_tables(summary_tables, tables_dir),
        clean_logs=log,
        file_accounts=file_stats_df,
    )
    return run
