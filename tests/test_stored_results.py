"""Check that the tables written by jobs match the individual analyses, including for empty input."""

import re
import shutil

import pytest

from tests.support import (
    CSV_HEADER_LINE,
    assert_matches_sql,
    to_csv_text,
    create_deliveries_df,
    duckdb_over,
    rows,
    run,
    run_reference_sql,
)
from yieldlens.plans.full_run import run_full_analysis
from yieldlens.queries import (
    failures,
    loading,
    outliers,
    patterns,
    reporting,
    sql,
    timeline,
)
from yieldlens.queries.catalogue import discover_jobs
from yieldlens.sources.deliveries import parse_files


@pytest.mark.parametrize(
    "texts, clean_rows",
    [
        ([], 0),
        (["", CSV_HEADER_LINE, to_csv_text([run(result="ABORT")])], 0),
        ([to_csv_text([run()] * 10)], 10),
    ],
    ids=["no files", "no clean rows", "no failures"],
)
def test_full_analysis_handles_no_rows_or_no_failures(
    spark, tmp_path, texts, clean_rows
):
    outputs = run_full_analysis(
        parse_files(create_deliveries_df(spark, texts)), str(tmp_path)
    )
    row_counts = dict(rows(outputs.inventory()))
    assert [
        row_counts[name] for name in ("clean_logs", "error_summary", "key_findings")
    ] == [clean_rows, 0, 4]
    assert (
        "avg_voltage"
        in spark.read.parquet(str(tmp_path / "tables/error_summary")).columns
    )
    assert rows(outputs.report["executive_summary"], "records", "failure_rate_pct") == [
        (clean_rows, 0.0)
    ]
    assert rows(outputs.report["temperature_correlation"], "bin_label") == [
        (None,)
    ] * bool(clean_rows)


@pytest.mark.parametrize(
    "job, table_count",
    [
        (failures.error_analysis, 3),
        (patterns.pattern_analysis, 7),
        (outliers.anomaly_analysis, 7),
        (timeline.trend_analysis, 4),
    ],
)
def test_rerun_overwrites_output_tables(spark, data_root, tmp_path, job, table_count):
    job(spark, str(data_root / "sf0.01"), str(tmp_path))
    job(spark, str(data_root / "sf0.001"), str(tmp_path))
    assert len(list(tmp_path.iterdir())) == table_count
    for table_dir in tmp_path.iterdir():
        if table_dir.name in sql.names():
            assert_matches_sql(
                spark.read.parquet(str(table_dir)),
                table_dir.name,
                data_root / "sf0.001",
            )


def test_analyze_returns_row_count_per_table(spark, data_dir):
    row_counts = dict(rows(reporting.analyze(spark, data_dir)))
    assert (
        row_counts["flagged_batches"]
        + row_counts["flagged_devices"]
        + row_counts["spike_days"]
        == row_counts["anomaly_analysis"]
    )
    for name in row_counts.keys() & sql.names():
        assert row_counts[name] == len(run_reference_sql(name, data_dir))


def test_rejected_files_are_written_with_missing_columns(spark, data_dir, tmp_path):
    loading.read_logs(spark, data_dir, str(tmp_path))
    missing_columns_by_file = dict(
        rows(
            spark.read.parquet(str(tmp_path / "refused_files")),
            "file_id",
            "missing_columns",
        )
    )
    expected_file_ids = (
        run_reference_sql("process_log_files", data_dir)
        .filter("NOT accepted")
        .df()
        .file_id
    )
    assert set(missing_columns_by_file) == set(expected_file_ids)
    assert ["Frequency"] in missing_columns_by_file.values()


def test_standardize_units_only_adds_converted_records(spark, data_dir):
    log_df = discover_jobs()["standardize_units"](spark, data_dir)
    assert_matches_sql(
        log_df.filter("converted IS NULL").drop("converted"), "clean_logs", data_dir
    )
    conversion_notes = " ".join(
        note for (note,) in rows(log_df.dropna(subset="converted"), "converted")
    )
    assert set(re.findall(r"from ([^\s,]+)", conversion_notes)) == {
        "V",
        "mV",
        "°C",
        "GHz",
        "MHz",
        "ms",
    }


@pytest.fixture(scope="module")
def empty_data_dir(data_dir, tmp_path_factory):
    empty_dir = tmp_path_factory.mktemp("empty")
    connection = duckdb_over(data_dir)
    for name in (
        "test_logs",
        "log_files",
        "log_feed",
        "error_taxonomy",
        "reading_limits",
        "tester_logs",
        "lineitem",
    ):
        connection.view(name).limit(0).write_parquet(str(empty_dir / f"{name}.parquet"))
    return str(empty_dir)


EMPTY_INPUT_ROW_COUNTS = {
    "analyze": 21,
    "cleaning_report": 1,
    "dashboard_datasets": 18,
    "executive_summary": 1,
    "failure_by_condition": 25,
    "full_analysis_run": 16,
    "key_findings": 4,
    "pattern_analysis": 25,
    "rate_vs_group_mean": 10,
    "write_report_tables": 12,
}


@pytest.mark.parametrize("name", discover_jobs())
def test_job_handles_empty_input_tables(spark, empty_data_dir, name):
    assert len(
        discover_jobs()[name](spark, empty_data_dir).collect()
    ) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
