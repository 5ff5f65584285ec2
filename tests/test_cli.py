from datetime import datetime

import pytest

from tests.support import at, to_csv_text, create_deliveries_df, fail, rows, run
from yieldlens.cli import main
from yieldlens.frames import create_literal_df
from yieldlens.storage.results import write_tables


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    records = [
        (fail if i % 4 == 0 else run)(ts=at(hours=9 * i), temperature=50 + i)
        for i in range(20)
    ]
    (landing_dir / "bay1.csv").write_text(to_csv_text([*records, run(voltage="1043")]))
    (landing_dir / "notes.txt").write_text("not a test log")
    return landing_dir


def test_analyze_writes_all_outputs_and_rerun_overwrites_them(
    spark, landing, tmp_path, capsys, caplog
):
    output_dir = tmp_path / "out"
    assert main(["analyze", str(landing), str(output_dir)]) == 0
    assert "Scan fails more often than any other test" in capsys.readouterr().out
    assert "notes.txt: missing columns: Timestamp" in caplog.text
    assert rows(spark.read.parquet(str(output_dir / "tables/cleaning_report"))) == [
        (0, 1, 0, 0, 1, 20)
    ]
    assert [
        len(list((output_dir / subdir).iterdir())) for subdir in ("charts", "report")
    ] == [10, 12]

    (output_dir / "report/comments.md").write_text("mine")
    (landing / "bay1.csv").write_text(to_csv_text([run(voltage="1043")]))
    assert (
        main(
            [
                "analyze",
                str(landing),
                str(output_dir),
                "--standardize-units",
                "--report-format",
                "csv",
            ]
        )
        == 0
    )
    assert rows(
        spark.read.parquet(str(output_dir / "tables/records/part=clean_logs")),
        "voltage",
    ) == [(1.043,)]
    assert spark.read.parquet(str(output_dir / "tables/error_summary")).count() == 0
    assert not list((output_dir / "report").rglob("*.parquet"))
    assert (output_dir / "report/comments.md").read_text() == "mine"


def test_analyze_accepts_deliveries_and_custom_limits_taxonomy_and_timestamp_pattern(
    spark, tmp_path
):
    tables = {
        "deliveries": create_deliveries_df(
            spark,
            [to_csv_text([fail(ts="09.03.2025 02:30", voltage=3.3, error_code="E7")])],
        ),
        "limits": create_literal_df(
            spark, [("voltage", 3.0, 3.6)], "feature string, lo double, hi double"
        ),
        "taxonomy": create_literal_df(
            spark, [("E7", "Contact")], "error_code string, failure_category string"
        ),
    }
    write_tables(tables, str(tmp_path))
    options = [f"--{name}={tmp_path / name}" for name in ("limits", "taxonomy")]
    options += ["--deliveries", "--timestamp-pattern=dd.MM.yyyy HH:mm"]
    assert (
        main(["analyze", str(tmp_path / "deliveries"), str(tmp_path / "out"), *options])
        == 0
    )
    failures_df = spark.read.parquet(str(tmp_path / "out/tables/error_analysis"))
    assert rows(failures_df, "ts", "voltage", "failure_category") == [
        (datetime(2025, 3, 9, 2, 30), 3.3, "Contact")
    ]


@pytest.mark.parametrize(
    "command",
    [["analyze"], ["analyze", "--deliveries"], ["watch"], ["run", "clean_logs"]],
)
def test_missing_input_returns_nonzero_exit_code(spark, tmp_path, capsys, command):
    assert main([*command, str(tmp_path / "nowhere"), str(tmp_path / "out")]) == 1
    assert "does not exist" in capsys.readouterr().err
    assert not (tmp_path / "out").exists()


def test_watch_ingests_each_file_once(spark, landing, tmp_path):
    args = ["watch", str(landing), str(tmp_path / "out")]
    assert main(args) == 0
    (landing / "bay2.csv").write_text(to_csv_text([run(device_id="late")]))
    assert main(args) == 0
    assert spark.read.parquet(str(tmp_path / "out/ingested_records")).count() == 21


def test_run_writes_job_result(spark, data_root, tmp_path):
    assert (
        main(
            [
                "run",
                "worst_test",
                str(data_root / "sf0.001"),
                str(tmp_path),
                "--format",
                "json",
            ]
        )
        == 0
    )
    assert spark.read.json(str(tmp_path / "worst_test_result")).count() == 1


def test_jobs_are_listed_with_descriptions(capsys):
    assert main(["jobs"]) == 0
    assert "Name the test that fails most often." in capsys.readouterr().out
