"""Tests for extra columns, recalls, batch similarity and stop-on-fail savings, using small hand-checkable inputs."""

import pytest

from tests.support import (
    CSV_HEADER_LINE,
    as_text,
    assert_same_rows,
    at,
    create_deliveries_df,
    fail,
    create_log_df,
    rows,
    run,
    runs,
)
from yieldlens.frames import create_literal_df
from yieldlens.operators import check_units, devices, rates
from yieldlens.operators.cleaning import clean_logs
from yieldlens.operators.extras import failures_by_extra_value
from yieldlens.operators.similarity import similar_batches
from yieldlens.schema import CLEAN_LOG_SCHEMA
from yieldlens.sources.deliveries import parse_files


def test_counts_failures_and_batches_per_extra_column_value(spark):
    def to_csv_line(record: dict, extra_fields: str) -> str:
        return ",".join(value or "" for value in as_text(record)) + extra_fields

    north_lines = [
        to_csv_line(run(batch_id=f"B{i}"), ",north,x,ignored") for i in range(8)
    ]
    other_lines = [
        to_csv_line(fail(batch_id="bad"), ",north"),
        to_csv_line(fail(batch_id=None), ",north"),
        to_csv_line(run(), ",N/A"),
    ]
    rejected_line = to_csv_line(run(voltage=9), ",west")
    short_line = to_csv_line(fail(), "")
    csv_texts = [
        "\n".join(
            [
                f"{CSV_HEADER_LINE},Site,,Site",
                *north_lines,
                *other_lines,
                rejected_line,
                short_line,
            ]
        ),
        "\n".join([f"{CSV_HEADER_LINE},site", to_csv_line(run(), ',"two\nlines"')]),
        "\n".join([CSV_HEADER_LINE, to_csv_line(fail(), "")]),
    ]
    log_df = clean_logs(
        parse_files(create_deliveries_df(spark, csv_texts), extras=True)
    )
    assert rows(failures_by_extra_value(log_df)) == [
        ("Site", "", 2, 1, 50.0, 1, 0),
        ("Site", "north", 10, 2, 20.0, 9, 1),
        ("site", "two\nlines", 1, 0, 0.0, 1, 0),
    ]


def test_recalls_latest_runs_adjacent_to_failed_check(spark):
    history = [
        (1, run(device_id="before any check", ts=at(days=-9))),
        (1, fail(device_id="CHECK", test_name=None)),
        (1, fail(device_id="between two failed")),
        (1, run(device_id="retested elsewhere", ts=at(hours=5))),
        (1, run(device_id="retested on an unknown tester", ts=at(hours=5))),
        (1, fail(device_id="CHECK", ts=at(days=3))),
        (1, run(device_id="CHECK", ts=at(days=3))),
        (1, run(device_id="after a passed check", ts=at(days=3))),
        (2, run(device_id="retested elsewhere", ts=at(hours=5))),
        (None, run(device_id="retested on an unknown tester", ts=at(hours=6))),
        (None, fail(device_id="CHECK", ts=at(hours=6))),
    ]
    records = [
        (run_id, tester_id, *record.values())
        for run_id, (tester_id, record) in enumerate(history)
    ]
    log_df = create_literal_df(
        spark, records, f"run_id bigint, tester_id bigint, {CLEAN_LOG_SCHEMA}"
    )
    recalled_df = check_units.runs_to_recall(
        log_df, create_literal_df(spark, [("CHECK",)], "device_id string")
    )
    assert rows(recalled_df, "device_id", "run_id", "check_run_id") == [
        ("before any check", 0, 1),
        ("between two failed", 2, 1),
    ]


@pytest.mark.parametrize("block_batches", [1, 100])
def test_ranks_batches_by_cosine_similarity_of_failure_counts(spark, block_batches):
    failure_profiles = {
        "own": {"A": 6, "B": 8},
        "twin": {"A": 9, "B": 12},
        "half": {"A": 10},
        "far": {"": 10},
        "few": {"B": 9},
    }
    records = [
        record
        for batch_id, code_counts in failure_profiles.items()
        for code, count in code_counts.items()
        for record in runs(count + 1, count, batch_id=batch_id, error_code=code)
    ]
    counts_df = rates.aggregate_failure_counts(
        create_log_df(spark, records), "batch_id", "test_name", "error_code"
    )
    query_batches_df = create_literal_df(
        spark, [("own",), ("far",), ("few",)], "batch_id string"
    )
    assert_same_rows(
        similar_batches(counts_df, query_batches_df, block_batches=block_batches),
        [
            *[
                ("far", rank, other_batch_id, 0.0)
                for rank, other_batch_id in enumerate(["half", "own", "twin"], 1)
            ],
            ("own", 1, "twin", 1.0),
            ("own", 2, "half", 0.6),
            ("own", 3, "far", 0.0),
        ],
    )


def test_stop_on_fail_skips_runs_strictly_after_first_failure_in_batch(spark):
    records = [
        *[fail(execution_time=10.0)] * 2,
        fail(ts=at(hours=1), execution_time=30.0),
        run(test_name="Burn", execution_time=1.0),
        fail(test_name="Burn", ts=at(seconds=1), execution_time=2.0),
        fail(test_name="Burn", ts=at(hours=2), batch_id="B2", execution_time=5.0),
        run(test_name="Idle", execution_time=0.0),
        fail(test_name=None, ts=at(days=-1)),
    ]
    assert rows(devices.stop_on_fail_savings(create_log_df(spark, records))) == [
        ("Burn", 3, 1, 8.0, 2.0, 25.0, 1),
        ("Idle", 1, 0, 0.0, 0.0, None, 0),
        ("Scan", 2, 1, 40.0, 30.0, 75.0, 0),
    ]
