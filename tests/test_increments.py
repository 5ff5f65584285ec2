"""Test that incremental loads give the same tables when increments are split, reordered, replayed or interrupted."""

from unittest.mock import patch

import pytest
from pyspark.sql.functions import col

from tests.support import (
    CSV_HEADER_LINE,
    assert_matches_sql,
    at,
    to_csv_text,
    fail,
    create_feed_df,
    create_raw_log_df,
    rows,
    run,
    setting,
)
from yieldlens.frames import create_literal_df
from yieldlens.operators.joins import MAX_BROADCAST_BYTES_KEY
from yieldlens.plans.feed_merges import DailyRates, DeviceStatus
from yieldlens.plans.file_reloads import CurrentFiles, file_revisions
from yieldlens.plans.increments import split_by_arrival
from yieldlens.schema import FILES_SCHEMA
from yieldlens.sources.parquet import read_table


def stop(*_):
    raise InterruptedError


@pytest.mark.parametrize(
    "kind, sql",
    [(DailyRates, "daily_rate_merge"), (DeviceStatus, "device_status_upsert")],
)
def test_merge_handles_overlapping_out_of_order_and_interrupted_increments(
    spark, data_root, tmp_path, kind, sql
):
    data_dir = str(data_root / "sf0.001")
    archive_df, feed_df = (
        read_table(spark, data_dir, name) for name in ("test_logs", "log_feed")
    )
    early_df, middle_df, late_df = split_by_arrival(feed_df, 3)

    interrupted_job = kind(spark, str(tmp_path))
    interrupted_job.load_archive(archive_df)
    interrupted_job.merge(late_df)
    interrupted_job.table.upsert = stop
    with pytest.raises(InterruptedError):
        interrupted_job.merge(early_df)

    resumed_job = kind(spark, str(tmp_path))
    resumed_job.load_archive(archive_df)
    for increment_df in (
        feed_df.filter(col("batch_id") == "LOT-MIXED"),
        middle_df,
        feed_df.limit(0),
        late_df,
    ):
        resumed_job.merge(increment_df)
    assert_matches_sql(resumed_job.read(), sql, data_dir)


def test_late_arriving_record_updates_counts_but_not_status(spark, tmp_path):
    status = DeviceStatus(spark, str(tmp_path))
    with pytest.raises(RuntimeError):
        status.merge(create_feed_df(spark, []))
    status.load_archive(create_raw_log_df(spark, [fail(ts=at(days=5))]))
    status.merge(
        create_feed_df(
            spark,
            [(1, at(days=9), run()), (1, at(days=9), run()), (2, at(days=9), run())],
        )
    )
    assert rows(status.read()) == [("D1", "Scan", 3, 1, at(days=5), "FAIL")]
    status.merge(create_feed_df(spark, [(3, at(days=10), run(ts=at(days=5)))]))
    assert rows(status.read()) == [("D1", "Scan", 4, 1, at(days=5), "PASS")]


def test_merge_does_not_scan_snapshot(spark, tmp_path):
    status = DeviceStatus(spark, str(tmp_path))
    status.load_archive(
        create_raw_log_df(spark, [run(device_id=f"D{i}") for i in range(3)])
    )
    with patch.object(status.table, "_scan", wraps=status.table._scan) as scan_spy:
        status.merge(create_feed_df(spark, [(1, at(days=9), fail(ts=at(days=9)))]))
    assert "snapshot" not in str(scan_spy.call_args_list)
    expected = [("D0", 1, "PASS"), ("D1", 2, "FAIL"), ("D2", 1, "PASS")]
    assert rows(status.read(), "device_id", "total", "last_result") == expected
    with setting(spark, MAX_BROADCAST_BYTES_KEY, "0"):
        assert rows(status.read(), "device_id", "total", "last_result") == expected


@pytest.mark.parametrize("order", [(0, 1), (1, 0)])
def test_keeps_latest_accepted_delivery_per_file_name(spark, tmp_path, order):
    old_csv = to_csv_text([run(device_id="old")] * 2)
    new_csv = to_csv_text([run(device_id="new")])
    file_names = ["revised", "broken", "emptied", "tied"]
    initial_deliveries = [
        (file_id, name, at(), old_csv) for file_id, name in enumerate(file_names, 10)
    ]
    redeliveries = [
        (1, "revised", at(days=1), new_csv),
        (2, "broken", at(days=1), ""),
        (3, "emptied", at(days=1), CSV_HEADER_LINE),
        (4, "tied", at(), new_csv),
    ]
    increments = [
        create_literal_df(spark, (initial_deliveries, redeliveries)[i], FILES_SCHEMA)
        for i in order
    ]

    interrupted_job = CurrentFiles(spark, str(tmp_path))
    interrupted_job.deliveries.append = stop
    with pytest.raises(InterruptedError):
        interrupted_job.apply(increments[1])
    assert rows(interrupted_job.read()) == []

    resumed_job = CurrentFiles(spark, str(tmp_path))
    for increment_df in [*increments, increments[0]]:
        resumed_job.apply(increment_df)
    assert rows(resumed_job.read(), "file_name", "file_id", "device_id") == [
        *[("broken", 11, "old")] * 2,
        ("revised", 1, "new"),
        *[("tied", 13, "old")] * 2,
    ]
    assert resumed_job.deliveries.read().count() == 8


def test_diffs_revisions_against_previous_accepted_delivery(spark):
    csv_texts = [
        to_csv_text([run(), run(), fail()]),
        "",
        to_csv_text([run(), fail(), fail(), run(batch_id=None)]),
        CSV_HEADER_LINE,
    ]
    deliveries_df = create_literal_df(
        spark,
        [(i, "a.csv", at(days=i), text) for i, text in enumerate(csv_texts)],
        FILES_SCHEMA,
    )
    changes = rows(
        file_revisions(deliveries_df),
        "file_id",
        "previous_file_id",
        "kept",
        "added",
        "removed",
    )
    assert changes == [(2, 0, 2, 2, 1), (3, 2, 0, 0, 4)]
