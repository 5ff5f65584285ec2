"""Check that streaming jobs match the batch result regardless of arrival order and across restarts."""

import itertools
import random
import shutil

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader

from tests.support import (
    assert_matches_sql,
    at,
    fail,
    create_feed_df,
    rows,
    run,
    create_file_stream,
)
from yieldlens.schema import FEED_SCHEMA
from yieldlens.sources.parquet import stream_table
from yieldlens.streaming import ingest, monitors, trackers
from yieldlens.streaming.jobs import STATE_STORE_SETTINGS

JOBS = {
    "stream_file_ingest": ingest.FileIngest,
    "stream_clean_logs": ingest.MessageIngest,
    "stream_daily_failure_rate": monitors.DailyRateMonitor,
    "stream_category_windows": monitors.CategoryMonitor,
    "stream_batch_monitor": monitors.BatchMonitor,
    "stream_temperature_monitor": monitors.TemperatureMonitor,
    "stream_device_alerts": trackers.DeviceAlerts,
    "stream_failure_bursts": trackers.FailureBursts,
    "stream_retest_tracking": trackers.RetestTracker,
}


@pytest.fixture(scope="module")
def busy_feed(spark):
    """Generate messages around a DST transition, with timestamp ties, duplicates, nulls, bad values and a hot key."""
    rng = random.Random(7)
    messages = []
    for message_id in range(1500):
        minutes = 30 * rng.randrange(400)
        record = rng.choice([run, fail, fail])(
            ts=at(days=64, minutes=minutes, seconds=rng.choice([0, 0, 0, 1])),
            device_id=rng.choice(["CHECK", None, *[f"D{rng.randrange(80)}"] * 4]),
            batch_id=rng.choice(["MIXED", None, f"B{rng.randrange(40)}"]),
            test_name=rng.choice(["A", "A", "B", "N/A"]),
            temperature=rng.choice([60.0, 80.0, 80.1, 99.9, 101.0, "OVLD"]),
            error_code=rng.choice(["ERR_T01", "ERR_B01", "ERR_X", None]),
        )
        received_at = at(days=64 + rng.choice([0, 1, 20]), minutes=minutes)
        messages += [(message_id, received_at, record)] * rng.choice([1, 1, 1, 2, 3])
    return create_feed_df(spark, messages).toArrow()


@pytest.mark.parametrize(
    "name", ["stream_device_alerts", "stream_failure_bursts", "stream_retest_tracking"]
)
def test_rows_read_per_micro_batch_with_late_data_do_not_grow_with_history(
    spark, tmp_path, monkeypatch, name
):
    rng = random.Random(1)
    message_ids = itertools.count()
    rows_read = []
    job = JOBS[name](spark, str(tmp_path / "output"))
    original_read_parquet = DataFrameReader.parquet

    def read_parquet_spy(reader, *paths):
        df = original_read_parquet(reader, *paths)
        job_files = [uri for uri in df.inputFiles() if job.folder in uri]
        rows_read[-1] += sum(pq.read_metadata(uri).num_rows for uri in job_files)
        return df

    def generate_daily_runs(day: int) -> list[dict]:
        """Generate eight runs for a device unique to this day and eight for a device that is tested every day."""
        return [
            make_record(
                device_id=device_id, ts=at(days=day, minutes=rng.randrange(240))
            )
            for device_id in ("CHECK", f"D{day}")
            for make_record in [run, *[fail] * 7]
        ]

    monkeypatch.setattr(DataFrameReader, "parquet", read_parquet_spy)
    for batch_index in range(4):
        records = [
            record
            for day in range(8 * batch_index, 8 * batch_index + 8)
            for record in generate_daily_runs(day)
        ] + generate_daily_runs(2)[::4]
        feed_df = create_feed_df(
            spark, [(next(message_ids), at(days=99), record) for record in records]
        )
        feed_df.coalesce(1).write.parquet(
            str(tmp_path / "log_feed.parquet"), mode="append"
        )
        rows_read.append(0)
        job.start(
            stream_table(spark, str(tmp_path), "log_feed", FEED_SCHEMA)
        ).awaitTermination()
    assert 0 < rows_read[3] <= 1.1 * rows_read[1]
    assert_matches_sql(job.read(), name, tmp_path, allow_empty=False)
    assert all(spark.conf.get(key, None) is None for key in STATE_STORE_SETTINGS)


def test_multi_day_failure_streak_is_extended_closed_split_and_retracted(
    spark, tmp_path
):
    job = trackers.DeviceAlerts(spark, str(tmp_path))
    micro_batches = [
        ([(0, run), (10, fail), (30, fail)], []),
        ([(20, fail), (30, fail), (40, fail)], [(10, 4, True)]),
        ([(90, run), (15, run)], [(20, 3, False)]),
        ([(35, run)], []),
    ]
    for events, expected_alerts in micro_batches:
        feed_df = create_feed_df(
            spark,
            [
                (day, at(days=99), make_record(ts=at(days=day)))
                for day, make_record in events
            ],
        )
        assert (
            rows(
                job.catch_up(create_file_stream(feed_df, tmp_path)),
                "first_message_id",
                "failures",
                "is_open",
            )
            == expected_alerts
        )
