"""Tests that approximate aggregations stay within their documented error bounds."""

from datetime import timedelta

import pandas as pd

from tests.support import at, fail, create_log_df, rows, run, runs
from yieldlens.operators import sketches
from yieldlens.queries import estimates


def assert_counts_close(estimate, source_pdf: pd.DataFrame) -> None:
    assert estimate.total == len(source_pdf)
    for approx_count, subset_pdf in [
        (estimate.devices, source_pdf),
        (estimate.failed_devices, source_pdf[source_pdf.result == "FAIL"]),
    ]:
        exact_count = subset_pdf.device_id.nunique()
        assert abs(approx_count - exact_count) <= (
            max(0.05 * exact_count, 2) if exact_count else 0
        )


def test_device_counts(spark, data_dir, archive):
    log_pdf = archive.dropna(subset=["device_id", "test_name"]).assign(
        month=archive.ts.dt.strftime("%Y-%m")
    )
    subtotals = [{}, {"month": ""}, {"test_name": ""}, {"month": "", "test_name": ""}]
    groups = pd.concat(
        [log_pdf.assign(**overrides) for overrides in subtotals]
    ).groupby(["test_name", "month"])
    actual = estimates.approx_device_counts(spark, data_dir).collect()
    assert len(actual) == groups.ngroups
    for row in actual:
        assert_counts_close(row, groups.get_group((row.test_name, row.month)))


def test_rolling_devices(spark, data_dir, archive):
    log_pdf = archive.dropna(subset=["device_id"])
    dates = log_pdf.ts.dt.date
    actual = estimates.approx_rolling_devices(spark, data_dir).collect()
    assert sorted(row.date for row in actual) == list(
        pd.date_range(dates.min(), dates.max()).date
    )
    for row in actual:
        assert_counts_close(
            row, log_pdf[dates.between(row.date - timedelta(6), row.date)]
        )


def test_long_gap_produces_empty_windows(spark):
    log_df = create_log_df(
        spark,
        [
            fail(),
            run(ts=at(days=1)),
            run(ts=at(days=9)),
            run(ts=at(days=20), device_id=None),
        ],
    )
    counts = [row[1:] for row in rows(sketches.approx_rolling_devices(log_df))]
    assert counts == [(1, 1, 1)] + [(2, 1, 1)] * 6 + [(1, 1, 0), (0, 0, 0), (1, 1, 0)]


def test_reading_quantiles(spark, data_dir, archive):
    groups = archive.groupby(["test_name", "result"])
    actual = estimates.approx_reading_quantiles(spark, data_dir).collect()
    assert len(actual) == 4 * groups.ngroups
    for row in actual:
        values = groups.get_group((row.test_name, row.result))[row.feature]
        assert (row.n, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        for name, p in sketches.QUANTILES.items():
            min_rank = (values < row[name]).sum() + 1
            max_rank = (values <= row[name]).sum()
            rank_tolerance = 0.001 * row.n + 1
            assert (
                min_rank <= max_rank
                and min_rank - rank_tolerance <= p * row.n <= max_rank + rank_tolerance
            )


def test_frequent_failing_devices(spark, data_dir, archive):
    counts = archive[archive.result == "FAIL"].device_id.value_counts()
    expected = [
        (device_id, n, counts.sum())
        for device_id, n in counts[counts > 0.002 * counts.sum()].items()
    ]
    assert rows(estimates.approx_frequent_failing_devices(spark, data_dir)) == sorted(
        expected
    )


def test_finds_heavy_hitter_interleaved_with_many_distinct_devices(spark):
    records = [
        fail(device_id="worn" if i % 450 == 0 else f"D{i}") for i in range(45_000)
    ]
    log_df = create_log_df(
        spark,
        records + runs(500, 500, device_id=None) + runs(500, 0, device_id="sound"),
    )
    assert rows(sketches.approx_frequent_failing_devices(log_df)) == [
        ("worn", 100, 45_000)
    ]
