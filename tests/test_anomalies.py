"""Tests for anomaly detection, trends and findings on small logs."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.support import at, fail, create_log_df, rows, run, runs
from yieldlens.frames import create_literal_df
from yieldlens.operators import (
    anomalies,
    batches,
    check_units,
    devices,
    errors,
    findings,
    rates,
    spikes,
    trends,
)
from yieldlens.plans import report
from yieldlens.plans.analysis import Analysis

# Run and failure counts for 25 batches from a reference analysis in which batch 17 is anomalous.
KNOWN_TOTALS = """2145 2153 2204 2134 2156 2196 2140 2160 2192 2181 2218 2187 2155
    2147 2222 2216 2201 2194 2155 2207 2130 2132 2185 2210 2147"""
KNOWN_FAILURES = (
    "48 52 59 52 66 59 63 51 64 58 70 65 65 66 58 68 194 49 45 53 54 49 61 60 57"
)


def create_batch_log(spark, failure_counts, total=1):
    return create_log_df(
        spark,
        [
            r
            for i, n in enumerate(failure_counts)
            for r in runs(total, n, batch_id=f"B{i}")
        ],
    )


def create_daily_log(spark, failure_counts, **overrides):
    return create_log_df(
        spark,
        [
            fail(ts=at(days=day), **overrides)
            for day, n in enumerate(failure_counts)
            for _ in range(n)
        ],
    )


def test_flags_only_the_known_anomalous_batch(spark):
    counts = zip(
        range(1, 26), map(int, KNOWN_TOTALS.split()), map(int, KNOWN_FAILURES.split())
    )
    counts_df = create_literal_df(
        spark, counts, "batch_id int, total bigint, failures bigint"
    )
    flagged_df = anomalies.anomalous_batches(counts_df, flagged_only=True)
    assert rows(flagged_df, "batch_id", "failure_rate_pct", "z_score") == [
        (17, 8.81, 4.658)
    ]
    flagged_comparison_df = findings.batch_comparison(counts_df).filter("is_flagged")
    assert rows(flagged_comparison_df, "batch_id", "pooled_pct") == [
        (17, pytest.approx(2.9172, abs=1e-4))
    ]


@pytest.mark.parametrize(
    "failures, expected",
    [
        ([1] + [0] * 8, (2.667, True)),
        ([0] + [1] * 8, (-2.667, True)),
        ([1] + [0] * 7, (2.475, False)),
        ([1] * 9, (None, False)),
        ([1], (None, False)),
    ],
)
def test_batch_z_scores_are_two_sided_and_null_without_variance(
    spark, failures, expected
):
    scores_df = anomalies.anomalous_batches(create_batch_log(spark, failures, total=10))
    assert rows(scores_df.filter("batch_id = 'B0'"), "z_score", "is_anomaly") == [
        expected
    ]


def test_batches_can_be_scored_per_site(spark):
    north_df = create_batch_log(spark, [9] + [1] * 8, 10).withColumn(
        "site", lit("north")
    )
    south_df = create_batch_log(spark, [9] * 8 + [1], 10).withColumn(
        "site", lit("south")
    )
    flagged_df = anomalies.anomalous_batches(
        north_df.union(south_df), flagged_only=True, by=["site"]
    )
    assert rows(flagged_df, "site", "batch_id") == [("north", "B0"), ("south", "B8")]


def test_outlier_detection_excludes_devices_with_too_few_runs(spark):
    passing_runs = [r for i in range(10) for r in runs(3, 0, device_id=f"good{i}")]
    log_df = create_log_df(
        spark,
        passing_runs
        + runs(3, 3, device_id="bad")
        + runs(2, 2, device_id="new")
        + runs(5, 5, device_id=None),
    )
    scores_df = anomalies.outlier_devices(log_df)
    assert scores_df.count() == 11
    assert rows(anomalies.top_outlier_devices(scores_df)) == [
        (1, "bad", 3, 3, 1.0, 3.015, 1)
    ]


def test_condition_adjustment_unflags_batch_that_only_ran_the_hard_test(spark):
    baseline_runs = [r for i in range(9) for r in runs(30, 3, batch_id=f"B{i}")]
    log_df = create_log_df(
        spark, baseline_runs + runs(21, 15, batch_id="hard", test_name="Corner")
    )
    assert rows(anomalies.anomalous_batches(log_df, flagged_only=True), "batch_id") == [
        ("hard",)
    ]
    adjusted_df = batches.condition_adjusted_batches(rates.bin_readings(log_df))
    assert set(rows(adjusted_df, "z_score", "is_anomaly")) == {(None, False)}
    causes_df = batches.anomalous_batch_causes(log_df)
    assert rows(causes_df) == [("hard", "Corner", "Timing Failure", 21, 15, 0.0, 1)]


def test_days_without_failures_are_zero_filled(spark):
    log_df = create_daily_log(spark, [2, 0, 0, 6]).union(
        create_log_df(spark, [run(ts=at(days=-3)), run(ts=at(days=9))])
    )
    series = rows(
        spikes.error_spikes(log_df, [7]),
        "date",
        "daily_failures",
        "moving_avg",
        "upper_bound",
    )
    assert [row[1:] for row in series] == [
        (2, 2.0, 2.0),
        (0, 1.0, 4.5),
        (0, 0.7, 3.6),
        (6, 2.0, 9.1),
    ]


def test_window_including_current_day_needs_nine_days_to_flag_a_spike(spark):
    log_df = create_daily_log(spark, [1] * 11 + [1000])
    last_day_df = spikes.error_spikes(log_df, [7, 8, 9]).filter("daily_failures = 1000")
    assert rows(last_day_df, "window_days", "upper_bound", "is_spike") == [
        (7, 1087.7, False),
        (8, 1008.9, False),
        (9, 944.5, True),
    ]
    trailing_df = spikes.error_spikes(log_df, [7], include_current=False)
    assert rows(spikes.first_spike_days(trailing_df)) == [
        (date(2025, 1, 12), 1000, 1.0, 1)
    ]
    assert trailing_df.filter("upper_bound IS NULL").count() == 2


def test_daily_series_can_be_grouped_by_test(spark):
    log_df = create_daily_log(spark, [1, 0, 3], test_name="A").union(
        create_daily_log(spark, [0, 2], test_name="B")
    )
    log_df = log_df.union(create_daily_log(spark, [5], test_name=None)).union(
        create_log_df(spark, [run(test_name="A")])
    )
    series_df = spikes.error_spikes(log_df, [2], by=["test_name"])
    assert rows(series_df.select("test_name", F.day("date"), "moving_avg")) == [
        ("A", 1, 1.0),
        ("A", 2, 0.5),
        ("A", 3, 1.5),
        ("B", 2, 2.0),
    ]
    rolling_df = trends.rolling_failure_rate(
        trends.daily_failure_rate(log_df, ["test_name"]), [2], ["test_name"]
    )
    assert rows(rolling_df, "test_name", "rolling_2d_pct") == [
        ("A", 50.0),
        ("A", 75.0),
        ("B", 100.0),
    ]


def test_daily_counts_in_the_billions_do_not_overflow(spark):
    failure_counts = [4_000_000_000] * 13 + [4_000_000_001]
    daily_rows = [
        (at(days=day).date(), 10**11, n) for day, n in enumerate(failure_counts)
    ]
    series_df = spikes.error_spikes(
        create_literal_df(
            spark, daily_rows, "date date, total bigint, failures bigint"
        ),
        [14],
    )
    assert rows(series_df.filter("is_spike"), "daily_failures") == [(4_000_000_001,)]


def test_error_code_spike_must_exceed_upper_bound_and_new_codes_have_zero_baseline(
    spark,
):
    at_bound_df = create_daily_log(spark, [2, 0, 0, 0, 3], error_code="on bound")
    new_code_df = create_daily_log(spark, [0, 0, 3], error_code="new")
    short_history_df = create_daily_log(spark, [0, 9], error_code="early")
    spikes_df = spikes.error_code_spikes(
        errors.classify_failures(at_bound_df.union(new_code_df).union(short_history_df))
    )
    assert rows(spikes_df) == [("new", date(2025, 1, 3), "Unknown", 3, 0.0, 0.0)]


def test_rolling_rates_use_only_observed_dates(spark):
    log_df = create_log_df(
        spark, runs(2, 1) + runs(1, 1, ts=at(days=30)) + runs(2, 2, ts=at(days=31))
    )
    rolling_df = trends.rolling_failure_rate(trends.daily_failure_rate(log_df), [2, 7])
    assert rows(rolling_df, "rolling_2d_pct", "rolling_7d_pct") == [
        (50.0, 50.0),
        (75.0, 75.0),
        (100.0, 83.33),
    ]


def test_weekly_rates_use_iso_week_year(spark):
    timestamps = [
        datetime(2024, 12, 29, 23, 59),
        datetime(2024, 12, 30),
        datetime(2024, 1, 1),
        datetime(2021, 1, 3),
    ]
    log_df = create_log_df(spark, [run(ts=ts) for ts in timestamps])
    assert rows(trends.weekly_failure_rate(log_df), "year", "week") == [
        (2020, 53),
        (2024, 1),
        (2024, 52),
        (2025, 1),
    ]
    assert rows(trends.weekly_rate_by_test(log_df), "week", "total") == [
        (1, 2),
        (52, 1),
        (53, 1),
    ]
    assert trends.weekly_rate_by_test(log_df, by_year=True).count() == 4
    assert rows(trends.earliest_runs(log_df, 1), "ts") == [(datetime(2021, 1, 3),)]


def test_trends_require_two_dates_and_both_outcomes(spark):
    rising_runs = runs(50, 0, test_name="up") + runs(
        50, 25, test_name="up", ts=at(days=10)
    )
    flat_runs = runs(4, 2, test_name="one day") + [
        run(test_name="clean", ts=at(days=day)) for day in (0, 1)
    ]
    trends_df = trends.rising_failure_tests(
        create_log_df(spark, rising_runs + flat_runs)
    ).filter("test_name != ''")
    assert rows(
        trends_df, "test_name", "slope_pct_per_day", "z_score", "direction"
    ) == [
        ("clean", 0.0, None, "flat"),
        ("one day", None, None, "flat"),
        ("up", 5.0, 5.774, "rising"),
    ]


def test_failure_sorts_before_retest_on_timestamp_tie(spark):
    tied_runs = [run(device_id="A"), fail(device_id="A")]
    duplicate_runs = [fail(device_id="B")] * 2
    pass_then_fail_runs = [run(device_id="C"), fail(device_id="C", ts=at(minutes=119))]
    log_df = create_log_df(spark, tied_runs + duplicate_runs + pass_then_fail_runs)
    assert rows(
        batches.batch_yield(log_df),
        "devices",
        "first_pass_devices",
        "final_pass_devices",
    ) == [(3, 1, 1)]
    assert rows(devices.retest_recovery(log_df)) == [("Scan", 3, 2, 1, 1, 100.0, 0.0)]
    assert rows(devices.time_to_first_failure(log_df)) == [
        (0, 3, 2, 0, pytest.approx(1 / 3)),
        (1, 1, 1, 0, 0.0),
    ]


def test_device_history_breaks_ties_and_handles_devices_without_failures(spark):
    mixed_runs = [
        fail(error_code="ERR_T01", test_name="b"),
        fail(error_code="ERR_V01", test_name="B"),
        run(batch_id=None),
    ]
    log_df = create_log_df(
        spark, [*mixed_runs, run(device_id="sound"), fail(device_id="not asked for")]
    )
    requested_devices_df = create_literal_df(
        spark, [("D1",), ("sound",)], "device_id string"
    )
    assert rows(devices.device_history(log_df, requested_devices_df)) == [
        ("D1", 3, 2, 1, "B, b", "Overcurrent", at(), at(), "PASS"),
        ("sound", 1, 0, 1, "", None, None, None, "PASS"),
    ]


def test_key_findings_report_triggered_and_untriggered_states(spark):
    passing_runs = [r for i in range(9) for r in runs(10, 0, batch_id=f"B{i}")]
    high_temp_runs = [
        r
        for t in (95.0, 105.0)
        for r in runs(5, 5, batch_id="hot", temperature=t, voltage=0.8)
    ]
    assert rows(
        report.key_findings(
            Analysis(create_log_df(spark, passing_runs + high_temp_runs))
        ),
        "finding_no",
        "subjects",
    ) == [
        (1, "Scan"),
        (2, "(90, 100], (100, 110]"),
        (3, "hot"),
        (4, "temperature, voltage"),
    ]
    untriggered_df = report.key_findings(Analysis(create_log_df(spark, [])))
    assert (
        rows(untriggered_df.filter("message != ''"), "triggered", "subjects")
        == [(False, "")] * 4
    )


def test_control_limits_do_not_flag_small_batch_flagged_by_z_score(spark):
    counts = [
        *[(f"B{i}", 1000, 100) for i in range(30)],
        ("tiny", 2, 1),
        ("bad", 1000, 200),
    ]
    counts_df = create_literal_df(
        spark, counts, "batch_id string, total bigint, failures bigint"
    )
    assert rows(
        anomalies.anomalous_batches(counts_df, flagged_only=True), "batch_id"
    ) == [("tiny",)]
    assert rows(
        batches.batch_control_limits(counts_df).filter("is_out_of_control"), "batch_id"
    ) == [("bad",)]


def test_error_code_persists_if_repeated_in_next_run(spark):
    history = [
        fail(),
        fail(),
        fail(ts=at(hours=1)),
        fail(ts=at(days=9), error_code="X"),
        run(ts=at(days=9)),
    ]
    log_df = create_log_df(
        spark, [*history, fail(device_id="once"), fail(device_id=None)]
    )
    assert rows(devices.error_code_persistence(log_df)) == [
        ("ERR_T01", 3, 2, 1, 1, 0, 50.0),
        ("X", 1, 1, 0, 0, 1, 0.0),
    ]


def test_runs_are_grouped_by_latest_check_result_for_their_test(spark):
    check_runs = [
        fail(device_id="CHECK", ts=at(hours=1)),
        *runs(2, 1, device_id="CHECK", ts=at(days=3), batch_id="B2"),
    ]
    hour_offsets = [0, 1, 25, 26, 72]
    log_df = create_log_df(
        spark,
        check_runs
        + [run(ts=at(hours=h), device_id=None) for h in hour_offsets]
        + [fail(test_name="Other")],
    )
    check_units_df = check_units.find_check_units(log_df, min_batches=2)
    assert rows(
        check_units.failure_rate_after_checks(log_df, check_units_df),
        "test_name",
        "last_check",
        "total",
    ) == [
        ("Other", "NONE", 1),
        ("Scan", "FAIL", 2),
        ("Scan", "NONE", 2),
        ("Scan", "PASS", 1),
    ]
