"""Tests against hand-computed results, with boundary values at and just past each threshold."""

import pytest

from tests.support import (
    CSV_HEADER_LINE,
    assert_same_rows,
    at,
    to_csv_text,
    create_deliveries_df,
    fail,
    create_feed_df,
    create_log_df,
    create_raw_log_df,
    rows,
    run,
    runs,
    create_file_stream,
)
from yieldlens.frames import union_all
from yieldlens.operators import (
    batches,
    correlation,
    distributions,
    findings,
    rates,
    trends,
)
from yieldlens.plans import dashboard, intake, report
from yieldlens.plans.analysis import Analysis
from yieldlens.plans.digest import render_digest
from yieldlens.plans.feed_merges import DailyRates
from yieldlens.sources.deliveries import parse_files
from yieldlens.streaming import ingest, monitors

FILES = [
    to_csv_text(
        [
            *runs(6, 1),
            run(voltage="N/A", temperature=999, ts="never", result="?"),
            *[run(temperature=150.1, ts="never")] * 2,
            *[run(ts="2025-02-30 00:00:00", result="?")] * 3,
            *[run(result="ABORT")] * 4,
        ]
    ),
    CSV_HEADER_LINE,
    to_csv_text(runs(2, 2)).replace("Voltage", "Volts"),
]


def test_executive_summary_distinct_counts_exclude_nulls(spark):
    records = [
        *runs(3, 1),
        run(device_id="d1", test_name="Burn", ts=at(days=3)),
        run(device_id="D2", batch_id=None, test_name=None),
        fail(device_id=None, ts=at(seconds=-1)),
    ]
    summary_df = findings.executive_summary(create_log_df(spark, records))
    assert rows(summary_df) == [
        (6, 3, 2, 33.33, at(days=-1).date(), at(days=3).date(), 2, 1)
    ]


def test_drift_requires_ten_runs_and_shift_above_quarter_stddev(spark):
    step_change_records = [
        *runs(10, 0, temperature=60.0),
        *runs(9, 0, temperature=70.0, ts=at(days=7)),
    ]
    # The two weekly means are one degree either side of 60, with a standard deviation of 4 over all twenty runs.
    boundary_records = [
        run(test_name="Edge", ts=at(days=days), temperature=mean + sign * offset)
        for days, mean in ((0, 59.0), (7, 61.0))
        for offset in (7, 3, 3, 2, 0)
        for sign in (1, -1)
    ]
    drift_df = trends.reading_drift(
        create_log_df(spark, step_change_records + boundary_records), ["temperature"]
    )
    assert rows(drift_df, "test_name", "week", "n", "shift", "is_drift") == [
        ("Edge", 1, 10, -0.25, False),
        ("Edge", 2, 10, 0.25, False),
        ("Scan", 1, 10, -0.923, True),
        ("Scan", 2, 9, 1.026, False),
    ]


def test_batch_over_batch_change_orders_batches_by_code_point(spark):
    records = [
        *runs(8, 1, batch_id="B9"),
        *runs(3, 1, batch_id="B10"),
        fail(batch_id="a"),
        run(batch_id=None),
    ]
    assert rows(batches.batch_over_batch_change(create_log_df(spark, records))) == [
        ("B10", 3, 1, 33.33, None, None),
        ("B9", 8, 1, 12.5, "B10", -20.83),
        ("a", 1, 1, 100.0, "B9", 87.5),
    ]


@pytest.mark.parametrize("high, low, is_flagged", [(40, 10, False), (41, 9, True)])
def test_batch_is_flagged_only_above_twice_mean_rate(spark, high, low, is_flagged):
    records = [
        *runs(100, high, batch_id="A"),
        *runs(100, low, batch_id="B"),
        *runs(10, 1, batch_id="C"),
    ]
    comparison_df = findings.rate_vs_group_mean(
        Analysis(create_log_df(spark, records)).patterns
    )
    assert rows(comparison_df.dropna()) == [
        ("batch_id", "A", high, 20.0, is_flagged),
        ("batch_id", "B", low, 20.0, False),
        ("batch_id", "C", 10.0, 20.0, False),
        ("temperature", "(60, 70]", 24.29, 24.29, False),
    ]


def test_bin_is_elevated_only_above_one_and_a_half_times_pooled_rate(spark):
    records = [
        *runs(10, 3, temperature=70.0),
        *runs(13, 4, temperature=70.1),
        *runs(77, 13, temperature=130.0),
    ]
    log_df = create_log_df(spark, records)
    elevated_df = findings.elevated_bins(
        rates.failure_by_condition(rates.bin_readings(log_df)),
        rates.pooled_rate(log_df),
    )
    assert rows(elevated_df) == [("(70, 80]", 13, 4, 30.77, 20.0)]


def test_grouped_correlations_require_ten_runs_per_test(spark):
    def generate_runs(
        test_name: str, low_temp_failures: int, high_temp_failures: int
    ) -> list[dict]:
        low_temp_runs = runs(
            5, low_temp_failures, test_name=test_name, temperature=60.0
        )
        return low_temp_runs + runs(
            5, high_temp_failures, test_name=test_name, temperature=70.0
        )

    log_df = create_log_df(
        spark,
        [
            *generate_runs("A", 0, 4),
            *generate_runs("B", 4, 1),
            *generate_runs("C", 0, 5)[:9],
        ],
    )
    correlations_df = correlation.feature_correlations(
        log_df, ["temperature", "voltage"], by=["test_name"]
    )
    assert rows(correlations_df.drop("p_value")) == [
        ("A", "temperature", 10, 0.8165, True, "Strong"),
        ("A", "voltage", 10, None, False, "Weak"),
        ("B", "temperature", 10, -0.6, False, "Strong"),
        ("B", "voltage", 10, None, False, "Weak"),
    ]


def test_outlier_requires_twenty_samples_and_value_beyond_iqr_fence(spark):
    temperatures = [54.0, *[60.0] * 9, *[62.0] * 9, 68.1]
    min_size_group = [run(temperature=value) for value in temperatures]
    undersized_group = [
        *[run(batch_id="B2", temperature=value) for value in temperatures[1:]],
        fail(batch_id="B2"),
    ]
    outliers_df = distributions.batch_reading_outliers(
        create_log_df(spark, min_size_group + undersized_group)
    )
    assert rows(outliers_df) == [
        (at(), "D1", "B1", "Scan", "temperature", 68.1, 60.0, 62.0)
    ]


def test_run_is_excluded_only_from_its_null_dimensions(spark):
    records = [
        fail(),
        run(batch_id=None, temperature=20.0),
        run(test_name=None, voltage=1.1, execution_time=150.1),
    ]
    patterns_df = Analysis(create_log_df(spark, records)).pattern_tables()[
        "pattern_analysis"
    ]
    assert rows(patterns_df.filter("total > 0")) == [
        ("batch_id", "B1", 2, 1, 50.0),
        ("execution_time", "(100, 150]", 2, 1, 50.0),
        ("execution_time", "(150, 200]", 1, 0, 0.0),
        ("temperature", "(60, 70]", 2, 1, 50.0),
        ("test_name", "Scan", 2, 1, 50.0),
        ("voltage", "(1.0, 1.1]", 3, 1, 33.33),
    ]


def test_anomaly_analysis_flags_batch_device_and_day(spark):
    # One rate of 1 among ten rates of 0 has a z-score of 10 / sqrt(11). Thirteen days with one failure and one
    # day with fifteen have a mean of 2 and a standard deviation of sqrt(14).
    passing_records = [
        record
        for i in range(10)
        for record in runs(3, 0, batch_id=f"B{i}", device_id=f"D{i}")
    ]
    null_key_failures = [
        fail(batch_id=None, device_id=None, ts=at(days=min(day, 13)))
        for day in range(25)
    ]
    log_df = create_log_df(
        spark,
        [
            *passing_records,
            *null_key_failures,
            *runs(3, 3, batch_id="bad", device_id="worn", ts=at(days=13)),
        ],
    )
    assert rows(Analysis(log_df).anomaly_tables()["anomaly_analysis"]) == [
        ("batch", "bad", 3, 3, 3.015, None),
        ("day", "2025-01-14", None, 15, None, 11.4),
        ("device", "worn", 3, 3, 3.015, None),
    ]


def test_chart_datasets_contain_expected_values(spark):
    next_day_records = runs(
        6,
        0,
        ts=at(days=1),
        device_id="D2",
        batch_id="B2",
        test_name="Burn",
        temperature=85.0,
        voltage=1.25,
    )
    chart_datasets = dashboard.build_chart_datasets(
        Analysis(create_log_df(spark, [*runs(4, 1), *next_day_records]))
    )
    actual = {
        tuple(key): value for *key, value in rows(union_all(chart_datasets.values()))
    }
    expected = {
        (1, "Scan", "B1"): 25.0,
        (1, "Scan", "B2"): None,
        (1, "Burn", "B2"): 0.0,
        (2, "count", "ERR_T01 (Scan)"): 1.0,
        (3, "share_pct", "Timing Failure"): 100.0,
        (4, "failure_rate_pct", "(60, 70]"): 25.0,
        (4, "failure_rate_pct", "(70, 80]"): None,
        (5, "failure_rate_pct", "(1.2, 1.3]"): 0.0,
        (6, "group_mean_pct", "B2"): 12.5,
        (7, "rolling_7d_pct", "2025-01-02"): 12.5,
        (8, "upper_bound", "2025-01-01"): 1.0,
        (9, "correlation", "temperature"): -0.4082,
        (10, "median", "Scan"): 25.0,
    }
    assert {key: actual[key] for key in expected} == expected


def test_digest_does_not_truncate_long_findings(spark):
    failing_batch_ids = [f"LOT-{'X' * 60}-{i}" for i in range(5)]
    records = [
        *[run(batch_id=f"B{i}") for i in range(95)],
        *[fail(batch_id=batch_id) for batch_id in failing_batch_ids],
    ]
    digest = render_digest(
        {"key_findings": report.key_findings(Analysis(create_log_df(spark, records)))}
    )
    assert digest.startswith("Report of 2")
    assert "Scan fails more often than any other test, in 5.00% of its runs" in digest
    assert "unusual in 5 of the lots; look into their production." in digest
    assert digest.count(", ".join(failing_batch_ids)) == 1


def test_daily_rates_merge_deduplicates_messages_and_groups_by_event_date(
    spark, tmp_path
):
    daily_rates = DailyRates(spark, str(tmp_path))
    daily_rates.load_archive(
        create_raw_log_df(
            spark, [*runs(2, 1), run(ts=at(days=-1)), run(test_name=None)]
        )
    )
    daily_rates.merge(
        create_feed_df(
            spark, [(1, at(days=9), run()), (2, at(days=9), fail(ts=at(days=9)))]
        )
    )
    daily_rates.merge(
        create_feed_df(
            spark, [(1, at(days=9), run()), (3, at(days=10), run(result="ABORT"))]
        )
    )
    assert rows(daily_rates.read()) == [
        (at(days=-1).date(), "Scan", 1, 0, 0.0, 0),
        (at().date(), "Scan", 3, 1, 33.33, 1),
        (at(days=9).date(), "Scan", 1, 1, 100.0, 1),
    ]


def test_invalid_records_are_counted_under_first_rejection_reason(spark, tmp_path):
    log_df, file_stats_df = intake.process_log_files(
        parse_files(create_deliveries_df(spark, FILES)), str(tmp_path)
    )
    assert rows(file_stats_df.drop("file_name", "received_at", "refusal")) == [
        (0, True, 16, 1, 2, 3, 4, 10, 6, 1),
        (1, True, 0, 0, 0, 0, 0, 0, 0, 0),
        (2, False, 0, 0, 0, 0, 0, 0, 0, 0),
    ]
    assert rows(log_df) == rows(create_log_df(spark, runs(6, 1)))


def test_file_ingest_reports_daily_counts(spark, tmp_path):
    daily_df = ingest.FileIngest(spark, str(tmp_path)).catch_up(
        create_file_stream(create_deliveries_df(spark, FILES), tmp_path)
    )
    assert rows(daily_df) == [(at().date(), 3, 1, 16, 10, 6, 1)]


def test_message_is_late_when_delay_exceeds_one_day(spark, tmp_path):
    messages = [
        (1, at(hours=24), run()),
        *[(2, at(hours=24, seconds=1), fail())] * 2,
        (3, at(hours=-30), run()),
    ]
    daily_df = monitors.DailyRateMonitor(spark, str(tmp_path)).catch_up(
        create_file_stream(create_feed_df(spark, messages), tmp_path)
    )
    assert rows(daily_df) == [(at().date(), 3, 1, 33.33, 1)]


def test_hour_is_flagged_when_majority_of_runs_exceed_eighty_degrees(spark, tmp_path):
    half_hot_records = [
        fail(temperature=80.0),
        run(temperature=81.0, ts=at(seconds=3599)),
    ]
    mostly_hot_records = [
        *runs(2, 1, temperature=80.5, ts=at(hours=1)),
        run(temperature=49.0, ts=at(hours=1)),
    ]
    feed_df = create_feed_df(
        spark,
        [
            (message_id, at(), record)
            for message_id, record in enumerate(half_hot_records + mostly_hot_records)
        ],
    )
    assert rows(
        monitors.TemperatureMonitor(spark, str(tmp_path)).catch_up(
            create_file_stream(feed_df, tmp_path)
        )
    ) == [
        (at(), 2, 1, 1, 0, 80.5, 81.0, False),
        (at(hours=1), 3, 1, 2, 1, 70.0, 80.5, True),
    ]


def test_sliding_window_includes_start_and_excludes_end(spark, tmp_path):
    records = [fail(ts=at(seconds=-1), temperature=60.0), fail(temperature=70.0), run()]
    feed_df = create_feed_df(
        spark, [(message_id, at(), record) for message_id, record in enumerate(records)]
    )
    windows_df = monitors.CategoryMonitor(spark, str(tmp_path)).catch_up(
        create_file_stream(feed_df, tmp_path)
    )
    expected = [
        (-24, 1, 60.0),
        (-18, 2, 65.0),
        (-12, 2, 65.0),
        (-6, 2, 65.0),
        (0, 1, 70.0),
    ]
    assert rows(
        windows_df, "window_start", "window_end", "failures", "avg_temperature"
    ) == [
        (at(hours=start), at(hours=start + 24), *metrics)
        for start, *metrics in expected
    ]


def test_batch_monitor_requires_ten_runs_and_z_score_above_threshold(spark, tmp_path):
    # The baseline failure rates are 0, 1/4 and 1/2, so their mean and standard deviation are both 1/4.
    baseline_df = create_log_df(
        spark,
        [
            record
            for failures in range(3)
            for record in runs(4, failures, batch_id=f"A{failures}")
        ],
    )
    records = [
        *runs(9, 9, batch_id="nine"),
        *runs(10, 10, batch_id="ten"),
        *runs(16, 14, batch_id="edge"),
    ]
    feed_df = create_feed_df(
        spark, [(message_id, at(), record) for message_id, record in enumerate(records)]
    )
    scores_df = monitors.BatchMonitor(spark, str(tmp_path), baseline_df).catch_up(
        create_file_stream(feed_df, tmp_path)
    )
    assert_same_rows(
        scores_df,
        [
            ("edge", 16, 14, 0.875, 2.5, False),
            ("nine", 9, 9, 1.0, 3.0, False),
            ("ten", 10, 10, 1.0, 3.0, True),
        ],
    )
