"""Tests for failure rates, error summaries and correlations on small logs."""

import math

import pytest
from pyspark.sql.functions import col

from tests.support import (
    assert_same_rows,
    duckdb_over,
    fail,
    create_log_df,
    rows,
    run,
    runs,
)
from yieldlens.frames import create_literal_df
from yieldlens.functions.bins import Bins
from yieldlens.functions.stats import correlation_p_value
from yieldlens.operators import correlation, errors, rates, segments, trends
from yieldlens.schema import MissingColumnsError
from yieldlens.sources.parquet import read_table


def test_rates_round_scaled_double_half_to_even(spark):
    log_df = create_log_df(
        spark,
        runs(32, 1, batch_id="A")
        + runs(4000, 23, batch_id="B")
        + runs(2, 2, batch_id=None),
    )
    assert rows(rates.failure_by_batch(log_df)) == [
        ("A", 32, 1, 3.12),
        ("B", 4000, 23, 0.57),
    ]


def test_preaggregated_counts_give_same_rates_as_log(spark):
    log_df = create_log_df(
        spark,
        runs(5, 2, test_name="A")
        + runs(3, 1, test_name=None)
        + runs(4, 0, batch_id="B2"),
    )
    assert rows(
        rates.failure_by_batch(
            rates.aggregate_failure_counts(log_df, "batch_id", "test_name")
        )
    ) == rows(rates.failure_by_batch(log_df))


def test_missing_result_and_count_columns_raises(spark):
    with pytest.raises(MissingColumnsError, match="result"):
        rates.failure_by_batch(create_log_df(spark, []).drop("result"))


def test_bins_exclude_lower_edge_and_include_upper_edge(spark):
    readings = [(20.0, 0.7), (30.0, 0.8), (120.0, 1.0), (120.1, 1.501)]
    binned_df = rates.bin_readings(
        create_log_df(spark, [run(temperature=t, voltage=v) for t, v in readings])
    )
    assert rows(binned_df, "temperature", "temperature_bin", "voltage_bin") == [
        (20.0, None, None),
        (30.0, "(20, 30]", "(0.7, 0.8]"),
        (120.0, "(110, 120]", "(0.9, 1.0]"),
        (120.1, None, None),
    ]


@pytest.mark.parametrize("edges", [[], [1], [1, 1], [2, 1], [0, math.nan]])
def test_bins_require_strictly_ascending_edges(edges):
    with pytest.raises(ValueError):
        Bins(edges)


def test_failure_rate_by_bin_supports_custom_schema_and_group_keys(spark):
    records = [
        ("a", 5.0, "bad"),
        ("a", 10.0, "ok"),
        ("b", math.nan, "ok"),
        ("c", 5.0, None),
        (None, 5.0, "ok"),
    ]
    parts_df = create_literal_df(
        spark, records, "line string, mass double, grade string"
    )
    log_df = rates.as_pass_fail(parts_df, col("grade") == "bad")
    columns = ("line", "bin_label", *rates.RATE_COLUMNS)
    assert rows(
        rates.failure_rate_by_bin(log_df, "mass", [0, 10, 20], by=["line"]), *columns
    ) == [
        ("a", "(0, 10]", 2, 1, 50.0),
        ("a", "(10, 20]", 0, 0, None),
        ("b", "(0, 10]", 0, 0, None),
        ("b", "(10, 20]", 0, 0, None),
    ]
    assert (
        rates.failure_rate_by_bin(
            log_df, "mass", [0, 10, 20], by=["line"], keep_empty=False
        ).count()
        == 1
    )


def test_as_pass_fail_maps_columns_to_log_schema(spark, data_dir):
    lineitem_df = read_table(spark, data_dir, "lineitem")
    log_df = rates.as_pass_fail(
        lineitem_df,
        col("l_returnflag") == "R",
        ts="l_shipdate",
        test_name="l_linestatus",
    )
    expected = duckdb_over(data_dir).sql(
        "SELECT l_linestatus, isoyear(l_shipdate), week(l_shipdate), count(*), count_if(l_returnflag = 'R') "
        "FROM lineitem GROUP BY ALL"
    )
    assert_same_rows(
        trends.weekly_rate_by_test(log_df, by_year=True).drop("failure_rate_pct"),
        expected.fetchall(),
    )


def test_unobserved_test_batch_pair_has_null_rate(spark):
    log_df = create_log_df(
        spark,
        [
            fail(test_name="A"),
            run(test_name="B", batch_id="B2"),
            run(test_name="C", batch_id=None),
        ],
    )
    assert rows(rates.failure_matrix(log_df)) == [
        ("A", "B1", 1, 1, 100.0),
        ("A", "B2", 0, 0, None),
        ("B", "B1", 0, 0, None),
        ("B", "B2", 1, 0, 0.0),
    ]
    assert rows(rates.failure_heatmap(log_df, ["B2", "B1"])) == [
        ("A", None, 100.0),
        ("B", 0.0, None),
    ]


def test_failure_matrix_is_complete_when_tests_span_multiple_blocks(spark):
    log_df = create_log_df(
        spark, [run(test_name=f"T{i}", batch_id=f"B{i % 3}") for i in range(2500)]
    )
    pairs = rows(rates.failure_matrix(log_df), "test_name", "batch_id")
    assert len(pairs) == len(set(pairs)) == 7500


def test_worst_test_is_ranked_by_rounded_rate(spark):
    log_df = create_log_df(
        spark,
        runs(3, 1, test_name="a")
        + runs(10000, 3333, test_name="Z")
        + runs(1, 1, test_name=None),
    )
    assert rows(rates.worst_test(log_df), "test_name") == [("Z",)]


def test_grid_cell_exactly_at_threshold_is_not_elevated(spark):
    log_df = create_log_df(
        spark, runs(2, 1, temperature=95.0) + runs(1, 0, temperature=0.0)
    )
    grid_df = rates.operating_window_grid(rates.bin_readings(log_df))
    assert rows(grid_df, "failure_rate_pct", "is_elevated") == [(50.0, False)]


def test_high_risk_segment_must_exceed_every_parent_segment(spark):
    failure_counts = {
        ("A", "B1"): 60,
        ("A", "B2"): 2,
        ("B", "B1"): 2,
        ("B", "B2"): 2,
        (None, "B1"): 2,
        ("B", None): 2,
    }
    log_df = create_log_df(
        spark,
        [
            r
            for (t, b), n in failure_counts.items()
            for r in runs(100, n, test_name=t, batch_id=b)
        ],
    )
    segments_df = segments.high_risk_segments(rates.bin_readings(log_df))
    assert rows(segments_df, *segments.ATTRIBUTES, "total") == [
        ("", "B1", "", "", 300),
        ("A", "", "", "", 200),
        ("A", "B1", "", "", 100),
    ]


def test_error_codes_are_matched_exactly(spark):
    codes = ["ERR_F01", "ERR_F02", "err_f01", "ERR_F01 ", ""]
    log_df = create_log_df(
        spark, [*[fail(error_code=code) for code in codes], run(error_code="ERR_F01")]
    )
    classified_df = errors.classify_failures(errors.extract_failures(log_df))
    summary_rows = rows(
        errors.category_summary(classified_df),
        "failure_category",
        "unique_error_codes",
        "share_pct",
    )
    assert summary_rows == [
        ("Overcurrent", 1, 20.0),
        ("Timing Failure", 1, 20.0),
        ("Unknown", 3, 60.0),
    ]
    assert (
        rows(errors.classify_runs(log_df, {}), "failure_category")
        == [(None,)] + [("Unknown",)] * 5
    )


def test_mean_readings_round_half_to_even(spark):
    readings = {
        "A": [(60.1, 1.001), (60.2, 1.002)],
        "B": [(60.2, 1.002), (60.3, 1.003)],
        None: [(1.0, 1.0)],
    }
    log_df = create_log_df(
        spark,
        [
            fail(test_name=k, temperature=t, voltage=v)
            for k in readings
            for t, v in readings[k]
        ],
    )
    summary_df = errors.error_summary(errors.classify_failures(log_df))
    assert rows(summary_df, "test_name", "avg_temperature", "avg_voltage") == [
        ("A", 60.2, 1.002),
        ("B", 60.2, 1.002),
    ]


def test_error_ranking_breaks_ties_by_name(spark):
    counts = {"b": 4, "a": 4, "": 1, "c": 1}
    classified_df = errors.classify_failures(
        create_log_df(
            spark, [fail(error_code=c) for c in counts for _ in range(counts[c])]
        )
    )
    top_errors_df = errors.top_errors(errors.error_summary(classified_df), k=3)
    assert rows(top_errors_df, "place", "label") == [
        (1, "a (Scan)"),
        (2, "b (Scan)"),
        (3, " (Scan)"),
    ]
    assert rows(
        errors.error_pareto(classified_df),
        "place",
        "error_code",
        "cumulative_pct",
        "is_major",
    ) == [
        (1, "a", 40.0, True),
        (2, "b", 80.0, True),
        (3, "", 90.0, False),
        (4, "c", 100.0, False),
    ]


@pytest.mark.parametrize(
    "failing, expected",
    [
        ({6, 7, 8, 9, 10}, (0.8704, 0.00105283, True, "Strong")),
        ({2, 4, 6, 8, 10}, (0.1741, 0.63053608, False, "Moderate")),
        ({1, 10}, (0.0, 1.0, False, "Weak")),
        (set(), (None, None, False, "Weak")),
    ],
)
def test_feature_correlations_at_minimum_sample_size(spark, failing, expected):
    log_df = create_log_df(
        spark,
        [(fail if x in failing else run)(temperature=float(x)) for x in range(1, 11)],
    )
    correlations_df = correlation.feature_correlations(
        log_df, ["temperature", "voltage"]
    )
    assert_same_rows(
        correlations_df,
        [("temperature", 10, *expected), ("voltage", 10, None, None, False, "Weak")],
        1e-5,
    )
    assert correlation.feature_correlations(log_df.limit(9)).count() == 0


def test_perfect_correlation_has_zero_p_value(spark):
    log_df = create_log_df(spark, runs(3, 3, voltage=0.7) + runs(8, 0, voltage=1.1))
    correlations_df = correlation.feature_correlations(log_df)
    assert rows(
        correlations_df.filter("feature = 'voltage'"), "correlation", "p_value"
    ) == [(-1.0, 0.0)]
    selected_features_df = correlation.correlated_features(correlations_df)
    assert rows(selected_features_df, "feature", "is_positive") == [
        ("temperature", False),
        ("voltage", False),
    ]


@pytest.mark.parametrize("n", [9_000_000, 11_000_000, 10**12])
def test_p_values_match_normal_approximation_for_large_samples(spark, n):
    z_scores = [0.1, 1.96, 6.0]
    input_df = create_literal_df(
        spark,
        [(z, z / math.sqrt(n), n) for z in z_scores],
        "z double, r double, n bigint",
    )
    p_values_df = input_df.select(
        "z", correlation_p_value(col("r"), col("n")).alias("p")
    )
    assert_same_rows(
        p_values_df, [(z, math.erfc(z / math.sqrt(2))) for z in z_scores], 1e-4
    )
