"""Test the iterative analyses against brute-force implementations on sample, edge-case and empty logs."""

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import (
    DEFAULT_RUN,
    assert_same_rows,
    at,
    fail,
    create_log_df,
    rows,
    run,
    runs,
    setting,
)
from yieldlens.operators import batches, changepoints, clipping, coverage
from yieldlens.operators.joins import MAX_BROADCAST_BYTES_KEY
from yieldlens.queries.inputs import load_clean_log
from yieldlens.schema import READING_COLUMNS
from yieldlens.storage.scratch import materialize

EDGE_CASE_LOG = [
    *[
        r
        for i in range(30)
        for r in runs(10, 0, batch_id=f"B{i}", device_id=f"D{i}", ts=at(days=i))
    ],
    *runs(10, 10, batch_id="gross", test_name="scan", ts=at(days=40)),
    *runs(10, 1, batch_id="mild", test_name="Scan ", device_id="D2", ts=at(days=41)),
    *runs(12, 2, batch_id=None, test_name="Scan", device_id=None),
    *runs(12, 0, test_name=None),
    *[run(temperature=t, execution_time=t * t / 3) for t in (66.0, 70.0, 90.0, 150.0)],
]


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def logs(request, spark, data_dir, archive):
    """Return the same clean log as a Spark DataFrame and a pandas DataFrame."""
    if request.param == "sample":
        log_df = materialize(load_clean_log(spark, data_dir))
        log_pdf = archive
    else:
        records = EDGE_CASE_LOG if request.param == "odd" else []
        log_df = create_log_df(spark, records)
        log_pdf = pd.DataFrame(records, columns=list(DEFAULT_RUN))
    return log_df, log_pdf.assign(failed=log_pdf.result == "FAIL")


@pytest.mark.parametrize("max_values_per_task", [clipping.MAX_VALUES_PER_TASK, 1])
def test_batch_screening(logs, max_values_per_task):
    log_df, log_pdf = logs
    remaining = log_pdf.groupby("batch_id").failed.agg(["size", "sum", "mean"])
    expected, iteration = [], 0
    while len(remaining):
        iteration += 1
        rates = remaining["mean"]
        z_scores = (rates - rates.mean()) / (
            rates.std() if rates.nunique() > 1 else math.nan
        )
        is_outlier = z_scores.abs() > 2.5
        for batch_id, *stats in remaining[is_outlier | ~is_outlier.any()].itertuples():
            z_score = (
                None if math.isnan(z_scores[batch_id]) else round(z_scores[batch_id], 3)
            )
            expected.append(
                (batch_id, *stats, iteration if is_outlier.any() else None, z_score)
            )
        remaining = remaining[~is_outlier & is_outlier.any()]
    assert_same_rows(
        clipping.iterative_batch_screening(
            log_df, max_values_per_task=max_values_per_task
        ),
        expected,
    )


@pytest.mark.parametrize("max_values_per_task", [clipping.MAX_VALUES_PER_TASK, 300, 0])
def test_sigma_clipped_limits(logs, max_values_per_task):
    log_df, log_pdf = logs
    expected = []
    for test_name, passing_runs in log_pdf[~log_pdf.failed].groupby("test_name"):
        for feature in READING_COLUMNS if len(passing_runs) >= 10 else ():
            inliers, clip_iterations = passing_runs[feature], 0
            while (
                inliers.nunique() > 1
                and (
                    is_outlier := (inliers - inliers.mean()).abs() > 3 * inliers.std()
                ).any()
            ):
                inliers, clip_iterations = inliers[~is_outlier], clip_iterations + 1
            limits = (inliers.mean() + k * inliers.std() for k in (0, -3, 3))
            expected.append(
                (
                    test_name,
                    feature,
                    len(passing_runs),
                    len(inliers),
                    clip_iterations,
                    *limits,
                )
            )
    assert_same_rows(
        clipping.sigma_clipped_limits(log_df, max_values_per_task=max_values_per_task),
        expected,
    )


@pytest.mark.parametrize("iterations, max_broadcast_bytes", [(10, "1000000"), (3, "0")])
def test_batch_and_test_effects(logs, iterations, max_broadcast_bytes):
    log_df, log_pdf = logs
    log_pdf = log_pdf.dropna(subset=["batch_id", "test_name"]).assign(weight=1.0)
    effects = {}
    for factor, key in [("test", "test_name"), ("batch", "batch_id")] * iterations:
        sums = log_pdf.groupby(key).agg(
            total=("failed", "size"),
            failures=("failed", "sum"),
            effect=("weight", "sum"),
        )
        effects[factor] = sums.assign(effect=(sums.failures / sums.effect).fillna(0.0))
        log_pdf["weight"] = log_pdf[key].map(effects[factor].effect)
    expected = [
        (factor, *row)
        for factor, effects_pdf in effects.items()
        for row in effects_pdf.itertuples()
    ]
    with setting(log_df.sparkSession, MAX_BROADCAST_BYTES_KEY, max_broadcast_bytes):
        assert_same_rows(batches.batch_test_effects(log_df, iterations), expected)


def test_changepoints(logs):
    log_df, log_pdf = logs

    def sum_counts(days):
        return sum(day[1] for day in days), sum(day[2] for day in days)

    def log_likelihood(days):
        total, failures = sum_counts(days)
        return sum(
            count * math.log(count / total)
            for count in (failures, total - failures)
            if count
        )

    def find_segments(days):
        gains = {
            split: log_likelihood(days[:split])
            + log_likelihood(days[split:])
            - log_likelihood(days)
            for split in range(7, len(days) - 6)
        }
        if gains and gains[split := max(gains, key=gains.get)] > math.log(len(log_pdf)):
            return find_segments(days[:split]) + find_segments(days[split:])
        total, failures = sum_counts(days)
        return (
            [(days[0][0], days[-1][0], total, failures, failures / total * 100)]
            if days
            else []
        )

    daily_counts = log_pdf.groupby(pd.to_datetime(log_pdf.ts).dt.date).failed.agg(
        ["size", "sum"]
    )
    assert_same_rows(
        changepoints.failure_rate_changepoints(log_df),
        find_segments(list(daily_counts.itertuples())),
    )


def test_changepoints_by_test_detect_injected_rate_shift(spark):
    shifted_runs = [
        r
        for day in range(20)
        for r in runs(40, 20 if day >= 12 else 1, ts=at(days=day))
    ]
    steady_runs = [
        r for day in range(20) for r in runs(40, 4, ts=at(days=day), test_name="Steady")
    ]
    segments_df = changepoints.failure_rate_changepoints(
        create_log_df(spark, shifted_runs + steady_runs), by=["test_name"]
    )
    assert rows(segments_df.select("test_name", F.day("first_date"))) == [
        ("Scan", 1),
        ("Scan", 13),
        ("Steady", 1),
    ]


def test_greedy_test_order(logs):
    log_df, log_pdf = logs
    uncovered = log_pdf[log_pdf.failed].dropna(subset=["device_id", "test_name"])
    failed_device_count = uncovered.device_id.nunique()
    covered_count = 0
    expected = []
    while len(uncovered):
        device_counts = uncovered.groupby("test_name").device_id.nunique()
        covered_count += device_counts.max()
        expected.append(
            (
                len(expected) + 1,
                device_counts.idxmax(),
                device_counts.max(),
                covered_count,
                covered_count / failed_device_count * 100,
            )
        )
        uncovered = uncovered[
            ~uncovered.device_id.isin(
                uncovered.device_id[uncovered.test_name == device_counts.idxmax()]
            )
        ]
    assert_same_rows(coverage.greedy_test_order(log_df), expected)


def test_greedy_test_order_excludes_redundant_tests(spark):
    failed_devices = {"wide": "abc", "inside": "ab", "Z": "d", "a": "d"}
    log_df = create_log_df(
        spark,
        [
            fail(test_name=test, device_id=d)
            for test in failed_devices
            for d in failed_devices[test]
        ],
    )
    assert rows(coverage.greedy_test_order(log_df)) == [
        (1, "wide", 3, 3, 75.0),
        (2, "Z", 1, 4, 100.0),
    ]
