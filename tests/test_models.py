"""Test that the models converge to their optimum or outperform a simple baseline on held-out data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tests.support import (
    assert_same_rows,
    at,
    fail,
    create_log_df,
    rows,
    run,
    runs,
    run_reference_sql,
)
from yieldlens.models import clusters, forecast, odds, thresholds
from yieldlens.models.categories import CategoryModel
from yieldlens.models.logistic import fit_logistic
from yieldlens.models.risk import RiskModel
from yieldlens.operators.errors import classify_failures
from yieldlens.queries import learning
from yieldlens.schema import CONDITION_COLUMNS


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def sample(request, data_root):
    """Return a sample data directory and its clean log, computed by DuckDB, as a pandas DataFrame."""
    sample_dir = str(data_root / request.param)
    log_pdf = run_reference_sql("clean_logs", sample_dir).df()
    return sample_dir, log_pdf.assign(failed=(log_pdf.result == "FAIL").astype(int))


def standardize_conditions(
    pdf: pd.DataFrame, reference_pdf: pd.DataFrame
) -> np.ndarray:
    conditions = reference_pdf[list(CONDITION_COLUMNS)]
    scale = conditions.std().where(conditions.nunique() > 1)
    return (
        ((pdf[list(CONDITION_COLUMNS)] - conditions.mean()) / scale)
        .fillna(0)
        .to_numpy()
    )


def assert_odds_model_converged(model_df, log_pdf: pd.DataFrame) -> None:
    """Assert that the Newton step is near zero, as it must be at the optimum of a convex loss."""
    runs_by_test = {
        name: group
        for name, group in log_pdf.groupby("test_name")
        if 10 <= group.failed.sum() <= len(group) - 10
    }
    model_rows = rows(model_df)
    assert [row[:3] for row in model_rows] == [
        (name, len(group), group.failed.sum()) for name, group in runs_by_test.items()
    ]
    for name, total, _, *coefficients in model_rows:
        design = np.column_stack(
            [
                np.ones(total),
                standardize_conditions(runs_by_test[name], runs_by_test[name]),
            ]
        )
        risk = np.exp(-np.logaddexp(0, -design @ coefficients))
        ridge = np.diag([0, 1, 1, 1])
        gradient = design.T @ (risk - runs_by_test[name].failed) + ridge @ coefficients
        assert (
            np.abs(
                np.linalg.solve(
                    (design.T * risk * (1 - risk)) @ design + ridge, gradient
                )
            ).max()
            < 1e-3
        )


def test_odds_model_converges_on_sample_data(spark, sample):
    sample_dir, log_pdf = sample
    assert_odds_model_converged(learning.failure_odds_model(spark, sample_dir), log_pdf)


def test_odds_model_converges_with_separable_constant_and_extreme_readings(spark):
    records = [
        (fail if i > 2900 else run)(test_name="separable", temperature=i / 30)
        for i in range(3000)
    ]
    records += (
        runs(40, 10, test_name="constant")
        + runs(40, 9, test_name="few")
        + runs(40, 20, test_name=None)
    )
    records += runs(5000, 10, test_name="extreme") + runs(
        3, 3, test_name="extreme", voltage=2.0, frequency=5.0
    )
    log_pdf = pd.DataFrame(records).assign(
        failed=lambda pdf: (pdf.result == "FAIL").astype(int)
    )
    assert_odds_model_converged(
        odds.failure_odds_model(create_log_df(spark, records)), log_pdf
    )


def test_risk_model_outperforms_per_test_failure_rate_baseline(spark, sample):
    sample_dir, log_pdf = sample
    scored_pdf = learning.failure_risk_scores(spark, sample_dir).toPandas()
    assert sorted(scored_pdf.message_id) == sorted(
        run_reference_sql("clean_feed", sample_dir).df().message_id
    )
    assert scored_pdf.risk.between(0, 1).all()
    failed = scored_pdf.result == "FAIL"
    baseline = scored_pdf.test_name.map(
        log_pdf.groupby("test_name").failed.mean()
    ).fillna(log_pdf.failed.mean())
    # ROC AUC increases with the mean rank of the failures, so comparing mean ranks compares AUC.
    assert scored_pdf.risk.rank()[failed].mean() > baseline.rank()[failed].mean()
    assert ((scored_pdf.risk - failed) ** 2).mean() < ((baseline - failed) ** 2).mean()


def test_risk_model_handles_unseen_tests_and_training_data_without_failures(spark):
    unseen_df = create_log_df(
        spark,
        [
            run(test_name=name, temperature=t)
            for name in (None, "new")
            for t in (50.0, 110.0)
        ],
    )
    train_df = create_log_df(
        spark, runs(200, 2, temperature=50.0) + runs(200, 100, temperature=110.0)
    )
    scored_df = RiskModel.fit(train_df).score(unseen_df)
    cool_risk, other_cool_risk, hot_risk, other_hot_risk = (
        risk for _, risk in rows(scored_df, "temperature", "risk")
    )
    assert (
        cool_risk == other_cool_risk < 0.05 and 0.4 < hot_risk == other_hot_risk < 0.6
    )
    for records in ([], runs(20, 0)):
        assert (
            rows(RiskModel.fit(create_log_df(spark, records)).score(unseen_df), "risk")
            == [(0.0,)] * 4
        )


def test_category_model_outperforms_per_test_majority_class_baseline(spark, sample):
    sample_dir, _ = sample
    train_pdf = (
        run_reference_sql("error_analysis", sample_dir)
        .df()
        .query("failure_category != 'Unknown'")
    )
    stream_failures_pdf = (
        run_reference_sql("stream_clean_logs", sample_dir)
        .df()
        .query("result == 'FAIL'")
    )
    predictions_pdf = learning.suggest_failure_category(spark, sample_dir).toPandas()
    assert (
        len(predictions_pdf)
        == len(stream_failures_pdf)
        == len(matched_pdf := stream_failures_pdf.merge(predictions_pdf))
    )
    labeled_pdf = matched_pdf.query("failure_category != 'Unknown'")
    baseline = labeled_pdf.test_name.map(
        train_pdf.groupby("test_name").failure_category.agg(lambda c: c.mode()[0])
    )
    accuracy = (labeled_pdf.suggested_category == labeled_pdf.failure_category).mean()
    assert accuracy >= (baseline == labeled_pdf.failure_category).mean() + 0.05


def test_category_model_only_suggests_categories_seen_in_training(spark):
    unseen_df = create_log_df(
        spark,
        [
            fail(test_name=None, temperature=118.0),
            fail(test_name="new", execution_time=0.0),
        ],
    )
    train_records = [
        fail(error_code="ERR_B01", temperature=120.0),
        fail(error_code="ERR_T01"),
        fail(error_code="?"),
    ]
    model = CategoryModel.fit(classify_failures(create_log_df(spark, train_records)))
    assert rows(model.suggest(unseen_df), "test_name", "suggested_category") == [
        (None, "Thermal Issue"),
        ("new", "Timing Failure"),
    ]
    model_without_labels = CategoryModel.fit(
        classify_failures(create_log_df(spark, train_records[2:]))
    )
    assert rows(model_without_labels.suggest(unseen_df), "suggested_category") == [
        (None,),
        (None,),
    ]


def test_rules_partition_runs_and_outperform_single_temperature_threshold(
    spark, sample
):
    sample_dir, log_pdf = sample
    rules_pdf = (
        learning.failure_condition_rules(spark, sample_dir)
        .toPandas()
        .sort_values("rule_no")
    )
    assert list(rules_pdf.rule_no) == list(range(1, 9))
    assert (rules_pdf.failures / rules_pdf.total).is_monotonic_decreasing
    match_counts = 0
    for _, rule in rules_pdf.iterrows():
        out_of_bounds = [
            (log_pdf[c] <= rule[f"{c}_lo"]) | (log_pdf[c] > rule[f"{c}_hi"])
            for c in CONDITION_COLUMNS
        ]
        matches_rule = ~np.any(out_of_bounds, axis=0)
        assert (matches_rule.sum(), log_pdf.failed[matches_rule].sum()) == (
            rule.total,
            rule.failures,
        )
        match_counts += matches_rule
    assert (match_counts == 1).all()
    impurity = (rules_pdf.failures * (1 - rules_pdf.failures / rules_pdf.total)).sum()
    for threshold in range(-40, 150, 10):
        baseline = log_pdf.failed.groupby(log_pdf.temperature > threshold).transform(
            "mean"
        )
        assert impurity < ((log_pdf.failed - baseline) ** 2).sum()


def test_rules_stop_splitting_when_no_split_reduces_impurity(spark):
    separable_df = create_log_df(
        spark,
        runs(5, 5, voltage=1.1) + runs(7, 0, voltage=1.101) + runs(1, 0, voltage=1.3),
    )
    rules_df = thresholds.failure_condition_rules(separable_df)
    assert rows(rules_df, "rule_no", "voltage_lo", "voltage_hi", "total") == [
        (1, None, 1.1, 5),
        (2, 1.1, None, 8),
    ]
    assert rows(
        thresholds.failure_condition_rules(create_log_df(spark, runs(3, 1)))
    ) == [(1, *[None] * 6, 3, 1)]


def test_threshold_requires_higher_failure_rate_above_it_and_breaks_ties_by_lowest_value(
    spark,
):
    failure_counts = {"tie": (0, 5, 10), "falling": (9, 5, 1), "flat": (5, 5, 5)}
    records = [
        record
        for name, counts in failure_counts.items()
        for temperature, n in zip((50.0, 60.0, 70.0), counts)
        for record in runs(10, n, test_name=name, temperature=temperature)
    ]
    assert rows(thresholds.temperature_threshold(create_log_df(spark, records))) == [
        ("tie", 50.0, 10, 0, 20, 15)
    ]


def test_clusters_converge_with_low_inertia(spark, sample):
    sample_dir, log_pdf = sample
    failures_pdf = log_pdf[log_pdf.failed == 1]
    clusters_pdf = (
        learning.failure_mode_clusters(spark, sample_dir)
        .toPandas()
        .sort_values("cluster_no")
    )
    assert (
        list(clusters_pdf.cluster_no) == [1, 2, 3, 4]
        and clusters_pdf.failures.is_monotonic_decreasing
    )
    points = standardize_conditions(failures_pdf, failures_pdf)
    centroids = standardize_conditions(clusters_pdf, failures_pdf)
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    for index, centroid in enumerate(centroids):
        members = points[squared_distances.argmin(axis=1) == index]
        assert len(members) == clusters_pdf.failures.iloc[index]
        assert np.linalg.norm(members.mean(axis=0) - centroid) <= 0.05
    assert squared_distances.min(axis=1).sum() <= 0.6 * (points**2).sum()


def test_cluster_count_is_min_of_k_and_distinct_points(spark):
    two_points_df = create_log_df(spark, runs(9, 3, temperature=90.0) + runs(2, 2))
    assert rows(clusters.failure_mode_clusters(two_points_df)) == [
        (1, 90.0, 1.05, 2.4, 3),
        (2, 65.0, 1.05, 2.4, 2),
    ]
    five_points_df = create_log_df(
        spark,
        runs(3000, 3000) + [fail(temperature=t) for t in (65.1, 65.2, 65.3, 150.0)],
    )
    sizes = [
        size
        for (size,) in rows(clusters.failure_mode_clusters(five_points_df), "failures")
    ]
    assert len(sizes) == 4 and min(sizes) >= 1 and sum(sizes) == 3004


def test_forecast_outperforms_trailing_two_week_baseline(spark, sample):
    sample_dir, log_pdf = sample
    daily_counts = (
        log_pdf.groupby(["test_name", log_pdf.ts.dt.normalize()])
        .failed.agg(["size", "sum"])
        .reset_index()
    )
    is_train = daily_counts.ts <= log_pdf.ts.max().normalize() - pd.Timedelta(days=14)
    recent_counts = (
        daily_counts[is_train]
        .groupby("test_name")
        .tail(14)
        .groupby("test_name")[["size", "sum"]]
        .sum()
    )
    forecast_pdf = learning.failure_rate_forecast(spark, sample_dir).toPandas()
    assert (
        len(forecast_pdf) == 14 * len(recent_counts)
        and forecast_pdf.forecast_pct.between(0, 100).all()
    )
    assert (forecast_pdf.total.sum(), forecast_pdf.failures.sum()) == tuple(
        daily_counts[~is_train][["size", "sum"]].sum()
    )

    def total_absolute_error(rate: pd.Series) -> float:
        return (rate * forecast_pdf.total - forecast_pdf.failures).abs().sum()

    assert total_absolute_error(forecast_pdf.forecast_pct / 100) < total_absolute_error(
        forecast_pdf.test_name.map(recent_counts["sum"] / recent_counts["size"])
    )


def test_forecast_ignores_outlier_days_and_held_out_days(spark):
    log_df = create_log_df(
        spark,
        [
            r
            for day in range(30)
            for r in runs(100, 60 if day == 13 else 5, ts=at(days=day))
        ],
    )
    forecast_df = forecast.failure_rate_forecast(log_df)
    assert all(
        pct == pytest.approx(5, abs=0.1) for (pct,) in rows(forecast_df, "forecast_pct")
    )
    altered_holdout_df = log_df.withColumn(
        "result", when(F.day("ts") > 16, "FAIL").otherwise(col("result"))
    )
    assert_same_rows(
        forecast.failure_rate_forecast(altered_holdout_df).drop("failures"),
        forecast_df.drop("failures"),
    )
    future_df = forecast.failure_rate_forecast(log_df, horizon_days=2, held_out_days=0)
    assert rows(future_df, "date", "total") == [
        (at(days=30).date(), 0),
        (at(days=31).date(), 0),
    ]


def test_fit_raises_on_non_convergence(spark):
    with pytest.raises(RuntimeError, match="did not converge"):
        fit_logistic(
            np.ones((1, 1)),
            np.array([100]),
            np.array([1]),
            np.zeros(1),
            np.zeros(1),
            max_steps=2,
        )
    failures_df = create_log_df(
        spark, [fail(temperature=float(degrees)) for degrees in range(100)]
    )
    with pytest.raises(RuntimeError, match="did not converge"):
        clusters.failure_mode_clusters(failures_df, max_iterations=1)
