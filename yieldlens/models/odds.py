"""How temperature, voltage and frequency together change the odds of failure, test by test."""

from collections.abc import Iterator, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    avg,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log1p,
    rint,
    struct,
    try_divide,
    zeroifnull,
)

from yieldlens.frames import union_all
from yieldlens.functions.outcomes import is_failure
from yieldlens.functions.stats import sample_stddev, sigmoid
from yieldlens.models.logistic import fit_logistic
from yieldlens.operators.joins import join_lookup
from yieldlens.operators.reshaping import where_present
from yieldlens.schema import CONDITION_COLUMNS
from yieldlens.storage.scratch import materialize

# Grid cells are a sixth of a standard deviation wide at the mean and widen toward the tails.
_CELLS_PER_STDDEV = 6

# Newton's method converges quadratically, so the remaining error is about the square of the last step.
_STEP_TOLERANCE = 0.01
_MAX_ITERATIONS = 100


def failure_odds_model(
    log_df: DataFrame,
    features: Sequence[str] = CONDITION_COLUMNS,
    ridge: float = 1.0,
    min_class_count: int = 10,
) -> DataFrame:
    """Fit a ridge logistic regression for each test with at least ``min_class_count`` failures and as many passes.

    Each coefficient is the change in the log-odds of failure per standard deviation of its feature within that
    test. All tests are fitted in the same scans: an approximate fit on binned counts provides a warm start, which
    is then refined by Newton steps on the individual runs. One or two steps are usually enough.
    """
    penalty = np.array([0.0, *[ridge] * len(features)])
    label = is_failure().cast("int").alias("failed")
    runs_df = materialize(
        where_present(log_df, "test_name").select("test_name", label, *features)
    )
    stats_df = materialize(
        runs_df.groupBy("test_name")
        .agg(
            count("*").alias("total"),
            F.sum("failed").alias("failures"),
            struct(*[avg(name).alias(name) for name in features]).alias("mean"),
            struct(*[sample_stddev(name).alias(name) for name in features]).alias(
                "scale"
            ),
        )
        .where(least("failures", col("total") - col("failures")) >= min_class_count)
    )
    z_scores = [
        zeroifnull(try_divide(col(f) - col("mean")[f], col("scale")[f])).alias(f)
        for f in features
    ]
    scaled_df = join_lookup(runs_df, stats_df, ["test_name"]).select(
        "test_name", "failed", *z_scores
    )

    fitted_df = _refine_coefficients(
        scaled_df, _fit_on_grid(scaled_df, features, penalty), features, penalty
    )
    coef_names = ["intercept", *[f"{feature}_coef" for feature in features]]
    coef_cols = [
        col("trial")[index].alias(name) for index, name in enumerate(coef_names)
    ]
    return stats_df.join(fitted_df, "test_name").select(
        "test_name", "total", "failures", *coef_cols
    )


def _fit_on_grid(
    runs_df: DataFrame, features: Sequence[str], penalty: np.ndarray
) -> DataFrame:
    """Fit each test's initial ``trial`` coefficients, approximating each run by the centroid of its grid cell."""

    def fit_group(key: tuple, cells_pdf: pd.DataFrame) -> pd.DataFrame:
        design_matrix = np.column_stack(
            [np.ones(len(cells_pdf)), cells_pdf[list(features)]]
        )
        total = cells_pdf["total"].to_numpy()
        coefs = fit_logistic(
            design_matrix,
            total,
            total * cells_pdf["failed"].to_numpy(),
            penalty,
            np.zeros(len(penalty)),
        )
        return pd.DataFrame([(*key, coefs)])

    cell_cols = [
        rint(asinh(name) * _CELLS_PER_STDDEV).alias(f"{name}_cell") for name in features
    ]
    return (
        runs_df.groupBy("test_name", "failed", *cell_cols)
        .agg(count("*").alias("total"), *[avg(name).alias(name) for name in features])
        .groupBy("test_name")
        .applyInPandas(fit_group, "test_name string, trial array<double>")
    )


def _refine_coefficients(
    runs_df: DataFrame,
    initial_df: DataFrame,
    features: Sequence[str],
    penalty: np.ndarray,
) -> DataFrame:
    """Run Newton iterations until every test converges, halving any step that increases the loss."""

    def update_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(
                [_newton_update(row, penalty) for row in batch.itertuples()]
            )

    schema = "test_name string, trial array<double>, best array<double>, best_loss double, is_final boolean"
    pending_df = materialize(
        initial_df.withColumns({"best": col("trial"), "best_loss": lit(float("inf"))})
    )
    converged_dfs = []
    for _ in range(_MAX_ITERATIONS):
        derivatives_df = _loss_and_derivatives(
            join_lookup(runs_df, pending_df, ["test_name"]), features
        )
        state_df = materialize(
            derivatives_df.join(pending_df, "test_name").mapInPandas(
                update_batches, schema
            )
        )
        converged_dfs.append(state_df.where("is_final"))
        pending_df = state_df.where("NOT is_final")
        if pending_df.isEmpty():
            return union_all(converged_dfs)
    raise RuntimeError(f"the odds model did not converge in {_MAX_ITERATIONS} passes")


def _loss_and_derivatives(runs_df: DataFrame, features: Sequence[str]) -> DataFrame:
    design_cols = [lit(1.0), *map(col, features)]
    log_odds = col("log_odds")
    risk = col("risk")
    failed = col("failed")
    loss = (
        greatest(log_odds, lit(0.0)) + log1p(exp(-F.abs(log_odds))) - failed * log_odds
    )
    residual = risk - failed
    weight = risk * (1 - risk)
    return (
        runs_df.withColumn(
            "log_odds",
            sum(col("trial")[index] * x for index, x in enumerate(design_cols)),
        )
        .withColumn("risk", sigmoid(log_odds))
        .groupBy("test_name")
        .agg(
            F.sum(loss).alias("loss"),
            array(*[F.sum(residual * x) for x in design_cols]).alias("gradient"),
            array(
                *[
                    F.sum(weight * (x * y))
                    for x, y in combinations_with_replacement(design_cols, 2)
                ]
            ).alias("upper"),
        )
    )


def _newton_update(row, penalty: np.ndarray) -> tuple:
    loss = row.loss + penalty @ row.trial**2 / 2
    if loss > row.best_loss:
        return row.test_name, (row.trial + row.best) / 2, row.best, row.best_loss, False
    upper_triangle = np.zeros((len(penalty), len(penalty)))
    upper_triangle[np.triu_indices_from(upper_triangle)] = row.upper
    hessian = upper_triangle + np.triu(upper_triangle, 1).T + np.diag(penalty)
    step = np.linalg.solve(hessian, row.gradient + penalty * row.trial)
    return (
        row.test_name,
        row.trial - step,
        row.trial,
        loss,
        np.abs(step).max() < _STEP_TOLERANCE,
    )
