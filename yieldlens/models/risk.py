"""Predict a run's failure probability using only features known before it starts."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    expr,
    floor,
    lit,
    when,
)

from yieldlens.functions.numeric import round_half_even
from yieldlens.functions.stats import sigmoid
from yieldlens.models.logistic import fit_logistic
from yieldlens.operators.joins import join_lookup
from yieldlens.operators.rates import aggregate_failure_counts
from yieldlens.operators.reshaping import where_present, with_summary
from yieldlens.schema import ROLLUP_VALUE
from yieldlens.storage.scratch import materialize

# Spline knots. The log-odds are piecewise linear in each condition and constant beyond the outermost knots.
KNOTS = {
    "temperature": (-40, 20, 60, 80, 90, 100, 120, 150),
    "voltage": (0.7, 0.85, 0.95, 1.1, 1.3, 1.5),
    "frequency": (1.5, 2.6, 3.2, 4.0),
}

# Bin widths of the grid of counts the model is trained on. The conditions' valid ranges bound the grid size.
GRID_STEPS = {"temperature": 5.0, "voltage": 0.05, "frequency": 0.2}

# L2 penalties. Pooled coefficients are shrunk toward zero, and per-test coefficients toward the pooled ones.
_POOLED_RIDGE = 1.0
_TEST_RIDGE = 10.0
_INTERCEPT_RIDGE = 0.5


@dataclass(frozen=True)
class RiskModel:
    """Per-test additive logistic model, with shrinkage toward the pooled model for tests with few runs.

    ``coefficients`` has one row per test, plus a row keyed by ``''`` for the pooled model, which is also the
    fallback for null or unseen test names. Save this DataFrame to persist the model.
    """

    coefficients: DataFrame

    @classmethod
    def fit(cls, log_df: DataFrame) -> "RiskModel":
        """Fit the model in a single pass over a cleaned log."""
        bin_centers = [
            ((floor(col(name) / step) + 0.5) * step).alias(name)
            for name, step in GRID_STEPS.items()
        ]
        cells_df = materialize(
            aggregate_failure_counts(log_df, "test_name", *bin_centers)
        )
        pooled_cells_df = aggregate_failure_counts(
            cells_df, lit(ROLLUP_VALUE).alias("test_name"), *GRID_STEPS
        )
        zero_prior = array_repeat(lit(0.0), len(_spline_basis()))
        pooled_df = materialize(
            _fit_per_test(
                pooled_cells_df.withColumn("prior", zero_prior), _POOLED_RIDGE
            )
        )
        test_cells_df = with_summary(
            where_present(cells_df, "test_name"),
            pooled_df.select(col("weights").alias("prior")),
        )
        return cls(
            materialize(
                pooled_df.unionByName(_fit_per_test(test_cells_df, _TEST_RIDGE))
            )
        )

    def score(self, runs_df: DataFrame) -> DataFrame:
        """Add the predicted failure probability as ``risk``, which is 0 if the training data had no failures."""
        pooled_df = self.coefficients.where(
            col("test_name") == ROLLUP_VALUE
        ).selectExpr("weights AS _pooled", "failures > 0 AS _saw_failures")
        per_test_df = self.coefficients.selectExpr("test_name", "weights AS _own")
        weights = coalesce("_own", "_pooled")
        log_odds = sum(
            weights[index] * term for index, term in enumerate(_spline_basis())
        )
        risk = when(
            col("_saw_failures"), round_half_even(sigmoid(log_odds), 8)
        ).otherwise(0.0)
        joined_df = with_summary(
            join_lookup(runs_df, per_test_df, ["test_name"], "left"), pooled_df
        )
        return joined_df.select(*runs_df.columns, risk.alias("risk"))


def _spline_basis() -> list[Column]:
    """Return the linear spline basis: an intercept and a ramp from 0 to 1 for each interval between adjacent knots."""
    ramps = [
        expr(f"least(greatest(({name} - {lo}D) / {hi - lo}D, 0D), 1D)")
        for name, knots in KNOTS.items()
        for lo, hi in zip(knots, knots[1:])
    ]
    return [lit(1.0), *ramps]


def _fit_per_test(cells_df: DataFrame, ridge: float) -> DataFrame:
    def fit_group(key: tuple, cells_pdf: pd.DataFrame) -> pd.DataFrame:
        cells_pdf = cells_pdf.sort_values(list(GRID_STEPS))
        prior = cells_pdf["prior"].iloc[0]
        penalty = np.array([_INTERCEPT_RIDGE, *[ridge] * (len(prior) - 1)])
        total = cells_pdf["total"].to_numpy()
        failures = cells_pdf["failures"].to_numpy()
        weights = fit_logistic(
            np.stack(cells_pdf["terms"]), total, failures, penalty, prior
        )
        return pd.DataFrame([(*key, failures.sum(), weights)])

    return (
        cells_df.withColumn("terms", array(*_spline_basis()))
        .groupBy("test_name")
        .applyInPandas(
            fit_group, "test_name string, failures bigint, weights array<double>"
        )
    )
