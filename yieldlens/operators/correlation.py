"""Correlation between readings and test failure."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline_outer, when

from yieldlens.functions.numeric import round_half_even
from yieldlens.functions.outcomes import is_failure
from yieldlens.functions.stats import correlation_p_value, pearson
from yieldlens.operators.reshaping import build_feature_structs, where_present
from yieldlens.schema import READING_COLUMNS

# A correlation is Strong or Moderate if its absolute value exceeds these thresholds, and Weak otherwise.
STRONG_CORRELATION_THRESHOLD = 0.3
MODERATE_CORRELATION_THRESHOLD = 0.1


def feature_correlations(
    log: DataFrame,
    features: Sequence[str] = READING_COLUMNS,
    by: Sequence[str] = (),
    min_rows: int = 10,
    alpha: float = 0.05,
) -> DataFrame:
    """Compute each reading's point-biserial correlation with failure, with its p-value and strength.

    Readings with fewer than ``min_rows`` values are excluded. If the reading or the outcome is constant,
    the correlation is null, not significant and Weak.
    """
    coefficients = (
        where_present(log, *by).groupBy(*by).agg(correlation_coefficients(features))
    )
    return describe_correlations(coefficients, by, min_rows, alpha)


def correlation_coefficients(features: Sequence[str] = READING_COLUMNS) -> Column:
    """Build the ``coefficients`` aggregate: an array of each reading's non-null count and Pearson r with failure."""
    outcome = is_failure().cast("double")

    def build_agg_exprs(feature: str) -> dict[str, Column]:
        return {"n": count(feature), "r": pearson(col(feature), outcome)}

    return build_feature_structs(features, build_agg_exprs).alias("coefficients")


def describe_correlations(
    coefficients: DataFrame,
    by: Sequence[str] = (),
    min_rows: int = 10,
    alpha: float = 0.05,
) -> DataFrame:
    """Explode the output of :func:`correlation_coefficients` into the rows of :func:`feature_correlations`."""
    r = col("r")
    strength = when(F.abs(r) > STRONG_CORRELATION_THRESHOLD, "Strong").when(
        F.abs(r) > MODERATE_CORRELATION_THRESHOLD, "Moderate"
    )
    return (
        coefficients.select(*by, inline_outer("coefficients"))
        .filter(col("n") >= min_rows)
        .withColumn("p_value", correlation_p_value(r, col("n")))
        .select(
            *by,
            "feature",
            "n",
            round_half_even(r, 4).alias("correlation"),
            "p_value",
            (col("p_value") < alpha).eqNullSafe(True).alias("significant"),
            strength.otherwise("Weak").alias("strength"),
        )
    )


def correlated_features(
    correlations: DataFrame,
    strengths: Sequence[str] = ("Strong", "Moderate"),
    always_include: Sequence[str] = ("temperature",),
) -> DataFrame:
    """Select the readings to monitor, by correlation strength or by name, and flag positive correlations."""
    selected_df = correlations.filter(
        col("strength").isin(list(strengths))
        | col("feature").isin(list(always_include))
    )
    return selected_df.drop("n", "p_value").withColumn(
        "is_positive", (col("correlation") > 0).eqNullSafe(True)
    )
