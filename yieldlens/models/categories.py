"""Predict a category for failures whose error code is missing or unrecognized."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    col,
    collect_list,
    count,
    explode,
    lit,
    log,
    log1p,
    map_from_entries,
    map_values,
    struct,
    transform_values,
    try_element_at,
    var_pop,
    zeroifnull,
)

from yieldlens.defaults import UNKNOWN_CATEGORY
from yieldlens.operators.joins import join_lookup
from yieldlens.operators.reshaping import where_present, with_summary
from yieldlens.schema import ROLLUP_VALUE, READING_COLUMNS
from yieldlens.storage.scratch import materialize

# Shrinkage strength: the failure count at which a test's category profile has the same weight as the pooled profile.
_PROFILE_WEIGHT = 20

# Pseudocount, split by the pooled category shares, that gives every category a nonzero prior in every test.
_PRIOR_FAILURES = 2

_MIN_VARIANCE = 1e-6


@dataclass(frozen=True)
class CategoryModel:
    """Per-test Gaussian naive Bayes classifier, with shrinkage toward pooled statistics for tests with few failures.

    ``profiles`` has one row per test, plus a pooled row keyed by ``''``. Each row maps every category to its count
    and the mean and variance of each reading. Save this DataFrame to persist the model.
    """

    profiles: DataFrame

    @classmethod
    def fit(cls, classified_df: DataFrame) -> "CategoryModel":
        """Fit the model in a single aggregation over the classified failures that have a known category."""
        stat_exprs = {
            f"{name}_mean": avg(_scale_reading(name)) for name in READING_COLUMNS
        }
        stat_exprs |= {
            f"{name}_variance": var_pop(_scale_reading(name))
            for name in READING_COLUMNS
        }
        share = col("n") / F.sum("n").over(Window.partitionBy("test_name"))
        profiles_df = (
            classified_df.filter(col("failure_category") != UNKNOWN_CATEGORY)
            .withColumn("test_name", explode(array("test_name", lit(ROLLUP_VALUE))))
            .transform(where_present, "test_name")
            .groupBy("test_name", "failure_category")
            .agg(
                count("*").alias("n"),
                *[expr.alias(name) for name, expr in stat_exprs.items()],
            )
            .withColumn("profile", struct("n", share.alias("share"), *stat_exprs))
            .groupBy("test_name")
            .agg(
                map_from_entries(
                    collect_list(struct("failure_category", "profile"))
                ).alias("categories")
            )
        )
        return cls(materialize(profiles_df))

    def suggest(self, failures_df: DataFrame) -> DataFrame:
        """Add the most likely category as ``suggested_category``, which is null only if the model has no categories."""

        def score_category(category: Column, pooled_profile: Column) -> Column:
            test_profile = try_element_at("_own", category)
            n = zeroifnull(test_profile["n"])

            def smooth(stat: str) -> Column:
                return (
                    zeroifnull(test_profile[stat]) * n
                    + pooled_profile[stat] * _PROFILE_WEIGHT
                ) / (n + _PROFILE_WEIGHT)

            score = log(n + pooled_profile["share"] * _PRIOR_FAILURES)
            for name in READING_COLUMNS:
                variance = smooth(f"{name}_variance") + _MIN_VARIANCE
                score -= (
                    F.pow(_scale_reading(name) - smooth(f"{name}_mean"), 2) / variance
                    + log(variance)
                ) / 2
            return struct(score.alias("score"), category.alias("category"))

        per_test_df = self.profiles.selectExpr("test_name", "categories AS _own")
        pooled_df = self.profiles.filter(col("test_name") == ROLLUP_VALUE).selectExpr(
            "categories AS _pooled"
        )
        best_category = array_max(
            map_values(transform_values("_pooled", score_category))
        )["category"]
        joined_df = with_summary(
            join_lookup(failures_df, per_test_df, ["test_name"], "left"), pooled_df
        )
        return joined_df.select(
            *failures_df.columns, best_category.alias("suggested_category")
        )


def _scale_reading(reading_col: str) -> Column:
    """Return the reading on a roughly normal scale, log-transforming the long-tailed ``execution_time``."""
    return log1p(reading_col) if reading_col == "execution_time" else col(reading_col)
