"""Iterative sigma clipping, which prevents extreme outliers from masking milder ones."""

from collections.abc import Sequence
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    col,
    collect_list,
    lit,
    max_by,
    size,
    sqrt,
    struct,
    try_divide,
    when,
)

from yieldlens.frames import union_all
from yieldlens.functions.numeric import round_half_even
from yieldlens.functions.outcomes import is_failure
from yieldlens.functions.stats import is_non_constant
from yieldlens.operators.anomalies import BATCH_THRESHOLD, failure_fractions
from yieldlens.operators.distributions import value_counts
from yieldlens.operators.reshaping import where_present, with_summary
from yieldlens.schema import READING_COLUMNS
from yieldlens.storage.scratch import materialize

MAX_VALUES_PER_TASK = 500_000

_STEP_SCHEMA = "step int, kept bigint, mean double, deviation double, lowest double, highest double"


def clipping_steps(
    counts: DataFrame,
    by: Sequence[str],
    sigma: float,
    max_values_per_task: int = MAX_VALUES_PER_TASK,
) -> DataFrame:
    """Clip each group's values at ``sigma`` sample standard deviations from the mean until convergence.

    ``counts`` has one row per group and distinct ``value``, with its frequency ``n``. The result has one row
    per group and 1-based ``step``, with statistics for the values remaining at the start of that step:
    ``kept``, ``mean``, ``deviation``, ``lowest`` and ``highest``. A group's last step removes nothing.

    Groups with at most ``max_values_per_task`` distinct values are clipped in memory within a single task.
    Larger groups need one Spark aggregation per step.
    """
    by = list(by)
    counts = materialize(counts)
    group_sizes = counts.groupBy(*by).agg(
        F.count("*").alias("size"), avg("value").alias("mean")
    )
    large_groups = materialize(group_sizes.where(col("size") > max_values_per_task))

    def clip_group(key: tuple, group_pdf: pd.DataFrame) -> pd.DataFrame:
        group_pdf = group_pdf.sort_values("value")
        steps = _clip_in_memory(
            group_pdf["value"].to_numpy(), group_pdf["n"].to_numpy(), sigma
        )
        return pd.DataFrame([(*key, *step) for step in steps])

    schema = f"{counts.select(*by).schema.toDDL()}, {_STEP_SCHEMA}"
    small_group_steps = (
        counts.join(large_groups, by, "left_anti")
        .groupBy(*by)
        .applyInPandas(clip_group, schema)
    )
    return union_all(
        [small_group_steps, *_clip_by_aggregation(counts, large_groups, by, sigma)]
    )


def sigma_clipped_limits(
    log: DataFrame,
    features: Sequence[str] = READING_COLUMNS,
    sigma: float = 3.0,
    min_rows: int = 10,
    max_values_per_task: int = MAX_VALUES_PER_TASK,
) -> DataFrame:
    """Compute limits for each test and reading from the passing runs that remain after sigma clipping."""
    group_keys = ["test_name", "feature"]
    counts = value_counts(
        where_present(log.where(~is_failure()), "test_name"), ["test_name"], features
    )
    steps = clipping_steps(counts, group_keys, sigma, max_values_per_task)
    center = max_by("mean", "step")
    margin = max_by("deviation", "step") * sigma
    limits = steps.groupBy(*group_keys).agg(
        F.max("kept").alias("n"),
        F.min("kept").alias("n_kept"),
        (F.max("step") - 1).alias("rounds"),
        center.alias("center"),
        (center - margin).alias("limit_lo"),
        (center + margin).alias("limit_hi"),
    )
    return limits.where(col("n") >= min_rows)


def iterative_batch_screening(
    runs: DataFrame,
    threshold: float = BATCH_THRESHOLD,
    max_values_per_task: int = MAX_VALUES_PER_TASK,
) -> DataFrame:
    """Repeat batch anomaly detection, excluding previously flagged batches, until no more are flagged.

    ``removed_in_round`` is null for retained batches, and ``z_score`` is the score from a batch's last round.
    """
    batches = materialize(failure_fractions(runs, "batch_id"))
    rate = col("failure_rate")
    counts = batches.groupBy(lit(0).alias("population"), rate.alias("value")).agg(
        F.count("*").alias("n")
    )
    steps = clipping_steps(counts, ["population"], threshold, max_values_per_task).drop(
        "population"
    )
    step_history = steps.agg(collect_list(struct("*")).alias("steps"))

    last_step = array_max(
        F.filter("steps", lambda step: rate.between(step["lowest"], step["highest"]))
    )
    z = try_divide(rate - col("last.mean"), col("last.deviation"))
    return (
        with_summary(batches, step_history)
        .withColumn("last", last_step)
        .select(
            *batches.columns,
            when(col("last.step") < size("steps"), col("last.step")).alias(
                "removed_in_round"
            ),
            round_half_even(z, 3).alias("z_score"),
        )
    )


def _clip_in_memory(
    values: np.ndarray, weights: np.ndarray, sigma: float
) -> list[tuple]:
    """Return the statistics for each clipping step. ``values`` must be distinct and sorted ascending."""
    steps = []
    while len(values):
        n_kept = int(weights.sum())
        mean = values[0]
        stddev = 0.0
        if len(values) > 1:
            mean = np.average(values, weights=weights)
            stddev = np.sqrt(np.sum(weights * (values - mean) ** 2) / (n_kept - 1))
        steps.append((len(steps) + 1, n_kept, mean, stddev, values[0], values[-1]))
        inlier_mask = np.abs(values - mean) <= sigma * stddev
        if inlier_mask.all():
            break
        values = values[inlier_mask]
        weights = weights[inlier_mask]
    return steps


def _clip_by_aggregation(
    counts: DataFrame, groups: DataFrame, by: list[str], sigma: float
) -> list[DataFrame]:
    """Return one DataFrame per step. The approximate ``mean`` in ``groups`` keeps the initial sums of squares small."""
    value = col("value")
    n = col("n")
    infinity = lit(float("inf"))
    offset = value - col("mean")
    is_inlier = value.between(col("lowest"), col("highest")) & (
        F.abs(offset) <= col("deviation") * sigma
    )
    n_kept = F.sum(n)
    mean_shift = F.sum(n * offset) / F.sum(n)
    variance = try_divide(
        F.sum(n * offset * offset) - n_kept * mean_shift * mean_shift, n_kept - 1
    )

    initial_stats = {
        "kept": infinity,
        "deviation": infinity,
        "lowest": -infinity,
        "highest": infinity,
    }
    previous_df = groups.withColumns(initial_stats)
    steps = []
    for step_number in count(1):
        if previous_df.isEmpty():
            return steps
        step_df = (
            counts.join(previous_df, by)
            .where(is_inlier)
            .groupBy(*by)
            .agg(
                lit(step_number).alias("step"),
                n_kept.alias("kept"),
                when(is_non_constant(value), F.max("mean") + mean_shift)
                .otherwise(F.min(value))
                .alias("mean"),
                when(is_non_constant(value), sqrt(F.abs(variance)))
                .otherwise(0.0)
                .alias("deviation"),
                F.min(value).alias("lowest"),
                F.max(value).alias("highest"),
                (n_kept < F.max("kept")).alias("shrank"),
            )
        )
        previous_df = materialize(step_df.where("shrank").drop("shrank"))
        steps.append(previous_df)
