"""Z-score anomaly detection for batches, devices and readings.

In a sample of size n, the absolute z-score cannot exceed (n - 1) / sqrt(n). At the default thresholds, at
least 9 batches or 11 devices are therefore needed before any can be flagged.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, lit, try_divide

from yieldlens.functions.numeric import round_half_even
from yieldlens.functions.outcomes import failure_fraction, failure_rate_pct
from yieldlens.functions.stats import sample_stddev
from yieldlens.operators.ordering import rank_top_k
from yieldlens.operators.rates import aggregate_failure_counts
from yieldlens.operators.reshaping import (
    with_shuffle_reuse,
    where_present,
    with_summary,
)
from yieldlens.storage.scratch import materialize

BATCH_THRESHOLD = 2.5
DEVICE_THRESHOLD = 3.0


def compute_baseline_stats(
    df: DataFrame, column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute a column's ``baseline_mean`` and ``baseline_deviation``; the latter is null for a constant column."""
    agg_exprs = avg(column).alias("baseline_mean"), sample_stddev(column).alias(
        "baseline_deviation"
    )
    return df.groupBy(*by).agg(*agg_exprs)


def score_against_baseline(
    df: DataFrame, column: str, threshold: float, flag: str
) -> DataFrame:
    """Replace the :func:`compute_baseline_stats` columns with ``z_score`` and a two-sided outlier flag."""
    z = try_divide(col(column) - col("baseline_mean"), "baseline_deviation")
    score_exprs = {
        "z_score": round_half_even(z, 3),
        flag: (F.abs(z) > threshold).eqNullSafe(True),
    }
    return df.withColumns(score_exprs).drop("baseline_mean", "baseline_deviation")


def add_zscore(
    df: DataFrame,
    column: str,
    threshold: float = 2.5,
    flag: str = "is_anomaly",
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``z_score``, the distance from the mean in sample standard deviations, and flag both tails.

    If all values are equal, the score is null and the flag is false. ``df`` is scanned twice and is never
    collected or moved to a single partition.
    """
    baseline_df = (
        materialize(compute_baseline_stats(df, column, by))
        if by
        else compute_baseline_stats(df, column)
    )
    return score_against_baseline(
        with_summary(df, baseline_df, by), column, threshold, flag
    )


def failure_fractions(runs: DataFrame, *keys: str) -> DataFrame:
    """Return the counts and unrounded ``failure_rate`` (0 to 1) for each combination of non-null keys."""
    return where_present(aggregate_failure_counts(runs, *keys), *keys).withColumn(
        "failure_rate", failure_fraction()
    )


def anomalous_batches(
    runs: DataFrame,
    threshold: float = BATCH_THRESHOLD,
    flagged_only: bool = False,
    by: Sequence[str] = (),
) -> DataFrame:
    """Score each batch's failure rate against all batches, weighted equally. Unusually low rates are flagged too."""
    rates = failure_fractions(runs, *by, "batch_id").withColumn(
        "failure_rate_pct", failure_rate_pct()
    )
    scores = add_zscore(
        with_shuffle_reuse(rates), "failure_rate", threshold, "is_anomaly", by
    )
    return scores.filter("is_anomaly") if flagged_only else scores


def outlier_devices(
    runs: DataFrame,
    threshold: float = DEVICE_THRESHOLD,
    min_runs: int = 3,
    flagged_only: bool = False,
    by: Sequence[str] = (),
) -> DataFrame:
    """Score each device's failure rate against all devices, excluding those with fewer than ``min_runs`` runs."""
    rates = failure_fractions(runs, *by, "device_id").filter(col("total") >= min_runs)
    scores = add_zscore(
        with_shuffle_reuse(rates), "failure_rate", threshold, "is_outlier", by
    )
    return scores.filter("is_outlier") if flagged_only else scores


def top_outlier_devices(device_scores: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` flagged devices by failure rate, with the total number flagged as ``outlier_count``."""
    outliers = device_scores.filter("is_outlier").drop("is_outlier")
    top_outliers = rank_top_k(outliers, [desc("failure_rate"), "device_id"], k)
    return with_summary(top_outliers, outliers.agg(count("*").alias("outlier_count")))


def combine_flagged_anomalies(
    batch_scores: DataFrame, device_scores: DataFrame, spikes: DataFrame
) -> DataFrame:
    """Union the flagged batches, devices and days. ``spikes`` must hold the series for a single window."""

    def to_common_schema(
        flagged_df: DataFrame, kind: str, key: str, *metric_cols: str
    ) -> DataFrame:
        return flagged_df.select(
            lit(kind).alias("kind"),
            col(key).cast("string").alias("subject"),
            *metric_cols
        )

    score_cols = ("total", "failures", "z_score")
    spike_days = spikes.filter("is_spike").withColumnRenamed(
        "daily_failures", "failures"
    )
    return (
        to_common_schema(
            batch_scores.filter("is_anomaly"), "batch", "batch_id", *score_cols
        )
        .unionByName(
            to_common_schema(
                device_scores.filter("is_outlier"), "device", "device_id", *score_cols
            )
        )
        .unionByName(
            to_common_schema(spike_days, "day", "date", "failures", "upper_bound"),
            allowMissingColumns=True,
        )
    )
