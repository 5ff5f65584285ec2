"""Exact quartiles and interquartile range (IQR) outlier detection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    ceil,
    col,
    count,
    floor,
    greatest,
    inline,
    least,
    percentile,
    when,
)

from yieldlens.functions.outcomes import is_failure
from yieldlens.operators.joins import join_lookup
from yieldlens.operators.ordering import SLICE_COLUMN, slice_offsets
from yieldlens.operators.rates import device_test_rates
from yieldlens.operators.reshaping import (
    build_feature_structs,
    with_shuffle_reuse,
    where_present,
)
from yieldlens.schema import READING_COLUMNS
from yieldlens.storage.scratch import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Values this close to an IQR fence are not outliers, since the fence is subject to rounding error.
_FENCE_TOLERANCE = 1e-9

# Values are bucketed on a logarithmic scale into slices about 0.1% wide.
_BUCKETS_PER_LOG_UNIT = 1024


def value_counts(
    log: DataFrame, by: Sequence[str], features: Sequence[str] = READING_COLUMNS
) -> DataFrame:
    """Return the count ``n`` of each ``value`` of each ``feature`` per group."""
    unpivoted = log.unpivot(list(by), list(features), "feature", "value")
    return unpivoted.groupBy(*by, "feature", "value").agg(count("*").alias("n"))


def quartiles_from_counts(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute exact, linearly interpolated ``QUARTILES`` for groups of any size from ``value`` and ``n`` rows.

    A histogram identifies the slices containing the six ranks needed for interpolation; only those are sorted.
    ``counts`` is read twice.
    """
    value = col("value")
    group_size = col("n_overall")
    positions = {name: (group_size - 1) * p for name, p in QUARTILES.items()}

    def contains_rank(rank: Column, start_column: str, length_column: str) -> Column:
        return (col(start_column) <= rank) & (
            rank < col(start_column) + col(length_column)
        )

    def value_at(rank: Column) -> Column:
        return F.max(when(contains_rank(rank, "first_rank", "n"), value))

    def interpolate(position: Column) -> Column:
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return lower + (upper - lower) * F.max(position - floor(position))

    sliced = counts.withColumn(
        SLICE_COLUMN, floor(asinh(value) * _BUCKETS_PER_LOG_UNIT)
    )
    ranks = [
        round_fn(position)
        for position in positions.values()
        for round_fn in (floor, ceil)
    ]
    target_slices = slice_offsets(sliced, {"n": col("n")}, by).filter(
        greatest(*[contains_rank(rank, "n_before", "n_within") for rank in ranks])
    )
    running_window = (
        Window.partitionBy(*by, SLICE_COLUMN)
        .orderBy(value)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        sliced.join(target_slices, [*by, SLICE_COLUMN])
        .withColumn(
            "first_rank", col("n_before") + F.sum("n").over(running_window) - col("n")
        )
        .groupBy(*by)
        .agg(
            *[interpolate(position).alias(name) for name, position in positions.items()]
        )
    )


def rate_distribution(runs: DataFrame, iqr_multiplier: float = 1.5) -> DataFrame:
    """Compute box-plot statistics of the per-device failure percentages for each test.

    Whiskers extend to the furthest values within ``iqr_multiplier`` IQRs of the box, and never end inside it.
    """
    rates = device_test_rates(runs).withColumnRenamed("failure_pct", "value")
    counts = with_shuffle_reuse(
        rates.groupBy("test_name", "value").agg(count("*").alias("n"))
    )
    is_outlier = _is_iqr_outlier(col("value"), col("q1"), col("q3"), iqr_multiplier)
    inlier_value = when(~is_outlier, col("value"))
    return (
        counts.join(quartiles_from_counts(counts, ["test_name"]), "test_name")
        .groupBy("test_name")
        .agg(
            F.sum("n").alias("n"),
            *[F.max(name).alias(name) for name in QUARTILES],
            least(F.min(inlier_value), F.max("q1")).alias("whisker_lo"),
            greatest(F.max(inlier_value), F.max("q3")).alias("whisker_hi"),
            F.sum(when(is_outlier, col("n")).otherwise(0)).alias("n_fliers"),
        )
    )


def batch_reading_outliers(
    log: DataFrame,
    features: Sequence[str] = READING_COLUMNS,
    iqr_multiplier: float = 3.0,
    min_peers: int = 20,
    max_peers_per_task: int = 200_000,
) -> DataFrame:
    """Find outlier readings among passing runs of the same batch and test, which may indicate latent defects.

    An outlier lies more than ``iqr_multiplier`` IQRs below Q1 or above Q3. Groups of up to
    ``max_peers_per_task`` runs use Spark's ``percentile``, which holds the whole group in
    memory. Larger groups use :func:`quartiles_from_counts`, which gives the same results.
    """
    group_keys = ["batch_id", "test_name"]
    run_columns = ["ts", "device_id", *group_keys]
    passing_runs = materialize(
        where_present(log.filter(~is_failure()), *group_keys).select(
            *run_columns, *features
        )
    )
    group_sizes = passing_runs.groupBy(*group_keys).agg(count("*").alias("peers"))
    large_groups = materialize(group_sizes.filter(col("peers") > max_peers_per_task))

    group_window = Window.partitionBy(*group_keys)
    with_quartiles = join_lookup(
        passing_runs, large_groups, group_keys, "left_anti"
    ).select(
        "*",
        count("*").over(group_window).alias("peers"),
        *[
            percentile(name, [0.25, 0.75]).over(group_window).alias(f"{name}_box")
            for name in features
        ],
    )
    if not large_groups.isEmpty():
        large_group_runs = join_lookup(passing_runs, large_groups, group_keys)
        box_stats = materialize(
            _box_stats_from_counts(large_group_runs, group_keys, features)
        )
        with_quartiles = with_quartiles.unionByName(
            join_lookup(large_group_runs, box_stats, group_keys)
        )

    def build_fields(feature: str) -> dict[str, Column]:
        return {
            "reading": col(feature),
            "q1": col(f"{feature}_box")[0],
            "q3": col(f"{feature}_box")[1],
        }

    return (
        with_quartiles.filter(col("peers") >= min_peers)
        .select(*run_columns, inline(build_feature_structs(features, build_fields)))
        .filter(_is_iqr_outlier(col("reading"), col("q1"), col("q3"), iqr_multiplier))
    )


def _box_stats_from_counts(
    runs: DataFrame, by: Sequence[str], features: Sequence[str]
) -> DataFrame:
    quartiles = quartiles_from_counts(
        with_shuffle_reuse(value_counts(runs, by, features)), [*by, "feature"]
    )
    box_aggs = [
        F.max(when(col("feature") == name, array("q1", "q3"))).alias(f"{name}_box")
        for name in features
    ]
    return quartiles.groupBy(*by).agg(*box_aggs)


def _is_iqr_outlier(
    value: Column, q1: Column, q3: Column, iqr_multiplier: float
) -> Column:
    margin = (q3 - q1) * iqr_multiplier + _FENCE_TOLERANCE
    return (value < q1 - margin) | (value > q3 + margin)
