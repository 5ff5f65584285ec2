"""Approximate aggregations using fixed-size, mergeable sketches to avoid shuffling every device or reading."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    date_add,
    explode,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline_outer,
    least,
    lit,
    month,
    percentile_approx,
    trunc,
    when,
    year,
)

from yieldlens.functions.outcomes import is_failure
from yieldlens.functions.times import dates_between
from yieldlens.operators.errors import extract_failures
from yieldlens.operators.reshaping import (
    build_feature_structs,
    with_shuffle_reuse,
    where_present,
    with_summary,
)
from yieldlens.operators.trends import with_date
from yieldlens.schema import ROLLUP_VALUE, READING_COLUMNS

# 2^14 registers give a HyperLogLog sketch a standard error of 0.8%. Small counts are nearly exact.
LOG2_REGISTERS = 14

QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def approx_device_counts(
    log: DataFrame, log2_registers: int = LOG2_REGISTERS
) -> DataFrame:
    """Estimate distinct tested and failed devices per test and month. Subtotals use ``''`` for rolled-up keys."""
    keys = ("test_name", "month")
    return (
        with_date(where_present(log, "device_id", "test_name"))
        .groupBy("test_name", trunc("date", "month").alias("month"))
        .agg(*_device_sketch_aggregates(log2_registers))
        .withColumn("month", format_string("%04d-%02d", year("month"), month("month")))
        .cube(*keys)
        .agg(*_merged_sketch_estimates())
        .fillna(ROLLUP_VALUE, list(keys))
    )


def approx_rolling_devices(
    log: DataFrame, days: int = 7, log2_registers: int = LOG2_REGISTERS
) -> DataFrame:
    """Estimate distinct tested and failed devices over the trailing ``days`` days for every calendar date."""
    runs = with_date(where_present(log, "device_id"))
    daily_sketches = with_shuffle_reuse(
        runs.groupBy("date").agg(*_device_sketch_aggregates(log2_registers))
    )
    date_range = daily_sketches.agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )
    calendar = date_range.select(
        explode(dates_between(col("first_date"), col("last_date"))).alias("date")
    )
    window_end_dates = dates_between(
        col("date"), least(date_add("date", days - 1), "last_date")
    )
    return (
        with_summary(daily_sketches, date_range)
        .withColumn("date", explode(window_end_dates))
        .unionByName(calendar.withColumn("total", lit(0)), allowMissingColumns=True)
        .groupBy("date")
        .agg(*_merged_sketch_estimates())
    )


def approx_reading_quantiles(
    log: DataFrame,
    features: Sequence[str] = READING_COLUMNS,
    rank_error: float = 0.0004,
) -> DataFrame:
    """Estimate the quantiles of each reading per test and result. Each quantile is an observed value."""

    def build_aggregates(feature: str) -> dict[str, Column]:
        estimates = percentile_approx(
            feature, list(QUANTILES.values()), round(1 / rank_error)
        )
        return {
            "min_value": F.min(feature),
            "estimates": estimates,
            "max_value": F.max(feature),
        }

    quantiles = [
        col("estimates")[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    return (
        where_present(log, "test_name")
        .groupBy("test_name", "result")
        .agg(
            count("*").alias("n"),
            build_feature_structs(features, build_aggregates).alias("features"),
        )
        .select("*", inline_outer("features"))
        .select(
            "test_name", "result", "feature", "n", "min_value", *quantiles, "max_value"
        )
    )


def approx_frequent_failing_devices(
    log: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Find heavy-hitter devices, such as worn check units, that account for more than ``min_share`` of all failures.

    A frequent-items sketch, which has no false negatives, selects the candidates. A second pass counts them
    exactly and counts all other devices as one group. ``min_share`` must be at least 0.0002.
    """
    failures = where_present(extract_failures(log), "device_id").select("device_id")
    frequent_items = failures.stat.freqItems(["device_id"], min_share / 2)
    candidates = frequent_items.select(
        explode("device_id_freqItems").alias("candidate")
    )
    # Safe to broadcast: there are at most 2 / min_share candidates.
    joined = failures.join(
        broadcast(candidates), col("device_id") == col("candidate"), "left"
    )
    counts = with_shuffle_reuse(
        joined.groupBy(col("candidate").alias("device_id")).agg(
            count("*").alias("failures")
        )
    )
    with_total = with_summary(
        counts, counts.agg(F.sum("failures").alias("all_failures"))
    )
    return where_present(with_total, "device_id").filter(
        col("failures") > col("all_failures") * min_share
    )


def _device_sketch_aggregates(log2_registers: int) -> list[Column]:
    return [
        count("*").alias("total"),
        hll_sketch_agg("device_id", log2_registers).alias("devices"),
        hll_sketch_agg(when(is_failure(), col("device_id")), log2_registers).alias(
            "failed_devices"
        ),
    ]


def _merged_sketch_estimates() -> list[Column]:
    sketch_columns = ("devices", "failed_devices")
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in sketch_columns
    ]
    return [F.sum("total").alias("total"), *estimates]
