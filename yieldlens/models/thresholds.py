"""Interpretable thresholds and rules that separate high-risk from low-risk test conditions."""

from collections.abc import Mapping
from math import inf
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from yieldlens.frames import create_literal_df
from yieldlens.functions.numeric import to_wide_decimal, ceil_to_grid
from yieldlens.operators.ordering import SLICE_COLUMN, running_sums
from yieldlens.operators.rates import aggregate_failure_counts
from yieldlens.operators.reshaping import with_shuffle_reuse, where_present
from yieldlens.storage.scratch import materialize

# Grid resolution for rule bounds, in steps per unit: whole degrees, 10 mV and 50 MHz.
RULE_GRID = {"temperature": 1, "voltage": 100, "frequency": 20}

_BINS_PER_DEGREE = 100


def temperature_threshold(runs: DataFrame, min_side: int = 10) -> DataFrame:
    """Find the temperature threshold with the highest split gain for each test.

    Every observed temperature is a candidate. Both sides need at least ``min_side`` runs, and the hot side
    must have the higher failure rate. Ties go to the lowest temperature.
    """
    counts = with_shuffle_reuse(
        where_present(
            aggregate_failure_counts(runs, "test_name", "temperature"), "test_name"
        )
    )
    sliced_df = counts.withColumn(
        SLICE_COLUMN, floor(col("temperature") * _BINS_PER_DEGREE)
    )
    sum_exprs = {"cool_total": col("total"), "cool_failures": col("failures")}
    split_cols = ("cool_total", "cool_failures", "hot_total", "hot_failures")
    sort_key = struct(
        -_split_gain(*split_cols), col("temperature").alias("threshold"), *split_cols
    )
    return (
        running_sums(sliced_df, ["temperature"], sum_exprs, by=["test_name"])
        .withColumn("hot_total", col("cool_total_overall") - col("cool_total"))
        .withColumn("hot_failures", col("cool_failures_overall") - col("cool_failures"))
        .filter(
            (least("cool_total", "hot_total") >= min_side)
            & (_scaled_rate_difference(*split_cols) > 0)
        )
        .groupBy("test_name")
        .agg(F.min(sort_key).alias("best"))
        .select("test_name", *[f"best.{name}" for name in ("threshold", *split_cols)])
    )


class _Rule(NamedTuple):
    ranges: dict[str, tuple[float, float]]
    total: int
    failures: int

    def holds(self) -> Column:
        range_checks = [
            (col(name) > lo) & (col(name) <= hi)
            for name, (lo, hi) in self.ranges.items()
        ]
        return least(lit(True), *range_checks)

    def split(self, split_row: Row) -> list["_Rule"]:
        lo, hi = self.ranges[split_row.feature]
        return [
            _Rule(
                {**self.ranges, split_row.feature: (lo, split_row.edge)},
                split_row.low_total,
                split_row.low_failures,
            ),
            _Rule(
                {**self.ranges, split_row.feature: (split_row.edge, hi)},
                split_row.high_total,
                split_row.high_failures,
            ),
        ]

    def limits(self) -> list[float | None]:
        return [
            None if abs(bound) == inf else bound
            for bounds in self.ranges.values()
            for bound in bounds
        ]


def failure_condition_rules(
    log: DataFrame, max_rules: int = 8, grid: Mapping[str, int] = RULE_GRID
) -> DataFrame:
    """Split the feature space into at most ``max_rules`` rules, numbered by descending failure rate.

    The rules are the leaves of a regression tree grown best-first to minimize squared error. A rule matches
    readings above ``<name>_lo`` and at most ``<name>_hi``; null means unbounded. The tree is fitted on counts
    pre-aggregated to ``grid``, so the log is scanned once and the counts for each rule are exact.
    """
    grid_counts = materialize(
        aggregate_failure_counts(
            log, *[ceil_to_grid(col(name), n).alias(name) for name, n in grid.items()]
        )
    )
    root = _Rule(
        dict.fromkeys(grid, (-inf, inf)), *aggregate_failure_counts(grid_counts).first()
    )
    leaves, new_rules = [], [root] if root.total else []
    while new_rules and len(leaves) + len(new_rules) < max_rules:
        leaves += zip(new_rules, _find_best_splits(grid_counts, new_rules))
        leaves.sort(key=lambda leaf: leaf[1].gain if leaf[1] else 0)
        new_rules = _Rule.split(*leaves.pop()) if leaves[-1][1] else []

    rules = sorted(
        [*(rule for rule, _ in leaves), *new_rules],
        key=lambda rule: -rule.failures / rule.total,
    )
    rows = [
        (rule_no, *rule.limits(), rule.total, rule.failures)
        for rule_no, rule in enumerate(rules, 1)
    ]
    bounds_ddl = ", ".join(f"{name}_lo double, {name}_hi double" for name in grid)
    return create_literal_df(
        log.sparkSession,
        rows,
        f"rule_no int, {bounds_ddl}, total bigint, failures bigint",
    )


def _find_best_splits(grid_counts: DataFrame, rules: list[_Rule]) -> list[Row | None]:
    """Return the highest-gain split for each rule, or None where no split has a positive gain."""
    rule_index = coalesce(
        *[when(rule.holds(), index) for index, rule in enumerate(rules)]
    )
    matched_df = where_present(grid_counts.withColumn("rule", rule_index), "rule")
    edges_df = matched_df.unpivot(
        ["rule", "total", "failures"], list(rules[0].ranges), "feature", "edge"
    )

    feature_window = Window.partitionBy("rule", "feature")
    low_sums = {
        f"low_{name}": F.sum(name).over(feature_window.orderBy("edge"))
        for name in ("total", "failures")
    }
    high_sums = {
        f"high_{name}": F.sum(name).over(feature_window) - low_sums[f"low_{name}"]
        for name in ("total", "failures")
    }
    best_splits_df = (
        aggregate_failure_counts(edges_df, "rule", "feature", "edge")
        .withColumns(low_sums | high_sums)
        .withColumn("gain", _split_gain(*low_sums, *high_sums))
        .filter(col("gain") > 0)
        .groupBy("rule")
        .agg(F.max(struct("gain", "feature", "edge", *low_sums, *high_sums)))
    )
    splits_by_rule = dict(best_splits_df.collect())
    return [splits_by_rule.get(index) for index in range(len(rules))]


def _scaled_rate_difference(
    low_total: str, low_failures: str, high_total: str, high_failures: str
) -> Column:
    """Return the high side's failure rate minus the low side's, scaled by both totals to an exact integer."""
    return to_wide_decimal(high_failures) * col(low_total) - to_wide_decimal(
        low_failures
    ) * col(high_total)


def _split_gain(
    low_total: str, low_failures: str, high_total: str, high_failures: str
) -> Column:
    """Return the reduction in squared error from predicting each run's outcome by its side's failure rate."""
    scaled_diff = _scaled_rate_difference(
        low_total, low_failures, high_total, high_failures
    ).cast("double")
    n_low = col(low_total).cast("double")
    n_high = col(high_total)
    return try_divide(scaled_diff * scaled_diff, n_low * n_high) / (n_low + n_high)
