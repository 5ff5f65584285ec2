"""Detection of attribute combinations that fail more often than their parent segments."""

from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    every,
    explode,
    grouping,
    lit,
    struct,
    when,
)

from yieldlens.functions.numeric import to_wide_decimal, percentage
from yieldlens.functions.outcomes import failure_pct
from yieldlens.operators.rates import aggregate_failure_counts
from yieldlens.operators.reshaping import where_present
from yieldlens.schema import ROLLUP_VALUE
from yieldlens.storage.scratch import materialize

ATTRIBUTES = ("test_name", "batch_id", "temperature_bin", "voltage_bin")


def segment_counts(
    runs: DataFrame, attributes: Sequence[str], max_depth: int
) -> DataFrame:
    """Count runs and failures per segment of up to ``max_depth`` string attributes; the rest roll up to ``''``."""
    grouping_sets = [
        list(subset)
        for size in range(max_depth + 1)
        for subset in combinations(attributes, size)
    ]
    values = [
        when(grouping(name) == 1, ROLLUP_VALUE).otherwise(col(name)).alias(name)
        for name in attributes
    ]
    segments = (
        aggregate_failure_counts(runs, *attributes)
        .groupingSets(grouping_sets, *attributes)
        .agg(
            struct(*values).alias("segment"),
            *[F.sum(name).alias(name) for name in ("total", "failures")]
        )
        .select("segment.*", "total", "failures")
    )
    return where_present(segments, *attributes)


def high_risk_segments(
    binned: DataFrame,
    attributes: Sequence[str] = ATTRIBUTES,
    max_depth: int = 3,
    min_failures: int = 10,
    factor: float = 1.5,
) -> DataFrame:
    """Return the segments whose failure rate exceeds ``factor`` times that of every parent segment.

    A parent is the segment with one attribute rolled up. It has at least as many failures as its child, so
    segments below ``min_failures`` can be pruned before joining children to parents.
    """
    counts = segment_counts(binned, attributes, max_depth)
    segments = materialize(counts.filter(col("failures") >= min_failures))

    def build_key(rolled_up: str | None = None) -> Column:
        return struct(
            *[
                (lit(ROLLUP_VALUE) if name == rolled_up else col(name)).alias(name)
                for name in attributes
            ]
        )

    parent_keys = array(
        *[
            when(col(name) != ROLLUP_VALUE, build_key(rolled_up=name))
            for name in attributes
        ]
    )
    parents = segments.select(
        build_key().alias("parent"),
        col("total").alias("parent_total"),
        col("failures").alias("parent_failures"),
    )
    ratio = Fraction(str(factor))
    exceeds_parent_rate = (
        to_wide_decimal("failures") * col("parent_total") * ratio.denominator
        > to_wide_decimal("parent_failures") * col("total") * ratio.numerator
    )
    return (
        segments.withColumn("parent", explode(parent_keys))
        .join(parents, "parent")
        .groupBy(*segments.columns)
        .agg(
            every(exceeds_parent_rate).alias("stands_out"),
            F.max(percentage("parent_failures", "parent_total")).alias("parent_pct"),
        )
        .filter("stands_out")
        .select(*segments.columns, failure_pct().alias("failure_pct"), "parent_pct")
    )
