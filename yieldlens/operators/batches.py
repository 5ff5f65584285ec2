"""Analyses of variation between production batches. The batch count grows with the log, so all steps stay distributed."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    every,
    greatest,
    least,
    lit,
    octet_length,
    row_number,
    sqrt,
    struct,
    try_divide,
)

from yieldlens.defaults import ERROR_TAXONOMY
from yieldlens.functions.numeric import (
    to_wide_decimal,
    to_hundredths,
    percentage,
    round_half_even,
)
from yieldlens.functions.outcomes import (
    failure_fraction,
    failure_pct,
    first_result,
    last_result,
)
from yieldlens.operators.anomalies import BATCH_THRESHOLD, anomalous_batches, add_zscore
from yieldlens.operators.errors import Taxonomy, classify_runs
from yieldlens.operators.joins import get_broadcast_limit, join_lookup
from yieldlens.operators.ordering import with_adjacent_rows
from yieldlens.operators.rates import failure_by_batch, aggregate_failure_counts
from yieldlens.operators.reshaping import (
    with_shuffle_reuse,
    where_present,
    with_summary,
)
from yieldlens.schema import PASS
from yieldlens.storage.scratch import materialize

_ROW_OVERHEAD_BYTES = 64


def batch_over_batch_change(runs: DataFrame) -> DataFrame:
    """Return each batch's failure rate and its change in percentage points from the previous batch by ID."""
    rates = failure_by_batch(runs)
    change = to_hundredths(col("failure_rate_pct")) - to_hundredths(
        col("previous.failure_rate_pct")
    )
    return with_adjacent_rows(
        rates, ["batch_id"], ["batch_id", "failure_rate_pct"]
    ).select(
        *rates.columns,
        col("previous.batch_id").alias("previous_batch_id"),
        (change / 100).alias("change_pct"),
    )


def batch_control_limits(runs: DataFrame, sigma: float = 3.0) -> DataFrame:
    """Compute size-adjusted control limits for each batch, as in a funnel plot.

    A small batch can deviate widely from the pooled rate by chance alone. The limits add that sampling variance
    to the true between-batch variance, estimated by the method of DerSimonian and Laird (1986).
    """
    counts = with_shuffle_reuse(
        where_present(aggregate_failure_counts(runs, "batch_id"), "batch_id")
    )
    n = col("total").cast("double")
    failures = col("failures").cast("double")
    pooled_rate = F.sum(failures) / F.sum(n)
    observed_sum_sq = F.sum(failures * failures / n) - F.sum(failures) * pooled_rate
    expected_sum_sq = (count("*") - 1) * pooled_rate * (1 - pooled_rate)
    between_variance = try_divide(
        observed_sum_sq - expected_sum_sq, F.sum(n) - F.sum(n * n) / F.sum(n)
    )
    summary = counts.agg(
        pooled_rate.alias("center"),
        greatest(between_variance, lit(0.0)).alias("between"),
    )

    center = col("center")
    margin = sqrt(center * (1 - center) / n + col("between")) * sigma
    return with_summary(counts, summary).select(
        *counts.columns,
        failure_pct().alias("failure_pct"),
        (greatest(center - margin, lit(0.0)) * 100).alias("lower_pct"),
        (least(center + margin, lit(1.0)) * 100).alias("upper_pct"),
        (F.abs(failure_fraction() - center) > margin).alias("is_out_of_control"),
    )


def batch_yield(log: DataFrame) -> DataFrame:
    """Compute the percentage of each batch's devices that pass all their tests, on first pass and after retests."""
    keys = ("batch_id", "device_id", "test_name")
    return (
        where_present(log, *keys)
        .groupBy(*keys)
        .agg(
            (first_result() == PASS).alias("at_first"),
            (last_result() == PASS).alias("at_last"),
        )
        .groupBy("batch_id", "device_id")
        .agg(every("at_first").alias("at_first"), every("at_last").alias("at_last"))
        .groupBy("batch_id")
        .agg(
            count("*").alias("devices"),
            count_if("at_first").alias("first_pass_devices"),
            count_if("at_last").alias("final_pass_devices"),
        )
        .withColumn("first_pass_yield_pct", percentage("first_pass_devices", "devices"))
        .withColumn("final_yield_pct", percentage("final_pass_devices", "devices"))
    )


def anomalous_batch_causes(
    log: DataFrame,
    taxonomy: Taxonomy = ERROR_TAXONOMY,
    threshold: float = BATCH_THRESHOLD,
) -> DataFrame:
    """Rank the tests and failure categories of each anomalous batch by excess failures.

    ``expected_failures`` is the batch's run count for the test times the rate in the non-anomalous batches.
    """
    cause_keys = ["test_name", "failure_category"]
    cause_counts = materialize(
        where_present(
            aggregate_failure_counts(
                classify_runs(log, taxonomy), "batch_id", *cause_keys
            ),
            "batch_id",
        )
    )
    flagged_batches = materialize(
        anomalous_batches(cause_counts, threshold, flagged_only=True).select("batch_id")
    )

    def with_test_totals(counts: DataFrame, *by: str) -> DataFrame:
        return counts.withColumn(
            "total", F.sum("total").over(Window.partitionBy(*by, "test_name"))
        )

    observed_df = with_test_totals(
        cause_counts.join(flagged_batches, "batch_id", "left_semi"), "batch_id"
    )
    baseline_df = with_test_totals(
        aggregate_failure_counts(
            cause_counts.join(flagged_batches, "batch_id", "left_anti"), *cause_keys
        )
    ).withColumnsRenamed({"total": "usual_total", "failures": "usual_failures"})

    # Multiply exactly and divide only once, so equal excesses produce identical doubles and tie in the ranking.
    scaled_expected = to_wide_decimal("total") * col("usual_failures")
    excess = (to_wide_decimal("failures") * col("usual_total") - scaled_expected).cast(
        "double"
    ) / col("usual_total")
    return (
        where_present(observed_df, *cause_keys)
        .join(baseline_df, cause_keys, "left")
        .fillna({"usual_total": 1, "usual_failures": 0})
        .select(
            *observed_df.columns,
            (scaled_expected.cast("double") / col("usual_total")).alias(
                "expected_failures"
            ),
            row_number()
            .over(Window.partitionBy("batch_id").orderBy(excess.desc(), *cause_keys))
            .alias("place"),
        )
    )


def condition_adjusted_batches(
    binned: DataFrame, threshold: float = BATCH_THRESHOLD
) -> DataFrame:
    """Score batches by their ratio of observed to expected failures, given their mix of tests and conditions.

    This is indirect standardization, stratified by test, temperature bin and voltage bin.
    """
    stratum = struct("test_name", "temperature_bin", "voltage_bin").alias("stratum")
    counts = materialize(
        aggregate_failure_counts(
            binned, "batch_id", "test_name", "temperature_bin", "voltage_bin"
        )
    )
    stratum_rates = materialize(
        aggregate_failure_counts(counts, stratum).select(
            "stratum", failure_fraction().alias("stratum_rate")
        )
    )
    batches = (
        where_present(counts.select("*", stratum), "batch_id")
        .transform(join_lookup, stratum_rates, ["stratum"])
        .groupBy("batch_id")
        .agg(
            F.sum("total").alias("total"),
            F.sum("failures").alias("failures"),
            F.sum(col("total") * col("stratum_rate")).alias("expected_failures"),
        )
        .withColumn("failure_ratio", try_divide("failures", "expected_failures"))
    )
    # Round so that ratios differing only by floating-point summation order compare as equal.
    rounded_df = with_shuffle_reuse(batches).withColumn(
        "settled_ratio", round_half_even(col("failure_ratio"), 11)
    )
    return add_zscore(rounded_df, "settled_ratio", threshold).drop("settled_ratio")


def batch_test_effects(runs: DataFrame, iterations: int = 10) -> DataFrame:
    """Estimate separate batch and test effects on the failure rate by iterative scaling.

    A run's expected failure rate is its batch effect times its test effect. The counts are repartitioned by
    batch once. After that only the test effects are exchanged, by broadcast if they are small enough.
    """
    if iterations < 1:
        raise ValueError("at least one iteration is needed")
    counts = materialize(
        where_present(
            aggregate_failure_counts(runs, "batch_id", "test_name"),
            "batch_id",
            "test_name",
        )
    )
    row_bytes = octet_length("test_name") + _ROW_OVERHEAD_BYTES
    test_bytes = (
        counts.select("test_name").distinct().agg(F.sum(row_bytes)).first()[0] or 0
    )
    join_strategy = (
        "broadcast" if test_bytes <= get_broadcast_limit(runs.sparkSession) else "merge"
    )

    def estimate_effect(failures: Column, exposure: Column) -> Column:
        return coalesce(try_divide(failures, exposure), lit(0.0))

    def aggregate_effects(kind: str, key: str, weighted_df: DataFrame) -> DataFrame:
        return weighted_df.groupBy(
            lit(kind).alias("kind"), col(key).alias("subject")
        ).agg(
            F.sum("total").alias("total"),
            F.sum("failures").alias("failures"),
            estimate_effect(F.sum("failures"), exposure).alias("effect"),
        )

    exposure = F.sum(col("total") * col("weight"))
    batch_window = Window.partitionBy("batch_id")
    batch_effect = estimate_effect(
        F.sum("failures").over(batch_window), exposure.over(batch_window)
    )
    partitioned_counts = counts.repartition("batch_id")

    with_batch_effects = counts.withColumn("weight", lit(1.0))
    for _ in range(iterations):
        test_effects = with_shuffle_reuse(
            aggregate_effects("test", "test_name", with_batch_effects)
        )
        weights = test_effects.selectExpr("subject AS test_name", "effect AS weight")
        with_test_effects = partitioned_counts.join(
            weights.hint(join_strategy), "test_name"
        )
        with_batch_effects = with_test_effects.withColumn("weight", batch_effect)
    return test_effects.unionByName(
        aggregate_effects("batch", "batch_id", with_test_effects)
    )
