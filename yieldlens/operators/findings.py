"""Threshold rules and findings for the engineering report.

Rates are compared at their reported precision (two decimals) against one of two baselines. The *pooled* rate
is total failures divided by total runs. The *group mean* is the unweighted mean of the per-group rates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    format_string,
    inline_outer,
    lit,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from yieldlens.frames import union_all
from yieldlens.functions.numeric import (
    exceeds_baseline,
    to_hundredths,
    percentage,
    round_half_even,
)
from yieldlens.functions.outcomes import failure_rate_pct, is_failure
from yieldlens.operators.rates import (
    RATE_COLUMNS,
    pooled_rate,
    aggregate_failure_counts,
)
from yieldlens.operators.reshaping import (
    with_shuffle_reuse,
    where_present,
    with_summary,
)
from yieldlens.schema import READING_COLUMNS


def executive_summary(log: DataFrame) -> DataFrame:
    """Return a single row of summary metrics. Distinct counts are exact."""
    record_count = count("*")
    failure_count = count_if(is_failure())
    return log.agg(
        record_count.alias("records"),
        count_distinct("device_id").alias("devices"),
        failure_count.alias("failures"),
        coalesce(
            round_half_even(percentage(failure_count, record_count), 2), lit(0.0)
        ).alias("failure_rate_pct"),
        F.min("ts").cast("date").alias("first_date"),
        F.max("ts").cast("date").alias("last_date"),
        count_distinct("test_name").alias("tests"),
        count_distinct("batch_id").alias("batches"),
    )


def elevated_bins(
    condition_rates: DataFrame,
    pooled: DataFrame,
    feature: str = "temperature",
    factor: float = 1.5,
) -> DataFrame:
    """Return the bins of ``feature`` whose failure rate exceeds ``factor`` times the pooled rate."""
    elevated = _ranges_above_pooled(condition_rates, pooled, feature, factor)
    return elevated.select("bin_label", *RATE_COLUMNS, "pooled_pct")


def batch_comparison(runs: DataFrame, factor: float = 2.0) -> DataFrame:
    """Return all batches, flagging those above ``factor`` times the pooled rate (which includes null batch IDs)."""
    counts = with_shuffle_reuse(aggregate_failure_counts(runs, "batch_id"))
    rates = where_present(counts, "batch_id").withColumn(
        "failure_rate_pct", failure_rate_pct()
    )
    return with_summary(rates, pooled_rate(counts)).withColumn(
        "is_flagged", _is_above_pooled(factor)
    )


def rate_vs_group_mean(
    patterns: DataFrame,
    dimensions: Sequence[str] = ("batch_id", "temperature"),
    factor: float = 2.0,
) -> DataFrame:
    """Compare ``failure_patterns`` rows with the group mean of their dimension, which excludes empty bins."""
    rates = patterns.filter(col("dimension").isin(list(dimensions)))
    rate_hundredths = to_hundredths(col("failure_rate_pct"))
    totals = rates.groupBy("dimension").agg(
        F.sum(rate_hundredths).alias("rate_sum"), count(rate_hundredths).alias("groups")
    )
    # Safe to broadcast: the totals have one row per requested dimension.
    return rates.join(broadcast(totals), "dimension").select(
        "dimension",
        "label",
        "failure_rate_pct",
        try_divide("rate_sum", col("groups") * 100).alias("group_mean_pct"),
        (rate_hundredths * col("groups") > col("rate_sum") * factor)
        .eqNullSafe(True)
        .alias("is_flagged"),
    )


def temperature_correlation(correlations: DataFrame, elevated: DataFrame) -> DataFrame:
    """Join the temperature correlation to each elevated bin, or return one null-padded row if there are none."""
    collected_bins = elevated.agg(collect_list(struct("*")).alias("ranges"))
    temperature_corr = correlations.filter(col("feature") == "temperature")
    return with_summary(temperature_corr, collected_bins).select(
        *correlations.columns, inline_outer("ranges")
    )


def key_findings(
    worst_test: DataFrame,
    condition_rates: DataFrame,
    pooled: DataFrame,
    batch_scores: DataFrame,
    correlations: DataFrame,
    temperature_factor: float = 2.0,
) -> DataFrame:
    """Build the report's four findings, each with its subjects and a recommendation or a no-issue message."""
    high_risk_bins = _ranges_above_pooled(
        condition_rates, pooled, "temperature", temperature_factor
    )
    strong_correlations = correlations.filter(col("strength") == "Strong")
    joined_names = array_join("names", ", ")
    batch_count = size("names")
    findings = [
        _build_finding(
            "test",
            worst_test.agg(
                _collect_sorted_names("test_name"),
                F.max("failure_rate_pct").alias("rate"),
            ),
            found=format_string(
                "%s fails more often than any other test, in %.2f%% of its runs; start the root cause analysis there.",
                joined_names,
                "rate",
            ),
            clear="There are no runs of any named test to rank.",
        ),
        _build_finding(
            "temperature",
            high_risk_bins.agg(
                _collect_sorted_names("bin_label", order=col("bin_index"))
            ),
            found=format_string(
                f"Runs at %s °C fail over {temperature_factor:g} times as often as usual; "
                "review the thermal control in these ranges.",
                joined_names,
            ),
            clear="No temperature range fails markedly more often than the log as a whole.",
        ),
        _build_finding(
            "batch",
            batch_scores.filter("is_anomaly").agg(_collect_sorted_names("batch_id")),
            found=format_string(
                "The failure rate is unusual in %d of the lots; look into their production.",
                batch_count,
            ),
            clear="No batch has a failure rate that stands out from the others.",
        ),
        _build_finding(
            "correlation",
            strong_correlations.agg(
                _collect_sorted_names(
                    "feature",
                    order=array_position(lit(list(READING_COLUMNS)), col("feature")),
                )
            ),
            found=format_string(
                "Failure goes strongly with %s; watch these readings first.",
                joined_names,
            ),
            clear="No reading goes strongly with failure.",
        ),
    ]
    return union_all(
        finding.select(lit(number).alias("finding_no"), "*")
        for number, finding in enumerate(findings, 1)
    )


def _is_above_pooled(factor: float) -> Column:
    return exceeds_baseline(col("failure_rate_pct"), col("pooled_pct"), factor)


def _ranges_above_pooled(
    rates: DataFrame, pooled: DataFrame, feature: str, factor: float
) -> DataFrame:
    return with_summary(rates.filter(col("feature") == feature), pooled).filter(
        _is_above_pooled(factor)
    )


def _collect_sorted_names(column: str, order: Column | None = None) -> Column:
    """Aggregate ``column`` into the array ``names``, sorted by ``order`` and then by value."""
    entry = struct(lit(0) if order is None else order, col(column).alias("name"))
    return sort_array(collect_list(entry))["name"].alias("names")


def _build_finding(
    topic: str, subjects: DataFrame, found: Column, clear: str
) -> DataFrame:
    triggered = size("names") > 0
    return subjects.select(
        lit(topic).alias("topic"),
        triggered.alias("triggered"),
        array_join("names", ", ").alias("subjects"),
        when(triggered, found).otherwise(clear).alias("message"),
    )
