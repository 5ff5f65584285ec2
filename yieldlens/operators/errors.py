"""Failure classification and summaries by error code and category."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    create_map,
    desc,
    format_string,
    lit,
    try_element_at,
    when,
)

from yieldlens.defaults import ERROR_TAXONOMY, UNKNOWN_CATEGORY
from yieldlens.functions.numeric import decimal_mean, percentage, round_half_even
from yieldlens.functions.outcomes import is_failure
from yieldlens.operators.joins import join_lookup
from yieldlens.operators.ordering import running_sums, rank_top_k, with_range_slices
from yieldlens.operators.reshaping import with_shuffle_reuse, with_summary
from yieldlens.storage.scratch import materialize

# Either a mapping from code to category, or a lookup table with one ``failure_category`` per ``error_code``.
Taxonomy = Mapping[str, str] | DataFrame


def extract_failures(log: DataFrame) -> DataFrame:
    """Return the failed runs."""
    return log.filter(is_failure())


def classify_failures(
    failures: DataFrame, taxonomy: Taxonomy = ERROR_TAXONOMY
) -> DataFrame:
    """Add ``failure_category`` by exact match on ``error_code``. Unmatched and empty codes map to Unknown."""
    if isinstance(taxonomy, DataFrame):
        lookup_df = taxonomy.select(
            "error_code", col("failure_category").alias("_listed")
        )
        with_category = join_lookup(failures, lookup_df, ["error_code"], "left")
    else:
        lookup_map = create_map(
            *[lit(text) for pair in taxonomy.items() for text in pair]
        )
        category = try_element_at(
            lookup_map.cast("map<string,string>"), col("error_code")
        )
        with_category = failures.withColumn("_listed", category)
    other_columns = [name for name in failures.columns if name != "failure_category"]
    return with_category.select(
        *other_columns,
        coalesce("_listed", lit(UNKNOWN_CATEGORY)).alias("failure_category"),
    )


def classify_runs(log: DataFrame, taxonomy: Taxonomy = ERROR_TAXONOMY) -> DataFrame:
    """Add ``failure_category`` to a full log. It is null for passing runs, even those with a stale error code."""
    classified = classify_failures(log, taxonomy)
    return classified.withColumn(
        "failure_category", when(is_failure(), col("failure_category"))
    )


def error_summary(classified: DataFrame) -> DataFrame:
    """Count classified failures per error code and test, with their average conditions."""
    return (
        classified.filter(col("test_name").isNotNull())
        .groupBy("error_code", "test_name", "failure_category")
        .agg(
            count("*").alias("count"),
            decimal_mean("temperature", 1).alias("avg_temperature"),
            decimal_mean("voltage", 3).alias("avg_voltage"),
            decimal_mean("execution_time", 1).alias("avg_execution_time"),
        )
    )


def category_summary(classified: DataFrame) -> DataFrame:
    """Aggregate classified failures by category, with their share and average conditions."""
    categories = with_shuffle_reuse(
        classified.groupBy("failure_category").agg(
            count("*").alias("count"),
            count_distinct("error_code").alias("unique_error_codes"),
            decimal_mean("temperature", 1).alias("avg_temperature"),
            decimal_mean("voltage", 3).alias("avg_voltage"),
        )
    )
    return (
        with_summary(categories, categories.agg(F.sum("count").alias("all_failures")))
        .withColumn(
            "share_pct", round_half_even(percentage("count", "all_failures"), 1)
        )
        .drop("all_failures")
    )


def top_errors(summary: DataFrame, k: int = 15) -> DataFrame:
    """Return the top ``k`` rows of an :func:`error_summary` by count, labelled like ``ERR_T01 (Scan_Chain)``."""
    return rank_top_k(summary, [desc("count"), "error_code", "test_name"], k).select(
        "place",
        format_string("%s (%s)", "error_code", "test_name").alias("label"),
        "error_code",
        "test_name",
        "failure_category",
        "count",
        "avg_temperature",
        "avg_voltage",
    )


def error_pareto(classified: DataFrame, major_pct: float = 80) -> DataFrame:
    """Rank all error codes and flag as major the top codes needed to cover ``major_pct`` of the failures.

    Codes that embed a trace are all unique, so their cardinality grows with the log.
    """
    code_counts = classified.groupBy("error_code", "failure_category").agg(
        count("*").alias("failures"), count_distinct("device_id").alias("devices")
    )
    order = [desc("failures"), "error_code"]
    measures = {"place": lit(1), "covered": col("failures")}
    covered_before = col("covered") - col("failures")
    return running_sums(
        materialize(with_range_slices(code_counts, order)), order, measures
    ).select(
        *code_counts.columns,
        "place",
        percentage("covered", "covered_overall").alias("cumulative_pct"),
        (covered_before * 100 < col("covered_overall") * major_pct).alias("is_major"),
    )
