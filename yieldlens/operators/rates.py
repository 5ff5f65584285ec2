"""Failure rates by grouping key and by reading bin.

A *counts table* holds grouping keys with the counts ``total`` and ``failures``. Operators that only need
counts accept either a clean log or a counts table that includes their keys, so one scan of a large log can
serve many results.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    first,
    inline,
    lit,
    map_from_entries,
    pmod,
    sequence,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from yieldlens.defaults import BIN_EDGES
from yieldlens.frames import union_all
from yieldlens.functions.bins import Bins
from yieldlens.functions.numeric import exceeds_baseline, percentage
from yieldlens.functions.outcomes import failure_pct, failure_rate_pct, is_failure
from yieldlens.operators.joins import get_shuffle_partitions
from yieldlens.operators.reshaping import (
    build_feature_structs,
    with_shuffle_reuse,
    where_present,
    with_summary,
)
from yieldlens.schema import FAIL, PASS, MissingColumnsError

BinEdges = Mapping[str, Sequence[float]]

RATE_COLUMNS = ("total", "failures", "failure_rate_pct")

_TESTS_PER_BLOCK = 1000


def as_pass_fail(df: DataFrame, failed: Column, **column_mapping: str) -> DataFrame:
    """Adapt any table for use as a clean log by deriving ``result`` from ``failed``, dropping rows where it is null.

    ``column_mapping`` maps log column names to source columns, e.g. ``batch_id="supplier"``.
    """
    columns = {target: col(source) for target, source in column_mapping.items()}
    return df.filter(failed.isNotNull()).withColumns(
        {**columns, "result": when(failed, FAIL).otherwise(PASS)}
    )


def aggregate_failure_counts(runs: DataFrame, *keys: Column | str) -> DataFrame:
    """Count ``total`` and ``failures`` per key, including null keys, from a log or a finer-grained counts table."""
    if "result" in runs.columns:
        total = count("*")
        failures = count_if(is_failure())
    elif {"total", "failures"} <= set(runs.columns):
        total, failures = (
            coalesce(F.sum(name), lit(0)) for name in ("total", "failures")
        )
    else:
        raise MissingColumnsError(["result"])
    return runs.groupBy(*keys).agg(total.alias("total"), failures.alias("failures"))


def pooled_rate(runs: DataFrame) -> DataFrame:
    """Return a single row with ``pooled_pct``, the unrounded failure percentage across all runs."""
    return aggregate_failure_counts(runs).select(failure_pct().alias("pooled_pct"))


def failure_rate_by(runs: DataFrame, *keys: str) -> DataFrame:
    """Compute the failure rate grouped by ``keys``, excluding runs where any key is null."""
    return where_present(aggregate_failure_counts(runs, *keys), *keys).withColumn(
        "failure_rate_pct", failure_rate_pct()
    )


def failure_by_batch(runs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the failure rate of each production batch."""
    return failure_rate_by(runs, *by, "batch_id")


def failure_by_test(runs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the failure rate of each test."""
    return failure_rate_by(runs, *by, "test_name")


def worst_test(runs: DataFrame) -> DataFrame:
    """Return the test with the highest reported failure rate, regardless of run count. Ties are broken by name."""
    return failure_by_test(runs).orderBy(desc("failure_rate_pct"), "test_name").limit(1)


def device_test_rates(runs: DataFrame) -> DataFrame:
    """Compute the unrounded failure percentage for each observed device and test pair."""
    keys = ("device_id", "test_name")
    return where_present(aggregate_failure_counts(runs, *keys), *keys).withColumn(
        "failure_pct", failure_pct()
    )


def bin_column(df: DataFrame, column: str, edges: Sequence[float]) -> DataFrame:
    """Add ``<column>_bin``, the label of the bin ``(lo, hi]`` containing the value, or null if out of range."""
    return df.withColumn(f"{column}_bin", Bins(edges).label(col(column)))


def bin_readings(log: DataFrame, edges: BinEdges = BIN_EDGES) -> DataFrame:
    """Label every record with its temperature, voltage and duration range."""
    for column, column_edges in edges.items():
        log = bin_column(log, column, column_edges)
    return log


def failure_rate_by_bin(
    runs: DataFrame,
    column: str,
    edges: Sequence[float],
    by: Sequence[str] = (),
    keep_empty: bool = True,
) -> DataFrame:
    """Compute the failure rate per bin of any numeric column, as in :func:`failure_by_condition`."""
    rates = failure_by_condition(
        bin_column(runs, column, edges), {column: edges}, by, keep_empty
    )
    return rates.drop("feature")


def failure_by_condition(
    binned: DataFrame,
    edges: BinEdges = BIN_EDGES,
    by: Sequence[str] = (),
    keep_empty: bool = True,
) -> DataFrame:
    """Compute the failure rate per ``feature`` and bin from runs labelled by :func:`bin_readings`.

    A run outside all bins of a feature is excluded for that feature only. Empty bins are kept, with zero
    counts and a null rate, unless ``keep_empty`` is false.
    """
    source = where_present(binned, *by)
    if len(edges) > 1:
        source = aggregate_failure_counts(
            source, *by, *[f"{feature}_bin" for feature in edges]
        )
    feature_bins = build_feature_structs(
        edges, lambda feature: {"bin_label": col(f"{feature}_bin")}
    )
    counts = aggregate_failure_counts(
        source.withColumn("_range", explode(feature_bins)), *by, "_range"
    )

    # Each group's map is bounded: at most one entry per bin, plus one per feature for out-of-range runs.
    map_entry = struct("_range", struct("total", "failures"))
    count_maps = counts.groupBy(*by).agg(
        map_from_entries(collect_list(map_entry)).alias("counts")
    )
    all_bins = build_feature_structs(
        edges, lambda feature: {"bins": Bins(edges[feature]).catalogue()}
    )
    bin_counts = try_element_at("counts", struct("feature", "bin_label"))
    rates = (
        count_maps.select("*", inline(all_bins))
        .select(*by, "counts", "feature", inline("bins"))
        .withColumns(
            {name: coalesce(bin_counts[name], lit(0)) for name in ("total", "failures")}
        )
        .withColumn("failure_rate_pct", failure_rate_pct())
        .drop("counts")
    )
    return rates if keep_empty else rates.filter(col("total") > 0)


def failure_patterns(
    runs: DataFrame,
    condition_rates: DataFrame,
    keys: Sequence[str] = ("batch_id", "test_name"),
) -> DataFrame:
    """Union the failure rates for each of ``keys`` and each reading bin, keyed by ``dimension`` and ``label``."""
    counts = with_shuffle_reuse(aggregate_failure_counts(runs, *keys))
    by_key = [
        failure_rate_by(counts, key).withColumns(
            {"dimension": lit(key), "label": col(key)}
        )
        for key in keys
    ]
    by_bin = condition_rates.withColumnsRenamed(
        {"feature": "dimension", "bin_label": "label"}
    )
    return union_all(
        rates.select("dimension", "label", *RATE_COLUMNS) for rates in [*by_key, by_bin]
    )


def failure_matrix(runs: DataFrame) -> DataFrame:
    """Compute the unrounded failure percentage of every test in every batch. Unobserved pairs get null, not 0.

    Each batch's counts are collected into a map, in which every test name is looked up. Test names are grouped into
    blocks of bounded size, usually just one. To spread the join across partitions, it is salted with ``lane``, a hash
    bucket of the batch, and each block is replicated to every bucket.
    """
    keys = ["test_name", "batch_id"]
    num_buckets = get_shuffle_partitions(runs.sparkSession)
    counts = with_shuffle_reuse(
        where_present(aggregate_failure_counts(runs, *keys), *keys)
    )
    tests = counts.select("test_name").distinct()
    block_count = tests.agg(ceil(count("*") / _TESTS_PER_BLOCK).alias("blocks"))
    block_id = pmod(xxhash64("test_name"), "blocks")
    test_blocks = (
        with_summary(tests, block_count)
        .groupBy(block_id.alias("block"))
        .agg(collect_list("test_name").alias("tests"))
        .withColumn("lane", explode(sequence(lit(0), lit(num_buckets - 1))))
    )
    map_entry = when(
        col("block") == block_id, struct("test_name", struct("total", "failures"))
    )
    test_counts = try_element_at("counts", col("test_name"))
    return (
        with_summary(counts, block_count)
        .withColumn("block", explode(sequence(lit(0), col("blocks") - 1)))
        .groupBy(
            "batch_id",
            "block",
            pmod(F.hash("batch_id"), lit(num_buckets)).alias("lane"),
        )
        .agg(map_from_entries(collect_list(map_entry)).alias("counts"))
        .join(test_blocks, ["block", "lane"])
        .withColumn("test_name", explode("tests"))
        .select(
            *keys,
            *[
                coalesce(test_counts[name], lit(0)).alias(name)
                for name in ("total", "failures")
            ],
        )
        .withColumn("failure_pct", failure_pct())
    )


def failure_heatmap(runs: DataFrame, batches: Sequence[str]) -> DataFrame:
    """Return the :func:`failure_matrix` for ``batches``, pivoted to one row per test and one column per batch."""
    counts = where_present(
        aggregate_failure_counts(runs, "test_name", "batch_id"), "test_name", "batch_id"
    )
    return (
        counts.groupBy("test_name")
        .pivot("batch_id", list(batches))
        .agg(first(failure_pct()))
    )


def operating_window_grid(binned: DataFrame, factor: float = 1.5) -> DataFrame:
    """Compute each test's failure rate by temperature and voltage bin to show its safe operating range.

    A cell is elevated if its rate exceeds ``factor`` times the test's overall rate, which includes unbinned runs.
    """
    keys = ("test_name", "temperature_bin", "voltage_bin")
    test_window = Window.partitionBy("test_name")
    test_pct = percentage(
        F.sum("failures").over(test_window), F.sum("total").over(test_window)
    )
    cells = (
        aggregate_failure_counts(binned, *keys)
        .withColumn("failure_rate_pct", failure_rate_pct())
        .withColumn(
            "is_elevated", exceeds_baseline(col("failure_rate_pct"), test_pct, factor)
        )
    )
    return where_present(cells, *keys)
