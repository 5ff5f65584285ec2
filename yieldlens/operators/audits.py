"""Data quality checks for test logs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    first,
    lag,
    lit,
    when,
    xxhash64,
)

from yieldlens.functions.outcomes import is_failure
from yieldlens.functions.parsing import null_if_missing, parse_number, normalize_text
from yieldlens.functions.times import SECONDS_PER_HOUR, epoch_period, seconds_between
from yieldlens.operators.joins import join_lookup
from yieldlens.operators.reshaping import computed_once, where_present
from yieldlens.schema import (
    IDENTIFIER_COLUMNS,
    LOG_COLUMNS,
    READING_COLUMNS,
    require_columns,
)
from yieldlens.storage.scratch import materialize


def reading_limit_audit(raw: DataFrame, limits: DataFrame) -> DataFrame:
    """Count the raw values that are missing, unparsable, too low, too high or valid, per test and reading.

    Each reading is validated independently of the rest of its record. ``limits`` has one row of ``feature``,
    ``lo`` and ``hi`` per reading to audit. Records without a test name are grouped under ``''``.
    """
    require_columns(raw, ["test_name", *READING_COLUMNS])
    # Raw sensor values have low cardinality, so aggregate first and parse only the distinct strings.
    grouped_values = raw.unpivot(
        "test_name", list(READING_COLUMNS), "feature", "text"
    ).groupBy("test_name", "feature", "text")
    # Features are unique, so at most four rows of limits are broadcast.
    known_limits = limits.filter(col("feature").isin(*READING_COLUMNS)).select(
        "feature", "lo", "hi"
    )
    counts_with_limits = grouped_values.count().join(broadcast(known_limits), "feature")

    value = col("value")
    status = (
        when(null_if_missing("text").isNull(), "missing")
        .when(value.isNull(), "unparsable")
        .when(value < col("lo"), "below")
        .when(value > col("hi"), "above")
        .otherwise("valid")
    )
    count_exprs = [
        F.sum(when(col("verdict") == name, col("count")).otherwise(0)).alias(
            f"n_{name}"
        )
        for name in ("missing", "unparsable", "below", "above", "valid")
    ]
    return (
        computed_once(counts_with_limits, {"value": parse_number(col("text"))})
        .withColumn("verdict", status)
        .groupBy(
            coalesce(null_if_missing("test_name"), lit("")).alias("test_name"),
            "feature",
        )
        .agg(F.sum("count").alias("total"), *count_exprs)
    )


def repeated_run_audit(log: DataFrame) -> DataFrame:
    """Find duplicate runs, which cleaning does not remove and which inflate every rate.

    A run is keyed by device, test and timestamp. ``versions`` counts its distinct records, and ``is_conflict``
    is true if they disagree on the result. The first pass shuffles only a hash of the run key; full records
    are compared only for duplicate hashes.
    """
    run_keys = ("device_id", "test_name", "ts")
    hashed_df = where_present(log, *run_keys).withColumn(
        "run_hash", xxhash64(*run_keys)
    )
    duplicate_hashes = materialize(
        hashed_df.groupBy("run_hash").count().filter(col("count") > 1).drop("count")
    )
    version_counts = (
        join_lookup(hashed_df, duplicate_hashes, ["run_hash"], "left_semi")
        .groupBy(*LOG_COLUMNS)
        .count()
    )
    return (
        version_counts.groupBy(*run_keys)
        .agg(
            F.sum("count").alias("copies"),
            count("*").alias("versions"),
            F.sum(when(is_failure(), col("count")).otherwise(0)).alias("failures"),
        )
        .filter(col("copies") > 1)
        .withColumn(
            "is_conflict", (col("failures") > 0) & (col("failures") < col("copies"))
        )
    )


def identifier_variants(
    log: DataFrame, columns: Sequence[str] = (*IDENTIFIER_COLUMNS, "error_code")
) -> DataFrame:
    """Find identifiers that differ from a more frequent spelling only in case or surrounding whitespace.

    Identifiers are matched exactly, so each variant splits a batch, device, test or error code into separate groups.
    """
    unpivoted_df = log.select(*columns).unpivot(
        [], list(columns), "column_name", "spelling"
    )
    spelling_counts = (
        unpivoted_df.filter(col("spelling") != "")
        .groupBy("column_name", "spelling")
        .count()
    )
    variant_window = Window.partitionBy(
        "column_name", normalize_text(col("spelling"))
    ).orderBy(desc("count"), "spelling")
    return spelling_counts.select(
        "column_name",
        "spelling",
        col("count").alias("records"),
        first("spelling").over(variant_window).alias("usual_spelling"),
        first("count").over(variant_window).alias("usual_records"),
    ).filter(col("spelling") != col("usual_spelling"))


def logging_gaps(
    log: DataFrame, min_hours: int = 6, by: Sequence[str] = ()
) -> DataFrame:
    """Find gaps between records longer than ``min_hours``, which indicate downtime or missing files.

    Records are grouped into time buckets of ``min_hours``. No such gap fits within one bucket, so only the
    first and last timestamp of each bucket are compared.
    """
    min_seconds = min_hours * SECONDS_PER_HOUR
    bucket_bounds = log.groupBy(*by, epoch_period(col("ts"), min_seconds)).agg(
        F.min("ts").alias("first_after"), F.max("ts").alias("last")
    )
    gap_seconds = seconds_between(col("last_before"), col("first_after"))
    return (
        where_present(bucket_bounds, *by)
        .withColumn(
            "last_before", lag("last").over(Window.partitionBy(*by).orderBy("last"))
        )
        .filter(gap_seconds > min_seconds)
        .select(
            *by,
            "last_before",
            "first_after",
            (gap_seconds / SECONDS_PER_HOUR).alias("hours"),
        )
    )
