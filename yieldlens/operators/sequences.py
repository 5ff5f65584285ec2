"""Sequential patterns in clean messages: streaks, bursts and retests.

Runs are ordered by ``ts``, then ``message_id``. Each key's runs are sorted in range slices, and only the slice
boundaries are merged, so a skewed key such as a check unit or a mixed lot never lands in a single task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, every, lag, struct, when

from yieldlens.functions.outcomes import is_failure
from yieldlens.functions.times import SECONDS_PER_HOUR, epoch_period, seconds_between
from yieldlens.operators.devices import DEVICE_TEST_KEYS
from yieldlens.operators.errors import extract_failures
from yieldlens.operators.ordering import (
    SLICE_COLUMN,
    with_adjacent_rows,
    with_range_slices,
)
from yieldlens.operators.reshaping import where_present

RUN_ORDER = ("ts", "message_id")

BURST_GAP_MINUTES = 30
RETEST_WITHIN_HOURS = 24


def failure_streaks(messages: DataFrame, min_length: int = 3) -> DataFrame:
    """Find each device's maximal streaks of at least ``min_length`` consecutive failures, across all tests.

    ``is_open`` is true if the device has no known run after the streak.
    """
    slice_window = Window.partitionBy("device_id", SLICE_COLUMN)
    cumulative_run_window = slice_window.orderBy(*RUN_ORDER).rowsBetween(
        Window.unboundedPreceding, 0
    )

    # Split each slice into pieces. Piece 0 holds the failures before the first pass, and each pass starts a new piece.
    partial_streaks = (
        with_range_slices(
            where_present(messages, "device_id"), ["device_id", *RUN_ORDER]
        )
        .withColumn("piece", count_if(~is_failure()).over(cumulative_run_window))
        .groupBy("device_id", SLICE_COLUMN, "piece")
        .agg(
            count_if(is_failure()).alias("failures"),
            F.min(when(is_failure(), struct(*RUN_ORDER))).alias("first"),
            F.max("ts").alias("last_ts"),
        )
        .withColumn(
            "is_inner",
            (col("piece") > 0) & (col("piece") < F.max("piece").over(slice_window)),
        )
        .filter(~col("is_inner") | (col("failures") >= min_length))
    )

    # Inner pieces lie between two passes and are complete. Boundary pieces get a null slice so they can be merged.
    cumulative_piece_window = slice_window.orderBy("own_slice", "piece").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return (
        partial_streaks.withColumns(
            {
                "own_slice": col(SLICE_COLUMN),
                SLICE_COLUMN: when(col("is_inner"), col(SLICE_COLUMN)),
            }
        )
        .withColumn("streak", count_if(col("piece") > 0).over(cumulative_piece_window))
        .withColumn(
            "is_open",
            ~col("is_inner") & (col("streak") == F.max("streak").over(slice_window)),
        )
        .groupBy("device_id", SLICE_COLUMN, "streak")
        .agg(
            F.min("first")["message_id"].alias("first_message_id"),
            F.min("first")["ts"].alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("failures").alias("failures"),
            every("is_open").alias("is_open"),
        )
        .filter(col("failures") >= min_length)
        .drop(SLICE_COLUMN, "streak")
    )


def failure_spans(log: DataFrame, gap_minutes: int = BURST_GAP_MINUTES) -> DataFrame:
    """Aggregate each batch's failures per ``period`` of ``gap_minutes``. Also supports streaming DataFrames.

    Failures in the same period are less than the gap apart, so they always belong to the same burst.
    """
    return (
        where_present(extract_failures(log), "batch_id")
        .groupBy("batch_id", epoch_period(col("ts"), gap_minutes * 60).alias("period"))
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count("*").alias("failures"),
            F.max("temperature").alias("max_temperature"),
        )
    )


def failure_bursts(
    spans: DataFrame, gap_minutes: int = BURST_GAP_MINUTES, min_size: int = 3
) -> DataFrame:
    """Sessionize :func:`failure_spans` into bursts whose consecutive failures are at most ``gap_minutes`` apart."""
    batch_window = Window.partitionBy("batch_id").orderBy("period")
    gap_seconds = seconds_between(lag("last_ts").over(batch_window), col("first_ts"))
    return (
        spans.withColumn("follows_pause", gap_seconds > gap_minutes * 60)
        .withColumn("burst", count_if("follows_pause").over(batch_window))
        .groupBy("batch_id", "burst")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("failures").alias("failures"),
            F.max("max_temperature").alias("max_temperature"),
        )
        .filter(col("failures") >= min_size)
        .drop("burst")
    )


def failures_with_retests(
    messages: DataFrame, within_hours: int = RETEST_WITHIN_HOURS
) -> DataFrame:
    """Pair each failure with the next run of its device and test, or with nulls if none is within ``within_hours``."""
    runs = where_present(messages, *DEVICE_TEST_KEYS)
    wait_seconds = seconds_between(col("ts"), col("next.ts"))
    is_retest = wait_seconds <= within_hours * SECONDS_PER_HOUR
    return extract_failures(
        with_adjacent_rows(runs, RUN_ORDER, [*RUN_ORDER, "result"], DEVICE_TEST_KEYS)
    ).select(
        "message_id",
        *DEVICE_TEST_KEYS,
        "ts",
        when(is_retest, col("next.message_id")).alias("retest_message_id"),
        when(is_retest, col("next.result")).alias("retest_result"),
        when(is_retest, wait_seconds).alias("wait_seconds"),
    )
