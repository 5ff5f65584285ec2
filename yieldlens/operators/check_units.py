"""Distinguish tester faults from product faults using the check units that run between batches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, lit, struct, when

from yieldlens.functions.times import SECONDS_PER_HOUR, epoch_hour, seconds_between
from yieldlens.operators.devices import DEVICE_TEST_KEYS
from yieldlens.operators.joins import join_lookup
from yieldlens.operators.ordering import SLICE_COLUMN, running_max, with_nearest_markers
from yieldlens.operators.rates import failure_rate_by, aggregate_failure_counts
from yieldlens.operators.reshaping import with_shuffle_reuse, where_present
from yieldlens.schema import FAIL
from yieldlens.storage.scratch import materialize

UNCHECKED = "NONE"


def find_check_units(log: DataFrame, min_batches: int = 5) -> DataFrame:
    """Identify check units as devices that appear in at least ``min_batches`` batches, unlike product devices."""
    grouped_by_device = where_present(log, "device_id").groupBy("device_id")
    return grouped_by_device.agg(count_distinct("batch_id").alias("batches")).filter(
        col("batches") >= min_batches
    )


def failure_rate_after_checks(
    log: DataFrame, check_units: DataFrame, valid_hours: int = 24
) -> DataFrame:
    """Compute each test's failure rate on product devices, grouped by that test's ``last_check`` result.

    A higher rate after a failed check suggests a tester fault. The last check is the latest run of any of the
    ``check_units`` at or up to ``valid_hours`` before the product run; on tied timestamps a pass wins, as the presumed
    retest. Runs are aggregated per second before sorting, so the time span bounds the number of rows sorted.
    """
    check_unit_lookup = materialize(
        check_units.select("device_id", lit(True).alias("is_check"))
    )
    runs = join_lookup(
        where_present(log, "test_name"), check_unit_lookup, ["device_id"], "left"
    )
    check_result = when(col("is_check"), col("result")).alias("verdict")
    check_struct = when(col("verdict").isNotNull(), struct("ts", "verdict"))
    counts_per_second = with_shuffle_reuse(
        aggregate_failure_counts(runs, "test_name", "ts", check_result)
    )
    timeline = counts_per_second.withColumns(
        {"check": check_struct, SLICE_COLUMN: epoch_hour(col("ts"))}
    )
    is_recent = (
        seconds_between(col("check.ts"), col("ts")) <= valid_hours * SECONDS_PER_HOUR
    )
    return (
        running_max(timeline, ["ts"], "check", by=["test_name"])
        .filter(col("verdict").isNull())
        .withColumn(
            "last_check", when(is_recent, col("check.verdict")).otherwise(UNCHECKED)
        )
        .transform(failure_rate_by, "test_name", "last_check")
    )


def runs_to_recall(log: DataFrame, check_units: DataFrame) -> DataFrame:
    """Return each product device's latest run of each test where the tester's previous or next check failed.

    ``log`` is a stored clean log with ``tester_id`` and ``run_id``, which breaks timestamp ties. A check is a run of
    any of the ``check_units``, in any test and with no time limit. ``check_run_id`` identifies the failed check, or
    the earlier one if both failed. A later run on a healthy or unknown tester clears the device for that test.
    """
    order_cols = ["ts", "run_id"]
    check_unit_ids = materialize(check_units.select("device_id"))
    latest_runs = (
        join_lookup(
            where_present(log, *DEVICE_TEST_KEYS),
            check_unit_ids,
            ["device_id"],
            "left_anti",
        )
        .groupBy(*DEVICE_TEST_KEYS)
        .agg(F.max(struct(*order_cols, "tester_id", "batch_id", "result")).alias("run"))
        .select(*DEVICE_TEST_KEYS, "run.*")
    )
    check_runs = join_lookup(log, check_unit_ids, ["device_id"], "left_semi").select(
        *order_cols, "tester_id", struct(*order_cols, "result").alias("check")
    )
    timeline = where_present(
        latest_runs.unionByName(check_runs, allowMissingColumns=True), "tester_id"
    )
    sliced_df = materialize(timeline.withColumn(SLICE_COLUMN, epoch_hour(col("ts"))))
    failed_check_ids = [
        when(col(f"{side}.result") == FAIL, col(f"{side}.run_id"))
        for side in ("previous", "next")
    ]
    return (
        with_nearest_markers(sliced_df, order_cols, "check", by=["tester_id"])
        .withColumn("check_run_id", coalesce(*failed_check_ids))
        .filter(col("check").isNull() & col("check_run_id").isNotNull())
        .select(
            *DEVICE_TEST_KEYS,
            "batch_id",
            "run_id",
            "tester_id",
            "ts",
            "result",
            "check_run_id",
        )
    )
