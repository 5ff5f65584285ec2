"""Device-level analyses across test runs.

A check unit can account for a large share of the log, skewing the data. A device's runs are therefore
reduced with map-side partial aggregation or sorted one slice at a time, and never collected in one place.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    every,
    floor,
    mode,
    product,
    sort_array,
    struct,
    when,
)

from yieldlens.defaults import ERROR_TAXONOMY
from yieldlens.functions.numeric import percentage
from yieldlens.functions.outcomes import first_result, is_failure, last_result
from yieldlens.functions.times import SECONDS_PER_HOUR, seconds_between
from yieldlens.operators.errors import Taxonomy, classify_runs, extract_failures
from yieldlens.operators.joins import deduplicate_rows, join_lookup
from yieldlens.operators.ordering import with_adjacent_rows
from yieldlens.operators.reshaping import where_present
from yieldlens.schema import FAIL, IDENTIFIER_COLUMNS, LOG_COLUMNS
from yieldlens.storage.scratch import materialize

DEVICE_TEST_KEYS = ("device_id", "test_name")

# Deduplicating this many full records takes a few hundred megabytes per task.
RUNS_PER_TASK = 500_000


def device_status(log: DataFrame) -> DataFrame:
    """Return run and failure counts per device and test, with the timestamp and result of the latest run."""
    return (
        where_present(log, *DEVICE_TEST_KEYS)
        .groupBy(*DEVICE_TEST_KEYS)
        .agg(
            count("*").alias("total"),
            count_if(is_failure()).alias("failures"),
            F.max("ts").alias("last_ts"),
            last_result().alias("last_result"),
        )
    )


def merge_device_status(statuses: DataFrame) -> DataFrame:
    """Merge :func:`device_status` rows computed from different records, regardless of arrival order."""
    return statuses.groupBy(*DEVICE_TEST_KEYS).agg(
        F.sum("total").alias("total"),
        F.sum("failures").alias("failures"),
        F.max("last_ts").alias("last_ts"),
        last_result("last_ts", "last_result").alias("last_result"),
    )


def retest_recovery(log: DataFrame) -> DataFrame:
    """Compute, per test, how often a device fails its first run but passes a retest, a sign of a flaky test.

    A duplicate failure record does not count as a retest.
    """
    first_pass_ts = F.min(when(~is_failure(), col("ts")))
    failed_first = first_result() == FAIL
    return (
        where_present(log, *DEVICE_TEST_KEYS)
        .groupBy(*DEVICE_TEST_KEYS)
        .agg(
            failed_first.alias("failed_first"),
            (
                failed_first & (first_pass_ts.isNotNull() | (F.max("ts") > F.min("ts")))
            ).alias("was_retested"),
            when(failed_first, seconds_between(F.min("ts"), first_pass_ts)).alias(
                "seconds_to_pass"
            ),
        )
        .groupBy("test_name")
        .agg(
            count("*").alias("devices"),
            count_if("failed_first").alias("first_failed"),
            count_if("was_retested").alias("retested"),
            count("seconds_to_pass").alias("recovered"),
            percentage(count("seconds_to_pass"), count_if("was_retested")).alias(
                "recovery_pct"
            ),
            avg("seconds_to_pass").alias("avg_seconds_to_pass"),
        )
    )


def error_code_persistence(log: DataFrame) -> DataFrame:
    """Count, per error code, the outcomes of the next run of the same device and test.

    A hard defect recurs with the same code. Records are deduplicated on device, test, timestamp, result and code.
    """
    order = ("ts", "result", "error_code")
    runs = materialize(
        where_present(log, *DEVICE_TEST_KEYS).select(*DEVICE_TEST_KEYS, *order)
    )
    failing_keys = materialize(
        extract_failures(runs).select(*DEVICE_TEST_KEYS).distinct()
    )
    distinct_runs = join_lookup(
        runs, failing_keys, DEVICE_TEST_KEYS, "left_semi"
    ).distinct()
    failed_again = col("next.result") == FAIL
    same_code = col("next.error_code") == col("error_code")
    return (
        with_adjacent_rows(
            distinct_runs, order, ["result", "error_code"], DEVICE_TEST_KEYS
        )
        .transform(extract_failures)
        .groupBy("error_code")
        .agg(
            count("*").alias("failures"),
            count("next").alias("retested"),
            count_if(failed_again & same_code).alias("same_code"),
            count_if(failed_again & ~same_code).alias("other_code"),
            count_if(~failed_again).alias("passed"),
        )
        .withColumn("persistence_pct", percentage("same_code", "retested"))
    )


def stop_on_fail_savings(
    log: DataFrame, runs_per_task: int = RUNS_PER_TASK
) -> DataFrame:
    """Compute, per test, the time saved and coverage lost by stopping at a device's first failure in a batch.

    A run is skipped if it is strictly later than that failure. ``unseen_devices`` counts the devices whose failures
    of the test would all be skipped. Records are deduplicated on all ten columns. The task count scales with the
    log so that each task handles at most about ``runs_per_task`` runs.
    """
    device_keys = ["batch_id", "device_id"]
    distinct_runs = deduplicate_rows(
        where_present(log, *IDENTIFIER_COLUMNS).select(*LOG_COLUMNS), runs_per_task
    )
    runs = materialize(
        distinct_runs.select(*IDENTIFIER_COLUMNS, "ts", "result", "execution_time")
    )
    first_failures = materialize(
        extract_failures(runs)
        .groupBy(*device_keys)
        .agg(F.min("ts").alias("stopped_at"))
    )
    is_skipped = (col("ts") > col("stopped_at")).eqNullSafe(True)
    sum_columns = ("runs", "skipped_runs", "total_time", "saved_time")
    return (
        join_lookup(runs, first_failures, device_keys, "left", runs_per_task)
        # Only failures need grouping by device, so passing runs are pre-aggregated before the shuffle.
        .groupBy(
            "test_name",
            when(is_failure(), struct(*device_keys)).alias("failing_device"),
        )
        .agg(
            count("*").alias("runs"),
            count_if(is_skipped).alias("skipped_runs"),
            F.sum("execution_time").alias("total_time"),
            F.sum(when(is_skipped, col("execution_time")).otherwise(0.0)).alias(
                "saved_time"
            ),
            every(is_skipped & is_failure()).alias("is_unseen"),
        )
        .groupBy("test_name")
        .agg(
            *[F.sum(name).alias(name) for name in sum_columns],
            percentage(F.sum("saved_time"), F.sum("total_time")).alias("saved_pct"),
            count_if("is_unseen").alias("unseen_devices"),
        )
    )


def time_to_first_failure(log: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier curve of the time, in whole hours, from a device's first run to its first failure.

    A device that never fails is censored at its last run. The unpartitioned windows process one row per hour,
    so their size is bounded by the log's time span rather than its row count.
    """
    first_failure_ts = F.min(when(is_failure(), col("ts")))
    elapsed_seconds = seconds_between(
        F.min("ts"), coalesce(first_failure_ts, F.max("ts"))
    )
    hourly_counts = (
        where_present(log, "device_id")
        .groupBy("device_id")
        .agg(
            floor(elapsed_seconds / SECONDS_PER_HOUR).alias("elapsed_hours"),
            first_failure_ts.alias("first_failure"),
        )
        .groupBy("elapsed_hours")
        .agg(count("first_failure").alias("failed"), count("*").alias("devices"))
    )
    survival_fraction = 1 - col("failed") / col("at_risk")
    return hourly_counts.withColumn(
        "at_risk", F.sum("devices").over(Window.orderBy(desc("elapsed_hours")))
    ).select(
        "elapsed_hours",
        "at_risk",
        "failed",
        (col("devices") - col("failed")).alias("censored"),
        product(survival_fraction)
        .over(Window.orderBy("elapsed_hours"))
        .alias("survival"),
    )


def device_history(
    log: DataFrame, devices: DataFrame, taxonomy: Taxonomy = ERROR_TAXONOMY
) -> DataFrame:
    """Summarize all runs of the given devices for failure analysis, including failed tests, times and category."""
    runs = join_lookup(
        log, materialize(devices.select("device_id")), ["device_id"], "left_semi"
    )
    failed_at, failed_test = (
        when(is_failure(), col(name)) for name in ("ts", "test_name")
    )
    return (
        classify_runs(runs, taxonomy)
        .groupBy("device_id")
        .agg(
            count("*").alias("total"),
            count_if(is_failure()).alias("failures"),
            count_distinct("batch_id").alias("batches"),
            array_join(sort_array(collect_set(failed_test)), ", ").alias(
                "failed_tests"
            ),
            mode("failure_category", deterministic=True).alias("main_category"),
            F.min(failed_at).alias("first_failure"),
            F.max(failed_at).alias("last_failure"),
            last_result().alias("last_result"),
        )
    )
