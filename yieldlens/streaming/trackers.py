"""Streaming jobs whose results depend on run order and can be revised by late-arriving records.

History is stored in a table because a check unit or a mixed lot would outgrow a single state value per key.
Each micro-batch reads only the days around its own runs and upserts only the changed rows.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_position,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    lit,
    sequence,
    size,
    sort_array,
    when,
)

from yieldlens.functions.outcomes import is_failure
from yieldlens.operators import sequences
from yieldlens.operators.cleaning import clean_logs
from yieldlens.operators.devices import DEVICE_TEST_KEYS
from yieldlens.operators.errors import extract_failures
from yieldlens.operators.joins import join_lookup
from yieldlens.operators.reshaping import where_present
from yieldlens.storage import files
from yieldlens.storage.scratch import materialize, temporary_tables
from yieldlens.streaming.history import RunHistory, epoch_day
from yieldlens.streaming.jobs import FeedJob


class DeviceAlerts(FeedJob):
    """Alert on devices with consecutive failed runs. A late-arriving pass can split or retract an alert.

    The streaming state holds each device's failure count, run days and pass days. A new run can only affect
    streaks between the nearest pass days before and after it, so history lookups are limited to that range
    and to devices with at least ``min_length`` failures.
    """

    name = "device_alerts"

    def __init__(
        self, spark: SparkSession, folder: str, min_length: int = 3, **settings
    ):
        super().__init__(spark, folder, **settings)
        self.min_length = min_length
        run_schema = (
            "message_id bigint, device_id string, ts timestamp_ntz, result string"
        )
        self.runs = RunHistory(
            spark, files.join(folder, "device_alert_runs"), run_schema, ["device_id"]
        )
        self.alerts = self.keyed_table(
            self.name,
            "device_id string, first_message_id bigint, first_ts timestamp_ntz, last_ts timestamp_ntz, "
            "failures bigint, is_open boolean",
            "first_message_id",
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        runs = where_present(clean_logs(stream, self.rules), "device_id")
        # Redeliveries may inflate the count, but it is only a pre-filter. Runs are deduplicated on lookup.
        device_stats = runs.groupBy("device_id").agg(
            count_if(is_failure()).alias("failures"),
            collect_set(epoch_day()).alias("days"),
            collect_set(when(~is_failure(), epoch_day())).alias("pass_days"),
        )
        candidates = device_stats.filter(col("failures") >= self.min_length)
        return runs.select("message_id", "device_id", "ts", "result").unionByName(
            candidates, allowMissingColumns=True
        )

    @temporary_tables()
    def store(self, batch: DataFrame, commit: int) -> None:
        batch_df = materialize(batch)
        candidates = batch_df.filter(col("message_id").isNull()).select(
            "device_id", "days", "pass_days"
        )
        appended_runs = self.runs.append(where_present(batch_df, "message_id"), commit)
        new_runs = join_lookup(
            appended_runs, candidates.select("device_id"), ["device_id"], "left_semi"
        )
        if commit == 0:
            self.alerts.upsert(self._streaks(new_runs), commit)
            return

        updated_days = (
            new_runs.select("device_id", "day").distinct().join(candidates, "device_id")
        )
        lookup_keys = updated_days.select(
            "device_id", explode(_days_between_passes()).alias("day")
        ).distinct()
        old_runs = materialize(
            self.runs.lookup(materialize(lookup_keys), before=commit)
        )
        # Streaks truncated at the lookup range boundaries are identical in both results, so they cancel out.
        current = self._streaks(old_runs.unionByName(new_runs))
        previous = self._streaks(old_runs)
        signed_streaks = current.withColumn("sign", lit(1)).unionByName(
            previous.withColumn("sign", lit(-1))
        )
        changes = materialize(
            signed_streaks.groupBy(current.columns).agg(F.sum("sign").alias("sign"))
        )
        self.alerts.upsert(
            changes.filter("sign > 0"), commit, cleared=changes.filter("sign < 0")
        )

    def read(self) -> DataFrame:
        return self.alerts.read()

    def _streaks(self, runs: DataFrame) -> DataFrame:
        return sequences.failure_streaks(runs.distinct(), self.min_length)


class FailureBursts(FeedJob):
    """Detect bursts of closely spaced failures per ``batch_id``. A late-arriving failure can merge two bursts.

    The stream upserts one span per ``batch_id`` and period without reading stored rows. Spans are merged into
    bursts at read time.
    """

    name = "failure_bursts"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap_minutes: int = sequences.BURST_GAP_MINUTES,
        min_size: int = 3,
        **settings,
    ):
        super().__init__(spark, folder, **settings)
        self.gap_minutes = gap_minutes
        self.min_size = min_size
        schema = (
            "batch_id string, period bigint, first_ts timestamp_ntz, last_ts timestamp_ntz, failures bigint, "
            "max_temperature double"
        )
        self.spans = self.keyed_table("failure_spans", schema, "batch_id", "period")

    def transform(self, stream: DataFrame) -> DataFrame:
        failures = extract_failures(clean_logs(stream, self.rules))
        deduplicated = self.first_deliveries(
            failures, "batch_id", "ts", "result", "temperature"
        )
        return sequences.failure_spans(deduplicated, self.gap_minutes)

    def store(self, batch: DataFrame, commit: int) -> None:
        self.spans.upsert(batch, commit)

    def read(self) -> DataFrame:
        return sequences.failure_bursts(
            self.spans.read(), self.gap_minutes, self.min_size
        )


class RetestTracker(FeedJob):
    """Match each failure to its retest. Retest columns are null until a retest run within ``within_hours`` arrives."""

    name = "retests"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        within_hours: int = sequences.RETEST_WITHIN_HOURS,
        **settings,
    ):
        super().__init__(spark, folder, **settings)
        self.within_hours = within_hours
        run_ddl = (
            "message_id bigint, device_id string, test_name string, ts timestamp_ntz"
        )
        self.runs = RunHistory(
            spark,
            files.join(folder, "retest_runs"),
            f"{run_ddl}, result string",
            DEVICE_TEST_KEYS,
        )
        self.retests = self.keyed_table(
            self.name,
            f"{run_ddl}, retest_message_id bigint, retest_result string, wait_seconds bigint",
            "message_id",
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        # Redelivered runs are deduplicated on lookup, so the stream itself is stateless.
        return where_present(clean_logs(stream, self.rules), *DEVICE_TEST_KEYS)

    @temporary_tables()
    def store(self, batch: DataFrame, commit: int) -> None:
        # A new run only affects failures up to one retest window earlier, whose retests can be up to one window later.
        window_days = math.ceil(self.within_hours / 24)
        lookup_keys = materialize(
            self.runs.append(batch, commit)
            .withColumn(
                "offset", explode(sequence(lit(-window_days), lit(window_days)))
            )
            .groupBy(*DEVICE_TEST_KEYS, (col("day") + col("offset")).alias("day"))
            .agg((F.min("offset") <= 0).alias("may_change"))
        )
        window_runs = materialize(self.runs.lookup(lookup_keys, before=commit + 1))
        failed_keys = materialize(
            extract_failures(window_runs).select(*DEVICE_TEST_KEYS).distinct()
        )
        runs = join_lookup(
            window_runs, failed_keys, DEVICE_TEST_KEYS, "left_semi"
        ).distinct()
        matched = sequences.failures_with_retests(runs, self.within_hours).withColumn(
            "day", epoch_day()
        )
        self.retests.upsert(
            matched.join(
                lookup_keys.filter("may_change"),
                [*DEVICE_TEST_KEYS, "day"],
                "left_semi",
            ),
            commit,
        )

    def read(self) -> DataFrame:
        return self.retests.read()


def _days_between_passes() -> Column:
    """Return a device's ``days`` between the nearest ``pass_days`` before and after ``day``, inclusive."""
    prev_pass_day = array_max(
        F.filter("pass_days", lambda pass_day: pass_day < col("day"))
    )
    next_pass_day = array_min(
        F.filter("pass_days", lambda pass_day: pass_day > col("day"))
    )
    days = sort_array("days")
    start = coalesce(array_position(days, prev_pass_day), lit(1)).cast("int")
    end = coalesce(array_position(days, next_pass_day), size(days)).cast("int")
    return F.slice(days, start, end - start + 1)
