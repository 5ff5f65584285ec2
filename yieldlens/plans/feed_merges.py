"""Aggregate tables that are bootstrapped from the archive and updated incrementally from the live feed.

An increment is any set of feed rows. Increments may overlap, be replayed or arrive out of order: each message
is counted exactly once. The archive is read only for the initial commit.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from yieldlens.functions.outcomes import failure_rate_pct
from yieldlens.functions.times import epoch_hour
from yieldlens.operators.cleaning import DEFAULT_RULES, CleaningRules, clean_logs
from yieldlens.operators.devices import (
    DEVICE_TEST_KEYS,
    device_status,
    merge_device_status,
)
from yieldlens.operators.trends import daily_failure_rate
from yieldlens.storage import files
from yieldlens.storage.tables import AppendTable, KeyedTable

_ARCHIVE_COMMIT = 0
_RECORDED_SCHEMA = "message_id bigint, received_hour bigint, ts timestamp_ntz, device_id string, test_name string, result string"


class FeedMerge(ABC):
    """Base class for a persisted aggregate of the archive and the feed. Subclasses define the aggregation.

    An increment's new messages are first committed to ``messages``. All pending commits are then applied to the
    aggregate under the latest commit ID, so a crash between the two steps loses no data. Only the increment is
    processed: its partial aggregates are written by key and combined with the existing rows on read.
    """

    name: str
    schema: str
    keys: tuple[str, ...]

    def __init__(
        self, spark: SparkSession, base_dir: str, rules: CleaningRules = DEFAULT_RULES
    ):
        self.rules = rules
        self.table = KeyedTable(
            spark,
            files.join(base_dir, self.name),
            self.schema,
            self.keys,
            combine=self.combine,
        )
        self.messages = AppendTable(
            spark, files.join(base_dir, f"{self.name}_messages"), _RECORDED_SCHEMA
        )

    @abstractmethod
    def summarize(self, log: DataFrame, from_feed: bool) -> DataFrame:
        """Compute partial aggregates from the timestamp, device, test and result of clean records."""

    @abstractmethod
    def combine(self, partials_df: DataFrame) -> DataFrame:
        """Merge partial aggregates of disjoint sets of records into one row per key."""

    def load_archive(self, raw_df: DataFrame) -> None:
        """Bootstrap the table from the archive. Does nothing if the table is already initialized."""
        if not self.table.commits():
            self.table.upsert(
                self.summarize(clean_logs(raw_df, self.rules), from_feed=False),
                _ARCHIVE_COMMIT,
            )

    def merge(self, increment_df: DataFrame) -> None:
        """Upsert the aggregates for the keys affected by the increment's new messages."""
        if not self.table.commits():
            raise RuntimeError(
                "load the archive, even an empty one, before merging increments"
            )
        self._record_new_messages(increment_df)
        self._apply_recorded_messages()

    def read(self) -> DataFrame:
        """Return the current aggregate table."""
        return self.table.read()

    def _record_new_messages(self, increment_df: DataFrame) -> None:
        # Duplicates of a message share the same received_at, so deduplication only reads history for those hours.
        with_hour_df = increment_df.withColumn(
            "received_hour", epoch_hour(col("received_at"))
        )
        min_hour, max_hour = with_hour_df.agg(
            F.min("received_hour"), F.max("received_hour")
        ).first()
        existing_df = self.messages.read().filter(
            col("received_hour").between(min_hour, max_hour)
        )
        deduplicated_df = (
            clean_logs(with_hour_df, self.rules).select(existing_df.columns).distinct()
        )
        commit_id = max(self.messages.next_commit(), _ARCHIVE_COMMIT + 1)
        self.messages.append(
            deduplicated_df.join(existing_df, "message_id", "left_anti"), commit_id
        )

    def _apply_recorded_messages(self) -> None:
        pending_df = self.messages.read(since=self.table.next_commit())
        self.table.upsert(
            self.summarize(pending_df, from_feed=True), self.messages.commits()[-1]
        )


class DailyRates(FeedMerge):
    """Failure rate by date and test. Late-arriving records update the row for their event date."""

    name = "daily_rates"
    schema = "date date, test_name string, total bigint, failures bigint, failure_rate_pct double, feed_rows bigint"
    keys = ("date", "test_name")

    def summarize(self, log: DataFrame, from_feed: bool) -> DataFrame:
        return daily_failure_rate(log, by=["test_name"]).withColumn(
            "feed_rows", col("total") * int(from_feed)
        )

    def combine(self, partials_df: DataFrame) -> DataFrame:
        sum_exprs = [
            F.sum(name).alias(name) for name in ("total", "failures", "feed_rows")
        ]
        return (
            partials_df.groupBy(*self.keys)
            .agg(*sum_exprs)
            .withColumn("failure_rate_pct", failure_rate_pct())
        )


class DeviceStatus(FeedMerge):
    """Latest result per device and test. A late-arriving record with an older timestamp only updates the counts."""

    name = "device_status"
    schema = (
        "device_id string, test_name string, total bigint, failures bigint, "
        "last_ts timestamp_ntz, last_result string"
    )
    keys = DEVICE_TEST_KEYS

    def summarize(self, log: DataFrame, from_feed: bool) -> DataFrame:
        return device_status(log)

    def combine(self, partials_df: DataFrame) -> DataFrame:
        return merge_device_status(partials_df)
