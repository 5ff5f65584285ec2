"""Base classes for streaming jobs, handling the output directory, checkpointing and query startup."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from yieldlens.operators.cleaning import DEFAULT_RULES, CleaningRules
from yieldlens.storage import files
from yieldlens.storage.tables import AppendTable, KeyedTable

# Defaults the session can override: keep state in RocksDB instead of on the heap, and checkpoint only the changelog.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job that incrementally updates tables under ``folder``.

    Each micro-batch is written as a commit numbered by its batch ID and computed from the preceding commits.
    When Spark replays a batch after a restart, the commit is rewritten with the same rows, so a job restarted
    on the same directory resumes without losing or duplicating data.
    """

    name: str

    def __init__(
        self, spark: SparkSession, folder: str, rules: CleaningRules = DEFAULT_RULES
    ):
        self.spark = spark
        self.folder = folder
        self.rules = rules

    @abstractmethod
    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before the sink."""

    @abstractmethod
    def store(self, batch: DataFrame, commit: int) -> None:
        """Write the new or changed rows of one micro-batch."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's current result from storage."""

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Process all available data and stop, or keep running with a ``trigger_interval`` such as ``"1 minute"``."""
        writer = (
            self.transform(stream)
            .writeStream.outputMode("update")
            .option(
                "checkpointLocation", files.join(self.folder, f"{self.name}_checkpoint")
            )
            .foreachBatch(self.store)
        )
        writer = (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        )
        with _use_state_store_settings(stream.sparkSession):
            return writer.start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run, wait for completion and return the result."""
        self.start(stream).awaitTermination()
        return self.read()

    def append_table(self, name: str, schema: str) -> AppendTable:
        """Return an append-only table in this job's directory."""
        return AppendTable(self.spark, files.join(self.folder, name), schema)

    def keyed_table(self, name: str, schema: str, *keys: str) -> KeyedTable:
        """Return a table in this job's directory that supports upserts by key."""
        return KeyedTable(self.spark, files.join(self.folder, name), schema, keys)


class FeedJob(StreamJob):
    """A job that consumes the live feed, which has at-least-once delivery.

    Results are exact regardless of arrival order, and late records are never dropped.
    """

    def first_deliveries(self, messages: DataFrame, *columns: str) -> DataFrame:
        """Select ``message_id`` and ``columns``, deduplicated by ID. Every ID is kept in the on-disk state store."""
        return messages.select("message_id", *columns).dropDuplicates(["message_id"])


@contextmanager
def _use_state_store_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply state store defaults. A query copies the session config, so they are only needed at startup."""
    settings = dict(STATE_STORE_SETTINGS)
    if spark.sparkContext.master.startswith("local"):
        # Spark never coalesces small state partitions, and the default of 200 is far too many for local mode.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    applied_defaults = {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in applied_defaults.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in applied_defaults:
            spark.conf.unset(key)
