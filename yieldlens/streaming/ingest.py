"""Streaming ingestion jobs that clean and write records as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from yieldlens.defaults import ERROR_TAXONOMY
from yieldlens.operators.cleaning import (
    COUNTER_COLUMNS,
    clean_logs,
    rejected_rows,
    validate_records,
)
from yieldlens.operators.errors import Taxonomy, classify_runs
from yieldlens.plans.intake import summarize_file_intake, select_clean_records
from yieldlens.schema import (
    CLEAN_LOG_SCHEMA,
    DELIVERY_SCHEMA,
    FEED_SCHEMA,
    LOG_COLUMNS,
    MESSAGE_SCHEMA,
)
from yieldlens.sources.csv_lines import parse_lines
from yieldlens.sources.deliveries import parse_files
from yieldlens.storage.scratch import cached, temporary_tables
from yieldlens.streaming.jobs import FeedJob, StreamJob


class FileIngest(StreamJob):
    """Appends clean records from incoming CSV files to ``records`` and reports daily ingestion metrics."""

    name = "file_ingest"

    def __init__(self, spark: SparkSession, folder: str, **kwargs):
        super().__init__(spark, folder, **kwargs)
        counts_ddl = ", ".join(
            f"{name} bigint" for name in ("rows_read", *COUNTER_COLUMNS, "failures")
        )
        self.records = self.append_table(
            "ingested_records", f"file_id bigint, {CLEAN_LOG_SCHEMA}"
        )
        self.accounts = self.append_table(
            "ingested_files", f"{DELIVERY_SCHEMA}, refusal string, {counts_ddl}"
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return validate_records(parse_files(stream), self.rules)

    def store(self, batch: DataFrame, commit: int) -> None:
        with cached(batch) as validated_df:
            self.records.append(select_clean_records(validated_df, ["file_id"]), commit)
            self.accounts.append(summarize_file_intake(validated_df), commit)

    def read(self) -> DataFrame:
        sums = [
            F.sum(name).alias(name)
            for name in ("rows_read", "rows_removed", "rows_remaining", "failures")
        ]
        return (
            self.accounts.read()
            .groupBy(col("received_at").cast("date").alias("received_date"))
            .agg(
                count("*").alias("files"),
                count("refusal").alias("refused_files"),
                *sums,
            )
        )


class FolderIngest(FileIngest):
    """A :class:`FileIngest` for files on disk, read with ``stream_csv_lines`` so that no file has to fit in one row."""

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream

    @temporary_tables()
    def store(self, batch: DataFrame, commit: int) -> None:
        super().store(validate_records(parse_lines(batch), self.rules), commit)


class MessageIngest(FeedJob):
    """Writes each live message once, either cleaned and classified or to ``quarantine`` with a rejection reason."""

    name = "message_ingest"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        taxonomy: Taxonomy = ERROR_TAXONOMY,
        **kwargs,
    ):
        super().__init__(spark, folder, **kwargs)
        self.taxonomy = taxonomy
        self.messages = self.append_table(
            "clean_messages",
            f"{MESSAGE_SCHEMA}, {CLEAN_LOG_SCHEMA}, failure_category string",
        )
        self.quarantine = self.append_table(
            "quarantined_messages", f"{FEED_SCHEMA}, reject_reason string"
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return self.first_deliveries(stream, "received_at", *LOG_COLUMNS)

    def store(self, batch: DataFrame, commit: int) -> None:
        with cached(batch) as raw_df:
            self.messages.append(
                classify_runs(clean_logs(raw_df, self.rules), self.taxonomy), commit
            )
            self.quarantine.append(rejected_rows(raw_df, self.rules), commit)

    def read(self) -> DataFrame:
        return self.messages.read()
