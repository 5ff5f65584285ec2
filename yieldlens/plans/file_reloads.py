"""Keep the clean table current and diff file versions as log files are redelivered, completed or revised."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, least, struct

from yieldlens.operators.cleaning import DEFAULT_RULES, CleaningRules, clean_logs
from yieldlens.operators.ordering import with_adjacent_rows
from yieldlens.schema import (
    CLEAN_LOG_SCHEMA,
    DELIVERY_COLUMNS,
    DELIVERY_SCHEMA,
    LOG_COLUMNS,
)
from yieldlens.sources.deliveries import inspect_files, parse_files
from yieldlens.storage import files
from yieldlens.storage.scratch import materialize
from yieldlens.storage.tables import AppendTable, KeyedTable


class CurrentFiles:
    """Maintain the clean records from the latest accepted delivery of each file name.

    Deliveries are ordered by ``received_at``, then ``file_id``, so increments may be replayed or arrive out of
    order. An increment is written to ``records`` and then to ``deliveries``, and is visible only once both writes
    commit. After a crash between the writes, the next increment replaces the incomplete one.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, rules: CleaningRules = DEFAULT_RULES
    ):
        self.rules = rules
        self.deliveries = AppendTable(
            spark,
            files.join(base_dir, "applied_deliveries"),
            f"{DELIVERY_SCHEMA}, refusal string",
        )
        self.records = KeyedTable(
            spark,
            files.join(base_dir, "current_records"),
            f"file_name string, file_id bigint, {CLEAN_LOG_SCHEMA}",
            keys=["file_name"],
        )

    def apply(self, increment_df: DataFrame) -> None:
        """Apply unprocessed deliveries, parsing only those that become the latest version of a file."""
        commit_id = self.deliveries.next_commit()
        applied_df = self.deliveries.read()
        inspected_df = inspect_files(
            increment_df.join(applied_df, "file_id", "left_anti")
        )
        new_deliveries_df = materialize(
            inspected_df.select(*DELIVERY_COLUMNS, "refusal")
        )
        if new_deliveries_df.isEmpty():
            return

        latest_df = (
            applied_df.unionByName(new_deliveries_df)
            .filter(col("refusal").isNull())
            .groupBy("file_name")
            .agg(F.max(struct("received_at", "file_id"))["file_id"].alias("file_id"))
        )
        updated_files_df = materialize(
            latest_df.join(new_deliveries_df, "file_id", "left_semi")
        )
        parsed_df = parse_files(
            increment_df.join(updated_files_df, "file_id", "left_semi")
        )

        self.records.upsert(
            clean_logs(parsed_df.filter("is_record"), self.rules),
            commit_id,
            cleared=updated_files_df,
        )
        self.deliveries.append(new_deliveries_df, commit_id)

    def read(self) -> DataFrame:
        """Return the clean log with ``file_name`` and ``file_id`` columns."""
        return self.records.read(before=self.deliveries.next_commit())


def file_revisions(deliveries_df: DataFrame) -> DataFrame:
    """Count the raw records each accepted delivery kept, added and removed relative to the previous version.

    An edited record counts as one removal and one addition. Only files delivered more than once are parsed.
    """
    accepted_df = materialize(
        inspect_files(deliveries_df)
        .filter(col("refusal").isNull())
        .select(*DELIVERY_COLUMNS)
    )
    adjacent_df = with_adjacent_rows(
        accepted_df, ["received_at", "file_id"], ["file_id"], by=["file_name"]
    )
    versions_df = adjacent_df.select(
        "file_name", "file_id", col("previous.file_id").alias("previous_file_id")
    )
    revisions_df = materialize(versions_df.filter(col("previous_file_id").isNotNull()))

    # An intermediate version has two roles: the new file in one revision and the old file in the next.
    pairs_df = revisions_df.withColumn("revision", col("file_id"))
    roles_df = materialize(
        pairs_df.unpivot("revision", ["file_id", "previous_file_id"], "role", "file_id")
    )
    is_new = col("role") == "file_id"
    is_record = col("is_record")
    unchanged_count = least("new", "old")
    changes_df = (
        parse_files(deliveries_df.join(roles_df, "file_id"))
        .groupBy("revision", *LOG_COLUMNS)
        .agg(
            count_if(is_record & is_new).alias("new"),
            count_if(is_record & ~is_new).alias("old"),
        )
        .groupBy(col("revision").alias("file_id"))
        .agg(
            F.sum(unchanged_count).alias("kept"),
            F.sum(col("new") - unchanged_count).alias("added"),
            F.sum(col("old") - unchanged_count).alias("removed"),
        )
    )
    return revisions_df.join(changes_df, "file_id")
