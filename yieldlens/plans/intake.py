"""Ingest CSV files into a clean table, with per-file audit counts that cover every record."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from yieldlens.functions.outcomes import is_failure
from yieldlens.operators.cleaning import (
    COUNTER_COLUMNS,
    DEFAULT_RULES,
    CleaningRules,
    cleaning_counters,
    validate_records,
)
from yieldlens.schema import DELIVERY_COLUMNS, LOG_COLUMNS
from yieldlens.storage.results import write_table

logger = logging.getLogger(__name__)

_MAX_LOGGED_REJECTIONS = 5


def select_clean_records(
    validated_df: DataFrame, carried: Sequence[str] = ()
) -> DataFrame:
    """Return the records that passed validation, with the ``carried`` passthrough columns before the log columns."""
    return validated_df.filter(_is_clean_record()).select(*carried, *LOG_COLUMNS)


def summarize_file_intake(validated_df: DataFrame) -> DataFrame:
    """Return one row per delivery with its acceptance status, rejection reason and record counts."""
    is_record = col("is_record")
    return validated_df.groupBy(*DELIVERY_COLUMNS, "refusal").agg(
        col("refusal").isNull().alias("accepted"),
        count_if(is_record).alias("rows_read"),
        *cleaning_counters(is_record),
        count_if(col("reject_reason").isNull() & is_failure()).alias("failures"),
    )


def sum_cleaning_counters(file_stats_df: DataFrame) -> DataFrame:
    """Sum the per-file counters from :func:`summarize_file_intake` into a single cleaning report."""
    return file_stats_df.agg(
        *[coalesce(F.sum(name), lit(0)).alias(name) for name in COUNTER_COLUMNS]
    )


def log_rejected_files(deliveries_df: DataFrame) -> None:
    """Log the number of rejected deliveries (non-null ``refusal``), with the first few as examples."""
    rejected_df = deliveries_df.filter(col("refusal").isNotNull()).select(
        "file_name", "refusal"
    )
    if examples := rejected_df.orderBy("file_name").take(_MAX_LOGGED_REJECTIONS):
        details = "; ".join(f"{name}: {reason}" for name, reason in examples)
        logger.warning("Refused %d files, such as %s", rejected_df.count(), details)


def process_log_files(
    parsed_df: DataFrame,
    output_dir: str,
    rules: CleaningRules = DEFAULT_RULES,
    carried: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Clean parsed files and return the persisted clean log (``carried`` columns first) and ``file_accounts``.

    Each row is parsed once and written once to the ``records`` table, along with its source file. The
    ``part=clean_logs`` partition holds the clean log and ``part=rejected`` holds all other rows. The per-file
    statistics read only a few narrow columns of that table.
    """
    validated_df = validate_records(parsed_df, rules).withColumn(
        "part", when(_is_clean_record(), "clean_logs").otherwise("rejected")
    )
    records_df = write_table(validated_df, output_dir, "records", partition_by=["part"])
    file_stats_df = write_table(
        summarize_file_intake(records_df), output_dir, "file_accounts"
    )
    log_rejected_files(file_stats_df)
    return (
        records_df.filter(col("part") == "clean_logs").select(*carried, *LOG_COLUMNS),
        file_stats_df,
    )


def _is_clean_record() -> Column:
    return col("is_record") & col("reject_reason").isNull()
