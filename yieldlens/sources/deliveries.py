"""Parse CSV exports stored in a table with one file per row: ``file_id``, ``file_name`` and the full ``csv_text``.

Each file is parsed using its own header. The ten log columns may appear in any order; for duplicate names, the first
occurrence is used. Other columns are dropped unless requested through the ``extras`` map. A file is rejected, and
yields no records, if it is missing a log column or has a record with more fields than its header.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_position,
    col,
    concat,
    explode_outer,
    expr,
    get,
    lit,
    map_from_arrays,
    size,
    transform,
    transform_values,
    try_element_at,
    when,
)

from yieldlens.defaults import MISSING_TOKENS
from yieldlens.functions import csv_text
from yieldlens.functions.parsing import null_if_missing
from yieldlens.operators.reshaping import computed_once
from yieldlens.schema import CSV_HEADERS, DELIVERY_COLUMNS, LOG_COLUMNS, require_columns


def file_rejection_reason(
    header: Column, is_empty: Column, has_wide_record: Column
) -> Column:
    """Return the reason a file is rejected, listing any missing columns, or null if it is accepted."""
    missing_columns = array_except(lit(list(CSV_HEADERS)), header)
    return (
        when(is_empty, "the file is empty")
        .when(
            size(missing_columns) > 0,
            concat(lit("missing columns: "), array_join(missing_columns, ", ")),
        )
        .when(has_wide_record, "a record has more fields than the header")
    )


def parse_header(record: Column) -> Column:
    """Parse a header record into an array of column names."""
    return transform(csv_text.split_fields(record), csv_text.unquote)


def column_positions(header: Column, extras: bool) -> dict[str, Column]:
    """Return zero-based header indexes: ``positions`` for the log columns and, if requested, an ``extras`` map."""

    def find_positions(names: Column) -> Column:
        return transform(
            names, lambda name: array_position(header, name).cast("int") - 1
        )

    extra_names = array_except(header, lit([*CSV_HEADERS, ""]))
    columns = {"positions": find_positions(lit(list(CSV_HEADERS)))}
    return (
        columns | {"extras": map_from_arrays(extra_names, find_positions(extra_names))}
        if extras
        else columns
    )


def with_log_columns(records: DataFrame, extras: bool) -> DataFrame:
    """Replace the ``fields`` array and the :func:`column_positions` columns with the raw log's string columns."""
    if extras:
        values = transform_values(
            "extras", lambda _, position: csv_text.unquote(get("fields", position))
        )
        cleaned_values = transform_values(
            values, lambda _, value: when(~value.isin(*MISSING_TOKENS), value)
        )
        records = records.withColumn("extras", cleaned_values)
    log_fields = {
        name: expr(f"get(fields, get(positions, {i}))")
        for i, name in enumerate(LOG_COLUMNS)
    }
    return (
        records.withColumns(log_fields)
        .transform(
            computed_once, {name: csv_text.unquote(col(name)) for name in LOG_COLUMNS}
        )
        .withColumns({name: null_if_missing(name) for name in LOG_COLUMNS})
        .drop("fields", "positions")
    )


def inspect_files(deliveries: DataFrame) -> DataFrame:
    """Add each file's ``header`` (an array of column names) and ``refusal`` (rejection reason, null if accepted)."""
    require_columns(deliveries, ["csv_text"])
    text, header = col("csv_text"), col("header")
    is_empty = col("first_record") == ""
    has_wide_record = csv_text.has_record_wider_than(text, size(header))
    return (
        computed_once(deliveries, {"csv_text": csv_text.strip_byte_order_mark(text)})
        .transform(computed_once, {"first_record": csv_text.first_record(text)})
        .transform(computed_once, {"header": parse_header(col("first_record"))})
        .transform(
            computed_once,
            {"refusal": file_rejection_reason(header, is_empty, has_wide_record)},
        )
        .drop("first_record")
    )


def parse_files(deliveries: DataFrame, extras: bool = False) -> DataFrame:
    """Explode files into one row per record, with the file's columns (except ``csv_text``) and the raw log columns.

    A file with no records yields a placeholder row with ``is_record`` false, so every file can be accounted for.
    ``refusal`` distinguishes rejected files from header-only files. ``extras`` adds a map from the file's other
    non-empty header names to the record's values. The CSV text is scanned once and never shuffled.
    """
    records = when(col("refusal").isNull(), csv_text.split_records(col("csv_text")))
    return (
        inspect_files(deliveries)
        .transform(
            computed_once,
            {"records": records, **column_positions(col("header"), extras)},
        )
        .withColumn("record", explode_outer(F.slice("records", 2, size("records"))))
        .drop("csv_text", "header", "records")
        .transform(computed_once, {"fields": csv_text.split_fields(col("record"))})
        .withColumn("is_record", col("record").isNotNull())
        .drop("record")
        .transform(with_log_columns, extras)
    )


def select_raw_records(
    parsed_df: DataFrame,
    passthrough_columns: Sequence[str],
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Select the records of parsed files: ``passthrough_columns``, the raw log columns, then ``extra_columns``."""
    extras = [try_element_at("extras", lit(name)).alias(name) for name in extra_columns]
    return parsed_df.filter("is_record").select(
        *passthrough_columns, *LOG_COLUMNS, *extras
    )


def refused_files(parsed_df: DataFrame) -> DataFrame:
    """Select the rejected files, with the rejection reason (``refusal``) and the ``missing_columns`` it lists."""
    missing = F.filter(
        lit(list(CSV_HEADERS)), lambda name: col("refusal").contains(name)
    )
    return parsed_df.dropna(subset="refusal").select(
        *DELIVERY_COLUMNS, "refusal", missing.alias("missing_columns")
    )


def read_logs(deliveries: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Read all accepted files as a raw log with ``file_id`` and any ``extra_columns``, matched by header name.

    Missing-value tokens, omitted trailing fields and extra columns absent from a file become null. All other
    values are left unchanged.
    """
    return select_raw_records(
        parse_files(deliveries, bool(extra_columns)), ["file_id"], extra_columns
    )
