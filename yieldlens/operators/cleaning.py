"""Parse and validate raw text records into the typed log that every analysis uses.

The row-level transformations are stateless and shuffle-free, so they also work on streaming DataFrames.
Columns other than the ten log columns pass through unchanged.
"""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count_if, lit, struct, when

from yieldlens.defaults import READING_LIMITS
from yieldlens.functions.parsing import (
    null_if_missing,
    parse_number,
    parse_result,
    parse_timestamp,
)
from yieldlens.operators.reshaping import computed_once
from yieldlens.schema import (
    FAIL,
    IDENTIFIER_COLUMNS,
    LOG_COLUMNS,
    PASS,
    READING_COLUMNS,
    require_columns,
)

Limits = Mapping[str, tuple[float, float]]

# Reject reasons in evaluation order, mapped to their counter columns.
REASON_COUNTERS = {
    "missing_values": "rows_with_missing_values",
    "out_of_range": "rows_out_of_range",
    "bad_timestamp": "rows_bad_timestamp",
    "invalid_result": "rows_invalid_result",
}
COUNTER_COLUMNS = (*REASON_COUNTERS.values(), "rows_removed", "rows_remaining")


@dataclass(frozen=True)
class CleaningRules:
    """Validation settings: the valid range of each reading and an optional custom timestamp pattern."""

    limits: Limits = field(default_factory=READING_LIMITS.copy)
    timestamp_pattern: str | None = None


DEFAULT_RULES = CleaningRules()


def coerce_numeric(
    raw: DataFrame, readings: Sequence[str] = READING_COLUMNS
) -> DataFrame:
    """Parse the readings as numbers. Missing-value tokens and non-numeric text become null."""
    return computed_once(raw, {name: parse_number(col(name)) for name in readings})


def drop_missing(
    records: DataFrame, readings: Sequence[str] = READING_COLUMNS
) -> DataFrame:
    """Drop records in which any parsed reading is null."""
    return records.filter(_has_all_readings(readings))


def filter_ranges(records: DataFrame, limits: Limits = READING_LIMITS) -> DataFrame:
    """Keep records whose parsed readings are all within their limits, inclusive."""
    return records.filter(_is_in_range(limits))


def parse_timestamps(records: DataFrame, pattern: str | None = None) -> DataFrame:
    """Parse ``ts`` and drop records in which it is missing, malformed or not a valid date and time."""
    return _with_parsed_time(records, pattern).filter(col("ts").isNotNull())


def normalize_result(records: DataFrame) -> DataFrame:
    """Normalize ``result`` and keep only PASS and FAIL records."""
    return records.withColumn("result", parse_result(col("result"))).filter(
        _has_valid_result()
    )


def fill_error_code(records: DataFrame) -> DataFrame:
    """Fill missing error codes with an empty string, so they are counted like any other code."""
    return records.withColumn(
        "error_code", coalesce(null_if_missing("error_code"), lit(""))
    )


def null_missing_identifiers(records: DataFrame) -> DataFrame:
    """Replace missing-value tokens in the device, batch and test columns with null. Other values are unchanged."""
    return records.withColumns(
        {name: null_if_missing(name) for name in IDENTIFIER_COLUMNS}
    )


def clean_logs(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Return the valid records with typed columns. Duplicates are kept and row order is not guaranteed."""
    require_columns(raw, LOG_COLUMNS)
    return (
        raw.transform(normalize_result)
        .transform(coerce_numeric)
        .transform(drop_missing)
        .transform(filter_ranges, rules.limits)
        .transform(parse_timestamps, rules.timestamp_pattern)
        .transform(null_missing_identifiers)
        .transform(fill_error_code)
    )


def validate_records(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Parse all records and add the first ``reject_reason`` that applies, or null for valid records."""
    require_columns(raw, LOG_COLUMNS)
    reason = (
        when(~_has_all_readings(READING_COLUMNS), "missing_values")
        .when(~_is_in_range(rules.limits), "out_of_range")
        .when(col("ts").isNull(), "bad_timestamp")
        .when(~_has_valid_result().eqNullSafe(True), "invalid_result")
    )
    return (
        raw.withColumn("result", parse_result(col("result")))
        .transform(coerce_numeric)
        .transform(_with_parsed_time, rules.timestamp_pattern)
        .transform(null_missing_identifiers)
        .transform(fill_error_code)
        .withColumn("reject_reason", reason)
    )


def rejected_rows(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Return the rejected records with their original raw values and their ``reject_reason``."""
    validated_df = validate_records(raw.withColumn("_as_logged", struct("*")), rules)
    return validated_df.filter(col("reject_reason").isNotNull()).select(
        "_as_logged.*", "reject_reason"
    )


def cleaning_counters(is_record: Column | bool = True) -> list[Column]:
    """Build the six ``COUNTER_COLUMNS`` aggregates over validated rows, counting only those where ``is_record`` is true."""
    reason = col("reject_reason")
    conditions = [
        *[reason == name for name in REASON_COUNTERS],
        reason.isNotNull(),
        reason.isNull(),
    ]
    return [
        count_if(condition & is_record).alias(name)
        for name, condition in zip(COUNTER_COLUMNS, conditions)
    ]


def cleaning_report(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Return a one-row summary that counts each record as either remaining or removed under its first reject reason."""
    return validate_records(raw, rules).agg(*cleaning_counters())


def _with_parsed_time(records: DataFrame, pattern: str | None) -> DataFrame:
    return computed_once(records, {"ts": parse_timestamp(col("ts"), pattern)})


def _has_all_readings(readings: Sequence[str]) -> Column:
    return reduce(
        operator.and_, [col(name).isNotNull() for name in readings], lit(True)
    )


def _is_in_range(limits: Limits) -> Column:
    return reduce(
        operator.and_,
        [col(name).between(*bounds) for name, bounds in limits.items()],
        lit(True),
    )


def _has_valid_result() -> Column:
    return col("result").isin(PASS, FAIL)
