"""Parse raw tester output into typed values. Malformed input returns null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    lit,
    regexp_replace,
    try_to_timestamp,
    unix_micros,
    upper,
    when,
)

from yieldlens.defaults import MISSING_TOKENS
from yieldlens.schema import FAIL, PASS

DECIMAL_PATTERN = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"

# Stricter than Spark's casts, which accept "1.5d", "0x1p0" and "NaN" as numbers and a bare year as a timestamp.
_NUMBER_PATTERN = rf"\A\s*+(?:{DECIMAL_PATTERN}|[+-]?(?i:infinity|inf))\s*+\z"
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"

# The lookbehind avoids quadratic rescanning of long runs of interior whitespace.
_SURROUNDING_WHITESPACE_PATTERN = r"(?U)\A\s++|(?<!\s)\s++\z"


def null_if_missing(column: str) -> Column:
    """Replace missing-value tokens such as ``N/A`` with null, leaving other values unchanged."""
    tokens = ", ".join(f"'{token}'" for token in MISSING_TOKENS)
    return expr(f"CASE WHEN `{column}` NOT IN ({tokens}) THEN `{column}` END")


def parse_number(text: Column) -> Column:
    """Parse an ASCII decimal number or infinity as a double, allowing surrounding whitespace."""
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def parse_timestamp(text: Column, pattern: str | None = None) -> Column:
    """Parse a valid timezone-naive timestamp in ``yyyy-MM-dd HH:mm:ss`` format or the given Spark pattern."""
    if pattern is None:
        return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))
    # Parse as UTC to preserve times that fall in a DST gap in the session time zone.
    instant = try_to_timestamp(concat(text, lit(" Z")), lit(f"{pattern} X"))
    return expr("TIMESTAMP_NTZ '1970-01-01'") + expr(
        "INTERVAL 1 MICROSECOND"
    ) * unix_micros(instant)


def normalize_text(text: Column) -> Column:
    """Trim surrounding Unicode whitespace and convert to uppercase."""
    return upper(regexp_replace(text, _SURROUNDING_WHITESPACE_PATTERN, ""))


def parse_result(text: Column) -> Column:
    """Normalize a test result without validating it. Most values are already normalized and skip the regex."""
    return when(text.isin(PASS, FAIL), text).otherwise(normalize_text(text))
