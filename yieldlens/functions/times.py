"""Date and time arithmetic on timezone-naive timestamps.

``date_trunc``, ``unix_timestamp`` and ``timestampdiff`` convert to the session time zone first, which shifts
times that fall in a DST gap. These helpers avoid that conversion.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    extract,
    floor,
    hour,
    lit,
    sequence,
    transform,
    unix_date,
)

SECONDS_PER_HOUR = 3600


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole wall-clock seconds from ``start`` to ``end``."""
    return (end - start).cast("bigint")


def epoch_period(ts: Column, period_seconds: int) -> Column:
    """Return the index of the fixed-length time bucket containing ``ts``, counted from the Unix epoch."""
    return floor(
        seconds_between(expr("TIMESTAMP_NTZ '1970-01-01'"), ts) / period_seconds
    )


def epoch_hour(ts: Column) -> Column:
    """Return whole hours since the Unix epoch. Storing this enables Parquet data skipping; the timestamp does not."""
    return epoch_period(ts, SECONDS_PER_HOUR)


def truncate_to_hour(ts: Column) -> Column:
    """Truncate a timestamp to the start of the hour."""
    return ts.cast("date").cast("timestamp_ntz") + expr("INTERVAL 1 HOUR") * hour(ts)


def iso_year(date: Column) -> Column:
    """Return the ISO week-numbering year. For example, 2024-12-30 is in week 1 of 2025."""
    return extract(lit("YEAROFWEEK"), date)


def dates_between(start: Column, end: Column) -> Column:
    """Return an array of dates from ``start`` to ``end`` inclusive, or null if either is null."""
    return transform(sequence(unix_date(start), unix_date(end)), date_from_unix_date)
