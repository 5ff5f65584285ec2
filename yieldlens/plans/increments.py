"""Split a backlog by arrival time for incremental processing."""

from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit


def split_by_arrival(backlog_df: DataFrame, num_splits: int) -> list[DataFrame]:
    """Split a backlog into increments covering equal ``received_at`` intervals, oldest first."""
    if num_splits < 1:
        raise ValueError("a backlog has at least one part")
    min_ts, max_ts = backlog_df.agg(F.min("received_at"), F.max("received_at")).first()
    if min_ts is None:
        return [backlog_df]
    received_at = col("received_at")
    starts = [
        _timestamp_literal(min_ts + (max_ts - min_ts) * i // num_splits)
        for i in range(num_splits)
    ]
    bounded_dfs = [
        backlog_df.filter((received_at >= start) & (received_at < end))
        for start, end in pairwise(starts)
    ]
    return [*bounded_dfs, backlog_df.filter(received_at >= starts[-1])]


def _timestamp_literal(timestamp: datetime) -> Column:
    # Cast from a string because F.lit would interpret a datetime in the system time zone.
    return lit(timestamp.isoformat()).cast("timestamp_ntz")
