"""Skew-aware lookup joins and deduplication for large tables with hot keys."""

import math
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    create_map,
    desc,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    try_element_at,
    xxhash64,
)

# Session config key for the maximum size of a broadcast table, in bytes as stored.
MAX_BROADCAST_BYTES_KEY = "spark.yieldlens.maxBroadcastBytes"

_DEFAULT_BROADCAST_BYTES = 8 << 20
# Hot key detection takes this many leading rows per partition, then samples the rest at a decreasing rate.
_FULL_SAMPLE_MAX_ROWS = 1000
# monotonically_increasing_id stores the row position in this many low bits and the partition ID above them.
POSITION_BITS = 33


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the session's broadcast size limit in bytes, configured by ``MAX_BROADCAST_BYTES_KEY``."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES_KEY, str(_DEFAULT_BROADCAST_BYTES)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether ``df`` is known to fit :func:`get_broadcast_limit`. Requires a materialized or cached table."""
    return (
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= get_broadcast_limit(df.sparkSession)
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` :func:`is_broadcastable`. Otherwise it is shuffled, so use only without skew."""
    return broadcast(df) if is_broadcastable(df) else df


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    rows_per_task: int | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join without sending all rows of a hot key to one task.

    ``lookup`` is broadcast if it :func:`is_broadcastable`. Otherwise ``rows`` is sampled to detect hot keys, those
    with more than one task's share of the rows. Each is salted across as many tasks as it needs, and only its
    lookup row is replicated. Salting also lets adaptive query execution (AQE) split partitions further, because
    no downstream step can depend on the join's partitioning.

    ``lookup`` must have one row per key. A shuffle join of more than ``rows_per_task`` rows is repartitioned to
    at most about that many rows per task, and AQE then neither coalesces nor splits the partitions.
    """
    if is_broadcastable(lookup) or rows.isStreaming:
        return rows.join(broadcast_if_small(lookup), list(keys), how)
    num_partitions, partitions_per_hot_key = _estimate_partition_counts(
        rows, keys, rows_per_task
    )
    hot_key_literals = [
        lit(number).cast("long")
        for entry in partitions_per_hot_key.items()
        for number in entry
    ]
    num_salts = (
        coalesce(
            try_element_at(create_map(*hot_key_literals), _key_hash(rows, keys)), lit(1)
        )
        if hot_key_literals
        else lit(1)
    )
    salt_column = f"_salt_{uuid4().hex}"
    salted_rows = rows.withColumn(salt_column, spark_partition_id() % num_salts)
    salted_lookup = lookup.withColumn(
        salt_column, explode(sequence(lit(0), num_salts - 1))
    )
    if num_partitions:
        salted_rows, salted_lookup = (
            side.repartition(num_partitions, *keys, salt_column)
            for side in (salted_rows, salted_lookup)
        )
    return salted_rows.join(salted_lookup, [*keys, salt_column], how).drop(salt_column)


def deduplicate_rows(rows: DataFrame, rows_per_task: int) -> DataFrame:
    """Deduplicate a table of mostly unique rows, with at most about ``rows_per_task`` rows per task.

    A plain ``distinct`` holds a whole input partition in memory for map-side aggregation. This shuffles first, and
    uses map-side aggregation only for rows with enough duplicates to fill a task. ``rows`` is read twice, or
    three times if it contains such rows.
    """
    num_partitions, hot_keys = _estimate_partition_counts(
        rows, rows.columns, rows_per_task
    )
    if not num_partitions:
        return rows.distinct()
    is_hot = _key_hash(rows, rows.columns).isin(*hot_keys) if hot_keys else lit(False)
    return (
        rows.filter(~is_hot)
        .repartition(num_partitions, *rows.columns)
        .distinct()
        .union(rows.filter(is_hot).distinct())
    )


def _key_hash(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the join key consistently on both sides of the join, even if their column types differ."""
    return xxhash64(*[col(key).try_cast(rows.schema[key].dataType) for key in keys])


def _estimate_partition_counts(
    rows: DataFrame, keys: Sequence[str], rows_per_task: int | None
) -> tuple[int | None, dict[int, int]]:
    """Return the shuffle partition count and a mapping from each hot key's hash to its estimated partition count.

    The shuffle partition count is ``None``, deferring to Spark, unless there are more than ``rows_per_task`` rows.
    The sample grows only logarithmically with partition size, so no upfront row count is needed.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    position = monotonically_increasing_id() % (1 << POSITION_BITS)
    sample_weight = greatest(lit(1.0), position / _FULL_SAMPLE_MAX_ROWS)
    sample = rows.select(
        _key_hash(rows, keys).alias("key_hash"), sample_weight.alias("rows")
    ).filter("rand(0) * rows < 1")
    key_counts = dict(
        sample.rollup("key_hash")
        .agg(F.sum("rows").alias("rows"))
        .orderBy(desc("rows"))
        .take(num_partitions + 1)
    )
    total_rows = key_counts.pop(None, 0)
    min_partitions = math.ceil(total_rows / rows_per_task) if rows_per_task else 1
    num_partitions = max(num_partitions, min_partitions)
    hot_keys = {
        key_hash: math.ceil(count * num_partitions / total_rows)
        for key_hash, count in key_counts.items()
        if count * num_partitions > total_rows
    }
    return (num_partitions if min_partitions > 1 else None), hot_keys
