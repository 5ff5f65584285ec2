"""Order-dependent computations that avoid sorting a whole table, or all rows of a hot key, in a single task.

Rows are split into *slices*: contiguous ranges of the sort order, identified by a column that is non-decreasing
in that order. Each slice is processed independently, and only one or two rows per slice are combined across slices.
Timestamps and readings can be bucketed directly; :func:`with_range_slices` range-partitions any other sort order.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    lag,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from yieldlens.operators.joins import POSITION_BITS, broadcast_if_small, join_lookup
from yieldlens.storage.scratch import materialize

SLICE_COLUMN = "_slice"

SortOrder = Sequence[Column | str]


def with_range_slices(df: DataFrame, order: SortOrder) -> DataFrame:
    """Range-partition ``df`` into slices of roughly equal size and add ``SLICE_COLUMN``.

    Boundaries are sampled and differ on each execution of the plan. Materialize the result before reusing it.
    """
    return df.repartitionByRange(*order).withColumn(SLICE_COLUMN, spark_partition_id())


def add_row_numbers(
    df: DataFrame,
    order: SortOrder,
    max_rows_per_task: int,
    output_column: str = "row_no",
) -> DataFrame:
    """Add gapless, zero-based row numbers in the given order. Tied rows get consecutive numbers.

    ``df`` must have ``SLICE_COLUMN``, which is dropped, and should be materialized. Rows are counted per slice, then
    numbered within it. Only slices of more than ``max_rows_per_task`` rows are split further, at sampled boundaries.
    """
    columns = [column for column in df.columns if column != SLICE_COLUMN]
    is_large = col("rows_within") > max_rows_per_task
    small_slice_offset = F.sum(when(is_large, 0).otherwise(col("rows_within"))).over(
        Window.orderBy(SLICE_COLUMN)
    )
    offsets = materialize(
        slice_offsets(df, {"rows": lit(1)}).withColumn(
            "sparse_before", small_slice_offset
        )
    )
    index_in_slice = (
        row_number().over(Window.partitionBy(SLICE_COLUMN).orderBy(*order)) - 1
    )
    numbered = df.join(
        broadcast_if_small(offsets.filter(~is_large)), SLICE_COLUMN
    ).select((col("rows_before") + index_in_slice).alias(output_column), *columns)
    if offsets.filter(is_large).isEmpty():
        return numbered
    large_slice_rows = _with_sorted_position(
        join_lookup(df, offsets.filter(is_large), [SLICE_COLUMN]), order
    )
    return numbered.union(
        large_slice_rows.select(
            (col("sparse_before") + col("position")).alias(output_column), *columns
        )
    )


def _with_sorted_position(df: DataFrame, order: SortOrder) -> DataFrame:
    # Use the row index of the materialized input as a tiebreaker to spread large groups of ties across slices.
    # Unlike a row's position in shuffle output, it is deterministic across task retries.
    indexed = materialize(df).withColumn("_id", col("_metadata.row_index"))
    ordered = indexed.repartitionByRange(*order, "_id").sortWithinPartitions(*order)
    materialized = materialize(ordered.withColumn("_id", monotonically_increasing_id()))
    sliced = materialized.withColumn(SLICE_COLUMN, shiftright("_id", POSITION_BITS))
    offsets = slice_offsets(sliced, {"sorted": lit(1)})
    position = col("sorted_before") + col("_id") % (1 << POSITION_BITS)
    # Safe to broadcast: there is one offset per shuffle partition, regardless of the row count.
    return sliced.join(broadcast(offsets), SLICE_COLUMN).withColumn(
        "position", position
    )


def slice_offsets(
    df: DataFrame, measures: Mapping[str, Column], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group and slice, with three sums for each measure.

    ``<name>_within`` covers the slice, ``<name>_before`` the group's preceding slices and ``<name>_overall``
    the whole group.
    """
    group_window = Window.partitionBy(*by)
    preceding_window = group_window.orderBy(SLICE_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    slice_sums = df.groupBy(*by, SLICE_COLUMN).agg(
        *[F.sum(v).alias(f"{name}_within") for name, v in measures.items()]
    )
    return slice_sums.select(
        "*",
        *[
            zeroifnull(F.sum(f"{name}_within").over(preceding_window)).alias(
                f"{name}_before"
            )
            for name in measures
        ],
        *[
            F.sum(f"{name}_within").over(group_window).alias(f"{name}_overall")
            for name in measures
        ],
    )


def running_sums(
    df: DataFrame,
    order: SortOrder,
    measures: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add each measure's inclusive running sum as ``<name>`` and its group total as ``<name>_overall``.

    ``df`` must have ``SLICE_COLUMN``, which is dropped, and no nulls in ``by``. It is read twice.
    """
    running_window = (
        Window.partitionBy(*by, SLICE_COLUMN)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return df.join(slice_offsets(df, measures, by), [*by, SLICE_COLUMN]).select(
        *[name for name in df.columns if name != SLICE_COLUMN],
        *[
            (col(f"{name}_before") + F.sum(v).over(running_window)).alias(name)
            for name, v in measures.items()
        ],
        *[f"{name}_overall" for name in measures],
    )


def running_max(
    df: DataFrame, order: SortOrder, column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Replace ``column`` with its running maximum within the group, including rows tied in the sort order.

    ``df`` must have ``SLICE_COLUMN``, which is dropped, and no nulls in ``by``. It is read twice.
    """
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_maxima = df.groupBy(*by, SLICE_COLUMN).agg(F.max(column).alias("_peak"))
    preceding_maxima = slice_maxima.withColumn(
        "_peak", F.max("_peak").over(preceding_window)
    )
    max_in_slice = F.max(column).over(
        Window.partitionBy(*by, SLICE_COLUMN).orderBy(*order)
    )
    return (
        df.join(preceding_maxima, [*by, SLICE_COLUMN])
        .withColumn(column, greatest("_peak", max_in_slice))
        .drop(SLICE_COLUMN, "_peak")
    )


def with_nearest_markers(
    df: DataFrame, order: Sequence[str], marker_column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Forward-fill ``marker_column`` into ``previous`` and backward-fill it into ``next`` within each group.

    Both include the current row. Markers are null in most rows and must increase with the sort order elsewhere.
    ``df`` must have ``SLICE_COLUMN``, which is dropped, and no nulls in ``by``. It is read twice.
    """
    group_window = Window.partitionBy(*by)
    slice_window = Window.partitionBy(*by, SLICE_COLUMN)
    preceding_frame = (Window.unboundedPreceding, -1)
    cross_slice_markers = (
        df.groupBy(*by, SLICE_COLUMN)
        .agg(F.max(marker_column).alias("previous"), F.min(marker_column).alias("next"))
        .withColumn(
            "previous",
            F.max("previous").over(
                group_window.orderBy(SLICE_COLUMN).rowsBetween(*preceding_frame)
            ),
        )
        .withColumn(
            "next",
            F.min("next").over(
                group_window.orderBy(desc(SLICE_COLUMN)).rowsBetween(*preceding_frame)
            ),
        )
    )
    nearest_markers = {
        "previous": greatest(
            "previous", F.max(marker_column).over(slice_window.orderBy(*order))
        ),
        "next": least(
            "next", F.min(marker_column).over(slice_window.orderBy(*map(desc, order)))
        ),
    }
    return (
        df.join(cross_slice_markers, [*by, SLICE_COLUMN])
        .withColumns(nearest_markers)
        .drop(SLICE_COLUMN)
    )


def with_adjacent_rows(
    df: DataFrame, order: SortOrder, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``previous`` and ``next`` structs holding the lag and lead of ``columns`` within the group.

    ``order`` must have no ties within a group.
    """
    row = struct(*columns)
    slice_window = Window.partitionBy(*by, SLICE_COLUMN).orderBy(*order)
    sliced = with_range_slices(df, [*by, *order])
    within_slices = sliced.withColumns(
        {"previous": lag(row).over(slice_window), "next": lead(row).over(slice_window)}
    )

    # Move each slice's first and last rows to a shared null slice to link them. Interior rows keep their slice.
    is_interior = col("previous").isNotNull() & col("next").isNotNull()
    across_slices = within_slices.withColumn(
        SLICE_COLUMN, when(is_interior, col(SLICE_COLUMN))
    ).withColumns(
        {
            "previous": coalesce("previous", lag(row).over(slice_window)),
            "next": coalesce("next", lead(row).over(slice_window)),
        }
    )
    return across_slices.drop(SLICE_COLUMN)


def rank_top_k(df: DataFrame, order: SortOrder, k: int) -> DataFrame:
    """Return the top ``k`` rows, ranked from 1 in ``place``. Each task emits only its local top ``k``."""
    return (
        df.orderBy(*order)
        .limit(k)
        .select(row_number().over(Window.orderBy(*order)).alias("place"), "*")
    )
