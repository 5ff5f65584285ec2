"""Line-based parsing of CSV files that are too large for a single task.

Spark's built-in CSV reader binds columns by position and cannot split a file whose quoted fields contain line breaks.
Here every step is distributed across tasks, and the records are exactly those that ``csv_text.split_records`` finds
in the whole text. A line is identified by its file, its ``block`` and a ``line_no`` that increases within the block.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count_if,
    lag,
    last,
    left,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    shiftright,
    size,
    sort_array,
    struct,
    when,
)

from yieldlens.frames import union_all
from yieldlens.functions import csv_text
from yieldlens.operators.joins import join_lookup
from yieldlens.operators.ordering import SLICE_COLUMN, running_max
from yieldlens.operators.reshaping import computed_once
from yieldlens.schema import DELIVERY_COLUMNS
from yieldlens.sources import deliveries
from yieldlens.storage.scratch import materialize

_POSITION_COLUMNS = ("block", "line_no")
# A compressed file is a single split regardless of its size, so each split is divided into blocks of 2^20 lines.
_LINE_BITS = 20


def parse_lines(lines: DataFrame, extras: bool = False) -> DataFrame:
    """Parse the lines of a file scan into the same rows as ``deliveries.parse_files``. Lines must be in scan order.

    Each input row has the delivery columns, the ``split_start`` offset of its file split, and the line's ``text``.
    """
    numbered = lines.withColumn("line_no", monotonically_increasing_id())
    block = struct("split_start", shiftright("line_no", _LINE_BITS).alias("part"))
    # Materialize so that all downstream steps see the same line numbers.
    materialized_lines = materialize(
        numbered.withColumns(
            {"block": block, **csv_text.quote_state_transitions(col("text"))}
        )
    )
    records = _assemble_records(materialized_lines)
    layouts = materialize(_infer_file_layouts(records, extras))
    has_records = col("refusal").isNull() & (col("records") > 1)
    accepted_layouts = layouts.filter(has_records).drop(
        "file_name", "received_at", "records"
    )
    data_rows = (
        join_lookup(records.filter(col("record") != ""), accepted_layouts, ["file_id"])
        .filter(struct(*_POSITION_COLUMNS) > col("header_place"))
        .transform(computed_once, {"fields": csv_text.split_fields(col("record"))})
        .withColumn("is_record", lit(True))
        .drop(*_POSITION_COLUMNS, "header_place", "record")
    )
    files_without_records = layouts.filter(~has_records).select(
        *DELIVERY_COLUMNS, "refusal", lit(False).alias("is_record")
    )
    return files_without_records.unionByName(
        deliveries.with_log_columns(data_rows, extras), allowMissingColumns=True
    )


def _assemble_records(lines: DataFrame) -> DataFrame:
    """Return each ``record`` with its position; an empty line yields an empty record.

    Only files in which some line could leave a quoted field open are shuffled.
    """
    multiline_files = materialize(lines.filter("opens").select("file_id").distinct())
    parts = [lines]
    if not multiline_files.isEmpty():
        lines_with_state = materialize(
            _with_quote_state(
                join_lookup(lines, multiline_files, ["file_id"], "left_semi")
            )
        )
        is_multiline = col("starts_open") | col("ends_open")
        plain_file_lines = join_lookup(lines, multiline_files, ["file_id"], "left_anti")
        parts = [
            plain_file_lines,
            lines_with_state.filter(~is_multiline),
            _merge_multiline_records(lines_with_state.filter(is_multiline)),
        ]
    text = col("text")
    record = when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)
    return union_all(
        part.select(*DELIVERY_COLUMNS, *_POSITION_COLUMNS, record.alias("record"))
        for part in parts
    )


def _with_quote_state(lines: DataFrame) -> DataFrame:
    """Add ``starts_open`` and ``ends_open``, which flag whether each line starts or ends inside a quoted field.

    Like a single line, a block acts as a transition on the quote state. Each block is therefore first evaluated from
    both possible initial states, and only those two end states per block are propagated through the file.
    """
    block_window = Window.partitionBy("file_id", "block").orderBy("line_no")
    file_window = Window.partitionBy("file_id").orderBy("block")
    # Lines that cannot close a field leave the state unchanged, so deduplicate them to one row per block.
    transition_lines = lines.withColumn(
        "line_no", when(col("can_close"), col("line_no")).otherwise(-1)
    )
    block_transitions = (
        transition_lines.select(
            "file_id", *_POSITION_COLUMNS, "opens", "keeps_open", "can_close"
        )
        .distinct()
        .transform(
            _propagate_quote_state,
            block_window,
            {"opens": lit(False), "keeps_open": lit(True)},
        )
        .groupBy("file_id", "block")
        .agg(
            *[max_by(name, "line_no").alias(name) for name in ("opens", "keeps_open")],
            F.max(when(col("can_close"), struct(*_POSITION_COLUMNS))).alias(
                "last_closing"
            ),
        )
    )
    block_states = _propagate_quote_state(
        block_transitions, file_window, {"ends_open": lit(False)}
    ).select(
        "file_id",
        "block",
        lag("ends_open", default=False).over(file_window).alias("block_starts_open"),
        F.max("last_closing").over(Window.partitionBy("file_id")).alias("last_closing"),
    )
    # An unterminated quote is treated as a literal character, so no field is open after the last closing line.
    position = struct(*_POSITION_COLUMNS)
    last_closing = col("last_closing")
    block_starts_open = col("block_starts_open")
    return (
        lines.join(block_states, ["file_id", "block"])
        .transform(
            _propagate_quote_state, block_window, {"ends_open": block_starts_open}
        )
        .withColumn(
            "starts_open",
            coalesce(lag("ends_open").over(block_window), block_starts_open),
        )
        .withColumn("starts_open", col("starts_open") & (position <= last_closing))
        .withColumn("ends_open", col("ends_open") & (position < last_closing))
    )


def _propagate_quote_state(
    steps: DataFrame, order: WindowSpec, first_states: dict[str, Column]
) -> DataFrame:
    """For each initial state in ``first_states``, add a column indicating whether a field is open after each step.

    A step either sets the state unconditionally, toggles it, or leaves it unchanged. The current state is therefore
    the last value set, inverted if an odd number of steps have toggled it since.
    """
    running_window = order.rowsBetween(Window.unboundedPreceding, 0)
    opens = col("opens")
    keeps_open = col("keeps_open")
    flipped = col("flipped")
    return (
        steps.withColumn(
            "flipped", count_if(opens & ~keeps_open).over(running_window) % 2 == 1
        )
        .withColumn(
            "set",
            last(when(opens == keeps_open, opens != flipped), ignorenulls=True).over(
                running_window
            ),
        )
        .withColumns(
            {
                name: coalesce("set", initial_state) != flipped
                for name, initial_state in first_states.items()
            }
        )
        .drop("flipped", "set")
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Concatenate the lines of each multiline record, returning its ``text`` and start position."""
    start = when(~col("starts_open"), struct(*_POSITION_COLUMNS))
    text = array_join(
        sort_array(collect_list(struct(*_POSITION_COLUMNS, "text")))["text"], "\n"
    )
    return (
        running_max(
            lines.withColumns({"start": start, SLICE_COLUMN: col("block")}),
            ["line_no"],
            "start",
            by=["file_id"],
        )
        .groupBy(*DELIVERY_COLUMNS, "start")
        .agg(text.alias("text"))
        .select("*", "start.*")
    )


def _infer_file_layouts(records: DataFrame, extras: bool) -> DataFrame:
    """Return each file's rejection reason (``refusal``), ``records`` count, ``header_place`` and column positions."""
    record, header = col("record"), col("header")
    block_stats = records.groupBy(*DELIVERY_COLUMNS, "block").agg(
        F.min(when(record != "", col("line_no"))).alias("line_no"),
        F.max(csv_text.count_fields(record)).alias("width"),
        count_if(record != "").alias("records"),
    )
    file_stats = materialize(
        block_stats.groupBy(*DELIVERY_COLUMNS).agg(
            F.min(when(col("line_no").isNotNull(), struct(*_POSITION_COLUMNS))).alias(
                "header_place"
            ),
            F.max("width").alias("width"),
            F.sum("records").alias("records"),
        )
    )
    header_records = join_lookup(
        records,
        file_stats.select("file_id", "header_place.*"),
        ["file_id", *_POSITION_COLUMNS],
    )
    headers = header_records.select(
        "file_id", deliveries.parse_header(record).alias("header")
    )
    rejection_reason = deliveries.file_rejection_reason(
        header, header.isNull(), col("width") > size(header)
    )
    return (
        file_stats.join(headers, "file_id", "left")
        .withColumns(
            {"refusal": rejection_reason, **deliveries.column_positions(header, extras)}
        )
        .drop("width", "header")
    )
