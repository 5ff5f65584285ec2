"""Partition the pairwise comparisons within groups of any size into tiles that each fit in one task.

The members of a large group are hash-partitioned into blocks, and a tile holds one or two blocks. Rows are shuffled
once per tile rather than once per pair, and per-pair intermediate results stay local to the task.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from yieldlens.llm.batches import as_numpy, map_group_batches
from yieldlens.operators.joins import join_lookup
from yieldlens.storage.scratch import materialize

TILE_KEY_COLUMNS = ["group", "left_block", "right_block"]


class Tile(NamedTuple):
    """The ``left`` and ``right`` row indices into a batch, and a mask ``due`` of the pairs to compare in this tile."""

    left: np.ndarray
    right: np.ndarray
    due: np.ndarray


def assign_tiles(members: DataFrame, weight: Column, block_weight: int) -> DataFrame:
    """Replicate ``members`` so that each within-group pair with at least one anchor is assigned to one tile.

    ``members`` has the columns ``group``, ``id`` and ``is_anchor``. The total ``weight`` of a block is about
    ``block_weight``. The cost of a group with few anchors is therefore linear in its size, however large it is.
    """
    is_anchor = col("is_anchor")

    def count_blocks(condition: Column) -> Column:
        return least(
            count_if(condition),
            ceil(F.sum(when(condition, weight).otherwise(0)) / block_weight),
        )

    block_counts = (
        members.groupBy("group")
        .agg(
            count("*").alias("members"),
            count_blocks(is_anchor).alias("anchor_blocks"),
            when(F.sum(weight) > block_weight, count_blocks(~is_anchor))
            .otherwise(0)
            .alias("other_blocks"),
        )
        .filter((col("members") > 1) & (col("anchor_blocks") > 0))
        .drop("members")
    )
    anchor_blocks = col("anchor_blocks")
    other_blocks = col("other_blocks")
    id_hash = xxhash64("id")
    block = when(is_anchor | (other_blocks == 0), pmod(id_hash, anchor_blocks))
    last_partner_block = anchor_blocks + when(is_anchor, other_blocks).otherwise(0) - 1
    return (
        join_lookup(members, materialize(block_counts), ["group"])
        .withColumn(
            "block", block.otherwise(anchor_blocks + pmod(id_hash, other_blocks))
        )
        .withColumn("partner", explode(sequence(lit(0), last_partner_block)))
        .withColumns(
            {
                "left_block": least("block", "partner"),
                "right_block": greatest("block", "partner"),
            }
        )
        .drop("anchor_blocks", "other_blocks", "partner")
    )


def map_tiles(
    tiles: DataFrame,
    func: Callable[[pa.RecordBatch, Iterator[Tile]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to batches of complete tiles from :func:`assign_tiles`."""
    return map_group_batches(
        tiles,
        TILE_KEY_COLUMNS,
        lambda batch, bounds: func(batch, _iter_tiles(batch, bounds)),
        schema,
    )


def _iter_tiles(batch: pa.RecordBatch, bounds: np.ndarray) -> Iterator[Tile]:
    block, left_block, right_block, is_anchor = (
        as_numpy(batch[name])
        for name in ("block", "left_block", "right_block", "is_anchor")
    )
    is_left = is_anchor & (block == left_block)
    is_right = block == right_block
    for start, end in pairwise(bounds.tolist()):
        left, right = (
            start + np.flatnonzero(mask[start:end]) for mask in (is_left, is_right)
        )
        if len(left) and len(right):
            yield Tile(left, right, ~is_left[right] | (left[:, None] < right))
