"""Search for batches with similar failure profiles, which suggest a shared root cause."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    some,
    xxhash64,
)

from yieldlens.operators.joins import join_lookup
from yieldlens.operators.reshaping import where_present
from yieldlens.storage.scratch import materialize

_FAILURE_MODES_PER_CHUNK = 1024


def similar_batches(
    counts: DataFrame,
    query_batches: DataFrame,
    k: int = 5,
    min_failures: int = 10,
    block_batches: int = 2048,
) -> DataFrame:
    """Find the ``k`` most similar other batches for each ``batch_id`` in ``query_batches``, ranked by ``place``.

    ``counts`` is a materialized counts table by batch, test and error code. A batch's profile is its vector of failure
    counts per test and code. Batches with fewer than ``min_failures`` failures are excluded. ``similarity`` is the
    exact cosine similarity, with ties broken by the smaller id.

    Query and candidate batches are split into blocks of about ``block_batches``. Each pair of blocks is compared by
    matrix multiplication and emits only its top matches per query batch. Failure modes not shared with a query batch,
    such as codes containing a trace, contribute to a profile's norm but are not shuffled to the blocks.
    """
    failures = where_present(counts, "batch_id", "test_name").where(col("failures") > 0)
    mode_counts = failures.select(
        "batch_id", F.hex(xxhash64("test_name", "error_code")).alias("mode"), "failures"
    )
    batches = materialize(
        mode_counts.groupBy("batch_id")
        .agg(
            F.sum("failures").alias("all_failures"),
            F.sum(F.pow("failures", 2)).alias("squares"),
        )
        .where(col("all_failures") >= min_failures)
        .join(
            query_batches.select("batch_id", lit(True).alias("is_subject")).distinct(),
            "batch_id",
            "left",
        )
        .select(
            "batch_id", "squares", col("is_subject").isNotNull().alias("is_subject")
        )
    )
    profiles = join_lookup(mode_counts, batches, ["batch_id"])
    modes = profiles.groupBy("mode").agg(
        (some("is_subject") & (count("*") > 1)).alias("is_shared")
    )
    shared_mode_counts = join_lookup(
        profiles, materialize(modes.where("is_shared")), ["mode"], "left_semi"
    )
    # Add a null-mode row per batch so that batches with no shared failure modes are still ranked.
    entries = shared_mode_counts.unionByName(batches, allowMissingColumns=True)

    axis_sizes = (
        batches.agg(count_if("is_subject").alias("row"), count("*").alias("column"))
        .first()
        .asDict()
    )
    num_blocks = {
        axis: math.ceil(size / block_batches) or 1 for axis, size in axis_sizes.items()
    }

    def group_by_tile(df: DataFrame, hash_axis: str, replicate_axis: str):
        bucketed = df.withColumn(
            hash_axis, pmod(F.hash("batch_id"), lit(num_blocks[hash_axis]))
        )
        return bucketed.withColumn(
            replicate_axis,
            explode(sequence(lit(0), lit(num_blocks[replicate_axis] - 1))),
        ).groupBy(*num_blocks)

    def find_top_k_in_tile(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        return _find_most_similar(left, right, k)

    query_entries = materialize(entries.where("is_subject"))
    tiles = group_by_tile(query_entries, "row", "column").cogroup(
        group_by_tile(entries, "column", "row")
    )
    rank = row_number().over(
        Window.partitionBy("batch_id").orderBy(desc("similarity"), "similar_batch_id")
    )
    return (
        tiles.applyInPandas(
            find_top_k_in_tile,
            "batch_id string, similar_batch_id string, similarity double",
        )
        .select("batch_id", rank.alias("place"), "similar_batch_id", "similarity")
        .where(col("place") <= k)
    )


def _find_most_similar(left: pd.DataFrame, right: pd.DataFrame, k: int) -> pd.DataFrame:
    """Return at least the top ``k`` matches in ``right`` for each batch in ``left``, excluding self-matches."""
    left_squared_norms, right_squared_norms = (
        pdf.groupby("batch_id")["squares"].first() for pdf in (left, right)
    )
    dot_products = np.zeros((len(left_squared_norms), len(right_squared_norms)))
    shared_modes = np.intersect1d(left["mode"].dropna(), right["mode"].dropna())

    def to_matrix(
        pdf: pd.DataFrame, batch_ids: pd.Index, modes: np.ndarray
    ) -> np.ndarray:
        pivoted = pdf[pdf["mode"].isin(modes)].pivot(
            index="batch_id", columns="mode", values="failures"
        )
        return pivoted.reindex(index=batch_ids, columns=modes).fillna(0).to_numpy()

    for start in range(0, len(shared_modes), _FAILURE_MODES_PER_CHUNK):
        chunk = shared_modes[start : start + _FAILURE_MODES_PER_CHUNK]
        dot_products += (
            to_matrix(left, left_squared_norms.index, chunk)
            @ to_matrix(right, right_squared_norms.index, chunk).T
        )
    similarities = dot_products / np.sqrt(
        np.outer(left_squared_norms, right_squared_norms)
    )
    top_indices = np.argsort(-similarities, axis=1, kind="stable")[:, : k + 1]
    pairs = pd.DataFrame(
        {
            "batch_id": left_squared_norms.index.repeat(top_indices.shape[1]),
            "similar_batch_id": right_squared_norms.index[top_indices.ravel()],
            "similarity": np.take_along_axis(similarities, top_indices, axis=1).ravel(),
        }
    )
    return pairs[pairs["batch_id"] != pairs["similar_batch_id"]]
