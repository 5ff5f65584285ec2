"""Cluster near-duplicate embeddings by joining on the spherical-cap filters that they match."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    lit,
    zeroifnull,
)

from yieldlens.llm.batches import to_list_array
from yieldlens.llm.cap_filters import CapFilters
from yieldlens.llm.components import connected_components, with_component
from yieldlens.llm.tiles import Tile, map_tiles, assign_tiles
from yieldlens.llm.vectors import (
    to_scaled_matrix,
    validate_vectors,
    norms,
    infer_vector_shape,
)
from yieldlens.operators.joins import broadcast_if_small, join_lookup
from yieldlens.storage.scratch import materialize, temporary_tables

_DECODE_BATCH_SIZE = 256


def vector_near_duplicates(
    vectors: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.999,
    block_rows: int = 512,
    seed: int = 0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Cluster near-duplicate vectors, returning each row's integer id, ``n_links``, ``component_id`` and ``kept`` flag.

    Two rows are linked if they match a common filter and their double-precision cosine similarity is at least
    ``threshold``. The filters achieve approximately ``recall`` for pairs at the threshold, and higher recall above
    it. ``n_links`` counts a row's links, ``component_id`` is the smallest id in its connected component, and the
    row with that id is kept.

    Identical vectors are deduplicated first, and large filter buckets are split into tiles of ``block_rows`` by
    ``block_rows`` vectors. A tile emits a count and one link per vector rather than all of its pairs.

    A row has no links and is kept if its id is null or its vector is null, zero, non-finite, or not of the most
    common length. Each id must identify a single vector; duplicate rows count as linked to each other. Other
    columns are ignored regardless of their names, and empty input gives an empty result.
    """
    if not 0 < threshold <= 1 or not 0 < recall < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and the recall between 0 and 1"
        )
    n_vectors, dimensions = infer_vector_shape(vectors, id_col, vector_col)
    filters = CapFilters.design(dimensions, n_vectors, threshold, recall, seed)
    validated = validate_vectors(vectors, id_col, vector_col, dimensions)
    with temporary_tables():
        distinct_vectors = (
            validated.dropna()
            .groupBy("vector")
            .agg(F.min("id").alias("id"), count("*").alias("copies"))
        )
        distinct_vectors = materialize(
            distinct_vectors.withColumn("filters", _matching_filter_ids(filters))
        )
        members = distinct_vectors.select(
            explode("filters").alias("group"), "id", lit(True).alias("is_anchor")
        )
        tile_links = materialize(
            _compare_tiles(
                assign_tiles(members, lit(1), block_rows).join(distinct_vectors, "id"),
                threshold,
            )
        )

        components = connected_components(
            tile_links.select(col("id").alias("a"), col("reaches").alias("b"))
        )
        link_counts = materialize(
            tile_links.groupBy("id").agg(F.sum("links").alias("links"))
        )
        linked_vectors = (
            distinct_vectors.join(broadcast_if_small(link_counts), "id", "left")
            .withColumn("n_links", zeroifnull("links") + col("copies") - 1)
            .filter(col("n_links") > 0)
            .transform(with_component, components, "id", "component")
        )
        component_id = coalesce("component", "id")
        result = join_lookup(
            validated,
            materialize(linked_vectors.select("vector", "n_links", "component")),
            ["vector"],
            "left",
        )
        return materialize(
            result.select(
                col("id").alias(id_col),
                zeroifnull("n_links").alias("n_links"),
                component_id.alias("component_id"),
                component_id.eqNullSafe(col("id")).alias("kept"),
            ),
            outlive=True,
        )


def _matching_filter_ids(filters: CapFilters) -> Column:
    @arrow_udf("array<long>")
    def match_filters(vectors: pa.Array) -> pa.Array:
        chunks = (
            vectors[start : start + _DECODE_BATCH_SIZE]
            for start in range(0, len(vectors), _DECODE_BATCH_SIZE)
        )
        return pa.concat_arrays(
            [
                to_list_array(*filters.passed(to_scaled_matrix(chunk)))
                for chunk in chunks
            ]
        )

    return match_filters("vector")


def _compare_tiles(tiles: DataFrame, threshold: float) -> DataFrame:
    """Return the link count (``links``) and minimum reachable id (``reaches``) of each linked ``id`` in each tile."""

    def compare_batch(
        batch: pa.RecordBatch, batch_tiles: Iterator[Tile]
    ) -> Iterator[pa.RecordBatch]:
        matrix = to_scaled_matrix(batch["vector"])
        ids = batch["id"].to_numpy()
        row_counts = batch["copies"].to_numpy()
        row_norms = norms(matrix)
        filter_ids = batch["group"].to_numpy()
        link_counts = np.zeros(len(batch), np.int64)
        min_reachable_ids = ids.copy()
        for left, right, pair_mask in batch_tiles:
            is_linked = pair_mask & (
                matrix[left]
                @ matrix[right].T
                / np.outer(row_norms[left], row_norms[right])
                >= threshold
            )
            if is_linked.any():
                is_linked &= ~_shares_earlier_filter(
                    batch["filters"].take(left),
                    batch["filters"].take(right),
                    filter_ids[left[0]],
                )
                link_counts[left] += is_linked @ row_counts[right]
                link_counts[right] += row_counts[left] @ is_linked
                _propagate_min_labels(min_reachable_ids, left, right, is_linked)
        yield pa.record_batch(
            {"id": ids, "links": link_counts, "reaches": min_reachable_ids}
        ).filter(link_counts > 0)

    return map_tiles(tiles, compare_batch, "id long, links long, reaches long")


def _shares_earlier_filter(
    left: pa.ListArray, right: pa.ListArray, current_filter_id: int
) -> np.ndarray:
    """Return a mask of the pairs that share a lower filter id. A pair is counted only in its first shared filter."""
    shared_ids = np.intersect1d(left.values, right.values)
    shared_ids = shared_ids[shared_ids < current_filter_id]

    def build_incidence_matrix(filters: pa.ListArray) -> np.ndarray:
        filter_ids = filters.values.to_numpy()
        row_indices = filters.value_parent_indices().to_numpy()
        incidence = np.zeros((len(filters), len(shared_ids)), np.float32)
        is_shared = np.isin(filter_ids, shared_ids)
        incidence[
            row_indices[is_shared], np.searchsorted(shared_ids, filter_ids[is_shared])
        ] = 1
        return incidence

    return build_incidence_matrix(left) @ build_incidence_matrix(right).T > 0


def _propagate_min_labels(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray, is_linked: np.ndarray
) -> None:
    """Propagate the minimum label along the links, in place, until all linked rows have the same label."""
    src, dst = (
        side[index] for side, index in zip((left, right), np.nonzero(is_linked))
    )
    while (labels[src] != labels[dst]).any():
        min_labels = np.minimum(labels[src], labels[dst])
        np.minimum.at(labels, src, min_labels)
        np.minimum.at(labels, dst, min_labels)
