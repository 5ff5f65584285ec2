"""Approximate nearest neighbour search by cosine similarity, with one LSH forest per shard of vectors.

Vectors are hash-partitioned by id, so duplicate vectors do not cause skew. Every query block is searched against
every shard, and each task emits only the top k results per query and shard.
"""

import math
from collections.abc import Callable, Iterator
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
    zeroifnull,
)

from yieldlens.llm.batches import map_group_batches
from yieldlens.llm.prefix_forest import MAX_TREES, PrefixForest
from yieldlens.llm.vectors import (
    to_scaled_matrix,
    validate_vectors,
    norms,
    infer_vector_shape,
)
from yieldlens.operators.joins import get_shuffle_partitions

_MIN_SHARD_ROWS = 16_384
_QUERY_BATCH_SIZE = 1024


class _Shard:
    """An in-memory block of vectors and their norms, sorted by id."""

    def __init__(self, rows: pa.RecordBatch):
        rows = rows.sort_by("id")
        self.ids = rows["id"].to_numpy()
        self.vectors = to_scaled_matrix(rows["vector"])
        self.norms = norms(self.vectors)

    def nearest(
        self, queries: "_Shard", query_idx: int, rows: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` of ``rows`` for one query and their cosine similarities, excluding the query's id."""
        rows = rows[self.ids[rows] != queries.ids[query_idx]]
        # Unlike matmul, einsum gives identical vectors exactly equal scores regardless of their row position.
        dot_products = np.einsum(
            "ij,j->i", self.vectors[rows], queries.vectors[query_idx]
        )
        scores = dot_products / (self.norms[rows] * queries.norms[query_idx])
        if len(rows) > k:
            top_k_mask = scores >= np.partition(scores, -k)[-k]
            rows = rows[top_k_mask]
            scores = scores[top_k_mask]
        top_k = np.argsort(-scores, kind="stable")[:k]
        return rows[top_k], scores[top_k]


# Indexes a shard and returns a function that yields the candidate rows for each query vector in a batch.
_IndexBuilder = Callable[[_Shard], Callable[[np.ndarray], Iterator[np.ndarray]]]


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    target_recall: float = 0.96,
    n_trees: int = 64,
    probes: int = 100,
    block_bytes: int = 64 << 20,
    seed: int = 0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours per query: ``query_id``, 1-based ``rank``, id and ``score``.

    ``score`` is the exact cosine similarity in double precision, and ties are broken by ascending id. A query never
    matches its own id, and returns all other vectors if there are fewer than ``k``. Every vector is indexed. Each
    shard tunes its search by running a brute-force search for ``probes`` of its own vectors and choosing the smallest
    candidate count that reaches ``target_recall``. A task holds up to ``block_bytes`` each of vectors and queries.

    Rows are skipped if their id is null or their vector is null, zero, non-finite, or not of the most common
    dimension. Rows are deduplicated by id. Other columns are ignored, regardless of name. The result is empty if
    there are no vectors or no queries.
    """
    if k < 1 or not 1 <= n_trees <= MAX_TREES:
        raise ValueError(f"k must be positive, and a forest has 1 to {MAX_TREES} trees")

    def build_index(shard: _Shard):
        forest = PrefixForest(shard.vectors, n_trees, seed)
        rows_per_tree = _tune_rows_per_tree(forest, shard, k, target_recall, probes)
        return lambda query_vectors: forest.candidates(query_vectors, rows_per_tree)

    return _search(vectors, queries, build_index, k, block_bytes, id_col, vector_col)


def exact_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    block_bytes: int = 64 << 20,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Run a brute-force version of :func:`nearest_neighbours`, intended as ground truth for :func:`recall`."""

    def build_index(shard: _Shard):
        return lambda query_vectors: repeat(
            np.arange(len(shard.ids)), len(query_vectors)
        )

    return _search(vectors, queries, build_index, k, block_bytes, id_col, vector_col)


def recall(found: DataFrame, exact: DataFrame, id_col: str = "vec_id") -> float:
    """Return the fraction of ``exact`` neighbours present in ``found``, or 1 if ``exact`` is empty."""
    join_keys = ["query_id", id_col]
    joined = exact.select(join_keys).join(
        found.select(*join_keys, lit(1).alias("found")), join_keys, "left"
    )
    return joined.agg(coalesce(avg(zeroifnull("found")), lit(1.0))).first()[0]


def _tune_rows_per_tree(
    forest: PrefixForest, shard: _Shard, k: int, target_recall: float, probes: int
) -> int:
    all_rows = np.arange(forest.size)
    probe_rows = np.random.default_rng(0).permutation(all_rows)[:probes]
    ground_truth = [shard.nearest(shard, probe, all_rows, k)[0] for probe in probe_rows]
    required_hits = target_recall * sum(map(len, ground_truth))
    rows_per_tree = k + 1
    while rows_per_tree < forest.size:
        candidates = forest.candidates(shard.vectors[probe_rows], rows_per_tree)
        if (
            sum(
                np.isin(expected, found).sum()
                for expected, found in zip(ground_truth, candidates)
            )
            >= required_hits
        ):
            break
        rows_per_tree *= 2
    return rows_per_tree


def _search(
    vectors: DataFrame,
    queries: DataFrame,
    build_index: _IndexBuilder,
    k: int,
    block_bytes: int,
    id_col: str,
    vector_col: str,
) -> DataFrame:
    num_vectors, dimensions = infer_vector_shape(vectors, id_col, vector_col)
    block_rows = max(block_bytes // (8 * dimensions), 1)
    # Queries are replicated to every shard, so keep shards as large as memory and parallelism allow.
    shard_rows = min(
        block_rows,
        max(
            num_vectors // get_shuffle_partitions(vectors.sparkSession), _MIN_SHARD_ROWS
        ),
    )
    partition_counts = {
        "shard": math.ceil(num_vectors / shard_rows) or 1,
        "query_block": math.ceil(queries.count() / block_rows) or 1,
    }

    def partition_and_replicate(
        df: DataFrame, partition_col: str, replica_col: str
    ) -> DataFrame:
        return (
            validate_vectors(df, id_col, vector_col, dimensions)
            .dropna()
            .groupBy("id")
            .agg(F.min("vector").alias("vector"))
            .withColumns(
                {
                    partition_col: pmod(
                        xxhash64("id"), lit(partition_counts[partition_col])
                    ),
                    "is_query": lit(partition_col == "query_block"),
                }
            )
            .withColumn(
                replica_col,
                explode(sequence(lit(0), lit(partition_counts[replica_col] - 1))),
            )
        )

    def search_batch(
        batch: pa.RecordBatch, bounds: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        for start, end in pairwise(bounds):
            group = batch[start:end]
            if 0 < group["is_query"].true_count < len(group):
                shard = _Shard(group.filter(pc.invert(group["is_query"])))
                yield from _search_shard(
                    shard, _Shard(group.filter(group["is_query"])), build_index, k
                )

    vectors_and_queries = partition_and_replicate(
        vectors, "shard", "query_block"
    ).unionByName(partition_and_replicate(queries, "query_block", "shard"))
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    return (
        map_group_batches(
            vectors_and_queries,
            list(partition_counts),
            search_batch,
            "query_id long, id long, score double",
        )
        .select("query_id", rank.alias("rank"), col("id").alias(id_col), "score")
        .filter(col("rank") <= k)
    )


def _search_shard(
    shard: _Shard, queries: _Shard, build_index: _IndexBuilder, k: int
) -> Iterator[pa.RecordBatch]:
    get_candidates = build_index(shard)
    for start in range(0, len(queries.ids), _QUERY_BATCH_SIZE):
        batch_slice = slice(start, start + _QUERY_BATCH_SIZE)
        candidates_by_query = enumerate(
            get_candidates(queries.vectors[batch_slice]), start
        )
        rows, scores = zip(
            *(
                shard.nearest(queries, query_idx, candidates, k)
                for query_idx, candidates in candidates_by_query
            )
        )
        yield pa.record_batch(
            {
                "query_id": np.repeat(
                    queries.ids[batch_slice], [len(neighbours) for neighbours in rows]
                ),
                "id": shard.ids[np.concatenate(rows)],
                "score": np.concatenate(scores),
            }
        )
