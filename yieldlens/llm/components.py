"""Connected components of an edge list by graph contraction. No step collects a component into one partition."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from yieldlens.frames import union_all
from yieldlens.operators.joins import join_lookup
from yieldlens.storage.scratch import materialize, temporary_tables


def connected_components(
    input_edges: DataFrame, earlier: DataFrame | None = None
) -> DataFrame:
    """Map each ``id`` to the smallest reachable id as ``component``. Ids that map to themselves are omitted.

    ``input_edges`` has columns ``a`` and ``b``. If it connects components from an ``earlier`` result, their members
    are included. Each iteration links every node to its smallest neighbor and contracts the resulting trees.
    Every two iterations at least halve the node count. Each is materialized, so executor loss costs at most one.
    """
    with temporary_tables():
        edges = materialize(_normalize_edges(input_edges))
        forests = [] if earlier is None else [earlier]
        while not edges.isEmpty():
            roots = _find_roots(
                materialize(
                    edges.groupBy(col("b").alias("id")).agg(
                        F.min("a").alias("component")
                    )
                )
            )
            forests.append(roots)
            contracted = with_component(
                with_component(edges, roots, "a", "a"), roots, "b", "b"
            )
            edges = materialize(_normalize_edges(contracted))
        if not forests:
            return materialize(edges.toDF("id", "component"), outlive=True)
        return materialize(
            _find_roots(union_all(forests)) if len(forests) > 1 else forests[0],
            outlive=True,
        )


def with_component(
    rows: DataFrame, components: DataFrame, id_col: str, output_col: str
) -> DataFrame:
    """Add each row's component as ``output_col``, defaulting to its own id if it is not in ``components``."""
    lookup = components.select(
        col("id").alias(id_col), col("component").alias("_component")
    )
    joined = join_lookup(rows, lookup, [id_col], "left")
    return joined.withColumn(output_col, coalesce("_component", id_col)).drop(
        "_component"
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return ordered.filter(col("a") < col("b")).distinct()


def _find_roots(parents: DataFrame) -> DataFrame:
    """Map each node of a forest to its root by pointer jumping: replace parents with grandparents until stable."""
    while True:
        grandparents = with_component(
            parents.toDF("id", "parent"), parents, "parent", "component"
        )
        if grandparents.filter(col("parent") != col("component")).count() == 0:
            return parents
        parents = materialize(grandparents.select("id", "component"))
