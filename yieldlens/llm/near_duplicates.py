"""Near-duplicate detection using LSH banding of HyperMinHash sketches, verified by exact Jaccard similarity.

Documents with identical shingle sets are deduplicated first. The LSH buckets are then processed in two passes:

1. Each member is compared only with the most central member of its bucket. This connects most of a cluster of
   near-duplicates at a cost linear in its size.
2. In buckets that still span multiple components, members outside the largest component are compared with all
   other members. Every pair that shares a bucket is therefore either connected or compared.

Both passes filter on sketches first, so only the texts of candidate pairs are shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    bitwise_not,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    max_by,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from yieldlens.llm import hyperminhash
from yieldlens.llm.batches import (
    to_list_array,
    bytes_and_offsets,
    limit_arrow_batch_size,
    map_group_batches,
    map_texts,
    text_or_empty,
)
from yieldlens.llm.components import connected_components, with_component
from yieldlens.llm.hyperminhash import REGISTER_DTYPE, NUM_REGISTERS
from yieldlens.llm.tiles import TILE_KEY_COLUMNS, Tile, map_tiles, assign_tiles
from yieldlens.operators.joins import broadcast_if_small, join_lookup
from yieldlens.storage.scratch import materialize, temporary_tables

# Target number of shingles per tile block. Each document counts as at least ``_MIN_DOCUMENT_WEIGHT`` shingles.
_BLOCK_SHINGLES = 200_000
_MIN_DOCUMENT_WEIGHT = 200

_SKETCH_TYPE = pa.struct(
    [
        ("n_shingles", pa.int64()),
        ("fingerprint", pa.binary()),
        ("registers", pa.binary()),
    ]
)


@dataclass(frozen=True)
class _Rule:
    """Matching parameters: shingle size, Jaccard threshold and number of registers per LSH band."""

    shingle_words: int
    threshold: Fraction
    band_width: int


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 1e-5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster near-duplicates and return each row's integer id, ``n_shingles``, ``component_id`` and ``kept`` flag.

    Two documents match if the Jaccard similarity of their word shingle sets is at least ``threshold``.
    ``component_id`` is the smallest id in the connected component of matches, and that document is kept. There are
    no false positives. Bands are sized for a false negative rate of about ``miss_rate`` at the threshold, and the
    rate is much lower above it.

    Texts are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer words than a shingle forms
    a single shingle. Rows with a null id, a null text or no words match nothing and are kept. Each id must identify
    a single text; duplicate rows all get the same result. Texts are never truncated. Other columns are ignored,
    regardless of name, and empty input gives empty output.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "a shingle needs a word, and the threshold must be above 0 and at most 1"
        )
    rule = _Rule(
        shingle_words,
        Fraction(str(threshold)),
        hyperminhash.registers_per_band(threshold, miss_rate),
    )
    texts = limit_arrow_batch_size(docs).select(
        col(id_col).cast("long").alias("id"), col(text_col).alias("text")
    )
    with temporary_tables():
        sketches = materialize(_compute_sketches(texts, shingle_words))
        distinct_sets = materialize(
            sketches.dropna(subset=["fingerprint"])
            .groupBy("fingerprint")
            .agg(
                F.min("id").alias("id"),
                count("*").alias("copies"),
                *[any_value(name).alias(name) for name in ("n_shingles", "registers")],
            )
        )
        clustered_sets = with_component(
            distinct_sets,
            _cluster_shingle_sets(distinct_sets, texts, rule),
            "id",
            "component",
        )
        clustered_sets = clustered_sets.filter(
            (col("copies") > 1) | (col("component") != col("id"))
        )
        component = coalesce("component", "id")
        result = join_lookup(
            sketches,
            materialize(clustered_sets.select("fingerprint", "component")),
            ["fingerprint"],
            "left",
        )
        return materialize(
            result.select(
                col("id").alias(id_col),
                "n_shingles",
                component.alias("component_id"),
                component.eqNullSafe(col("id")).alias("kept"),
            ),
            outlive=True,
        )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one unchanged row per :func:`near_duplicates` component, plus all rows with a null id."""
    with temporary_tables():
        clusters = near_duplicates(
            docs, shingle_words, threshold, id_col=id_col, text_col=text_col
        )
        id_stats = (
            clusters.dropna()
            .groupBy(id_col)
            .agg(F.min("kept").alias("kept"), count("*").alias("n"))
        )
        duplicate_ids = materialize(
            id_stats.filter(~col("kept") | (col("n") > 1)).drop("n"), outlive=True
        )
    unique_docs = join_lookup(docs, duplicate_ids, [id_col], "left_anti").to(
        docs.schema
    )
    kept_duplicate_ids = duplicate_ids.filter("kept")
    if kept_duplicate_ids.isEmpty():
        return unique_docs
    return unique_docs.unionByName(
        join_lookup(docs, kept_duplicate_ids, [id_col], "left_semi").dropDuplicates(
            [id_col]
        )
    )


def _compute_sketches(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Compute ``n_shingles``, a 128-bit ``fingerprint`` (null if the row cannot match) and sketch ``registers``."""

    def sketch_text(text: bytes) -> tuple:
        hashes = hyperminhash.shingle_hashes(text, shingle_words)
        if not len(hashes):
            return 0, None, None
        return (
            len(hashes),
            xxhash.xxh3_128_digest(hashes),
            hyperminhash.compute_registers(hashes).tobytes(),
        )

    def sketch_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [sketch_text(text) for text in batch.cast(pa.binary()).to_pylist()],
            _SKETCH_TYPE,
        )

    sketch_expr = map_texts(
        sketch_batch,
        "struct<n_shingles long, fingerprint binary, registers binary>",
        "text",
    )
    sketches = texts.select("id", sketch_expr.alias("sketch")).select("id", "sketch.*")
    return sketches.withColumn(
        "fingerprint", when(col("id").isNotNull(), col("fingerprint"))
    )


def _cluster_shingle_sets(
    distinct_sets: DataFrame, texts: DataFrame, rule: _Rule
) -> DataFrame:
    """Return the connected components of the similarity graph over distinct shingle sets."""
    members = materialize(_find_candidate_buckets(distinct_sets, rule))
    candidate_sets = materialize(
        distinct_sets.join(
            broadcast_if_small(materialize(members.select("id").distinct())),
            "id",
            "semi",
        )
    )
    candidate_texts = join_lookup(
        texts, candidate_sets.select("id"), ["id"], "left_semi"
    ).dropDuplicates(["id"])
    candidate_texts = materialize(
        candidate_texts.select("id", text_or_empty("text").cast("binary").alias("text"))
    )

    def find_edges(groups: DataFrame) -> DataFrame:
        tiles = assign_tiles(
            materialize(groups),
            greatest("n_shingles", lit(_MIN_DOCUMENT_WEIGHT)),
            _BLOCK_SHINGLES,
        )
        candidates = _filter_candidates(
            tiles.join(candidate_sets.select("id", "registers"), "id"), rule
        )
        return _verify_candidates(candidates.join(candidate_texts, "id"), rule)

    initial_components = connected_components(find_edges(_build_star_groups(members)))
    return connected_components(
        find_edges(_find_unresolved_buckets(members, initial_components)),
        earlier=initial_components,
    )


def _find_candidate_buckets(distinct_sets: DataFrame, rule: _Rule) -> DataFrame:
    """Return the members of non-singleton LSH buckets. ``centrality`` is the total size of a member's buckets."""
    band_bytes = rule.band_width * REGISTER_DTYPE.itemsize
    bands = distinct_sets.withColumn(
        "band", explode(sequence(lit(0), lit(NUM_REGISTERS // rule.band_width - 1)))
    )
    bucket = xxhash64(
        "band", substring("registers", col("band") * band_bytes + 1, lit(band_bytes))
    )
    entries = bands.select(bucket.alias("bucket"), "band", "id", "n_shingles")
    candidate_buckets = materialize(
        entries.groupBy("bucket").count().filter(col("count") > 1)
    )
    centrality = F.sum("count").over(Window.partitionBy("id"))
    return (
        join_lookup(entries, candidate_buckets, ["bucket"])
        .withColumn("centrality", centrality)
        .drop("count")
    )


def _build_star_groups(members: DataFrame) -> DataFrame:
    """Group bucket members by their bucket's most central document, which becomes the group's anchor."""
    centre = max_by("id", struct("centrality", bitwise_not("id")))
    centres = materialize(members.groupBy("bucket").agg(centre.alias("group")))
    return (
        join_lookup(members, centres, ["bucket"])
        .select("group", "id", "n_shingles")
        .distinct()
        .withColumns(
            {
                "is_anchor": col("id") == col("group"),
                "component": col("id"),
                "band": lit(0),
            }
        )
    )


def _find_unresolved_buckets(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return one group per bucket that spans multiple components. Members outside the largest one are anchors."""
    labelled_members = with_component(members, components, "id", "component")
    unresolved_buckets = (
        labelled_members.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            count("*").alias("parts"),
            max_by("component", struct("count", "component")).alias("largest"),
        )
        .filter(col("parts") > 1)
    )
    return join_lookup(
        labelled_members, materialize(unresolved_buckets), ["bucket"]
    ).select(
        col("bucket").alias("group"),
        (col("component") != col("largest")).alias("is_anchor"),
        *["id", "n_shingles", "component", "band"],
    )


def _filter_candidates(tiles: DataFrame, rule: _Rule) -> DataFrame:
    """Keep the rows of each tile that are in a candidate pair. One row of the pair lists the other in ``partners``."""

    def filter_batch(
        batch: pa.RecordBatch, batch_tiles: Iterator[Tile]
    ) -> Iterator[pa.RecordBatch]:
        registers = (
            bytes_and_offsets(batch["registers"])[0]
            .view(REGISTER_DTYPE)
            .reshape(-1, NUM_REGISTERS)
        )
        ids, sizes, components, bands = (
            batch[name].to_numpy() for name in ("id", "n_shingles", "component", "band")
        )
        partners = [np.empty(0, np.intp)] * len(batch)
        for tile in batch_tiles:
            for row, pair_mask in zip(tile.left, tile.due):
                candidates = tile.right[
                    pair_mask & (components[tile.right] != components[row])
                ]
                partners[row] = _find_candidate_matches(
                    row, candidates, registers, sizes, bands[row], rule
                )
        counts = np.array([len(row_partners) for row_partners in partners])
        all_partners = np.concatenate(partners)
        result = batch.select([*TILE_KEY_COLUMNS, "id", "component"]).append_column(
            "partners", to_list_array(ids[all_partners], counts)
        )
        yield result.take(np.union1d(np.flatnonzero(counts), all_partners))

    schema = "group long, left_block long, right_block long, id long, component long, partners array<long>"
    return map_tiles(tiles, filter_batch, schema)


def _find_candidate_matches(
    row: int,
    candidates: np.ndarray,
    registers: np.ndarray,
    sizes: np.ndarray,
    band: int,
    rule: _Rule,
) -> np.ndarray:
    """Return the ``candidates`` that pass the size and sketch filters, by descending estimated similarity.

    Pairs that collide in a band before ``band`` are skipped, because that band's bucket handles them.
    """
    min_sizes = np.minimum(sizes[candidates], sizes[row])
    max_sizes = np.maximum(sizes[candidates], sizes[row])
    candidates = candidates[min_sizes + 1 >= max_sizes * float(rule.threshold)]
    if len(candidates) and band:
        earlier_bands = slice(band * rule.band_width)
        register_matches = (
            registers[candidates, earlier_bands] == registers[row, earlier_bands]
        ).reshape(len(candidates), band, rule.band_width)
        candidates = candidates[~register_matches.all(axis=2).any(axis=1)]
    if not len(candidates):
        return candidates
    estimates = hyperminhash.estimate_jaccard(
        registers[row], registers[candidates], sizes[row], sizes[candidates]
    )
    # Allow one shingle of slack: in a very small set, a single register collision shifts the estimate by that much.
    passes_filter = estimates + 1 / sizes[row] >= hyperminhash.estimate_lower_bound(
        float(rule.threshold)
    )
    return candidates[passes_filter][
        np.argsort(-estimates[passes_filter], kind="stable")
    ]


def _verify_candidates(candidates: DataFrame, rule: _Rule) -> DataFrame:
    """Return edges between components ``a`` and ``b`` for candidate pairs that meet the exact Jaccard threshold."""

    def verify_batch(
        batch: pa.RecordBatch, bounds: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        documents = batch.select(["id", "component", "partners", "text"])
        edges = [
            edge
            for start, end in pairwise(bounds)
            for edge in _find_spanning_edges(documents[start:end], rule)
        ]
        yield pa.record_batch(
            list(np.array(edges, np.int64).reshape(-1, 2).T.copy()), ["a", "b"]
        )

    return map_group_batches(
        candidates, TILE_KEY_COLUMNS, verify_batch, "a long, b long"
    )


def _find_spanning_edges(
    tile: pa.RecordBatch, rule: _Rule
) -> Iterator[tuple[int, int]]:
    """Verify a tile's pairs exactly, using union-find to skip connected pairs. Yields fewer edges than rows."""
    ids, components, partners, texts = (column.to_pylist() for column in tile.columns)
    component_by_id = dict(zip(ids, components))
    shingle_sets = {
        id_: hyperminhash.shingle_set(text, rule.shingle_words)
        for id_, text in zip(ids, texts)
    }
    parent: dict[int, int] = {}

    def find_root(id_: int) -> int:
        while component_by_id[id_] in parent:
            component_by_id[id_] = parent[component_by_id[id_]]
        return component_by_id[id_]

    for id_, partner_ids in zip(ids, partners):
        for partner_id in partner_ids:
            min_root, max_root = sorted((find_root(id_), find_root(partner_id)))
            if min_root != max_root:
                intersection_size = len(shingle_sets[id_] & shingle_sets[partner_id])
                union_size = (
                    len(shingle_sets[id_])
                    + len(shingle_sets[partner_id])
                    - intersection_size
                )
                if (
                    intersection_size * rule.threshold.denominator
                    >= union_size * rule.threshold.numerator
                ):
                    parent[max_root] = min_root
                    yield min_root, max_root
