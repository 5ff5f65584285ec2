import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.llm.support import (
    create_docs_df,
    brute_force_components,
    generate_vocabulary,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, duckdb_over, rows, setting
from yieldlens.frames import create_literal_df
from yieldlens.llm import hyperminhash, near_duplicates, queries
from yieldlens.llm.components import connected_components
from yieldlens.llm.tiles import TILE_KEY_COLUMNS, map_tiles, assign_tiles
from yieldlens.operators.joins import MAX_BROADCAST_BYTES_KEY

WORDS = generate_vocabulary(3, 50_000)


def replace_random_words(
    rng: random.Random, words: list[str], n_edits: int
) -> list[str]:
    positions = set(rng.sample(range(len(words)), n_edits))
    return [
        rng.choice(WORDS) if pos in positions else word
        for pos, word in enumerate(words)
    ]


def build_sketch(hashes: np.ndarray) -> np.ndarray:
    return hyperminhash.compute_registers(np.sort(hashes))


@pytest.mark.parametrize("size", [18, 180, 18_000])
def test_estimates_are_unbiased_and_register_match_rate_equals_jaccard(size):
    rng = np.random.default_rng(0)
    estimates = []
    match_rates = []
    for _ in range(200):
        union = rng.integers(2**64, size=size * 10 // 9, dtype=np.uint64)
        left = build_sketch(union[:size])
        right = build_sketch(union[-size:])
        estimates.append(hyperminhash.estimate_jaccard(left, right, size, size))
        match_rates.append(np.mean(left == right))
    assert [np.mean(estimates), np.mean(match_rates)] == pytest.approx(
        [0.8, 0.8], abs=0.007
    )
    assert min(estimates) > hyperminhash.estimate_lower_bound(0.8)


def test_expected_collisions_match_observed_collisions():
    rng = np.random.default_rng(1)
    sketches = np.array(
        [
            build_sketch(rng.integers(2**64, size=3000, dtype=np.uint64))
            for _ in range(300)
        ]
    )
    mean_collisions = (sketches[:150, None] == sketches[150:]).sum(axis=2).mean()
    assert hyperminhash.expected_collisions(3000, 3000) == pytest.approx(
        mean_collisions, rel=0.1
    )


def test_sample_document_clusters_match_brute_force(spark, data_dir):
    expected = (
        duckdb_over(data_dir).sql(queries.DOCUMENT_NEAR_DUPLICATES_SQL).fetchall()
    )
    assert 50 < sum(not is_kept for *_, is_kept in expected) < 500
    assert_same_rows(queries.document_near_duplicates(spark, data_dir), expected)


def test_dense_clusters_chains_and_boilerplate_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_BLOCK_SHINGLES", 10_000)
    rng = random.Random(0)
    base_doc = rng.choices(WORDS, k=120)
    boilerplate = rng.choices(WORDS, k=90)
    chain = [rng.choices(WORDS, k=100)]
    for _ in range(25):
        chain.append(replace_random_words(rng, chain[-1], 2))
    dense_cluster = [
        replace_random_words(rng, base_doc, rng.randint(0, 6)) for _ in range(250)
    ]
    documents = [
        *dense_cluster,
        *chain,
        *[boilerplate + rng.choices(WORDS, k=n) for n in range(60)],
    ]
    rng.shuffle(documents)

    shingle_sets = [
        set(zip(*(words[offset:] for offset in range(5)))) for words in documents
    ]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if 5 * len(a & b) >= 4 * len(a | b)
    ]
    components = brute_force_components(range(len(shingle_sets)), edges)
    assert 30 < len(set(components.values())) < 200
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "64"):
        actual = rows(
            near_duplicates.near_duplicates(
                create_docs_df(spark, map(" ".join, documents))
            )
        )
    assert actual == [
        (i, len(shingle_sets[i]), component, component == i)
        for i, component in components.items()
    ]


def test_threshold_edge_cases_and_duplicate_rows_with_broadcast_disabled(spark):
    long_doc_words = random.Random(1).choices(WORDS, k=300_000)
    expected = {
        (1, "a b c d e"): (4, 1),
        (2, "A\tB\x0bC  d\r\ne f"): (5, 1),
        (3, "p q r s"): (3, 3),
        (4, "p q r s t"): (4, 4),
        (5, "Ä"): (1, 5),
        (6, "ä"): (1, -7),
        (-7, " ä "): (1, -7),
        (8, "ä\xa0"): (1, 8),
        (9, None): (0, 9),
        (10, " \n"): (0, 10),
        (11, " \n"): (0, 11),
        (None, "a b c d e"): (4, None),
    }
    records = [
        *expected,
        (1, "a b c d e"),
        (20, " ".join(long_doc_words)),
        (21, " ".join(long_doc_words[9000:])),
    ]
    docs = with_conflicting_columns(
        create_literal_df(spark, records, "doc_id long, text string"),
        "kept",
        "n_shingles",
        "n",
    )
    with setting(spark, MAX_BROADCAST_BYTES_KEY, "0"):
        actual = rows(near_duplicates.near_duplicates(docs, shingle_words=2))
    expected_short_docs = [
        (id_, *expected[id_, text], expected[id_, text][1] == id_)
        for id_, text in records[:-2]
    ]
    assert_same_rows(actual[:-2], expected_short_docs)
    assert [component for _, _, component, _ in actual[-2:]] == [20, 20]

    deduplicated_df = near_duplicates.drop_near_duplicates(
        docs.filter("doc_id IS NULL OR doc_id < 20"), shingle_words=2
    )
    assert deduplicated_df.columns == docs.columns
    assert [id_ for (id_,) in rows(deduplicated_df, "doc_id")] == [
        None,
        -7,
        1,
        3,
        4,
        5,
        8,
        9,
        10,
        11,
    ]


def test_connected_components_of_path_and_star_graphs(spark):
    rng = random.Random(2)
    path = rng.sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *[(i, i + 1) for i in range(200, 230)],
        *[(999, i) for i in range(300, 900)],
        (7, 7),
    ]
    expected = brute_force_components(range(1000), edges)
    actual = rows(
        connected_components(create_literal_df(spark, edges * 2, "a long, b long"))
    )
    assert actual == [
        (id_, component) for id_, component in expected.items() if id_ != component
    ]


def test_each_pair_with_an_anchor_is_assigned_to_exactly_one_bounded_tile(spark):
    groups = {1: (100, 100), 2: (100, 25), 3: (100, 1), 4: (6, 2), 5: (1, 1), 6: (9, 0)}
    members = [
        (group, id_, id_ < n_anchors)
        for group, (size, n_anchors) in groups.items()
        for id_ in range(size)
    ]
    tiles_df = assign_tiles(
        create_literal_df(spark, members, "group long, id long, is_anchor boolean"),
        lit(1),
        10,
    )

    def emit_candidate_pairs(batch, batch_tiles):
        for left, right, pair_mask in batch_tiles:
            a, b = (
                batch.take(side[index])
                for side, index in zip((left, right), np.nonzero(pair_mask))
            )
            yield pa.record_batch([a["group"], a["id"], b["id"]], ["group", "a", "b"])

    actual = Counter(
        (g, *sorted(pair))
        for g, *pair in rows(
            map_tiles(tiles_df, emit_candidate_pairs, "group long, a long, b long")
        )
    )
    expected = [
        (g, a, b)
        for g, (size, n_anchors) in groups.items()
        for a, b in combinations(range(size), 2)
        if a < n_anchors
    ]
    assert actual == Counter(expected)
    assert (
        tiles_df.groupBy(*TILE_KEY_COLUMNS).count().agg(F.max("count")).first()[0] < 40
    )
