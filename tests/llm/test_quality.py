import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, create_docs_df, with_conflicting_columns
from tests.support import rows
from yieldlens.llm.additive import fit_additive
from yieldlens.llm.quality import fit_quality, quality_features
from yieldlens.llm.queries import quality_scores
from yieldlens.llm.training import held_out
from yieldlens.sources.parquet import read_table


@pytest.fixture(scope="module")
def model(spark, data_dir):
    return fit_quality(
        *(
            with_conflicting_columns(read_table(spark, data_dir, name))
            for name in ("documents", "labels")
        )
    )


def test_pairwise_term_learns_xor_interaction():
    features = np.random.default_rng(0).normal(size=(6000, 5))
    labels = ((features[:, 1] > 0) != (features[:, 3] > 0)).astype(int)
    main_effects_model, pairwise_model = (
        fit_additive(features[:4000], labels[:4000], cycles=60, n_pairs=n)
        for n in (0, 1)
    )
    assert pairwise_model.terms[-1].features == (1, 3)
    assert (
        np.mean(
            (main_effects_model.probability(features[4000:]) > 0.5) == labels[4000:]
        )
        < 0.6
    )
    assert (
        np.mean((pairwise_model.probability(features[4000:]) > 0.5) == labels[4000:])
        > 0.95
    )


def test_additive_model_recovers_true_log_odds():
    rng = np.random.default_rng(1)
    features = rng.uniform(-3, 3, size=(20_000, 1))
    true_probs = 1 / (1 + np.exp(-2 * np.sin(features[:, 0])))
    additive_model = fit_additive(
        features,
        (rng.random(len(features)) < true_probs).astype(int),
        cycles=100,
        n_pairs=3,
    )
    assert np.mean(abs(additive_model.probability(features) - true_probs)) < 0.02


def test_features_match_hand_computed_values():
    features = quality_features(pa.array(["Go go go 42.\nBuy $\nBuy $", ""]))
    expected = {
        "capital_share": 3 / 24,
        "digit_share": 2 / 24,
        "symbol_share": 2 / 24,
        "blank_share": 7 / 24,
        "words": 8,
        "mean_word_length": 17 / 8,
        "letterless_word_share": 3 / 8,
        "repeated_word_share": 3 / 8,
        "top_word_share": 2 / 8,
        "stutter_share": 1 / 8,
        "repeated_pair_share": 1 / 8,
        "finished_line_share": 1 / 3,
        "repeated_line_share": 1 / 3,
        "repeated_line_byte_share": 5 / 22,
    }
    assert {name: features[name][0] for name in expected} == pytest.approx(expected)
    assert not any(values[1] for values in features.values())


def test_held_out_accuracy_is_high_without_label_leakage(spark, data_dir, tmp_path):
    labels = read_table(spark, data_dir, "labels")
    scored_df = quality_scores(spark, data_dir)
    outcomes = rows(
        scored_df.join(labels, "doc_id").filter("held_out"), "predicted", "quality"
    )
    assert np.mean([predicted == quality for predicted, quality in outcomes]) > 0.95

    read_table(spark, data_dir, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    labels.filter(~held_out()).write.parquet(str(tmp_path / "labels.parquet"))
    results = rows(scored_df)
    assert rows(quality_scores(spark, str(tmp_path))) == results
    assert all(
        held_out == (zlib.crc32(b"%d" % id_) % 5 == 0) and predicted == (score >= 0.3)
        for id_, held_out, score, predicted in results
    )


def test_scores_edge_cases_and_preserves_columns(spark, model):
    docs = with_conflicting_columns(
        create_docs_df(spark, [*EDGE_CASE_TEXTS, "Again " * 600_000]), "score"
    )
    scored_df = model.score(docs.union(docs))
    assert scored_df.columns == docs.columns
    scores = [score for _, score in rows(scored_df, "doc_id", "score")]
    assert (
        scores[::2] == scores[1::2]
        and scores[0] == scores[2]
        and all(0 <= score <= 1 for score in scores)
    )
    assert scores[-1] < 0.3
    assert rows(model.score(docs.limit(0))) == []


def test_lookup_tables_are_keyed_by_feature_names(model):
    assert ("symbol_share",) in model.tables()
    assert [
        term.table.ndim for names, term in model.tables().items() if len(names) == 2
    ] == [2] * 8


def test_score_defaults_to_one_half_without_labels(spark, data_dir):
    docs = create_docs_df(spark, ["a", None])
    assert (
        rows(
            fit_quality(docs, read_table(spark, data_dir, "labels").limit(0)).score(
                docs
            ),
            "score",
        )
        == [(0.5,)] * 2
    )
