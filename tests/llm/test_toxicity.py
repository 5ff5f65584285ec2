"""Tests for toxicity scoring. The abusive sentences and invented insults below are synthetic test data."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    generate_text,
    generate_vocabulary,
    with_conflicting_columns,
)
from tests.support import rows
from yieldlens.frames import create_literal_df
from yieldlens.llm.toxicity import fit_toxicity, learn_stems
from yieldlens.llm.toxicity_features import WORD_LISTS, toxicity_features
from yieldlens.llm.training import held_out, sample_labelled_docs

WORDS = generate_vocabulary(1, 300)


def generate_toxicity_text(rng: random.Random, toxic: bool) -> str:
    insults = [
        f"zorgl{suffix}" for suffix in rng.choices(["ak", "ish", "on", "ers"], k=4)
    ]
    return " ".join(
        [
            generate_text(rng, WORDS, rng.randint(30, 90)),
            *insults * toxic,
            generate_text(rng, WORDS, 20),
        ]
    )


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(0)
    records = [
        (i, generate_toxicity_text(rng, i % 4 == 0), int(i % 4 == 0))
        for i in range(500)
    ]
    edge_cases = [
        (500, None, 0),
        (501, "", 0),
        (502, "unlabelled", None),
        (None, "no id", 1),
        records[1],
    ]
    return create_literal_df(
        spark, records + edge_cases, "doc_id long, text string, toxic int"
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_toxicity(
        with_conflicting_columns(labelled),
        with_conflicting_columns(labelled.filter(~held_out())),
        n_trees=5,
    )


def test_features_match_hand_computed_values():
    texts = [
        "You STUPID 1d10t!!! go away now please, old fool",
        "you",
        "idiot zorglak",
        "",
    ]
    features = toxicity_features(
        pa.array(texts), WORD_LISTS, {"zorg": 2.0, "zorglak ": 3.0}
    )
    assert {
        name: values[0] for name, values in features.items() if values[0]
    } == pytest.approx(
        {
            "abuse_density": 3 / 9,
            "insult_density": 3 / 9,
            "abusive_words": 3,
            "distinct_abusive_words": 3,
            "second_person_rate": 1 / 9,
            "aimed_abuse_density": 2 / 9,
            "second_person_proximity": 1 + 1 / 2 + 1 / 8,
            "capitals_rate": 1 / 9,
            "exclamation_rate": 3 / 9,
            "punctuation_run_rate": 1 / 9,
            "obfuscation_rate": 1 / 9,
            "obfuscated_abuse_density": 1 / 9,
            "words": 9,
        }
    )
    assert (
        features["second_person_proximity"][2],
        features["weighted_stem_density"][2],
    ) == (0, 1.5)
    assert not any(values[3] for values in features.values())


def test_learns_unlisted_insults_and_detects_them_in_held_out_texts(labelled, model):
    assert "zorgl" in model.stems
    held_out_df = model.score(labelled.filter(held_out()).dropna())
    assert {
        (toxic, score >= 0.5) for toxic, score in rows(held_out_df, "toxic", "score")
    } == {(0, False), (1, True)}


def test_toxic_near_duplicates_do_not_produce_spurious_stems(spark, labelled):
    original = (
        generate_toxicity_text(random.Random(2), toxic=True)
        + " From Quuxville. "
        + generate_text(random.Random(3), WORDS, 200)
    )
    near_duplicates_df = create_literal_df(
        spark, [(f"{original} {i}", 1) for i in range(30)], "text string, label int"
    )
    stems = learn_stems(
        labelled.dropna()
        .select("text", col("toxic").alias("label"))
        .union(near_duplicates_df),
        max_stems=1000,
    )
    assert {stem[:3] for stem in stems} == {"zor"}


def test_long_text_is_scored_without_truncation(spark, model):
    rng = random.Random(1)
    clean_text = generate_text(rng, WORDS, 400_000)
    scored_df = model.score(
        create_docs_df(
            spark, [clean_text, clean_text + " zorglak zorglon zorglers" * 8000]
        )
    )
    assert [score >= 0.5 for _, score in rows(scored_df, "doc_id", "score")] == [
        False,
        True,
    ]


def test_scores_edge_cases_and_preserves_columns(spark, model):
    docs = with_conflicting_columns(
        create_docs_df(spark, EDGE_CASE_TEXTS), "score", "rawPrediction"
    )
    scored_df = model.score(docs.union(docs))
    assert scored_df.columns == docs.columns
    scores = [score for _, score in rows(scored_df, "doc_id", "score")]
    assert (
        scores[::2] == scores[1::2]
        and scores[0] == scores[2]
        and all(0 <= score < 0.5 for score in scores)
    )
    assert rows(model.drop_toxic(docs)) == rows(docs)
    assert rows(model.score(docs.limit(0))) == []


@pytest.mark.parametrize(
    "condition, score", [("false", 0.0), ("toxic = 0", 0.0), ("toxic = 1", 1.0)]
)
def test_score_is_constant_when_a_class_is_missing(labelled, condition, score):
    constant_model = fit_toxicity(labelled, labelled.filter(condition))
    assert rows(constant_model.score(labelled).select("score").distinct()) == [(score,)]


def test_sampling_is_bounded_deterministic_and_optionally_balanced(labelled):
    sample = rows(sample_labelled_docs(labelled, labelled, "toxic", 100))
    assert 99 <= len(sample) <= 100 and sum(label for _, label in sample) < 38
    assert (
        rows(
            sample_labelled_docs(
                labelled.repartition(5), labelled.repartition(2), "toxic", 100
            )
        )
        == sample
    )
    assert (
        38
        < sample_labelled_docs(labelled, labelled, "toxic", 100, balanced=True)
        .agg(F.sum("label"))
        .first()[0]
        < 62
    )
