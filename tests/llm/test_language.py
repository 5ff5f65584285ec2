import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    generate_text,
    generate_vocabulary,
    with_conflicting_columns,
)
from tests.support import rows
from yieldlens.frames import create_literal_df
from yieldlens.llm import ppm
from yieldlens.llm.language import fit_languages
from yieldlens.llm.queries import document_languages
from yieldlens.sources.parquet import read_table

LABELLED_SCHEMA = "doc_id long, text string, lang string"
LANGUAGE_VOCABULARIES = {
    "el": generate_vocabulary(1, 200, "αβγδεικλμνο"),
    "la": generate_vocabulary(2, 200, "aeimnorstu"),
}


def reference_ppm_bits(training_texts: list[str], text: str, order: int) -> float:
    """Compute the code length in bits, byte by byte, using PPM with escape method C and exclusion."""
    padding = bytes([ppm.START_SYMBOL] * order)
    counts = defaultdict(Counter)
    for data in (padding + sample.encode() for sample in training_texts):
        for pos in range(order, len(data)):
            for length in range(order + 1):
                counts[data[pos - length : pos]][data[pos]] += 1
    data, bits = padding + text.encode(), 0.0
    for pos in range(order, len(data)):
        excluded = set()
        for byte_counts in filter(
            None,
            (counts.get(data[pos - length : pos]) for length in range(order, -1, -1)),
        ):
            total = sum(
                n for byte, n in byte_counts.items() if byte not in excluded
            ) + len(byte_counts)
            bits -= math.log2((byte_counts[data[pos]] or len(byte_counts)) / total)
            if byte_counts[data[pos]]:
                break
            excluded |= byte_counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def build_context_tree(training_texts: list[str], order: int) -> ppm.ContextTree:
    ngrams, counts = map(
        np.concatenate, zip(*ppm.count_ngrams(pa.array(training_texts), order))
    )
    return ppm.ContextTree.from_counts(ngrams, counts, order)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    records = [
        (i, generate_text(rng, LANGUAGE_VOCABULARIES[lang], 50), lang)
        for i, lang in enumerate(["la"] * 200 + ["el"] * 5)
    ]
    edge_cases = [
        (300, None, "xx"),
        (301, "", "xx"),
        (302, "no label", None),
        (None, "no id", "yy"),
        records[0],
    ]
    return fit_languages(
        with_conflicting_columns(
            create_literal_df(spark, records + edge_cases, LABELLED_SCHEMA)
        ),
        max_rows=30,
    )


@pytest.mark.parametrize("order", [0, 1, 3, 6])
def test_code_lengths_match_reference_implementation(order, monkeypatch):
    monkeypatch.setattr(ppm, "RUN_BYTES", 16)
    training_texts = ["abracadabra, abracadabra!", "cadabra über alles", ""]
    texts = [*EDGE_CASE_TEXTS[1:], "abracadabra", "a bad cab über dem arcade" * 3, ""]
    actual = ppm.code_lengths(
        pa.array(texts), [build_context_tree(training_texts, order)]
    )[:, 0]
    assert actual == pytest.approx(
        [reference_ppm_bits(training_texts, text, order) for text in texts], rel=1e-9
    )


@pytest.mark.parametrize("context", [b"abr", b"xbr", b"xyz"])
def test_conditional_probabilities_sum_to_one(context):
    probabilities = np.exp2(
        -build_context_tree(["abracadabra"], 3).bits(
            int.from_bytes(context, "big") * 256 + np.arange(255)
        )
    )
    # Byte 255 is the start symbol and is never encoded, but has the same probability as any other unseen byte.
    assert probabilities.sum() + probabilities[-1] == pytest.approx(1)


def test_predicts_language_of_held_out_documents(spark, data_dir):
    predictions_df = document_languages(spark, data_dir).filter("held_out")
    outcomes = rows(
        predictions_df.join(read_table(spark, data_dir, "documents"), "doc_id"),
        "lang",
        "lang_pred",
    )
    assert (
        len(outcomes) > 100
        and np.mean([label == predicted for label, predicted in outcomes]) > 0.98
    )


def test_rare_language_is_sampled_and_prediction_uses_full_text(spark, model):
    assert list(model.trees) == ["el", "la"]
    rng = random.Random(1)
    text = generate_text(rng, LANGUAGE_VOCABULARIES["la"], 50_000) + generate_text(
        rng, LANGUAGE_VOCABULARIES["el"], 300_000
    )
    assert rows(model.predict(create_docs_df(spark, [text])), "lang_pred", "score") == [
        ("el", 1.0)
    ]


def test_unknown_language_scores_low_and_is_dropped(spark, model):
    rng = random.Random(2)
    unknown_words = generate_vocabulary(3, 200, "абвгдежзиклм")
    texts = [
        generate_text(rng, LANGUAGE_VOCABULARIES["la"], 20),
        generate_text(rng, unknown_words, 20),
        generate_text(rng, unknown_words, 20_000),
        "中文没有空格",
    ]
    docs = create_docs_df(spark, texts)
    actual = rows(model.predict(docs), "doc_id", "lang_pred", "score")
    assert {lang for _, lang, _ in actual} <= set(LANGUAGE_VOCABULARIES)
    assert [score for *_, score in actual] == pytest.approx([1, 0, 0, 0], abs=1e-6)
    assert rows(model.keep_languages(docs), "doc_id") == [(0,)]


def test_ngram_limit_preserves_rare_language(spark):
    rng = random.Random(0)
    records = [
        (i, generate_text(rng, LANGUAGE_VOCABULARIES[lang], 50), lang)
        for i, lang in enumerate(["la"] * 2000 + ["el"])
    ]
    capped_model = fit_languages(
        create_literal_df(spark, records, LABELLED_SCHEMA), max_grams=500
    )
    assert (
        sum(len(tree.levels[-1].grams) for tree in capped_model.trees.values()) == 500
    )
    docs = create_docs_df(
        spark,
        [generate_text(rng, words, 50) for words in LANGUAGE_VOCABULARIES.values()],
    )
    assert rows(capped_model.predict(docs), "doc_id", "lang_pred") == [
        (0, "el"),
        (1, "la"),
    ]


def test_texts_without_letters_are_undetermined_and_columns_are_preserved(spark, model):
    docs = with_conflicting_columns(
        create_docs_df(spark, EDGE_CASE_TEXTS), "lang_pred", "score"
    )
    predictions_df = model.predict(docs.union(docs))
    assert predictions_df.columns == docs.columns
    actual = rows(predictions_df, "doc_id", "lang_pred", "score")
    assert actual[::2] == actual[1::2] and all(
        0 <= score <= 1 for _, _, score in actual
    )
    assert [(id_, score) for id_, lang, score in actual[::2] if lang == "und"] == [
        (i, 0.0) for i in (0, 1, 2, 3, 5)
    ]
    assert rows(model.predict(docs.limit(0))) == []
    assert rows(
        model.keep_languages(create_docs_df(spark, ["αβγ", "sum", "1", None]), ["el"])
    ) == [(0, "αβγ")]


def test_ties_break_alphabetically_and_untrained_model_predicts_undetermined(spark):
    tied_df = create_literal_df(
        spark, [(1, "same", "b"), (2, "same", "a")], LABELLED_SCHEMA
    )
    # Each tree encodes the four bytes in 4 bits, versus 32 bits uncompressed.
    expected_score = 2.0**-4 / (2 * 2.0**-4 + 2.0**-32)
    assert (
        rows(fit_languages(tied_df).predict(tied_df), "lang_pred", "score")
        == [("a", expected_score)] * 2
    )
    untrained_model = fit_languages(tied_df.limit(0))
    assert (
        rows(untrained_model.predict(tied_df), "lang_pred", "score")
        == [("und", 0.0)] * 2
    )
    assert rows(untrained_model.keep_languages(tied_df)) == []
