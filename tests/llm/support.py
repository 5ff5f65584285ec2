"""Test data helpers for the corpus operators. All texts and vectors are synthetic."""

import random
import string

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from yieldlens.frames import create_literal_df

# Edge cases for tokenizers and text splitters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\r\x0b\x0c ",
    "x",
    "12345 67.89",
    "  two  blanks,   three, and one at the end ",
    "it's we'LL  'd\r\nline\n\n\nbreaks\t\ttabs",
    "nul\x00 and \x1c\x85\xa0 　 other separators",
    "Ünïcödé ǅ ﬁ ①２ 中文没有空格 العربية 😀👩‍👩‍👧",
    "<|endoftext|> <s>marked</s> <unk> ▁sign▁▁ a▁b",
]


def generate_vocabulary(
    seed: int, size: int = 3000, alphabet: str = string.ascii_lowercase
) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(size)]


def generate_text(rng: random.Random, vocabulary: list[str], n_words: int) -> str:
    """Generate sentences of random words, with a few sentences per line."""
    words = rng.choices(vocabulary, k=n_words)
    sentences = [
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, n_words, 9)
    ]
    return "".join(sentence + rng.choice("   \n") for sentence in sentences).strip()


def create_docs_df(spark, texts, first_id: int = 0) -> DataFrame:
    return create_literal_df(
        spark, enumerate(texts, first_id), "doc_id long, text string"
    ).coalesce(3)


def create_vectors_df(spark, vectors) -> DataFrame:
    rows = [
        (i, vector.tolist() if isinstance(vector, np.ndarray) else vector)
        for i, vector in enumerate(vectors)
    ]
    return create_literal_df(
        spark, rows, "vec_id long, embedding array<double>"
    ).coalesce(3)


def with_conflicting_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Add string columns whose names collide with the operators' internal columns."""
    internal_cols = (
        "id",
        "label",
        "features",
        "probability",
        "prediction",
        "count",
        "component",
        "group",
        "key",
        "rate",
    )
    return df.withColumns({name: lit("mine") for name in (*internal_cols, *extra_cols)})


def brute_force_components(ids, edges) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component, computed by brute force."""
    components = {id_: {id_} for id_ in ids}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {id_: min(component) for id_, component in components.items()}
