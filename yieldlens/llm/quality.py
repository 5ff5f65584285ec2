"""Document quality scoring with an interpretable additive model whose lookup tables can be inspected and plotted."""

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from yieldlens.llm.additive import AdditiveModel, Term, fit_additive
from yieldlens.llm.batches import (
    limit_arrow_batch_size,
    matrix_to_list_array,
    map_texts,
)
from yieldlens.llm.training import sample_labelled_docs
from yieldlens.llm.words import TextSegments, term_frequencies, safe_ratio, split_words

# Character classes, defined by Unicode category prefix. Each character belongs to the first class that matches.
CHARACTER_CLASSES = {
    "capital": ("Lu", "Lt"),
    "other_letter": ("L", "M"),
    "digit": ("N",),
    "punctuation": ("P",),
    "symbol": ("S",),
    "blank": ("Z", "C"),
}

_CLASS_OF_CATEGORY = {
    prefix: i
    for i, prefixes in enumerate(CHARACTER_CLASSES.values())
    for prefix in prefixes
}
# Class lookup table up to U+20000, the first supplementary ideograph. Higher code points are clipped to that entry.
_CLASS_OF_CODE_POINT = np.array(
    [
        _CLASS_OF_CATEGORY.get(category, _CLASS_OF_CATEGORY[category[0]])
        for category in map(unicodedata.category, map(chr, range(0x20001)))
    ],
    np.uint8,
)


@dataclass(frozen=True)
class QualityModel:
    """Quality classifier returned by :func:`fit_quality`."""

    additive: AdditiveModel

    def score(
        self, docs: DataFrame, text_col: str = "text", output_col: str = "score"
    ) -> DataFrame:
        """Add the probability that each text is high quality, without a shuffle.

        All rows are preserved, duplicates get the same score, and empty input gives empty output. Null is scored as
        an empty string, and texts are never truncated. Other columns pass through; ``output_col`` is overwritten.
        """
        model = self.additive
        return limit_arrow_batch_size(docs).withColumn(
            output_col,
            map_texts(
                lambda texts: pa.array(model.probability(_build_feature_matrix(texts))),
                "double",
                text_col,
            ),
        )

    def tables(self) -> dict[tuple[str, ...], Term]:
        """Return the lookup table of each feature and selected interaction, keyed by :func:`quality_features` names."""
        feature_names = list(quality_features(pa.array([""])))
        return {
            tuple(feature_names[feature_idx] for feature_idx in term.features): term
            for term in self.additive.terms
        }


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_rows: int = 30_000,
    cycles: int = 60,
    n_pairs: int = 8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityModel:
    """Fit a quality classifier on at most ``max_rows`` labelled documents. Any label except 0 or false is positive.

    About twenty features per text are computed on the executors, so the texts are never collected to the driver.
    Null labels are ignored and texts are deduplicated. Unless both classes are present, every text is scored with
    the smoothed positive rate, which is 0.5 if there are no labelled rows.
    """
    binary_labels = labels.select(
        id_col, col(label_col).cast("boolean").cast("int").alias(label_col)
    )
    sample = sample_labelled_docs(
        docs, binary_labels, label_col, max_rows, id_col=id_col, text_col=text_col
    )
    features = map_texts(
        lambda texts: matrix_to_list_array(_build_feature_matrix(texts)),
        "array<double>",
        "text",
    )
    table = sample.select(
        features.alias("features"), "label", xxhash64("text", "label").alias("order")
    ).toArrow()
    table = table.sort_by("order")
    feature_matrix = np.array(list(table["features"].to_numpy()))
    return QualityModel(
        fit_additive(feature_matrix, table["label"].to_numpy(), cycles, n_pairs)
    )


def quality_features(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute language-agnostic character, word, repetition and line features for each text."""
    words = split_words(texts)
    word_lengths = pc.utf8_length(words.spellings).to_numpy()
    return {
        **_character_class_features(texts),
        "words": words.counts,
        "mean_word_length": words.rate(word_lengths),
        "short_word_share": words.rate(
            (word_lengths <= 3) & np.asarray(pc.utf8_is_alpha(words.spellings))
        ),
        "long_word_share": words.rate(word_lengths > 20),
        "letterless_word_share": words.rate(
            pc.invert(pc.match_substring_regex(words.spellings, r"\pL"))
        ),
        "sentence_end_share": words.rate(
            pc.match_substring_regex(words.spellings, r"\pL[.?!。]$")
        ),
        **_repetition_features(words),
        **_line_features(texts, words),
    }


def _character_class_features(texts: pa.Array) -> dict[str, np.ndarray]:
    code_points = np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le"), "<u4")
    text_lengths = pc.utf8_length(texts).to_numpy()
    num_classes = len(CHARACTER_CLASSES)
    flat_indices = np.repeat(np.arange(len(texts)) * num_classes, text_lengths)
    flat_indices += _CLASS_OF_CODE_POINT.take(code_points, mode="clip")
    counts = np.bincount(flat_indices, minlength=len(texts) * num_classes).reshape(
        -1, num_classes
    )
    return {
        f"{name}_share": safe_ratio(count, text_lengths)
        for name, count in zip(CHARACTER_CLASSES, counts.T)
    }


def _repetition_features(words: TextSegments) -> dict[str, np.ndarray]:
    doc_indices, _, counts = term_frequencies(words.owners, words.codes)
    top_word_counts = np.zeros(len(words.counts), np.int64)
    np.maximum.at(top_word_counts, doc_indices, counts)
    bigram_starts = np.flatnonzero(words.owners[1:] == words.owners[:-1])
    first_codes = words.codes[bigram_starts]
    second_codes = words.codes[bigram_starts + 1]
    bigram_doc_indices, _, bigram_counts = term_frequencies(
        words.owners[bigram_starts], first_codes * len(words.spellings) + second_codes
    )
    return {
        "repeated_word_share": safe_ratio(
            words.total(counts - 1, doc_indices), words.counts
        ),
        "top_word_share": safe_ratio(top_word_counts, words.counts),
        "stutter_share": safe_ratio(
            words.total(first_codes == second_codes, words.owners[bigram_starts]),
            words.counts,
        ),
        "repeated_pair_share": safe_ratio(
            words.total(bigram_counts - 1, bigram_doc_indices), words.counts
        ),
    }


def _line_features(texts: pa.Array, words: TextSegments) -> dict[str, np.ndarray]:
    lines = TextSegments(pc.split_pattern(texts, "\n"))
    byte_lengths = pc.binary_length(lines.spellings).to_numpy()
    doc_indices, codes, counts = term_frequencies(lines.owners, lines.codes)
    last_chars = pc.utf8_slice_codeunits(pc.utf8_rtrim_whitespace(lines.spellings), -1)
    return {
        "words_per_line": safe_ratio(words.counts, lines.counts),
        "finished_line_share": lines.rate(
            pc.is_in(last_chars, pa.array(list('.?!"”。')))
        ),
        "repeated_line_share": safe_ratio(
            lines.total(counts - 1, doc_indices), lines.counts
        ),
        "repeated_line_byte_share": safe_ratio(
            lines.total((counts - 1) * byte_lengths[codes], doc_indices),
            lines.total(byte_lengths[lines.codes]),
        ),
    }


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(quality_features(texts).values()))
