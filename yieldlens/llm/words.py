"""Word statistics for a batch of texts, dictionary-encoded so that each distinct token is processed once."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class TextSegments:
    """The non-empty segments (e.g. words or lines) of a batch of texts, dictionary-encoded and in order.

    ``spellings`` is the dictionary of distinct segments. For each occurrence, ``codes`` holds its dictionary index
    and ``owners`` the index of its text. ``counts`` holds the number of segments per text.
    """

    def __init__(self, segment_lists: pa.ListArray):
        segments = segment_lists.flatten()
        is_non_empty = pc.not_equal(pc.binary_length(segments), 0)
        encoded = segments.filter(is_non_empty).dictionary_encode()
        self.spellings = encoded.dictionary
        self.codes = encoded.indices.to_numpy().astype(np.int64)
        self.owners = (
            pc.list_parent_indices(segment_lists).filter(is_non_empty).to_numpy()
        )
        self.counts = np.bincount(self.owners, minlength=len(segment_lists))

    def total(
        self, values: np.ndarray, text_indices: np.ndarray | None = None
    ) -> np.ndarray:
        """Sum ``values`` by text. Expects one value per occurrence, or per entry of ``text_indices`` if given."""
        return np.bincount(
            self.owners if text_indices is None else text_indices,
            values,
            minlength=len(self.counts),
        )

    def rate(self, values_by_code: np.ndarray | pa.Array) -> np.ndarray:
        """Average ``values_by_code`` (one per dictionary entry) over each text's segments, or 0 if it has none."""
        return safe_ratio(
            self.total(np.asarray(values_by_code)[self.codes]), self.counts
        )


def split_words(texts: pa.Array) -> TextSegments:
    """Tokenize each text on whitespace."""
    return TextSegments(pc.utf8_split_whitespace(texts))


def term_frequencies(
    text_indices: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, code and occurrence count of each distinct (text, code) pair."""
    vocab_size = int(codes.max(initial=0)) + 1
    pair_keys, counts = np.unique(text_indices * vocab_size + codes, return_counts=True)
    return *np.divmod(pair_keys, vocab_size), counts


def safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    """Divide counts element-wise, treating a zero denominator as 1 so that 0 / 0 is 0."""
    return numerator / np.maximum(denominator, 1)
