"""Byte-level prediction by partial matching (PPM) with static counts, using method C with exclusion (Moffat, 1990).

An n-gram is a byte and its preceding context, packed into an integer with the predicted byte least significant.
Masking off the high bytes shortens the context, so each level of a context tree is stored as one sorted array.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from yieldlens.llm.batches import RUN_BYTES, bytes_and_offsets

MAX_ORDER = 6

# Padding prepended to every text as context for its first bytes. This byte never occurs in valid UTF-8.
START_SYMBOL = 0xFF
_ALPHABET_SIZE = 256


@dataclass(frozen=True)
class ContextLevel:
    """Code lengths in bits for all contexts of one length: one per observed n-gram and one per context escape."""

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray


@dataclass(frozen=True)
class ContextTree:
    """The PPM model of one language. ``levels[k]`` holds the contexts of k bytes."""

    levels: Sequence[ContextLevel]

    @classmethod
    def from_counts(
        cls, ngrams: np.ndarray, counts: np.ndarray, order: int
    ) -> "ContextTree":
        """Build a static tree from the counts of n-grams with ``order`` bytes of context.

        A byte observed in a context is never encoded after an escape from it, so it is excluded from the shorter
        context. This scales all remaining probabilities by the same factor, which is included in the escape cost.
        """
        levels = []
        for context_length in range(order + 1):
            level_ngrams, ngram_idx = np.unique(
                ngrams & _ngram_mask(context_length), return_inverse=True
            )
            level_counts = np.bincount(ngram_idx, counts)
            contexts, context_idx, distinct_counts = np.unique(
                level_ngrams >> 8, return_inverse=True, return_counts=True
            )
            context_totals = np.bincount(context_idx, level_counts) + distinct_counts
            if levels:
                lower_level = levels[-1]
                excluded_probs = np.exp2(
                    -lower_level.gram_bits[
                        np.searchsorted(
                            lower_level.grams,
                            level_ngrams & _ngram_mask(context_length - 1),
                        )
                    ]
                )
            else:
                excluded_probs = np.full(len(level_ngrams), 1 / _ALPHABET_SIZE)
            escape_weights = (
                distinct_counts
                / context_totals
                / (1 - np.bincount(context_idx, excluded_probs))
            )
            levels.append(
                ContextLevel(
                    level_ngrams,
                    -np.log2(level_counts / context_totals[context_idx]),
                    contexts,
                    -np.log2(escape_weights),
                )
            )
        return cls(levels)

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length of each n-gram's last byte, backing off to shorter contexts until it is found."""
        bits = np.zeros(len(ngrams))
        pending = np.flatnonzero(ngrams & 0xFF != START_SYMBOL)
        for context_length, level in reversed(list(enumerate(self.levels))):
            level_ngrams = ngrams[pending] & _ngram_mask(context_length)
            positions, ngram_found = _lookup_keys(level.grams, level_ngrams)
            bits[pending[ngram_found]] += level.gram_bits[positions[ngram_found]]
            pending = pending[~ngram_found]
            positions, context_found = _lookup_keys(
                level.contexts, level_ngrams[~ngram_found] >> 8
            )
            bits[pending[context_found]] += level.escape_bits[positions[context_found]]
        bits[pending] += np.log2(_ALPHABET_SIZE)
        return bits


def count_ngrams(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield n-grams and their partial counts in chunks. The same n-gram may appear in multiple chunks."""
    for ngrams, _, _ in _iter_ngram_windows(texts, order):
        yield np.unique(ngrams[ngrams & 0xFF != START_SYMBOL], return_counts=True)


def code_lengths(texts: pa.Array, trees: Sequence[ContextTree]) -> np.ndarray:
    """Return a matrix of total code lengths in bits, with one row per text and one column per tree."""
    totals = np.zeros((len(texts), len(trees)))
    for ngrams, text_slice, text_starts in _iter_ngram_windows(
        texts, len(trees[0].levels) - 1
    ):
        encoded = pa.array(ngrams).dictionary_encode()
        distinct_ngrams, inverse = np.unique(
            encoded.dictionary.to_numpy(), return_inverse=True
        )
        codes = inverse[encoded.indices.to_numpy()]
        for tree_idx, tree in enumerate(trees):
            totals[text_slice, tree_idx] += np.add.reduceat(
                tree.bits(distinct_ngrams)[codes], text_starts
            )
    return totals


def _iter_ngram_windows(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, slice, np.ndarray]]:
    """Yield bounded chunks of n-grams, each with the slice of texts it overlaps and their offsets in the chunk."""
    padded = pc.binary_join_element_wise(
        bytes([START_SYMBOL] * 8), texts.cast(pa.binary()), b""
    )
    data, offsets = bytes_and_offsets(padded)
    sliding_windows = np.ndarray((max(len(data) - 7, 0),), ">i8", data, strides=(1,))
    for start in range(0, len(sliding_windows), RUN_BYTES):
        ngrams = sliding_windows[start : start + RUN_BYTES] & _ngram_mask(order)
        text_slice = slice(
            np.searchsorted(offsets, start, "right") - 1,
            np.searchsorted(offsets, start + len(ngrams)),
        )
        yield ngrams, text_slice, np.maximum(offsets[text_slice] - start, 0)


def _ngram_mask(context_length: int) -> int:
    return (1 << 8 * (context_length + 1)) - 1


def _lookup_keys(
    keys: np.ndarray, query_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    positions = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return positions, keys[positions] == query_keys
