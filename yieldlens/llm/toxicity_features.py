"""Dense text features for toxicity classification."""

import re
import string
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from yieldlens.llm.batches import as_numpy
from yieldlens.llm.words import TextSegments, term_frequencies, safe_ratio, split_words

# Common English abusive words by category, excluding those that are everyday words in other languages. This is a
# seed lexicon; training adds stems from the labelled texts.
WORD_LISTS = {
    "insult": "coward creep dumb fool freak idiot idiots imbecile jerk liar loser moron morons stupid ugly".split(),
    "profanity": "ass asshole bastard bitch bullshit crap damn fuck fucked fucking piss shit".split(),
    "threat": "behead choke hurt kill murder punch shoot slap stab strangle".split(),
}

# Second-person pronouns and possessives in English, German, French and Spanish.
SECOND_PERSON_PRONOUNS = (
    "you you're you'll you've your yours yourself yourselves u ur "
    "du dich dir dein deine euch euer "
    "tu te toi ton ta tes vous votre vos "
    "tú ti tus usted ustedes vosotros"
).split()

# An abusive word within this many words of a second-person pronoun counts as targeted abuse.
SECOND_PERSON_WINDOW = 4

_STEM_LENGTHS = range(3, 10)
_WORD_STRIP_CHARS = string.punctuation + "¡¿«»“”„‘’…–—"
# Map leetspeak digits and symbols back to letters, and remove separators.
_LEETSPEAK_TRANSLATION = str.maketrans("013457@$!", "oieastasi", ".*_-")
# Matches leetspeak next to letters, single letters joined by separators, or a letter three times in a row.
_OBFUSCATION_PATTERN = "|".join(
    [
        r"\pL[013457@$!*]+\pL",
        r"^[013457]\pL\pL",
        r"^(\pL[._-]){2,}\pL$",
        *(3 * c for c in string.ascii_lowercase),
    ]
)


def toxicity_features(
    texts: pa.Array, word_lists: Mapping[str, Sequence[str]], stems: Mapping[str, float]
) -> dict[str, np.ndarray]:
    """Compute lexicon densities, second-person proximity, and uppercase, punctuation and obfuscation rates."""
    words = split_words(texts)
    normalized, is_obfuscated = normalize_words(words.spellings)
    category_masks = {
        category: as_numpy(pc.is_in(normalized, pa.array(entries, pa.string())))
        for category, entries in word_lists.items()
    }
    weights = _stem_weights(normalized, stems)
    is_abusive = np.any([weights > 0, *category_masks.values()], axis=0)
    is_second_person = as_numpy(pc.is_in(normalized, pa.array(SECOND_PERSON_PRONOUNS)))

    hit_positions = np.flatnonzero(is_abusive[words.codes])
    hit_doc_indices = words.owners[hit_positions]
    distances = _distance_to_nearest(
        words, hit_positions, np.flatnonzero(is_second_person[words.codes])
    )
    distinct_hit_doc_indices = term_frequencies(
        hit_doc_indices, words.codes[hit_positions]
    )[0]
    return {
        "abuse_density": words.rate(is_abusive),
        **{
            f"{category}_density": words.rate(mask)
            for category, mask in category_masks.items()
        },
        "stem_density": words.rate(weights > 0),
        "weighted_stem_density": words.rate(weights),
        "abusive_words": words.total(None, hit_doc_indices),
        "distinct_abusive_words": words.total(None, distinct_hit_doc_indices),
        "second_person_rate": words.rate(is_second_person),
        "aimed_abuse_density": safe_ratio(
            words.total(distances <= SECOND_PERSON_WINDOW, hit_doc_indices),
            words.counts,
        ),
        "second_person_proximity": words.total(
            1 / np.maximum(distances, 1), hit_doc_indices
        ),
        "capitals_rate": words.rate(pc.utf8_is_upper(words.spellings)),
        "exclamation_rate": words.rate(pc.count_substring(words.spellings, "!")),
        "punctuation_run_rate": words.rate(
            pc.match_substring_regex(words.spellings, "[[:punct:]]{2}")
        ),
        "obfuscation_rate": words.rate(is_obfuscated),
        "obfuscated_abuse_density": words.rate(is_obfuscated & is_abusive),
        "words": words.counts,
    }


def normalize_words(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words lowercased, trimmed of punctuation and deobfuscated, plus a mask of the obfuscated ones."""
    trimmed = pc.utf8_trim(pc.utf8_lower(words), _WORD_STRIP_CHARS)
    is_obfuscated = pc.match_substring_regex(trimmed, _OBFUSCATION_PATTERN)
    deobfuscated = [
        re.sub(r"(.)\1\1+", r"\1", word.translate(_LEETSPEAK_TRANSLATION))
        for word in trimmed.filter(is_obfuscated).to_pylist()
    ]
    return pc.replace_with_mask(
        trimmed, is_obfuscated, pa.array(deobfuscated, trimmed.type)
    ), as_numpy(is_obfuscated)


def extract_stems(normalized_words: pa.Array) -> Iterator[pa.Array]:
    """Yield an array of word prefixes per stem length, with null for shorter words. A space marks the end of a word."""
    terminated = pc.binary_join_element_wise(
        normalized_words,
        pa.scalar(" ", normalized_words.type),
        pa.scalar("", normalized_words.type),
    )
    lengths = pc.utf8_length(terminated)
    for length in _STEM_LENGTHS:
        yield pc.if_else(
            pc.greater_equal(lengths, length),
            pc.utf8_slice_codeunits(terminated, 0, length),
            None,
        )


def _stem_weights(normalized_words: pa.Array, stems: Mapping[str, float]) -> np.ndarray:
    """Return the maximum weight among each word's stems, or 0 if none is in the lexicon."""
    lexicon = pa.array(list(stems), normalized_words.type)
    weights = np.array([*stems.values(), 0.0])
    return np.max(
        [
            weights[pc.index_in(prefixes, lexicon).fill_null(-1).to_numpy()]
            for prefixes in extract_stems(normalized_words)
        ],
        axis=0,
    )


def _distance_to_nearest(
    words: TextSegments, positions: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return the distance in words from each position to the nearest target in the same text, or infinity if none."""
    if not len(targets):
        return np.full(len(positions), np.inf)
    next_indices = np.searchsorted(targets, positions)
    adjacent_targets = targets[
        np.clip([next_indices - 1, next_indices], 0, len(targets) - 1)
    ]
    return np.where(
        words.owners[adjacent_targets] == words.owners[positions],
        abs(adjacent_targets - positions),
        np.inf,
    ).min(axis=0)
