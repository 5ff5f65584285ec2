"""HyperMinHash sketches of shingle sets (Yu and Weber, "HyperMinHash: MinHash in LogLog space", 2017).

The top bits of a shingle's hash select a bucket. For each bucket's minimum hash, a 16-bit register stores the number
of leading zeros and the ten bits after the leading one. Empty buckets are densified: each copies the register of a
donor bucket, probed in a fixed random order (Shrivastava, ICML 2017), and is flagged. Without densification,
unrelated short texts would collide on LSH bands of empty registers.
"""

import math

import numpy as np
import xxhash

BUCKET_BITS = 8
NUM_REGISTERS = 1 << BUCKET_BITS
REGISTER_DTYPE = np.dtype("<u2")

_MANTISSA_BITS = 10
_MAX_LEADING_ZEROS = 31
_DENSIFIED_FLAG = 1 << 15

# Row b is the order in which bucket b probes donor buckets, starting with itself.
_DONOR_ORDER = np.argsort(
    np.random.default_rng(0).random((NUM_REGISTERS, NUM_REGISTERS))
    - np.eye(NUM_REGISTERS),
    axis=1,
)
_DONOR_RANK = np.argsort(_DONOR_ORDER, axis=1).T.astype(np.uint8, order="C")


def shingle_set(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return the distinct ASCII-lowercased shingles of ``width`` words. A shorter text forms a single shingle."""
    words = text.lower().split()
    return set(zip(*(words[offset:] for offset in range(min(width, len(words))))))


def shingle_hashes(text: bytes, width: int) -> np.ndarray:
    """Return a 64-bit hash of each shingle in :func:`shingle_set`, in ascending order."""
    words = text.lower().split()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    width = min(width, len(words))
    hashes = np.zeros(len(words) - width + 1 if words else 0, np.uint64)
    for offset in range(width):
        hashes += word_hashes[offset : offset + len(hashes)]
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(32)
    hashes.sort()
    return hashes[_run_start_mask(hashes)]


def compute_registers(hashes: np.ndarray) -> np.ndarray:
    """Compute the sketch of a non-empty set from its hashes, which must be sorted in ascending order."""
    buckets = (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.intp)
    is_bucket_min = _run_start_mask(buckets)
    filled_buckets = buckets[is_bucket_min]
    # The 53 bits after the bucket bits fit exactly in a float, whose exponent and fraction give the register fields.
    fraction, exponent = np.frexp(
        (
            hashes[is_bucket_min] << np.uint64(BUCKET_BITS) >> np.uint64(11)
            | np.uint64(1)
        )
    )
    mantissa = (fraction * (2 << _MANTISSA_BITS)).astype(np.int32) - (
        1 << _MANTISSA_BITS
    )
    raw_registers = np.zeros(NUM_REGISTERS, REGISTER_DTYPE)
    raw_registers[filled_buckets] = (
        np.minimum(53 - exponent, _MAX_LEADING_ZEROS) << _MANTISSA_BITS | mantissa
    )
    donor_rank = _DONOR_RANK[filled_buckets].min(axis=0)
    registers = raw_registers[_DONOR_ORDER[np.arange(NUM_REGISTERS), donor_rank]]
    registers[donor_rank > 0] |= _DENSIFIED_FLAG
    return registers


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
) -> np.ndarray:
    """Estimate the Jaccard similarity of each sketch pair, correcting for random collisions given the set sizes."""
    left_filled = left < _DENSIFIED_FLAG
    right_filled = right < _DENSIFIED_FLAG
    matches = ((left == right) & left_filled).sum(axis=-1)
    return (matches - expected_collisions(left_sizes, right_sizes)) / (
        left_filled | right_filled
    ).sum(axis=-1)


def expected_collisions(left_sizes: np.ndarray, right_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between two disjoint sets.

    A bucket's minimum hash is exponentially distributed, with rate equal to the set size per bucket. Two registers
    collide if both fall in the same mantissa interval, whose width halves with each leading zero.
    """
    left_rate = np.asarray(left_sizes) / NUM_REGISTERS
    right_rate = np.asarray(right_sizes) / NUM_REGISTERS
    total_rate = left_rate + right_rate
    lower_bounds = np.exp2(-1.0 - np.arange(_MAX_LEADING_ZEROS + 1))
    tail_prob = np.exp(-total_rate[..., None] * lower_bounds)
    return (
        NUM_REGISTERS
        * left_rate
        * right_rate
        / total_rate
        * ((tail_prob - tail_prob**2) @ lower_bounds)
        / (1 << _MANTISSA_BITS)
    )


def estimate_lower_bound(similarity: float) -> float:
    """Return ``similarity`` minus five standard errors. Estimates for such a pair almost never fall below this."""
    return similarity - 5 * math.sqrt(
        max(similarity * (1 - similarity), 0.01) / NUM_REGISTERS
    )


def registers_per_band(similarity: float, miss_rate: float) -> int:
    """Return the largest LSH band size whose false negative rate at ``similarity`` is at most ``miss_rate``."""
    valid_sizes = [
        size
        for size in range(1, 33)
        if (1 - similarity**size) ** (NUM_REGISTERS // size) <= miss_rate
    ]
    return max(valid_sizes, default=1)


def _run_start_mask(sorted_values: np.ndarray) -> np.ndarray:
    is_start = np.ones(len(sorted_values), bool)
    is_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_start
