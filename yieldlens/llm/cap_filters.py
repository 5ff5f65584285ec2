"""Spherical-cap filters from random product codes (Becker, Ducas, Gama and Laarhoven, SODA 2016).

A filter is a direction, and a vector passes it if their cosine similarity reaches a threshold (the cap height).
A code's directions are all concatenations of one short codeword per subspace. This defines millions of filters,
yet the few that a vector passes can be enumerated with at most a few thousand low-dimensional dot products.
"""

import math
from dataclasses import dataclass

import numpy as np

from yieldlens.llm.vectors import norms

# Fewer subspaces mean less overlap between a code's directions and shorter filter lists per vector.
_MAX_CODEWORDS = 1024
_SUBVECTOR_DIMENSIONS = (16, 32)
# Filters per vector in a code, and the fraction of vectors passing any of them. Dissimilar vectors rarely collide.
_FILTERS_PER_VECTOR = 10
_TARGET_PASS_RATE = 0.2
_MAX_CODES = 300
_CALIBRATION_PAIRS = 6000


@dataclass(frozen=True)
class ProductCode:
    """A random rotation into the code space, with one codebook per subspace."""

    rotation: np.ndarray
    books: np.ndarray

    @classmethod
    def random(
        cls, dimensions: int, n_filters: float, rng: np.random.Generator
    ) -> "ProductCode":
        """Generate a random code with at least ``n_filters`` directions for vectors of the given dimensionality."""
        n_subspaces = max(2, math.ceil(math.log(n_filters, _MAX_CODEWORDS)))
        subspace_dim = int(np.clip(dimensions // n_subspaces, *_SUBVECTOR_DIMENSIONS))
        code_dim = n_subspaces * subspace_dim
        rotation = np.linalg.qr(
            rng.standard_normal((max(dimensions, code_dim), min(dimensions, code_dim)))
        )[0]
        codebooks = rng.standard_normal(
            (n_subspaces, subspace_dim, math.ceil(n_filters ** (1 / n_subspaces)))
        )
        codebooks /= np.linalg.norm(codebooks, axis=1, keepdims=True) * math.sqrt(
            n_subspaces
        )
        return cls(
            (rotation if dimensions >= code_dim else rotation.T).astype(np.float32),
            codebooks.astype(np.float32),
        )

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        """Return scores indexed by (subspace, vector, codeword). A direction's cosine is the sum over its codewords."""
        rotated = vectors.astype(np.float32) @ self.rotation
        rotated /= norms(rotated)[:, None]
        return (
            rotated.reshape(len(vectors), len(self.books), -1).transpose(1, 0, 2)
            @ self.books
        )

    def decode(
        self, vectors: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and directions of all pairs with cosine similarity of at least ``threshold``.

        Codewords are selected one subspace at a time. A branch is pruned unless the best scores in the remaining
        subspaces can still reach the threshold, so every explored branch produces a result.
        """
        scores = self.scores(vectors)
        max_scores = scores.max(axis=2)
        slack = max_scores.sum(axis=0) - np.float32(threshold)
        rows = np.flatnonzero(slack >= 0)
        slack = slack[rows]
        directions = np.zeros(len(rows), np.int64)
        for subspace_scores, subspace_max in zip(scores, max_scores):
            remaining_slack = (
                subspace_scores[rows] - subspace_max[rows, None] + slack[:, None]
            )
            branch_idx, codeword = np.nonzero(remaining_slack >= 0)
            rows = rows[branch_idx]
            slack = remaining_slack[branch_idx, codeword]
            directions = directions[branch_idx] * remaining_slack.shape[1] + codeword
        return rows, directions


@dataclass(frozen=True)
class CapFilters:
    """Independent product codes with a shared cosine threshold, ``height``."""

    codes: list[ProductCode]
    height: float

    @classmethod
    def design(
        cls, dimensions: int, n_vectors: int, cosine: float, recall: float, seed: int
    ) -> "CapFilters":
        """Build filters so that pairs with the given ``cosine`` similarity share a filter with probability ``recall``.

        The threshold is calibrated so that 20% of vectors pass at least one filter per code. Codes are randomly
        rotated, so their collision rate is data-independent and is estimated on synthetic pairs.
        If the target recall requires too many codes, as it does for a low cosine, the caps are widened.
        """
        rng, n_filters = np.random.default_rng(seed), _FILTERS_PER_VECTOR * max(
            n_vectors, 1000
        )
        while True:
            threshold, collision_rate = _calibrate_threshold(
                max(dimensions, 2 * _SUBVECTOR_DIMENSIONS[0]), n_filters, cosine, rng
            )
            n_codes = math.ceil(
                math.log1p(-recall)
                / math.log1p(-max(collision_rate, 1 / _CALIBRATION_PAIRS))
            )
            if n_codes <= _MAX_CODES or n_filters <= 8:
                return cls(
                    [
                        ProductCode.random(dimensions, n_filters, rng)
                        for _ in range(n_codes)
                    ],
                    threshold,
                )
            n_filters /= 8

    def passed(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids of the filters each vector passes, concatenated in row order, and the count per vector."""
        rows, directions = zip(
            *(code.decode(vectors, self.height) for code in self.codes)
        )
        filter_ids = np.concatenate(
            [
                local_ids * len(self.codes) + code_idx
                for code_idx, local_ids in enumerate(directions)
            ]
        )
        rows = np.concatenate(rows)
        return filter_ids[np.argsort(rows, kind="stable")], np.bincount(
            rows, minlength=len(vectors)
        )


def sample_pairs_with_cosine(
    cosine: float, count: int, dimensions: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Sample random pairs of unit vectors with exactly the given cosine similarity."""
    first, orthogonal = rng.standard_normal((2, count, dimensions))
    first /= norms(first)[:, None]
    orthogonal -= first * np.einsum("ij,ij->i", first, orthogonal)[:, None]
    return (
        first,
        cosine * first
        + math.sqrt(1 - cosine**2) * orthogonal / norms(orthogonal)[:, None],
    )


def _calibrate_threshold(
    dimensions: int, n_filters: float, cosine: float, rng: np.random.Generator
) -> tuple[float, float]:
    """Return the threshold at which ``_TARGET_PASS_RATE`` of vectors pass a code, and the pair collision rate."""
    code = ProductCode.random(dimensions, n_filters, rng)
    first, second = sample_pairs_with_cosine(
        cosine, _CALIBRATION_PAIRS, dimensions, rng
    )
    threshold = float(
        np.quantile(code.scores(first).max(axis=2).sum(axis=0), 1 - _TARGET_PASS_RATE)
    )
    matches = [
        set(zip(*code.decode(vectors, threshold))) for vectors in (first, second)
    ]
    return (
        threshold,
        len({row for row, _ in matches[0] & matches[1]}) / _CALIBRATION_PAIRS,
    )
