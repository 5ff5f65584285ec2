"""An LSH forest index over one shard of vectors (Bawa, Condie and Ganesan, "LSH Forest", WWW 2005).

Each tree hashes a vector to a bit string of random projection signs. A tree is stored as a sorted array of these
hashes, so the vectors that share a prefix with a query form a contiguous range.
"""

from collections.abc import Iterator

import numpy as np

HASH_BITS = 56
MAX_TREES = 1 << (64 - HASH_BITS)


class PrefixForest:
    """An LSH forest stored as a single sorted array. Each key is a tree index followed by the hash bits."""

    def __init__(self, vectors: np.ndarray, n_trees: int, seed: int):
        self.size = len(vectors)
        self.planes = np.random.default_rng(seed).standard_normal(
            (n_trees, vectors.shape[1], HASH_BITS)
        )
        keys = self._keys(vectors).T
        rows = np.argsort(keys, axis=1, kind="stable")
        self.keys = np.take_along_axis(keys, rows, axis=1).ravel()
        self.rows = rows.astype(np.int32).ravel()

    def candidates(self, queries: np.ndarray, per_tree: int) -> Iterator[np.ndarray]:
        """Yield, for each query, the rows that share a hash prefix with it in at least one tree.

        The search starts at the longest prefix match in any tree, then shortens the prefix in all trees one bit at
        a time until half of them match at least ``per_tree`` rows. Counting trees instead of total rows prevents one
        dense branch, such as a cluster of duplicates, from stopping the search early.
        """
        keys = self._keys(queries)
        per_tree = min(per_tree, self.size)
        prefix_lengths = self._longest_match(keys)
        starts, ends = np.zeros((2, *keys.shape), np.int64)
        pending = np.arange(len(queries))
        while len(pending):
            suffix_mask = (
                (1 << (HASH_BITS - prefix_lengths[pending, None])) - 1
            ).astype(np.uint64)
            starts[pending] = np.searchsorted(
                self.keys, keys[pending] & ~suffix_mask, "left"
            )
            ends[pending] = np.searchsorted(
                self.keys, keys[pending] | suffix_mask, "right"
            )
            pending = pending[
                np.mean(ends[pending] - starts[pending] >= per_tree, axis=1) < 0.5
            ]
            prefix_lengths[pending] -= 1
        for query_starts, query_ends in zip(starts.tolist(), ends.tolist()):
            is_candidate = np.zeros(self.size, bool)
            is_candidate[
                np.concatenate(
                    [
                        self.rows[start:end]
                        for start, end in zip(query_starts, query_ends)
                    ]
                )
            ] = True
            yield np.flatnonzero(is_candidate)

    def _keys(self, vectors: np.ndarray) -> np.ndarray:
        key_bytes = np.empty((len(vectors), len(self.planes), 8), np.uint8)
        for tree_idx, planes in enumerate(self.planes):
            key_bytes[:, tree_idx, 0] = tree_idx
            key_bytes[:, tree_idx, 1:] = np.packbits(vectors @ planes > 0, axis=1)
        return key_bytes.view(">u8")[:, :, 0].astype(np.uint64)

    def _longest_match(self, keys: np.ndarray) -> np.ndarray:
        """Return each query's longest common prefix length in any tree. Only adjacent sorted keys need checking."""
        insertion_points = np.searchsorted(self.keys, keys)
        adjacent_keys = self.keys[
            np.clip([insertion_points - 1, insertion_points], 0, len(self.keys) - 1)
        ]
        xor_distances = (adjacent_keys ^ keys).min(axis=(0, 2)).tolist()
        return np.array(
            [HASH_BITS - distance.bit_length() for distance in xor_distances], np.int64
        )
