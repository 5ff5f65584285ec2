"""Byte-level BPE tokenization. Each task applies merges with a recursive query in its own in-memory DuckDB."""

import base64
import heapq
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from yieldlens.llm.batches import (
    to_list_array,
    bytes_and_offsets,
    limit_arrow_batch_size,
    runs,
    text_or_empty,
    iter_text_chunks,
)

# Pre-tokenizer: matches contractions, whitespace, and runs of letters, digits or symbols with an optional leading space.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Each row holds one token of a word and the next token. Each iteration finds every word's leftmost lowest-rank pair,
# drops the row of its first token, and writes the merged token to the following and preceding rows. A word with no
# pair in the merge table is marked done and excluded from the next iteration.
ENCODE_WORDS_SQL = """
WITH RECURSIVE tokens(word, pos, id, next_id, done) AS (
    SELECT word, pos, id, next_id, false FROM single_bytes
    UNION ALL
    SELECT
        tokens.word,
        CASE WHEN tokens.pos > best.pos THEN tokens.pos - 1 ELSE tokens.pos END,
        CASE WHEN tokens.pos = best.pos + 1 THEN best.rank ELSE id END,
        CASE WHEN tokens.pos = best.pos - 1 THEN best.rank ELSE next_id END,
        best.word IS NULL
    FROM tokens
    LEFT JOIN (
        SELECT word, (rank_and_pos >> 32)::INTEGER AS rank, (rank_and_pos & 4294967295)::INTEGER AS pos
        FROM (
            SELECT word, min((rank::BIGINT << 32) | pos) AS rank_and_pos
            FROM tokens JOIN merges ON id = left_id AND next_id = right_id
            WHERE NOT done
            GROUP BY word
        )
    ) AS best ON tokens.word = best.word
    WHERE NOT done AND tokens.pos IS DISTINCT FROM best.pos
)
SELECT word, id FROM tokens WHERE done ORDER BY word, pos
"""

# Pack position (high bits) and id (low bits) so the aggregation sorts one integer per token, then look up the bytes.
DECODE_TEXTS_SQL = """
WITH ordered AS (
    SELECT text, list(pos_and_id ORDER BY pos_and_id) AS tokens
    FROM (SELECT text, (pos::BIGINT << 32) | id AS pos_and_id FROM text_tokens)
    GROUP BY text
)
SELECT text, unhex(list_aggregate(
    list_select((SELECT hex_by_id FROM vocabulary), [(token & 4294967295) + 1 FOR token IN tokens]), 'string_agg', ''
)) AS bytes
FROM ordered
"""

# The recursive query rescans all of a word's tokens per merge, so longer words use an equivalent heap-based algorithm.
LONG_WORD_BYTES = 256

_ENCODE_CHUNK_BYTES = 3 << 20
_MERGE_CHUNK_BYTES = 128 << 10
_DECODE_CHUNK_TOKENS = 400_000
_MAX_CACHE_BYTES = 16 << 20


@dataclass(frozen=True)
class ByteBpe:
    """A byte-level BPE tokenizer with ``tokens`` ordered by id and a table of all valid pairwise ``merges``."""

    tokens: pa.Array
    merges: pa.Table
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "ByteBpe":
        """Load a rank file with one Base64-encoded token and its rank per line. Executors do not need the file."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(f"{path} lacks a token for some single byte")
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        columns = np.array(merges, np.int32).reshape(-1, 3).T.copy()
        tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
        )
        return cls(
            tokens, pa.table(list(columns), ["left_id", "right_id", "rank"]), pattern
        )

    def encode(
        self,
        docs: DataFrame,
        keep: Sequence[str] = ("doc_id",),
        text_col: str = "text",
        packed: bool = False,
        round_trip: bool = False,
    ) -> DataFrame:
        """Tokenize each row's text without a shuffle, returning the ``keep`` columns and the token ``ids``.

        ``ids`` is an array, or binary little-endian 32-bit integers if ``packed`` is set. ``round_trip`` adds the
        decoded bytes as ``decoded`` in the same pass. Null or empty text produces no ids, and special tokens are
        treated as ordinary text. There is no limit on text or word length. Duplicate rows are preserved, empty input
        produces empty output, and an output column replaces any ``keep`` column with the same name.
        """
        output_types = {"ids": "binary" if packed else "array<int>"} | (
            {"decoded": "binary"} if round_trip else {}
        )

        def encode_batch(
            codec: _Codec, texts: pa.Array
        ) -> Iterator[tuple[slice, list[pa.Array]]]:
            for chunk in iter_text_chunks(texts, _ENCODE_CHUNK_BYTES):
                ids = codec.encode(texts[chunk])
                yield chunk, [
                    _pack_token_ids(ids) if packed else ids,
                    *([codec.decode(ids)] if round_trip else []),
                ]

        return self._map(
            docs, keep, text_or_empty(text_col), output_types, encode_batch
        )

    def decode(
        self,
        encoded_df: DataFrame,
        keep: Sequence[str] = ("doc_id",),
        ids_col: str = "ids",
    ) -> DataFrame:
        """Decode each row's array of token ids, returning the ``keep`` columns and the bytes as ``decoded``.

        A null or empty array decodes to empty bytes. A null or out-of-vocabulary id raises an error.
        """

        def decode_batch(
            codec: _Codec, ids: pa.Array
        ) -> Iterator[tuple[slice, list[pa.Array]]]:
            yield slice(None), [codec.decode(ids)]

        return self._map(
            encoded_df,
            keep,
            col(ids_col).cast("array<int>"),
            {"decoded": "binary"},
            decode_batch,
        )

    def _map(
        self,
        df: DataFrame,
        keep: Sequence[str],
        source: Column,
        output_types: dict[str, str],
        func: Callable,
    ) -> DataFrame:
        """Apply ``func`` to ``source`` with one DuckDB connection per task. ``func`` yields (row slice, outputs)."""
        passthrough_cols = [name for name in keep if name not in output_types]
        schema = df.select(
            *passthrough_cols,
            *[
                lit(None).cast(dtype).alias(name)
                for name, dtype in output_types.items()
            ],
        ).schema

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with closing(
                duckdb.connect(config={"threads": 1, "temp_directory": ""})
            ) as conn:
                codec = _Codec(self, conn)
                for batch in filter(len, batches):
                    for chunk, results in func(codec, batch.columns[-1]):
                        yield pa.record_batch(
                            [*batch[chunk].columns[:-1], *results], schema.names
                        )

        return (
            limit_arrow_batch_size(df)
            .select(*passthrough_cols, source.alias(next(iter(output_types))))
            .mapInArrow(process_partition, schema)
        )


class _Codec:
    """Per-task encoder and decoder with a DuckDB connection and a size-bounded cache of encoded words."""

    def __init__(self, tokenizer: ByteBpe, conn: duckdb.DuckDBPyConnection):
        self.database = conn
        self.tokens = tokenizer.tokens
        self.pattern = regex.compile(tokenizer.pattern)
        self.byte_ids = pc.index_in(
            pa.array([bytes([byte]) for byte in range(256)]), self.tokens
        ).to_numpy()
        ids = np.arange(len(self.tokens), dtype=np.int32)
        self.valid_ids = np.flatnonzero(self.tokens.is_valid())
        # A word in the vocabulary encodes to its own id, so seed the cache with the vocabulary.
        self.known_words = self.tokens
        self.known_ids = to_list_array(ids, np.ones_like(ids))
        conn.register("given_merges", tokenizer.merges)
        conn.register("given_tokens", pa.table({"id": ids, "token": self.tokens}))
        conn.execute("CREATE TABLE merges AS SELECT * FROM given_merges")
        conn.execute(
            "CREATE TABLE vocabulary AS SELECT list(hex(token) ORDER BY id) hex_by_id FROM given_tokens"
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        matches = (
            self.pattern.findall(text, concurrent=False) for text in texts.to_pylist()
        )
        words = pa.array(matches, pa.list_(pa.string()))
        dict_encoded = words.flatten().cast(pa.binary()).dictionary_encode()
        ids_per_word = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(words.offsets), ids_per_word.values
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        return pa.concat_arrays(
            [
                self._decode_run(ids[chunk])
                for chunk in runs(ids.value_lengths(), _DECODE_CHUNK_TOKENS)
            ]
        )

    def _ids_of(self, distinct_words: pa.Array) -> pa.ListArray:
        cache_idx = (
            pc.index_in(distinct_words, self.known_words)
            .fill_null(-1)
            .to_numpy()
            .copy()
        )
        is_long = pc.binary_length(distinct_words).to_numpy() > LONG_WORD_BYTES
        short_misses = np.flatnonzero((cache_idx < 0) & ~is_long)
        long_misses = np.flatnonzero((cache_idx < 0) & is_long)
        short_words = distinct_words.take(short_misses)
        long_words = distinct_words.take(long_misses)
        words = pa.concat_arrays([self.known_words, short_words, long_words])
        merged = [
            self._merge_in_sql(short_words[chunk])
            for chunk in iter_text_chunks(short_words, _MERGE_CHUNK_BYTES)
        ]
        ids = pa.concat_arrays(
            [self.known_ids, *merged, self._merge_by_heap(long_words)]
        )
        cache_idx[np.concatenate([short_misses, long_misses])] = np.arange(
            len(self.known_words), len(words)
        )
        if words.nbytes + ids.nbytes <= _MAX_CACHE_BYTES:
            self.known_words, self.known_ids = words, ids
        return ids.take(cache_idx)

    def _merge_in_sql(self, words: pa.Array) -> pa.ListArray:
        data, offsets = bytes_and_offsets(words)
        word_idx = np.repeat(np.arange(len(words), dtype=np.int32), np.diff(offsets))
        ids = self.byte_ids[data]
        next_ids = np.roll(ids, -1)
        next_ids[offsets[1:] - 1] = -1
        positions = (np.arange(len(data)) - offsets[word_idx]).astype(np.int32)
        byte_tokens = pa.table(
            {"word": word_idx, "pos": positions, "id": ids, "next_id": next_ids}
        )
        self.database.register("single_bytes", byte_tokens)
        merged = self.database.sql(ENCODE_WORDS_SQL).to_arrow_table()
        return to_list_array(
            merged["id"].combine_chunks(), np.bincount(merged["word"].to_numpy())
        )

    def _merge_by_heap(self, words: pa.Array) -> pa.ListArray:
        ranks = (
            {token: rank for rank, token in enumerate(self.tokens.to_pylist())}
            if len(words)
            else {}
        )
        return pa.array(
            [_merge_long_word(word, ranks) for word in words.to_pylist()],
            pa.list_(pa.int32()),
        )

    def _decode_run(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten()
        if len(
            invalid_ids := np.setdiff1d(
                flat_ids.unique().fill_null(-1), self.valid_ids, assume_unique=True
            )
        ):
            raise ValueError(
                f"ids that are null or not in the vocabulary: {invalid_ids[:5]}"
            )
        text_idx = np.repeat(
            np.arange(len(ids), dtype=np.int32),
            ids.value_lengths().fill_null(0).to_numpy(),
        )
        positions = np.arange(len(flat_ids), dtype=np.int32)
        self.database.register(
            "text_tokens",
            pa.table({"text": text_idx, "pos": positions, "id": flat_ids}),
        )
        decoded = self.database.sql(DECODE_TEXTS_SQL).to_arrow_table()
        result_idx = pc.index_in(
            pa.array(range(len(ids)), pa.int32()), decoded["text"].combine_chunks()
        )
        return decoded["bytes"].combine_chunks().take(result_idx).fill_null(b"")


def _merge_long_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Repeatedly merge the leftmost lowest-rank pair until no merge applies, in O(n log n)."""
    size = len(word)
    token_end = list(range(1, size + 1))
    prev_start = list(range(-1, size))
    heap: list[tuple[int, int, int]] = []

    def push_pair(start: int) -> None:
        if start >= 0 and token_end[start] < size:
            end = token_end[token_end[start]]
            if (rank := ranks.get(word[start:end])) is not None:
                heapq.heappush(heap, (rank, start, end))

    for start in range(size):
        push_pair(start)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = token_end[start]
        if 0 < middle < size and token_end[middle] == end:
            token_end[start], token_end[middle], prev_start[end] = end, 0, start
            push_pair(prev_start[start])
            push_pair(start)
    return [ranks[word[start:end]] for start, end in enumerate(token_end) if end]


def _pack_token_ids(ids: pa.ListArray) -> pa.Array:
    buffers = [ids.offsets.to_numpy() * 4, ids.values.to_numpy().astype("<u4")]
    return pa.Array.from_buffers(
        pa.binary(), len(ids), [None, *map(pa.py_buffer, buffers)]
    )
