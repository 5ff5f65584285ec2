"""Exact token counts for a SentencePiece BPE model, computed without encoding whole documents.

No piece in such a model spans a word and the spaces after it. A text can therefore be split into *pre-tokens*,
each a run of spaces plus the following word, and its token count is the sum of their counts.
"""

from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    crc32,
    desc,
    explode,
    expr,
    lit,
    octet_length,
    sequence,
    when,
    xxhash64,
)

from yieldlens.llm.batches import (
    as_numpy,
    limit_arrow_batch_size,
    split_texts,
    text_or_empty,
    iter_text_chunks,
)
from yieldlens.llm.words import TextSegments, term_frequencies

# SentencePiece's marker for a space. The model treats the marker and a literal space identically.
_SPACE_MARKER = "▁"
_SPACE_BYTE = ord(" ")
# Longer pre-tokens rarely repeat, so they are counted map-side instead of being shuffled.
_MAX_COMMON_PRE_TOKEN_BYTES = 64
_CHUNK_BYTES = 4 << 20


class PieceCounter:
    """Counts the SentencePiece pieces in pre-tokens. Executors do not need access to the model file."""

    def __init__(self, path: str):
        self.model = Path(path).read_bytes()
        processor = sentencepiece.SentencePieceProcessor(model_proto=self.model)
        ids = list(range(len(processor)))
        preserves_text = processor.normalize(" Ａ  b\t ") == "  Ａ  b\t ".replace(
            " ", _SPACE_MARKER
        )
        spans_words = any(
            _SPACE_MARKER in piece.lstrip(_SPACE_MARKER)
            for piece in processor.id_to_piece(ids)
        )
        if spans_words or not preserves_text or not any(processor.is_byte(ids)):
            raise ValueError(
                f"{path} must keep texts as they are, fall back to bytes and have no piece across words"
            )

    @cached_property
    def _processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.model)

    def pieces(self, pre_tokens: pa.Array) -> np.ndarray:
        """Return the number of pieces in each pre-token."""
        # Strip the leading space, which the model re-adds unless the input is empty. A lone space is one piece.
        words = pc.utf8_slice_codeunits(pre_tokens, 1).to_pylist()
        return np.array(
            [len(ids) or 1 for ids in self._processor.encode(words, num_threads=1)],
            np.int64,
        )


def count_tokens(
    docs: DataFrame,
    model_path: str,
    max_common: int = 300_000,
    sample_rows: int = 20_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id and the ``n_bytes`` and ``n_tokens`` of its full text, excluding BOS and EOS tokens.

    Piece counts are computed once per distinct pre-token and joined to the documents' pre-token frequencies.
    Word frequencies are heavily skewed, so the join is split in two. Up to ``max_common`` pre-tokens that are
    frequent in a sample of about ``sample_rows`` documents are sent to every task for a map-side join, and only
    the rest are shuffled. The sample affects which path a pre-token takes, never the result.

    Null or empty texts have 0 bytes and 0 tokens. Duplicate rows and rows with a null id each get an output row.
    Other columns are ignored regardless of their names, and empty input gives an empty result.
    """
    counter = PieceCounter(model_path)
    texts = limit_arrow_batch_size(docs).select(
        col(id_col).alias("id"), text_or_empty(text_col).alias("text")
    )
    common_pre_tokens = _find_common_pre_tokens(texts, counter, max_common, sample_rows)
    id_type = dict(texts.dtypes)["id"]

    def join_common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_text_chunks(batch["text"], _CHUNK_BYTES):
                yield from _sum_common_token_counts(
                    batch[chunk], common_pre_tokens, counter
                )

    def join_rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pre_tokens = pc.if_else(
                batch["n_bytes"].is_null(), batch["key"], None
            ).dictionary_encode()
            piece_counts = (
                pa.array(counter.pieces(pre_tokens.dictionary))
                .take(pre_tokens.indices)
                .fill_null(1)
            )
            token_counts = pc.multiply(batch["amount"], piece_counts)
            yield batch.select(["id", "version", "n_bytes"]).append_column(
                "tokens", token_counts
            )

    # Distinguishes different texts with the same id. Many rows may have a null id, so those use a 64-bit hash.
    text_hash = when(col("id").isNull(), xxhash64("text")).otherwise(crc32("text"))
    partial_counts = texts.withColumn("version", text_hash).mapInArrow(
        join_common,
        f"id {id_type}, version long, key string, amount long, n_bytes long",
    )
    totals = (
        partial_counts.repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(join_rare, f"id {id_type}, version long, n_bytes long, tokens long")
        .groupBy("id", "version")
        .agg(
            F.max("n_bytes").alias("n_bytes"),
            count("n_bytes").alias("copies"),
            F.sum("tokens").alias("tokens"),
        )
    )
    return totals.withColumn("copy", explode(sequence(lit(1), "copies"))).select(
        col("id").alias(id_col), "n_bytes", expr("tokens DIV copies").alias("n_tokens")
    )


def pre_tokenize(texts: pa.Array) -> TextSegments:
    """Split each text into pre-tokens, after prepending the space that the model adds to non-empty texts."""
    texts = pc.replace_substring(texts.cast(pa.string()), _SPACE_MARKER, " ")
    prefixed = pc.binary_join_element_wise(
        pc.if_else(pc.equal(texts, ""), "", " "), texts, ""
    )
    return TextSegments(
        split_texts(
            prefixed,
            lambda before, after: (before != _SPACE_BYTE) & (after == _SPACE_BYTE),
        )
    )


def _find_common_pre_tokens(
    texts: DataFrame, counter: PieceCounter, max_common: int, sample_rows: int
) -> pa.Table:
    """Return the short ``pre_token`` values with the highest sampled document frequency and their ``pieces`` counts."""

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_text_chunks(batch["text"], _CHUNK_BYTES):
                segments = pre_tokenize(batch["text"][chunk])
                doc_frequencies = np.bincount(
                    term_frequencies(segments.owners, segments.codes)[1]
                )
                yield pa.record_batch(
                    {"pre_token": segments.spellings, "documents": doc_frequencies}
                )

    @arrow_udf("long")
    def count_pieces(pre_tokens: pa.Array) -> pa.Array:
        return pa.array(counter.pieces(pre_tokens))

    return (
        texts.select("text")
        .sample(min(1.0, sample_rows / max(texts.count(), 1)), seed=0)
        .mapInArrow(count_documents, "pre_token string, documents long")
        .filter(octet_length("pre_token") <= _MAX_COMMON_PRE_TOKEN_BYTES)
        .groupBy("pre_token")
        .agg(F.sum("documents").alias("documents"))
        .filter(col("documents") > 1)
        .withColumn("pieces", count_pieces("pre_token"))
        .orderBy(desc("documents"))
        .limit(max_common)
        .toArrow()
        .combine_chunks()
    )


def _sum_common_token_counts(
    batch: pa.RecordBatch, common_pre_tokens: pa.Table, counter: PieceCounter
) -> Iterator[pa.RecordBatch]:
    """Yield two kinds of rows per document, with one schema so that they can share a shuffle.

    One subtotal row has ``n_bytes`` and the map-side token count as ``amount``; its ``key`` is only for partitioning.
    Each remaining row has a rare pre-token as ``key`` and its frequency as ``amount``.
    """
    segments = pre_tokenize(batch["text"])
    doc_keys = batch.select(["id", "version"])
    lookup_indices = pc.index_in(
        segments.spellings, common_pre_tokens["pre_token"].combine_chunks()
    )
    piece_counts = (
        common_pre_tokens["pieces"].take(lookup_indices).fill_null(0).to_numpy().copy()
    )
    is_long = pc.greater(
        pc.binary_length(segments.spellings), _MAX_COMMON_PRE_TOKEN_BYTES
    )
    if is_long.true_count:
        piece_counts[as_numpy(is_long)] = counter.pieces(
            segments.spellings.filter(is_long)
        )
    doc_indices, codes, counts = term_frequencies(segments.owners, segments.codes)
    is_rare = piece_counts[codes] == 0

    column_names = [*doc_keys.schema.names, "key", "amount", "n_bytes"]
    subtotals = segments.total(piece_counts[codes] * counts, doc_indices).astype(
        np.int64
    )
    n_bytes = pc.binary_length(batch["text"]).cast(pa.int64())
    partition_keys = pc.coalesce(
        *(column.cast(pa.string()) for column in doc_keys.columns)
    )
    yield pa.record_batch(
        [*doc_keys.columns, partition_keys, subtotals, n_bytes], column_names
    )
    null_n_bytes = pa.nulls(is_rare.sum(), pa.int64())
    yield pa.record_batch(
        [
            *doc_keys.take(doc_indices[is_rare]).columns,
            segments.spellings.take(codes[is_rare]),
            counts[is_rare],
            null_n_bytes,
        ],
        column_names,
    )
