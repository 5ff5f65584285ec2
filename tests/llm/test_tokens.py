"""Test byte-level BPE and token counts against the tiktoken and SentencePiece reference implementations."""

import base64
import hashlib
import random
import string
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
import tiktoken
from pyspark.errors import PythonException

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    generate_text,
    generate_vocabulary,
    with_conflicting_columns,
)
from tests.support import rows, setting
from yieldlens.frames import create_literal_df
from yieldlens.llm import queries
from yieldlens.llm.byte_bpe import LONG_WORD_BYTES, SPLIT_PATTERN, ByteBpe
from yieldlens.llm.token_counts import count_tokens
from yieldlens.sources.parquet import read_table


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Synthetic texts: edge cases, random characters, words around the length limit, and one very long text."""
    rng = random.Random(0)
    alphabet = "".join(filter(None, EDGE_CASE_TEXTS)) + "   \n'"
    lengths = [LONG_WORD_BYTES - 1, LONG_WORD_BYTES, LONG_WORD_BYTES + 1, 20_000]
    return [
        *EDGE_CASE_TEXTS,
        *["".join(rng.choices(alphabet, k=rng.randint(1, 40))) for _ in range(300)],
        *[
            "".join(rng.choices(letters, k=n))
            for letters in ("a", " ", "ab", string.ascii_letters)
            for n in lengths
        ],
        "a1 ".join(map(chr, range(1, 0x800))),
        generate_text(rng, generate_vocabulary(0), 450_000),
    ]


def load_tiktoken_encoding(path: str) -> tiktoken.Encoding:
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.mark.parametrize(
    "file_name", [queries.BYTE_BPE_FILE, "byte_bpe_multi_50k.tiktoken"]
)
def test_token_ids_match_tiktoken_and_round_trip(spark, texts, file_name):
    path = queries.resolve_tokenizer_path(file_name)
    bpe = ByteBpe.from_file(path)
    encoding = load_tiktoken_encoding(path)
    docs = with_conflicting_columns(create_docs_df(spark, texts), "ids", "decoded")
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "50"):
        actual = rows(
            bpe.decode(bpe.encode(docs, keep=["doc_id", "ids"]), keep=["doc_id", "ids"])
        )
    assert actual == [
        (i, encoding.encode_ordinary(text or ""), (text or "").encode())
        for i, text in enumerate(texts)
    ]


def test_digests_match_tiktoken_ids_and_original_text(spark, data_dir):
    encoding = load_tiktoken_encoding(
        queries.resolve_tokenizer_path(queries.BYTE_BPE_FILE)
    )
    expected = []
    for doc_id, text in rows(
        read_table(spark, data_dir, "documents"), "doc_id", "text"
    ):
        ids = np.array(encoding.encode_ordinary(text), "<u4")
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(data).hexdigest() for data in (ids, text.encode())),
            )
        )
    assert rows(queries.byte_bpe_digests(spark, data_dir)) == expected


def test_bpe_handles_duplicate_rows_nulls_unknown_ids_and_empty_input(spark):
    bpe = ByteBpe.from_file(queries.resolve_tokenizer_path(queries.BYTE_BPE_FILE))
    docs = create_literal_df(
        spark, [(1, "Hello"), (1, "Hello"), (None, None)], "doc_id long, text string"
    ).coalesce(1)
    assert rows(bpe.encode(docs, keep=docs.columns)) == [
        (None, None, []),
        *[(1, "Hello", [15496])] * 2,
    ]
    assert rows(
        bpe.encode(docs.filter("text IS NULL"), packed=True, round_trip=True)
    ) == [(None, b"", b"")]
    assert rows(bpe.decode(bpe.encode(docs.limit(0)))) == []
    assert rows(
        bpe.decode(
            create_literal_df(spark, [(1, None)], "doc_id long, ids array<long>")
        )
    ) == [(1, b"")]
    with pytest.raises(PythonException, match="not in the vocabulary"):
        bpe.decode(
            create_literal_df(spark, [(1, [7, 60_000])], "doc_id long, ids array<int>")
        ).collect()


@pytest.mark.parametrize(
    "max_common",
    [0, 50, 300_000],
    ids=["all shuffled", "both halves", "most broadcast"],
)
def test_token_counts_match_sentencepiece(spark, texts, max_common):
    path = queries.resolve_tokenizer_path(queries.PIECE_MODEL_FILE)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    docs = with_conflicting_columns(create_docs_df(spark, texts), "n_tokens", "version")
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "70"):
        actual = rows(count_tokens(docs, path, max_common, sample_rows=200))
    assert actual == [
        (i, len((text or "").encode()), len(model.encode(text or "")))
        for i, text in enumerate(texts)
    ]


def test_counts_tokens_per_row_with_duplicate_and_null_ids(spark):
    path = queries.resolve_tokenizer_path(queries.PIECE_MODEL_FILE)
    records = [(1, "a b c"), (1, "a b c"), (1, "a"), (None, "a b"), (None, None)]
    docs = create_literal_df(spark, records, "doc_id long, text string")
    assert rows(count_tokens(docs, path, max_common=1)) == [
        (None, 0, 0),
        (None, 3, 2),
        (1, 1, 1),
        *[(1, 5, 3)] * 2,
    ]
    assert rows(count_tokens(docs.limit(0), path)) == []


def test_flags_documents_over_token_limit(spark, data_dir):
    model = sentencepiece.SentencePieceProcessor(
        model_file=queries.resolve_tokenizer_path(queries.PIECE_MODEL_FILE)
    )
    documents = rows(read_table(spark, data_dir, "documents"), "doc_id", "text")
    expected = [
        (id_, len(text.encode()), n := len(model.encode(text)), n > 4096)
        for id_, text in documents
    ]
    assert rows(queries.document_token_counts(spark, data_dir)) == expected
    assert {is_over_limit for *_, is_over_limit in expected} == {True, False}
