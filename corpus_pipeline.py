"""Pipeline that turns raw documents into a shuffled, tokenized training mixture.

Each stage takes the Spark session, the previous stage's output, and the data directory, whose ``documents`` and
``labels`` tables are used to train the two classifiers. Every stage except the last preserves its input columns,
regardless of their names. Texts are never truncated, and duplicate rows are treated identically unless a stage
documents otherwise. Empty input produces empty output.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from yieldlens.llm.byte_bpe import ByteBpe
from yieldlens.llm.mixing import mix_sources
from yieldlens.llm.near_duplicates import drop_near_duplicates
from yieldlens.llm.queries import (
    BYTE_BPE_FILE,
    language_model,
    resolve_tokenizer_path,
    toxicity_model,
)
from yieldlens.sources.parquet import read_table
from yieldlens.storage.scratch import materialize, temporary_tables


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a toxicity score below 0.5. Null text is scored as an empty string."""
    return toxicity_model(spark, sf_dir).drop_toxic(docs, threshold=0.5)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently classified as a known language. Texts that are null or have no letters are dropped."""
    return language_model(spark, sf_dir).keep_languages(docs, min_score=0.65)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest ID in each near-duplicate cluster.

    Duplicate rows are collapsed to one. Texts with no words are retained.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and shuffle documents so each source's character share is proportional to the square root of its size.

    Each document appears zero or more times and keeps its original ID. Null is treated as a separate source.
    """
    copy_col = f"_{uuid4().hex}"
    order_col = f"_{uuid4().hex}"
    return mix_sources(
        docs,
        temperature=2.0,
        size_col="n_chars",
        copy_col=copy_col,
        order_col=order_col,
    ).drop(copy_col, order_col)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ``ids``, token count and decoded ``text``. Null text is treated as an empty string."""
    tokenizer = ByteBpe.from_file(resolve_tokenizer_path(BYTE_BPE_FILE))
    passthrough_cols = ["doc_id", "lang", "source"]
    return tokenizer.encode(docs, keep=passthrough_cols, round_trip=True).select(
        *passthrough_cols,
        "ids",
        size("ids").cast("long").alias("n_tokens"),
        col("decoded").cast("string").alias("text"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_copies),
    ("mixing", mix),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` on the ``documents`` table, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    with temporary_tables():
        for name, stage in STAGES:
            docs = materialize(
                stage(spark, docs, sf_dir), outlive=name == STAGES[-1][0]
            )
    return docs
