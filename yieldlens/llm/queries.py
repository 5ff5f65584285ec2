"""Predefined jobs over a data directory with the tables ``documents``, ``labels``, ``embeddings`` and ``pages``.

The SQL constants are brute-force DuckDB reference queries that the tests compare some of the results against.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, length, sha2

from yieldlens.llm.byte_bpe import ByteBpe
from yieldlens.llm.language import LanguageModel, fit_languages
from yieldlens.llm.mixing import mix_sources
from yieldlens.llm.near_duplicates import near_duplicates
from yieldlens.llm.neighbours import nearest_neighbours
from yieldlens.llm.quality import fit_quality
from yieldlens.llm.token_counts import count_tokens
from yieldlens.llm.toxicity import ToxicityModel, fit_toxicity
from yieldlens.llm.training import held_out
from yieldlens.llm.vector_duplicates import vector_near_duplicates
from yieldlens.llm.web_archive import archive_pages, restore_pages
from yieldlens.sources.parquet import read_table
from yieldlens.storage.scratch import new_scratch_path

BYTE_BPE_FILE = "byte_bpe_50k.tiktoken"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"pass tokenizer_dir or set TOKENIZER_DIR to the folder that holds {name}"
        )
    return os.path.join(directory, name)


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labels that are not held out."""
    labels = read_table(spark, data_dir, "labels").filter(~held_out())
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def language_model(spark: SparkSession, data_dir: str) -> LanguageModel:
    """Train the language identification model on the documents that are not held out."""
    return fit_languages(read_table(spark, data_dir, "documents").filter(~held_out()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being toxic; ``predicted`` is 1 for scores of at least 0.5."""
    return _select_predictions(
        toxicity_model(spark, data_dir).score(read_table(spark, data_dir, "documents")),
        0.5,
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being high quality; ``predicted`` is 1 for scores of at least 0.3."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    return _select_predictions(
        fit_quality(docs, labels.filter(~held_out())).score(docs), 0.3
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document from its text alone."""
    predictions = language_model(spark, data_dir).predict(
        read_table(spark, data_dir, "documents")
    )
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def byte_bpe_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    tokenizer = ByteBpe.from_file(resolve_tokenizer_path(BYTE_BPE_FILE, tokenizer_dir))
    return tokenizer.encode(
        read_table(spark, data_dir, "documents"), packed=True, round_trip=True
    ).select(
        "doc_id",
        expr("length(ids) DIV 4").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir),
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one shuffled epoch, with each source's character share proportional to the square root of its size."""
    return mix_sources(
        read_table(spark, data_dir, "documents"), temperature=2.0, size_col="n_chars"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours, among all embeddings, of each embedding whose id is divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % 50 == 0), k=5
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs whose four-word shingles have Jaccard similarity >= 0.8."""
    return near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=4, threshold=0.8
    )


DOCUMENT_NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE
words AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT
        doc_id, unnest([array_to_string(words[i:i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2))]) AS shingle
    FROM words
    WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
common AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
),
links AS (
    SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 80 * (x.n + y.n - shared)
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, coalesce(n, 0) AS n_shingles, min(other) AS component_id, min(other) = doc_id AS kept
FROM reached LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id, n
"""


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings, linking pairs with cosine similarity >= 0.95."""
    return vector_near_duplicates(
        read_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC files to a new directory, read them back and return each page's record metadata."""
    archive_dir = output_dir or new_scratch_path(spark, "archives")
    archive_pages(
        read_table(spark, data_dir, "pages"), archive_dir, min_revisit_bytes=100
    )
    restored = restore_pages(
        spark,
        archive_dir,
        payload_bytes=length("payload").cast("long"),
        payload_digest=sha2("payload", 256),
    )
    return restored.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest FROM pages
),
compared AS (
    SELECT *, CASE WHEN payload_bytes >= 100 THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id) END
        AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM compared
"""


def _select_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )
