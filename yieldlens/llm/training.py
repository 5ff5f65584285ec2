"""Holdout splitting and sampling of labelled texts for classifier training."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from yieldlens.frames import create_literal_df
from yieldlens.llm.batches import limit_arrow_batch_size, text_or_empty

# More distinct labels than this suggests the wrong column was passed, and would leave the model size unbounded.
MAX_CLASSES = 10_000


def held_out(id_col: str = "doc_id", folds: int = 5) -> Column:
    """Return whether a row is in the evaluation fold: the CRC-32 of its id as a string, modulo ``folds``, is 0."""
    return coalesce(crc32(col(id_col).cast("string")) % folds == 0, lit(False))


def uniform(*columns: Column | str) -> Column:
    """Hash the columns to a pseudo-random number in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)


def sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_rows: int,
    balanced: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the distinct (``text``, ``label``) pairs from a sample of at most ``max_rows`` labelled documents.

    Documents are sampled by id hash using only the labels table, so only the sampled texts are shuffled. With
    ``balanced``, classes get roughly equal row counts, up to the rows available. Null ids and labels are ignored.
    """
    valid_labels = labels.select(
        col(id_col).alias("id"), col(label_col).alias("label")
    ).dropna()
    class_counts = dict(
        valid_labels.groupBy("label").count().limit(MAX_CLASSES + 1).collect()
    )
    if len(class_counts) > MAX_CLASSES:
        raise ValueError(f"{label_col} has more than {MAX_CLASSES} different values")
    pool_sizes = (
        class_counts
        if balanced
        else dict.fromkeys(class_counts, sum(class_counts.values()))
    )
    pool_sizes_df = create_literal_df(
        docs.sparkSession,
        pool_sizes.items(),
        f"label {dict(valid_labels.dtypes)['label']}, pool long",
    )
    sampled_labels = (
        valid_labels.join(broadcast(pool_sizes_df), "label")
        .withColumn("place", uniform("id") * col("pool"))
        # ``place`` approximates a row's rank within its sampling pool, so this prefilter leaves few extra rows to sort.
        .filter(col("place") < max_rows + 5 * math.sqrt(max_rows))
        .orderBy("place", "id", "label")
        .limit(max_rows)
    )
    texts = limit_arrow_batch_size(docs).select(
        col(id_col).alias("id"), col(text_col).alias("text")
    )
    return (
        texts.join(broadcast(sampled_labels), "id")
        .select(text_or_empty("text").alias("text"), "label")
        .distinct()
    )
