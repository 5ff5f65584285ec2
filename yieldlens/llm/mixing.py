"""Resample corpus sources to target weights with Poisson sampling, using only built-in DataFrame functions."""

from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    nanvl,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
)

from yieldlens.frames import create_literal_df
from yieldlens.llm.training import uniform
from yieldlens.operators.joins import join_lookup, get_shuffle_partitions
from yieldlens.storage.scratch import materialize, temporary_tables

# Copies of a document are generated in blocks of at most this size, so they can be spread across tasks.
_COPIES_PER_BLOCK = 256
# Tabulate the CDF within this many standard deviations of the mean; the remaining mass is below double precision.
_TAIL_STDDEVS = 9


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size_col: str | None = None,
    seed: int = 0,
    source_col: str = "source",
    id_col: str = "doc_id",
    copy_col: str = "copy",
    order_col: str = "shuffle_key",
) -> DataFrame:
    """Replicate each document a Poisson-distributed number of times to meet the target source shares in expectation.

    The mean is the source's rate from :func:`repetition_rates`, which documents the targets. Counts come from
    inverse transform sampling on a hash of ``seed`` and the id, so they are deterministic across reruns and task
    retries, and raising a rate never removes copies. Rows with the same id and source get the same count. Rows with
    a null id are hashed on all their columns instead, so they are sampled and partitioned independently.

    The result has the columns of ``docs``, a zero-based copy index in ``copy_col``, and a uniform ``order_col`` in
    [0, 1) by which it is globally sorted. Input columns with either name are overwritten. All other columns,
    including text, pass through unchanged regardless of content. Empty input gives empty output.
    """
    source_key_col, hash_col, min_count_col, cdf_col, count_col, block_start_col = (
        f"_{uuid4().hex}" for _ in range(6)
    )
    with temporary_tables():
        rates = materialize(
            repetition_rates(docs, weights, temperature, epochs, size_col, source_col)
        )
        max_rate = rates.agg(F.max("rate")).first()[0] or 0
        cdf_tables = materialize(
            _build_poisson_cdf_tables(rates).toDF(
                source_key_col, min_count_col, cdf_col
            ),
            outlive=True,
        )

    content_hash = when(col(id_col).isNull(), xxhash64(struct("*").cast("string")))
    uniform_draw = uniform(lit(seed), id_col, hash_col)
    docs_with_counts = (
        join_lookup(
            docs.withColumns(
                {source_key_col: _source_join_key(source_col), hash_col: content_hash}
            ),
            cdf_tables,
            [source_key_col],
        )
        .withColumn(
            count_col,
            col(min_count_col)
            + size(F.filter(cdf_col, lambda prob: prob <= uniform_draw)),
        )
        .filter(col(count_col) > 0)
        .drop(source_key_col, min_count_col, cdf_col)
    )
    blocks = docs_with_counts.withColumn(
        block_start_col,
        explode(sequence(lit(0), col(count_col) - 1, lit(_COPIES_PER_BLOCK))),
    )
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    if max_rate > _COPIES_PER_BLOCK:
        blocks = blocks.repartition(num_partitions, id_col, hash_col, block_start_col)
    last_copy = least(col(block_start_col) + _COPIES_PER_BLOCK, col(count_col)) - 1
    copies = blocks.withColumn(
        copy_col, explode(sequence(block_start_col, last_copy))
    ).drop(count_col, block_start_col)
    # The sort key is uniform, so partition bounds are known without the sampling pass of range partitioning.
    return (
        copies.withColumn(order_col, uniform(lit(seed), id_col, hash_col, copy_col))
        .drop(hash_col)
        .repartitionById(num_partitions, (col(order_col) * num_partitions).cast("int"))
        .sortWithinPartitions(order_col)
    )


def repetition_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size_col: str | None = None,
    source_col: str = "source",
) -> DataFrame:
    """Return the ``size``, ``target_share`` and mean repetition ``rate`` of each ``source``.

    Size is the sum of ``size_col``, treating null and negative values as 0, or the row count if it is not set. The
    mixture is ``epochs`` times the size of the corpus. ``weights`` need not sum to 1, and omitted sources get 0.
    Without ``weights``, a source's weight is its size raised to ``1 / temperature``. Null is a separate source.
    Missing and zero-size sources get no share, and the remaining shares are renormalised. Documents of a zero-size
    source have a rate of ``epochs``, unless that source has zero weight.
    """
    if (
        temperature <= 0
        or epochs < 0
        or any(not weight >= 0 for weight in (weights or {}).values())
    ):
        raise ValueError(
            "the temperature must be positive, and epochs and weights must not be negative"
        )
    doc_size = (
        greatest(nanvl(col(size_col).cast("double"), lit(0.0)), lit(0.0))
        if size_col
        else lit(1.0)
    )
    source_sizes = docs.groupBy(col(source_col).cast("string").alias("source")).agg(
        F.sum(doc_size).alias("size")
    )
    has_size = col("size") > 0
    if weights is None:
        weighted_sources = source_sizes.withColumn(
            "weight", when(has_size, F.pow("size", 1 / temperature)).otherwise(1.0)
        )
    else:
        weight_rows = [(name, float(weight)) for name, weight in weights.items()]
        weights_df = create_literal_df(
            docs.sparkSession, weight_rows, "name string, weight double"
        )
        weighted_sources = source_sizes.join(
            broadcast(weights_df), col("source").eqNullSafe(col("name")), "left"
        )
    weighted_sources = materialize(weighted_sources)
    effective_weight = coalesce(when(has_size, col("weight")), lit(0.0))
    total_weight, total_size = weighted_sources.agg(
        F.sum(effective_weight), F.sum("size")
    ).first()
    target_share = effective_weight / (total_weight or 1.0)
    rate = (
        when(has_size, target_share * epochs * (total_size or 0.0) / col("size"))
        .when(col("weight") > 0, float(epochs))
        .otherwise(0.0)
    )
    return weighted_sources.select(
        "source", "size", target_share.alias("target_share"), rate.alias("rate")
    )


def _build_poisson_cdf_tables(rates: DataFrame) -> DataFrame:
    """Return the join key, minimum tabulated count and Poisson CDF from that count for each source with rate > 0."""
    rate, k = col("rate"), col("k")
    half_width = _TAIL_STDDEVS * (sqrt(rate) + 2)
    support = sequence(
        greatest(floor(rate - half_width), lit(0)), ceil(rate + half_width)
    )
    source_window = Window.partitionBy("source")
    cumulative_window = source_window.orderBy(k).rowsBetween(
        Window.unboundedPreceding, 0
    )
    return (
        rates.filter(rate > 0)
        .select(
            _source_join_key("source").alias("source"),
            rate,
            explode(support).alias("k"),
        )
        # P(k) = P(k - 1) * rate / k. Work in log space and normalise at the end to avoid underflow at large rates.
        .withColumn(
            "log_mass", F.sum(log(rate / greatest(k, lit(1)))).over(cumulative_window)
        )
        .withColumn(
            "mass", exp(col("log_mass") - F.max("log_mass").over(source_window))
        )
        .withColumn(
            "cumulative",
            F.sum("mass").over(cumulative_window) / F.sum("mass").over(source_window),
        )
        .groupBy("source")
        .agg(F.min(k), sort_array(collect_list("cumulative")))
    )


def _source_join_key(source_col: str) -> Column:
    """Return a null-safe join key for the source column."""
    return coalesce(concat(lit("="), col(source_col).cast("string")), lit(""))
