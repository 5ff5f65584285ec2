"""Analyses grouped by the extra columns of CSV logs, whose names are not known in advance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, when

from yieldlens.functions.outcomes import failure_fraction, failure_rate_pct
from yieldlens.operators.anomalies import BATCH_THRESHOLD, add_zscore
from yieldlens.operators.rates import aggregate_failure_counts
from yieldlens.storage.scratch import materialize


def failures_by_extra_value(
    log: DataFrame, threshold: float = BATCH_THRESHOLD
) -> DataFrame:
    """Compute the failure rate for each ``column_name`` and ``value`` in the ``extras`` map of a cleaned log.

    Null values are treated as empty strings. ``flagged_batches`` counts the z-score anomalies among the value's
    ``batches``, using only the runs with that value.
    """
    keys = ["column_name", "value"]
    entries = log.select("batch_id", "result", explode("extras").alias(*keys)).fillna(
        "", "value"
    )
    counts = materialize(aggregate_failure_counts(entries, *keys, "batch_id"))
    rates = counts.withColumn(
        "failure_rate", when(col("batch_id").isNotNull(), failure_fraction())
    )
    return (
        add_zscore(rates, "failure_rate", threshold, by=keys)
        .groupBy(*keys)
        .agg(
            *[F.sum(name).alias(name) for name in ("total", "failures")],
            count("batch_id").alias("batches"),
            count_if("is_anomaly").alias("flagged_batches"),
        )
        .select(
            *keys,
            "total",
            "failures",
            failure_rate_pct().alias("failure_rate_pct"),
            "batches",
            "flagged_batches",
        )
    )
