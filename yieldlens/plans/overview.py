"""Compute counts by batch, date and reading bin, plus correlations, in a single scan of a clean log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, explode, lit, when

from yieldlens.defaults import BIN_EDGES
from yieldlens.functions.outcomes import is_failure
from yieldlens.operators.correlation import correlation_coefficients
from yieldlens.operators.rates import bin_readings
from yieldlens.operators.trends import with_date
from yieldlens.schema import READING_COLUMNS
from yieldlens.storage.scratch import materialize

GROUPING_KEYS = {
    "batches": ("batch_id", "test_name"),
    "days": ("date", "test_name"),
    "ranges": tuple(f"{feature}_bin" for feature in BIN_EDGES),
}


def compute_overview(log: DataFrame) -> dict[str, DataFrame]:
    """Return the ``GROUPING_KEYS`` counts and the ``coefficients``, skipping any whose columns ``log`` lacks.

    Each run is replicated once per grouping set so that a single aggregation computes them all. Only the
    aggregated result is materialized.
    """
    reading_cols = READING_COLUMNS if set(READING_COLUMNS) <= set(log.columns) else ()
    runs_df = with_date(bin_readings(log) if reading_cols else log)
    grouping_sets = {
        name: keys
        for name, keys in GROUPING_KEYS.items()
        if set(keys) <= set(runs_df.columns)
    }
    all_keys = list(
        dict.fromkeys(key for keys in grouping_sets.values() for key in keys)
    )
    input_cols = grouping_sets | (
        {"coefficients": reading_cols} if reading_cols else {}
    )

    def nullify_if_unused(column: str) -> Column:
        return when(
            col("part").isin(
                [i for i, cols in enumerate(input_cols.values()) if column in cols]
            ),
            col(column),
        )

    count_exprs = [count("*").alias("total"), count_if(is_failure()).alias("failures")]
    agg_df = materialize(
        runs_df.withColumn("part", explode(lit(list(range(len(input_cols))))))
        .withColumns(
            {column: nullify_if_unused(column) for column in (*all_keys, *reading_cols)}
        )
        .groupBy("part", *all_keys)
        .agg(*count_exprs, *([correlation_coefficients()] if reading_cols else []))
    )
    output_cols = {
        name: [*keys, "total", "failures"] for name, keys in grouping_sets.items()
    }
    return {
        name: agg_df.filter(col("part") == i).select(output_cols.get(name, name))
        for i, name in enumerate(input_cols)
    }
