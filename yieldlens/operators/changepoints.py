"""Changepoint detection on the daily failure rate."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from yieldlens.functions.outcomes import failure_pct
from yieldlens.operators.rates import aggregate_failure_counts
from yieldlens.operators.reshaping import where_present
from yieldlens.operators.trends import with_date


def failure_rate_changepoints(
    runs: DataFrame, min_days: int = 7, by: Sequence[str] = ()
) -> DataFrame:
    """Split the observed dates into periods of stable failure rate using binary segmentation.

    A period is split at the point that maximizes the binomial log-likelihood, provided both parts have at
    least ``min_days`` observed dates and the gain exceeds the logarithm of the total run count. The search
    uses daily aggregates, so its input size depends on the number of dates, not the size of the log.
    """
    daily_counts = where_present(
        aggregate_failure_counts(with_date(runs), *by, "date"), *by
    )

    def find_periods(key: tuple, daily_pdf: pd.DataFrame) -> pd.DataFrame:
        daily_pdf = daily_pdf.sort_values("date")
        dates = daily_pdf["date"].to_numpy()
        prefix_sums = np.vstack(
            [[0, 0], daily_pdf[["total", "failures"]].to_numpy().cumsum(axis=0)]
        )
        group_key = key if by else ()
        return pd.DataFrame(
            (
                *group_key,
                dates[start],
                dates[end - 1],
                *(prefix_sums[end] - prefix_sums[start]),
            )
            for start, end in _find_stable_periods(prefix_sums, min_days)
        )

    schema = daily_counts.selectExpr(
        *by, "date AS first_date", "date AS last_date", "total", "failures"
    ).schema
    return (
        daily_counts.groupBy(*by)
        .applyInPandas(find_periods, schema)
        .withColumn("failure_pct", failure_pct())
    )


def _find_stable_periods(
    prefix_sums: np.ndarray, min_days: int
) -> list[tuple[int, int]]:
    """Return half-open day ranges. Row i of ``prefix_sums`` holds the run and failure counts of the first i days."""
    required_gain = np.log(prefix_sums[-1, 0])
    pending = [(0, len(prefix_sums) - 1)]
    stable_periods = []
    while pending:
        start, end = pending.pop()
        splits = np.arange(start + min_days, end - min_days + 1)
        scores = _log_likelihood(
            prefix_sums[splits] - prefix_sums[start]
        ) + _log_likelihood(prefix_sums[end] - prefix_sums[splits])
        if (
            len(splits)
            and scores.max() - _log_likelihood(prefix_sums[end] - prefix_sums[start])
            > required_gain
        ):
            best_split = splits[scores.argmax()]
            pending += [(best_split, end), (start, best_split)]
        else:
            stable_periods.append((start, end))
    return stable_periods


def _log_likelihood(counts: np.ndarray) -> np.ndarray:
    total, failures = counts.T
    return sum(
        count * np.log(np.maximum(count, 1) / total)
        for count in (failures, total - failures)
    )
