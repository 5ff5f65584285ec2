"""Detection of days on which the failure count exceeds a rolling threshold.

Window functions run over daily counts, so partition size is bounded by the date range, not the size of the log.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_sub,
    datediff,
    greatest,
    inline_outer,
    lead,
    least,
    lit,
    posexplode_outer,
    rint,
    sqrt,
    struct,
    unix_date,
    when,
)

from yieldlens.functions.numeric import to_wide_decimal, round_half_even
from yieldlens.functions.times import dates_between
from yieldlens.operators.rates import aggregate_failure_counts
from yieldlens.operators.reshaping import (
    with_shuffle_reuse,
    where_present,
    with_summary,
)
from yieldlens.operators.trends import with_date

SPIKE_SIGMA = 2.5

# Window length for alerts. See error_spikes for why a week is too short.
ALERT_WINDOW_DAYS = 14

_MIN_BASELINE_DAYS = 2


def daily_failure_counts(runs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count ``daily_failures`` for every date from the first failure to the last, filling gaps with 0."""
    observed = where_present(
        aggregate_failure_counts(with_date(runs), *by, "date"), *by
    ).filter(col("failures") > 0)
    next_date = lead("date").over(Window.partitionBy(*by).orderBy("date"))
    dates_until_next = dates_between(col("date"), col("until"))
    count = when(col("days_later") == 0, col("failures")).otherwise(0)
    return (
        observed.withColumn("until", coalesce(date_sub(next_date, 1), "date"))
        .select(
            *by,
            "failures",
            posexplode_outer(dates_until_next).alias("days_later", "date"),
        )
        .select(*by, "date", count.alias("daily_failures"))
    )


def error_spikes(
    runs: DataFrame,
    windows: Sequence[int] = (7, ALERT_WINDOW_DAYS),
    sigma: float = SPIKE_SIGMA,
    include_current: bool = True,
    by: Sequence[str] = (),
) -> DataFrame:
    """Flag days whose failure count exceeds the rolling mean plus ``sigma`` standard deviations.

    Returns one series per window length. By default the window includes the current day, so a spike raises its
    own threshold: at 2.5 standard deviations, a window shorter than 9 days can never flag one. If
    ``include_current`` is false, the window covers only the preceding days, and at least two are required.
    """

    def build_window_stats(days: int) -> Column:
        start, end = (1 - days, 0) if include_current else (-days, -1)
        window = Window.partitionBy(*by).orderBy("date").rowsBetween(start, end)
        n = F.count("*").over(window)
        threshold = _RollingThreshold(
            window, n if include_current else when(n >= _MIN_BASELINE_DAYS, n), sigma
        )
        return struct(
            lit(days).alias("window_days"),
            (rint(threshold.sum.cast("double") * 10 / threshold.days) / 10).alias(
                "moving_avg"
            ),
            round_half_even(threshold.upper(), 1).alias("upper_bound"),
            threshold.is_exceeded().alias("is_spike"),
        )

    return (
        daily_failure_counts(runs, by)
        .withColumn("series", array(*[build_window_stats(days) for days in windows]))
        .select("*", inline_outer("series"))
        .select(
            *by,
            "window_days",
            "date",
            "daily_failures",
            "moving_avg",
            "upper_bound",
            "is_spike",
        )
    )


def first_spike_days(spikes: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` earliest spike days of one window's series, with the total number in ``spike_count``."""
    spike_days = spikes.filter("is_spike").select(
        "date", "daily_failures", "upper_bound"
    )
    return (
        spike_days.withColumn("spike_count", F.count("*").over(Window.partitionBy()))
        .orderBy("date")
        .limit(k)
    )


def error_code_spikes(
    classified: DataFrame,
    baseline_days: int = 7,
    sigma: float = SPIKE_SIGMA,
    min_failures: int = 3,
) -> DataFrame:
    """Return the days on which an error code's count exceeds the threshold from its own preceding days.

    Days without the code count as 0, back to the first failure of any code. They do not affect the sums,
    so no rows are generated for them.
    """
    keys = ("error_code", "date", "failure_category")
    counts = with_shuffle_reuse(
        with_date(classified).groupBy(*keys).agg(F.count("*").alias("daily_failures"))
    )
    window = (
        Window.partitionBy("error_code")
        .orderBy(unix_date("date"))
        .rangeBetween(-baseline_days, -1)
    )
    days = least(datediff("date", "first_date"), lit(baseline_days))
    threshold = _RollingThreshold(window, when(days >= _MIN_BASELINE_DAYS, days), sigma)
    return (
        with_summary(counts, counts.agg(F.min("date").alias("first_date")))
        .select(
            *counts.columns,
            threshold.mean().alias("baseline_avg"),
            threshold.upper().alias("upper_bound"),
            threshold.is_exceeded().alias("is_spike"),
        )
        .filter(col("is_spike") & (col("daily_failures") >= min_failures))
        .drop("is_spike")
    )


class _RollingThreshold:
    """The mean plus ``sigma`` sample standard deviations of ``daily_failures`` over a window spanning ``days``.

    Small counts often equal the threshold exactly, so the comparison uses exact sums and avoids the square root.
    """

    def __init__(self, window: WindowSpec, days: Column, sigma: float):
        self.days = days
        self.sigma = sigma
        self.count = to_wide_decimal("daily_failures")
        self.sum = coalesce(F.sum(self.count).over(window), lit(0))
        sum_of_squares = coalesce(F.sum(self.count * self.count).over(window), lit(0))
        self.variation = (sum_of_squares * days - self.sum * self.sum).cast("double")

    def mean(self) -> Column:
        return self.sum.cast("double") / self.days

    def upper(self) -> Column:
        variance = self.variation / greatest(self.days * (self.days - 1), lit(1))
        return self.mean() + sqrt(variance) * self.sigma

    def is_exceeded(self) -> Column:
        excess = (self.count * self.days - self.sum).cast("double")
        exceeds_sigma = (
            excess * excess * (self.days - 1)
            > self.variation * self.days * self.sigma**2
        )
        return ((excess > 0) & (exceeds_sigma | (self.variation == 0))).eqNullSafe(True)
