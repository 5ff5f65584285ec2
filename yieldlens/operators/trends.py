"""Trends in failure rates and test conditions over time.

Window functions run over daily or weekly aggregates, so partition size is bounded by the date range, not the log size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    inline_outer,
    lit,
    rint,
    sqrt,
    try_divide,
    unix_date,
    var_pop,
    weekofyear,
    when,
)

from yieldlens.functions.numeric import to_wide_decimal, to_hundredths, round_half_even
from yieldlens.functions.times import SECONDS_PER_HOUR, iso_year, epoch_period
from yieldlens.operators.ordering import SLICE_COLUMN, add_row_numbers
from yieldlens.operators.rates import failure_rate_by, aggregate_failure_counts
from yieldlens.operators.reshaping import build_feature_structs, where_present
from yieldlens.schema import ROLLUP_VALUE, READING_COLUMNS
from yieldlens.storage.scratch import materialize

# Sort by timestamp. The other columns are tiebreakers that make the order deterministic.
CHRONOLOGICAL_ORDER = (
    "ts",
    "device_id",
    "test_name",
    "batch_id",
    "voltage",
    "temperature",
    "frequency",
    "result",
    "error_code",
    "execution_time",
)

_SECONDS_PER_YEAR = 365 * 24 * SECONDS_PER_HOUR


def with_date(runs: DataFrame) -> DataFrame:
    """Add the calendar ``date`` of each run to a log. A daily counts table is returned unchanged."""
    return (
        runs.withColumn("date", col("ts").cast("date"))
        if "ts" in runs.columns
        else runs
    )


def with_week(runs: DataFrame) -> DataFrame:
    """Add the ISO ``year`` and ISO ``week`` to a log or a daily counts table."""
    return with_date(runs).withColumns(
        {"year": iso_year(col("date")), "week": weekofyear("date")}
    )


def chronological_log(log: DataFrame, max_rows_per_task: int = 20_000_000) -> DataFrame:
    """Add ``row_no``, a zero-based row number in chronological order across the whole log.

    The log is materialized once and numbered in time slices. Slices span an hour, or less if an hour would hold
    more than a tenth of ``max_rows_per_task``, assuming the runs are spread evenly over a year.
    """
    materialized = materialize(log)
    target_slice_seconds = (
        _SECONDS_PER_YEAR * max_rows_per_task // (10 * max(materialized.count(), 1))
    )
    time_slice = epoch_period(
        col("ts"), min(max(target_slice_seconds, 1), SECONDS_PER_HOUR)
    )
    return add_row_numbers(
        materialized.withColumn(SLICE_COLUMN, time_slice),
        CHRONOLOGICAL_ORDER,
        max_rows_per_task,
    )


def earliest_runs(log: DataFrame, n: int = 10) -> DataFrame:
    """Return the first ``n`` records in chronological order, to preview the log without a full sort."""
    return log.orderBy(*CHRONOLOGICAL_ORDER).limit(n)


def daily_failure_rate(runs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the failure rate per calendar date. Dates without runs are omitted."""
    return failure_rate_by(with_date(runs), *by, "date")


def rolling_failure_rate(
    daily: DataFrame, windows: Sequence[int] = (7, 14), by: Sequence[str] = ()
) -> DataFrame:
    """Add ``rolling_<n>d_pct``, the unweighted mean of the reported rates over the last n *observed* dates."""
    rolling_means = {}
    for days in windows:
        window = Window.partitionBy(*by).orderBy("date").rowsBetween(1 - days, 0)
        mean = avg(to_hundredths(col("failure_rate_pct"))).over(window)
        rolling_means[f"rolling_{days}d_pct"] = rint(mean) / 100
    return daily.withColumns(rolling_means)


def weekly_failure_rate(runs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the failure rate per ISO year and week."""
    return failure_rate_by(
        with_week(aggregate_failure_counts(with_date(runs), *by, "date")),
        *by,
        "year",
        "week",
    )


def weekly_rate_by_test(runs: DataFrame, by_year: bool = False) -> DataFrame:
    """Compute each test's failure rate per ISO week number. Years are combined unless ``by_year`` is set."""
    daily_counts = with_week(
        aggregate_failure_counts(with_date(runs), "test_name", "date")
    )
    return failure_rate_by(
        daily_counts, "test_name", *(["year", "week"] if by_year else ["week"])
    )


def rising_failure_tests(runs: DataFrame, critical_z: float = 1.96) -> DataFrame:
    """Classify the failure rate trend as rising, falling or flat, per test and overall (test name ``''``).

    The slope is that of the least-squares fit to the individual runs, and ``z_score`` is the
    Cochran-Armitage trend statistic. Both are computed from exact sums over the daily counts.
    """
    epoch_day = to_wide_decimal(unix_date("date"))
    sums = (
        aggregate_failure_counts(with_date(runs), "test_name", "date")
        .withColumn("test_name", explode(array("test_name", lit(ROLLUP_VALUE))))
        .transform(where_present, "test_name")
        .groupBy("test_name")
        .agg(
            F.sum("total").alias("total"),
            F.sum("failures").alias("failures"),
            F.sum(epoch_day * col("total")).alias("days"),
            F.sum(epoch_day * epoch_day * col("total")).alias("squared_days"),
            F.sum(epoch_day * col("failures")).alias("failure_days"),
        )
    )
    n = to_wide_decimal("total")
    failures = to_wide_decimal("failures")
    day_sum = col("days")
    scaled_covariance = (n * col("failure_days") - day_sum * failures).cast("double")
    scaled_day_variance = (n * col("squared_days") - day_sum * day_sum).cast("double")
    scaled_outcome_variance = (failures * (n - failures)).cast("double")
    z = try_divide(
        scaled_covariance, sqrt(scaled_day_variance * scaled_outcome_variance)
    ) * sqrt("total")
    direction = (
        when(z > critical_z, "rising")
        .when(z < -critical_z, "falling")
        .otherwise("flat")
    )
    return sums.select(
        "test_name",
        "total",
        "failures",
        (try_divide(scaled_covariance, scaled_day_variance) * 100).alias(
            "slope_pct_per_day"
        ),
        round_half_even(z, 3).alias("z_score"),
        direction.alias("direction"),
    )


def reading_drift(
    log: DataFrame,
    features: Sequence[str] = READING_COLUMNS,
    max_shift: float = 0.25,
    min_rows: int = 10,
) -> DataFrame:
    """Measure the drift of each week's mean reading from the test's overall mean, in standard deviations.

    Each test's mean and standard deviation are pooled from its weekly statistics, so the log is scanned once.
    """

    def build_aggregates(feature: str) -> dict[str, Column]:
        return {
            "mean_value": avg(feature),
            "variance": var_pop(feature),
            "lowest": F.min(feature),
            "highest": F.max(feature),
        }

    weekly_stats = (
        with_week(where_present(log, "test_name"))
        .groupBy("test_name", "year", "week")
        .agg(
            count("*").alias("n"),
            build_feature_structs(features, build_aggregates).alias("features"),
        )
        .select("test_name", "year", "week", "n", inline_outer("features"))
    )
    test_window = Window.partitionBy("test_name", "feature")
    n, offset = col("n"), col("offset")
    overall_mean = F.sum(n * col("mean_value")).over(test_window) / F.sum(n).over(
        test_window
    )
    sum_of_squares = F.sum(n * (col("variance") + offset * offset)).over(test_window)
    stddev = sqrt(try_divide(sum_of_squares, F.sum(n).over(test_window) - 1))
    has_variance = F.min("lowest").over(test_window) < F.max("highest").over(
        test_window
    )
    return (
        weekly_stats.withColumn("offset", col("mean_value") - overall_mean)
        .withColumn("shift", when(has_variance, try_divide(offset, stddev)))
        .select(
            "test_name",
            "feature",
            "year",
            "week",
            "n",
            "mean_value",
            round_half_even(col("shift"), 3).alias("shift"),
            ((n >= min_rows) & (F.abs("shift") > max_shift))
            .eqNullSafe(True)
            .alias("is_drift"),
        )
    )
