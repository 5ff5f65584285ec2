"""Forecast each test's daily failure rate."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    desc,
    explode,
    greatest,
    percentile,
    row_number,
    sqrt,
    when,
)

from yieldlens.functions.numeric import percentage
from yieldlens.functions.outcomes import failure_fraction
from yieldlens.functions.times import dates_between
from yieldlens.operators.rates import aggregate_failure_counts
from yieldlens.operators.reshaping import where_present, with_summary
from yieldlens.operators.trends import with_date
from yieldlens.storage.scratch import materialize

# An incident is a day whose failure rate across all tests is more than twice the centered rolling median, by a
# statistically significant margin. An increase lasting three days shifts the median and is not flagged.
_INCIDENT_FACTOR = 2
_INCIDENT_SIGMA = 4
_INCIDENT_WINDOW_DAYS = 2

# Nonzero so that a test that ran only during incidents still gets a forecast.
_INCIDENT_WEIGHT = 0.01


def current_failure_level(
    daily_df: DataFrame, half_life_days: float = 7.0
) -> DataFrame:
    """Compute each test's ``forecast_pct`` from materialized failure counts by date and test.

    The forecast is an exponentially weighted failure rate with a half-life of ``half_life_days`` observed dates.
    One-off incidents are heavily downweighted because they are poor predictors of the following days.
    """
    rolling_window = Window.orderBy("date").rowsBetween(
        -_INCIDENT_WINDOW_DAYS, _INCIDENT_WINDOW_DAYS
    )
    expected = percentile(failure_fraction(), 0.5).over(rolling_window) * col("total")
    threshold = greatest(
        expected * _INCIDENT_FACTOR, expected + sqrt(expected + 1) * _INCIDENT_SIGMA
    )
    flags_df = aggregate_failure_counts(daily_df, "date").select(
        "date", (col("failures") > threshold).alias("is_incident")
    )

    age = row_number().over(Window.partitionBy("test_name").orderBy(desc("date"))) - 1
    weight = F.pow(0.5, age / half_life_days) * when(
        col("is_incident"), _INCIDENT_WEIGHT
    ).otherwise(1.0)
    weighted_sums = [F.sum(col(name) * col("weight")) for name in ("failures", "total")]
    return (
        where_present(daily_df, "test_name")
        .join(flags_df, "date")
        .withColumn("weight", weight)
        .groupBy("test_name")
        .agg(percentage(*weighted_sums).alias("forecast_pct"))
    )


def failure_rate_forecast(
    runs_df: DataFrame, horizon_days: int = 14, held_out_days: int = 14
) -> DataFrame:
    """Forecast each test's failure rate for ``horizon_days`` days, alongside the actual ``total`` and ``failures``.

    The last ``held_out_days`` days of the log are excluded from training, and the forecast starts on the first of
    them. With no holdout, it starts on the day after the log ends.
    """
    daily_df = materialize(
        aggregate_failure_counts(with_date(runs_df), "test_name", "date")
    )
    origin_df = daily_df.agg(date_add(F.max("date"), 1 - held_out_days).alias("origin"))
    history_df = (
        with_summary(daily_df, origin_df)
        .filter(col("date") < col("origin"))
        .drop("origin")
    )
    forecast_dates = dates_between(col("origin"), date_add("origin", horizon_days - 1))
    return (
        with_summary(current_failure_level(history_df), origin_df)
        .select("test_name", explode(forecast_dates).alias("date"), "forecast_pct")
        .join(daily_df, ["test_name", "date"], "left")
        .fillna(0, ["total", "failures"])
    )
