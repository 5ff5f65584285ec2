"""Streaming aggregations over the live feed.

Each monitor is a stateful aggregation that emits only the groups updated by a micro-batch. There is no watermark,
so a record that arrives weeks late still updates its day or hour. Aggregation state stays small: the number of
groups grows with elapsed time or with the number of test batches, not with message volume.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, lit, window

from yieldlens.defaults import ERROR_TAXONOMY
from yieldlens.functions.outcomes import failure_rate_pct, is_failure
from yieldlens.functions.times import truncate_to_hour
from yieldlens.operators import anomalies
from yieldlens.operators.cleaning import clean_logs
from yieldlens.operators.errors import Taxonomy, classify_failures, extract_failures
from yieldlens.operators.trends import with_date
from yieldlens.streaming.jobs import FeedJob


class Monitor(FeedJob):
    """A feed job that upserts updated groups into a single table."""

    schema: str
    keys: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str, **kwargs):
        super().__init__(spark, folder, **kwargs)
        self.table = self.keyed_table(self.name, self.schema, *self.keys)

    def store(self, batch: DataFrame, commit: int) -> None:
        self.table.upsert(batch, commit)

    def read(self) -> DataFrame:
        return self.table.read()


class DailyRateMonitor(Monitor):
    """Tracks the failure rate per date and the number of records received more than 24 hours late."""

    name = "live_daily_rates"
    schema = "date date, total bigint, failures bigint, failure_rate_pct double, late_rows bigint"
    keys = ("date",)

    def transform(self, stream: DataFrame) -> DataFrame:
        is_late = col("received_at") > col("ts") + expr("INTERVAL 24 HOURS")
        runs = with_date(clean_logs(stream, self.rules)).withColumn("is_late", is_late)
        return (
            self.first_deliveries(runs, "date", "result", "is_late")
            .groupBy("date")
            .agg(
                count("*").alias("total"),
                count_if(is_failure()).alias("failures"),
                count_if("is_late").alias("late_rows"),
            )
            .withColumn("failure_rate_pct", failure_rate_pct())
        )


class TemperatureMonitor(Monitor):
    """Tracks hourly temperature and failures. An hour is flagged as hot if over half its runs exceed ``hot_above``."""

    name = "hourly_temperatures"
    schema = (
        "hour_start timestamp_ntz, total bigint, failures bigint, hot_runs bigint, hot_failures bigint, "
        "avg_temperature double, max_temperature double, is_hot boolean"
    )
    keys = ("hour_start",)

    def __init__(
        self, spark: SparkSession, folder: str, hot_above: float = 80.0, **kwargs
    ):
        super().__init__(spark, folder, **kwargs)
        self.hot_above = hot_above

    def transform(self, stream: DataFrame) -> DataFrame:
        is_hot_run = col("temperature") > self.hot_above
        return (
            self.first_deliveries(
                clean_logs(stream, self.rules), "ts", "result", "temperature"
            )
            .groupBy(truncate_to_hour(col("ts")).alias("hour_start"))
            .agg(
                count("*").alias("total"),
                count_if(is_failure()).alias("failures"),
                count_if(is_hot_run).alias("hot_runs"),
                count_if(is_hot_run & is_failure()).alias("hot_failures"),
                avg("temperature").alias("avg_temperature"),
                F.max("temperature").alias("max_temperature"),
            )
            .withColumn("is_hot", col("hot_runs") * 2 > col("total"))
        )


class CategoryMonitor(Monitor):
    """Counts failures per category over a sliding window (24 hours by default) to reveal growing failure modes."""

    name = "category_windows"
    schema = (
        "window_start timestamp_ntz, window_end timestamp_ntz, failure_category string, failures bigint, "
        "avg_temperature double, avg_voltage double"
    )
    keys = ("window_start", "failure_category")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        taxonomy: Taxonomy = ERROR_TAXONOMY,
        window_duration: str = "24 hours",
        slide_duration: str = "6 hours",
        **kwargs,
    ):
        super().__init__(spark, folder, **kwargs)
        self.taxonomy = taxonomy
        self.window = window("ts", window_duration, slide_duration)

    def transform(self, stream: DataFrame) -> DataFrame:
        failures = classify_failures(
            extract_failures(clean_logs(stream, self.rules)), self.taxonomy
        )
        return (
            self.first_deliveries(
                failures, "ts", "failure_category", "temperature", "voltage"
            )
            .groupBy(self.window, "failure_category")
            .agg(
                count("*").alias("failures"),
                avg("temperature").alias("avg_temperature"),
                avg("voltage").alias("avg_voltage"),
            )
            .withColumns(
                {"window_start": col("window.start"), "window_end": col("window.end")}
            )
        )


class BatchMonitor(Monitor):
    """Scores the batches under test against a baseline from ``archive``, a clean log or its pre-aggregated counts.

    A batch is flagged only once it has at least ``min_runs`` runs. Its score is recomputed whenever new runs arrive.
    """

    name = "live_batch_scores"
    schema = (
        "batch_id string, total bigint, failures bigint, failure_rate double, z_score double, "
        "is_anomaly boolean"
    )
    keys = ("batch_id",)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        archive: DataFrame,
        threshold: float = anomalies.BATCH_THRESHOLD,
        min_runs: int = 10,
        **kwargs,
    ):
        super().__init__(spark, folder, **kwargs)
        self.archive = archive
        self.threshold = threshold
        self.min_runs = min_runs

    def transform(self, stream: DataFrame) -> DataFrame:
        baseline = anomalies.compute_baseline_stats(
            anomalies.failure_fractions(self.archive, "batch_id"), "failure_rate"
        )
        runs = self.first_deliveries(
            clean_logs(stream, self.rules), "batch_id", "result"
        )
        return (
            anomalies.failure_fractions(runs, "batch_id")
            .withColumns(
                {
                    name: lit(v).cast("double")
                    for name, v in baseline.first().asDict().items()
                }
            )
            .transform(
                anomalies.score_against_baseline,
                "failure_rate",
                self.threshold,
                "is_anomaly",
            )
            .withColumn(
                "is_anomaly", col("is_anomaly") & (col("total") >= self.min_runs)
            )
        )
