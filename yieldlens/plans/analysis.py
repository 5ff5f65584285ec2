"""Build the result tables for a clean log from shared aggregates that are each computed once."""

import threading
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from yieldlens.defaults import BIN_EDGES, ERROR_TAXONOMY
from yieldlens.operators import (
    anomalies,
    correlation,
    errors,
    findings,
    rates,
    spikes,
    trends,
)
from yieldlens.plans.overview import compute_overview
from yieldlens.storage.results import run_concurrently
from yieldlens.storage.scratch import materialize

Tables = dict[str, DataFrame]

# Analysis properties used by both the dashboard and the report.
SUMMARIES = (
    "error_summary",
    "category_summary",
    "batch_test_counts",
    "daily_test_counts",
    "condition_rates",
    "correlations",
)


class Analysis:
    """Error, pattern, anomaly and trend analysis of a clean log.

    The properties are intermediate results shared by several tables, charts and report sections. Those that
    scan ``log`` are materialized on first use. The counts and correlations share a single scan, which is all that
    the pattern tables, trend tables and key findings need. For the other results, ``log`` should be materialized
    so that each scan benefits from column pruning.
    """

    def __init__(self, log: DataFrame, taxonomy: errors.Taxonomy = ERROR_TAXONOMY):
        self.log = log
        self.taxonomy = taxonomy
        self._overview: Tables = {}
        self._overview_lock = threading.Lock()

    def prepare(self, *names: str) -> "Analysis":
        """Materialize the named properties concurrently, reusing any that are already cached."""
        run_concurrently(
            self.log.sparkSession,
            {name: partial(getattr, self, name) for name in names},
        )
        return self

    @property
    def failures(self) -> DataFrame:
        """Failed runs with their failure category."""
        return errors.classify_failures(
            errors.extract_failures(self.log), self.taxonomy
        )

    @cached_property
    def error_summary(self) -> DataFrame:
        """Failures aggregated by error code and test."""
        return materialize(errors.error_summary(self.failures))

    @cached_property
    def category_summary(self) -> DataFrame:
        """Failures aggregated by category."""
        return materialize(errors.category_summary(self.failures))

    @cached_property
    def batch_test_counts(self) -> DataFrame:
        """Run and failure counts by batch and test, used for all per-batch and per-test rates."""
        return self._from_overview("batches")

    @cached_property
    def device_scores(self) -> DataFrame:
        """Z-score of each device that meets the minimum run count."""
        return materialize(anomalies.outlier_devices(self.log))

    @cached_property
    def daily_test_counts(self) -> DataFrame:
        """Run and failure counts by date and test, used for all daily and weekly time series."""
        return self._from_overview("days")

    @cached_property
    def condition_rates(self) -> DataFrame:
        """Failure rate per bin of each reading."""
        return materialize(rates.failure_by_condition(self._from_overview("ranges")))

    @cached_property
    def correlations(self) -> DataFrame:
        """Correlation between each reading and failure."""
        return materialize(
            correlation.describe_correlations(self._from_overview("coefficients"))
        )

    @cached_property
    def patterns(self) -> DataFrame:
        """Failure rates by batch, by test and by each of the three binned readings."""
        return rates.failure_patterns(self.batch_test_counts, self.condition_rates)

    @cached_property
    def batch_scores(self) -> DataFrame:
        """Z-score of each batch."""
        return anomalies.anomalous_batches(self.batch_test_counts)

    @cached_property
    def batch_comparison(self) -> DataFrame:
        """Failure rate of each batch compared with the pooled rate."""
        return findings.batch_comparison(self.batch_test_counts)

    @cached_property
    def daily_trend(self) -> DataFrame:
        """Daily failure rates with their rolling averages."""
        return trends.rolling_failure_rate(
            trends.daily_failure_rate(self.daily_test_counts)
        )

    @cached_property
    def spike_series(self) -> DataFrame:
        """Daily failure counts with their rolling bounds for each window size."""
        return spikes.error_spikes(self.daily_test_counts)

    def spikes_at(self, window_days: int = spikes.ALERT_WINDOW_DAYS) -> DataFrame:
        """Return the spike series for the given window size."""
        return self.spike_series.filter(col("window_days") == window_days)

    def error_tables(self) -> Tables:
        """Return the classified failures and their error and category summaries."""
        self.prepare("error_summary", "category_summary")
        return {
            "error_analysis": self.failures,
            "error_summary": self.error_summary,
            "category_summary": self.category_summary,
        }

    def pattern_tables(self) -> Tables:
        """Return the five failure rate tables, their union and the feature correlations."""
        self.prepare("batch_test_counts", "condition_rates", "correlations")
        rates_by_feature = {
            f"failure_by_{feature}": self.condition_rates.filter(
                col("feature") == feature
            )
            for feature in BIN_EDGES
        }
        return {
            "pattern_analysis": self.patterns,
            "failure_by_batch": rates.failure_by_batch(self.batch_test_counts),
            "failure_by_test": rates.failure_by_test(self.batch_test_counts),
            **rates_by_feature,
            "feature_correlations": self.correlations,
        }

    def anomaly_tables(self) -> Tables:
        """Return the scores and flagged rows of the three anomaly detectors, plus a combined anomaly table."""
        self.prepare("batch_test_counts", "device_scores", "daily_test_counts")
        batches_df = self.batch_scores
        devices_df = self.device_scores
        spikes_df = self.spikes_at()
        return {
            "anomaly_analysis": anomalies.combine_flagged_anomalies(
                batches_df, devices_df, spikes_df
            ),
            "anomalous_batches": batches_df,
            "flagged_batches": batches_df.filter("is_anomaly"),
            "outlier_devices": devices_df,
            "flagged_devices": devices_df.filter("is_outlier"),
            "error_spikes": self.spike_series,
            "spike_days": spikes_df.filter("is_spike"),
        }

    def trend_tables(self) -> Tables:
        """Return the daily, rolling and weekly failure rates and the batch comparison."""
        self.prepare("batch_test_counts", "daily_test_counts")
        return {
            "trend_analysis": self.daily_trend,
            "weekly_failure_rate": trends.weekly_failure_rate(self.daily_test_counts),
            "weekly_rate_by_test": trends.weekly_rate_by_test(self.daily_test_counts),
            "batch_comparison": self.batch_comparison,
        }

    def tables(self) -> Tables:
        """Return all error, pattern, anomaly and trend tables."""
        self.prepare(*SUMMARIES, "device_scores")
        return {
            **self.error_tables(),
            **self.pattern_tables(),
            **self.anomaly_tables(),
            **self.trend_tables(),
        }

    def _from_overview(self, name: str) -> DataFrame:
        with self._overview_lock:
            self._overview = self._overview or compute_overview(self.log)
        return self._overview[name]


def analyze(log: DataFrame, taxonomy: errors.Taxonomy = ERROR_TAXONOMY) -> Tables:
    """Return all result tables keyed by name, materializing the clean log to avoid recomputing it."""
    return Analysis(materialize(log), taxonomy).tables()
