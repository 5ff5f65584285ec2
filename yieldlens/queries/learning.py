"""Jobs that train models on the archive and, in some cases, score the live feed."""

from pyspark.sql import DataFrame, SparkSession

from yieldlens.models import clusters, forecast, odds, thresholds
from yieldlens.models.categories import CategoryModel
from yieldlens.models.risk import RiskModel
from yieldlens.operators.cleaning import clean_logs
from yieldlens.operators.errors import classify_failures, extract_failures
from yieldlens.queries.inputs import load_classified_failures, load_clean_log, taxonomy
from yieldlens.sources.parquet import read_table


def failure_odds_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each test's log-odds of failure on its standardised temperature, voltage and frequency."""
    return odds.failure_odds_model(load_clean_log(spark, data_dir))


def failure_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each feed run's failure probability with a model trained on the archive's tests and conditions."""
    scored_df = RiskModel.fit(load_clean_log(spark, data_dir)).score(
        _load_clean_feed(spark, data_dir)
    )
    return scored_df.select("message_id", "test_name", "result", "risk").distinct()


def suggest_failure_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each feed failure's category from its test and readings, alongside its error code's category."""
    failures_df = classify_failures(
        extract_failures(_load_clean_feed(spark, data_dir)), taxonomy(spark, data_dir)
    )
    predictions_df = CategoryModel.fit(
        load_classified_failures(spark, data_dir)
    ).suggest(failures_df)
    return predictions_df.select(
        "message_id", "failure_category", "suggested_category"
    ).distinct()


def temperature_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the temperature threshold that best separates low and high failure rates for each test."""
    return thresholds.temperature_threshold(load_clean_log(spark, data_dir))


def failure_condition_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn up to eight decision rules on test conditions that separate high-risk from low-risk runs."""
    return thresholds.failure_condition_rules(load_clean_log(spark, data_dir))


def failure_mode_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the failures into four clusters by test conditions."""
    return clusters.failure_mode_clusters(load_clean_log(spark, data_dir))


def failure_rate_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each test's failure rate for the log's last two weeks, training on the earlier data."""
    return forecast.failure_rate_forecast(load_clean_log(spark, data_dir))


def _load_clean_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the clean feed, including redelivered messages. Callers deduplicate after scoring, when rows are narrow."""
    return clean_logs(read_table(spark, data_dir, "log_feed"))
