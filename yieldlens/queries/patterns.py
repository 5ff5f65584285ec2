"""Jobs that compute failure rates and relate them to test conditions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from yieldlens.defaults import BIN_EDGES
from yieldlens.operators import correlation, distributions, rates, segments
from yieldlens.plans.analysis import Analysis
from yieldlens.queries.inputs import load_binned_log, load_clean_log, resolve_output_dir
from yieldlens.schema import READING_COLUMNS
from yieldlens.sources.parquet import read_table
from yieldlens.storage.results import write_tables
from yieldlens.storage.scratch import temporary_tables

QUANTITY_EDGES = (0, 10, 20, 30, 40, 50)


@temporary_tables()
def pattern_analysis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the failure rates along five dimensions and the correlations, and return the rates."""
    log = load_clean_log(spark, data_dir).select(
        "batch_id", "test_name", "result", *READING_COLUMNS
    )
    return write_tables(
        Analysis(log).pattern_tables(), resolve_output_dir(spark, output_dir)
    )["pattern_analysis"]


def bin_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each record with its temperature bin."""
    return rates.bin_column(
        load_clean_log(spark, data_dir), "temperature", BIN_EDGES["temperature"]
    )


def bin_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every record with the ranges of its temperature, voltage and duration."""
    return load_binned_log(spark, data_dir)


def failure_rate_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the failure rate per supplier and quantity bin, treating returned ``lineitem`` rows as failures."""
    shipments = rates.as_pass_fail(
        read_table(spark, data_dir, "lineitem"), col("l_returnflag") == "R"
    )
    return_rates = rates.failure_rate_by_bin(
        shipments, "l_quantity", QUANTITY_EDGES, by=["l_suppkey"]
    )
    return return_rates.select("l_suppkey", "bin_label", *rates.RATE_COLUMNS)


def failure_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give the failure rate in every range of temperature, voltage and duration, empty ones included."""
    return rates.failure_by_condition(load_binned_log(spark, data_dir))


def failure_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the failure rate per batch."""
    return rates.failure_by_batch(load_clean_log(spark, data_dir))


def failure_by_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the failure rate per test."""
    return rates.failure_by_test(load_clean_log(spark, data_dir))


def failure_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the failure percentage per test and batch for the heat map."""
    return rates.failure_matrix(load_clean_log(spark, data_dir))


def device_test_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the failure percentage per device and test."""
    return rates.device_test_rates(load_clean_log(spark, data_dir))


def rate_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for each test's per-device failure percentages."""
    return distributions.rate_distribution(load_clean_log(spark, data_dir))


def operating_window_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the temperature and voltage combinations at which each test has an elevated failure rate."""
    return rates.operating_window_grid(load_binned_log(spark, data_dir))


def high_risk_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find segments of test, batch and conditions with a higher failure rate than each of their parent segments."""
    return segments.high_risk_segments(load_binned_log(spark, data_dir))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each reading with failure and test the correlation for significance."""
    return correlation.feature_correlations(load_clean_log(spark, data_dir))


def correlated_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return temperature and every reading at least moderately correlated with failure, with the direction."""
    return correlation.correlated_features(feature_correlations(spark, data_dir))


def correlations_by_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each reading with failure within each test, to avoid confounding by the test mix."""
    return correlation.feature_correlations(
        load_clean_log(spark, data_dir), by=["test_name"]
    ).drop("p_value")
