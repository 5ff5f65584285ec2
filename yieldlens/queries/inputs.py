"""Input loaders and output directory resolution shared by the built-in jobs."""

from pyspark.sql import DataFrame, SparkSession

from yieldlens.operators.cleaning import clean_logs
from yieldlens.operators.errors import classify_failures, extract_failures
from yieldlens.operators.rates import bin_readings
from yieldlens.sources.parquet import read_table
from yieldlens.storage.scratch import materialize, new_scratch_path


def load_raw_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw archive from the ``test_logs`` table."""
    return read_table(spark, data_dir, "test_logs")


def load_clean_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archive, applying the cleaning rules on read."""
    return clean_logs(load_raw_log(spark, data_dir))


def materialize_clean_log(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Materialize selected columns of the clean archive for jobs that scan them more than once."""
    return materialize(load_clean_log(spark, data_dir).select(*columns))


def load_binned_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the clean archive with a bin column for each reading."""
    return bin_readings(load_clean_log(spark, data_dir))


def taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the lookup table that maps error codes to failure categories."""
    return read_table(spark, data_dir, "error_taxonomy")


def load_classified_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archive's failed runs with their failure category."""
    return classify_failures(
        extract_failures(load_clean_log(spark, data_dir)), taxonomy(spark, data_dir)
    )


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise a new scratch path."""
    return output_dir or new_scratch_path(spark, "output")
