"""Read Parquet tables from a data directory. ``<name>.parquet`` may be a single file or a directory of files."""

from pyspark.sql import DataFrame, SparkSession

from yieldlens.sources.file_streams import MAX_BYTES_PER_BATCH, file_stream_reader
from yieldlens.storage import files


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read the Parquet table at ``path``, raising ``FileNotFoundError`` if it does not exist."""
    files.require_input(spark, path)
    return spark.read.parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the current contents of the named table as a batch DataFrame."""
    return read_parquet(spark, files.join(data_dir, f"{name}.parquet"))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: str,
    max_bytes_per_batch: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Read the named table as a stream that processes each file once, including files that arrive later."""
    path = files.join(data_dir, f"{name}.parquet")
    files.require_input(spark, path)
    if files.is_file(spark, path):
        # The streaming file source only accepts directories and globs, so match the single file with a glob.
        path = files.join(data_dir, f"{{{name}.parquet}}")
    return file_stream_reader(spark, max_bytes_per_batch).schema(schema).parquet(path)
