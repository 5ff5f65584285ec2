"""File operations missing from Spark's API, for any Hadoop-compatible file system."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def join(base_path: str, *parts: str) -> str:
    """Join path components onto a base path or URI."""
    return "/".join([str(base_path).rstrip("/"), *parts])


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob pattern, or an empty list if there are none."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    )


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether the path or glob pattern matches an existing file or directory."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return bool(file_system.globStatus(path))


def require_input(spark: SparkSession, pattern: str) -> None:
    """Raise ``FileNotFoundError`` unless the input :func:`exists`."""
    if not exists(spark, pattern):
        raise FileNotFoundError(f"the input does not exist: {pattern}")


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether the path is a regular file."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.isFile(path)


def size(spark: SparkSession, location: str) -> int:
    """Return the total size in bytes of all files at or under the path."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.getContentSummary(path).getLength()


def input_files(df: DataFrame) -> DataFrame:
    """Return the ``uri`` of every input file of ``df``. The listing stays in the JVM regardless of its size."""
    spark = df.sparkSession
    listing = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    paths = spark._jsparkSession.createDataset(
        listing, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(paths.toDF(), spark).toDF("uri")


def make_temporary_folder(spark: SparkSession, location: str) -> None:
    """Create a directory, which must not already exist, and delete it when the application exits."""
    file_system, path = _create_new_folder(spark, location)
    file_system.deleteOnExit(path)


def make_removable_folder(spark: SparkSession, location: str) -> Callable[[], object]:
    """Create a directory, which must not already exist, and return a callback that deletes it."""
    file_system, path = _create_new_folder(spark, location)
    return lambda: file_system.delete(path, True)


def _create_new_folder(spark: SparkSession, location: str):
    file_system, path = _resolve_hadoop_path(spark, location)
    if file_system.exists(path):
        raise FileExistsError(location)
    file_system.mkdirs(path)
    return file_system, path


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
