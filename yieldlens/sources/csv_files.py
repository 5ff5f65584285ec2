"""Read CSV exports from a file system, using the parsing rules of :mod:`yieldlens.sources.deliveries`.

A path may be a file, a glob pattern or a directory, which is read recursively. Compressed files are decompressed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    regexp_replace,
    replace,
    substring_index,
    url_decode,
    xxhash64,
)

from yieldlens.sources import deliveries
from yieldlens.sources.csv_lines import parse_lines
from yieldlens.sources.file_streams import MAX_BYTES_PER_BATCH, file_stream_reader
from yieldlens.storage import files
from yieldlens.storage.scratch import materialize

# Files up to this size are read whole by one task. Larger ones are read line by line in parallel, with the same result.
MAX_WHOLE_FILE_BYTES = 8 << 20

# File extensions that Spark decompresses. Compressed size is a poor estimate of uncompressed size.
_COMPRESSED_FILE_PATTERN = r"(?i)\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)\z"


def parse_csv_files(
    spark: SparkSession,
    path: str,
    max_whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
    extras: bool = False,
) -> DataFrame:
    """Parse CSV files of any size into the same rows as ``deliveries.parse_files``."""
    files.require_input(spark, path)
    is_compressed = col("_metadata.file_name").rlike(_COMPRESSED_FILE_PATTERN)
    read_by_line = (col("_metadata.file_size") > max_whole_file_bytes) | is_compressed
    whole_files = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)

    small_files = whole_files.filter(~read_by_line).select(
        *_delivery_columns(), col("value").alias("csv_text")
    )
    parsed = deliveries.parse_files(
        small_files.unionByName(_empty_file_deliveries(path, lines, is_compressed)),
        extras,
    )
    if lines.filter(read_by_line).isEmpty():
        return parsed
    return parsed.unionByName(
        parse_lines(_with_file_metadata(lines.filter(read_by_line)), extras)
    )


def read_csv_logs(
    spark: SparkSession, path: str, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Read the records of all accepted files into a raw log, with their ``file_name`` and any ``extra_columns``."""
    parsed = parse_csv_files(spark, path, extras=bool(extra_columns))
    return deliveries.select_raw_records(parsed, ["file_name"], extra_columns)


def stream_csv_lines(
    spark: SparkSession, path: str, max_bytes_per_batch: int = MAX_BYTES_PER_BATCH
) -> DataFrame:
    """Stream the lines of newly arriving files for ``parse_lines``. Files must be fully written when they appear."""
    files.require_input(spark, path)
    reader = file_stream_reader(spark, max_bytes_per_batch)
    return _with_file_metadata(
        reader.text(path, lineSep="\n", recursiveFileLookup=True)
    )


def _with_file_metadata(lines: DataFrame) -> DataFrame:
    split_start = col("_metadata.file_block_start").alias("split_start")
    return lines.select(*_delivery_columns(), split_start, col("value").alias("text"))


def _delivery_columns() -> list[Column]:
    uri = col("_metadata.file_path")
    modified_at = col("_metadata.file_modification_time")
    return _build_delivery_columns(uri, modified_at)


def _build_delivery_columns(uri: Column, modified_at: Column) -> list[Column]:
    # Escape plus signs: they are literal in a URI, but url_decode would turn them into spaces.
    encoded_name = replace(substring_index(uri, "/", -1), lit("+"), lit("%2B"))
    return [
        xxhash64(uri, modified_at).alias("file_id"),
        url_decode(encoded_name).alias("file_name"),
        modified_at.cast("timestamp_ntz").alias("received_at"),
    ]


def _empty_file_deliveries(
    path: str, lines: DataFrame, is_compressed: Column
) -> DataFrame:
    """Build deliveries for files that yield no rows: zero-byte files, which Spark skips, and empty compressed files."""
    uri = col("_metadata.file_path").alias("uri")
    binary_files = lines.sparkSession.read.load(
        path, format="binaryFile", recursiveFileLookup=True
    )
    non_empty_files = (
        binary_files.filter(~is_compressed)
        .select(uri)
        .union(lines.filter(is_compressed).select(uri).distinct())
    )
    location = regexp_replace("uri", r"\A\w+:/*", "").alias("location")
    empty_files = (
        files.input_files(lines)
        .select(location)
        .join(non_empty_files.select(location), "location", "left_anti")
    )
    return materialize(
        empty_files.select(
            *_build_delivery_columns(col("location"), lit(None)),
            lit("").alias("csv_text")
        )
    )
