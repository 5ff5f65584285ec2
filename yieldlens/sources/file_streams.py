"""Reader options shared by all streaming file sources."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

# Split a large backlog into micro-batches of this size so that little work is lost if the query stops.
MAX_BYTES_PER_BATCH = 64 << 30

# By default Spark ignores files more than a week older than the newest one, which could skip a restored backlog.
_UNLIMITED_FILE_AGE = "36500d"


def file_stream_reader(
    spark: SparkSession, max_bytes_per_batch: int
) -> DataStreamReader:
    """Return a stream reader that processes every file once. Each micro-batch contains at least one file."""
    return spark.readStream.options(
        maxFileAge=_UNLIMITED_FILE_AGE, maxBytesPerTrigger=max_bytes_per_batch
    )
