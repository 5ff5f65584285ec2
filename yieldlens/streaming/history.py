"""History of the runs a stream has processed, partitioned so that a micro-batch reads only the relevant ones."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, unix_date, xxhash64

from yieldlens.operators.joins import join_lookup
from yieldlens.storage.tables import AppendTable

_NUM_KEY_BUCKETS = 256


def epoch_day() -> Column:
    """Return the run date as days since the Unix epoch."""
    return unix_date(col("ts").cast("date"))


class RunHistory:
    """An append-only table partitioned by ``day``, with files sorted by a hash bucket of the ``keys``.

    The ``cell`` column identifies a (day, bucket) pair. Lookups prune partitions by day, and Parquet's indexes skip
    most non-matching cells within them. The number of cells grows only with the number of days.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        self.table = AppendTable(
            spark, path, f"{schema}, cell bigint, day int", partition_by="day"
        )
        self.keys = list(keys)

    def append(self, runs: DataFrame, commit: int) -> DataFrame:
        """Write ``runs`` as the given commit and return the written rows, including their ``day``."""
        bucketed_df = runs.withColumn("day", epoch_day()).withColumn(
            "cell", self._cell()
        )
        return self.table.append(
            bucketed_df.hint("rebalance", "day").sortWithinPartitions("day", "cell"),
            commit,
        )

    def lookup(self, key_days: DataFrame, before: int) -> DataFrame:
        """Return the runs written before commit ``before`` that match ``key_days``.

        ``key_days`` must be a materialized table of distinct combinations of the keys and ``day``.
        """
        cells = [cell for (cell,) in key_days.select(self._cell()).distinct().collect()]
        runs = self.table.read(
            before=before, partitions={cell // _NUM_KEY_BUCKETS for cell in cells}
        )
        candidates_df = runs.filter(f"cell IN ({', '.join(map(str, cells)) or 'NULL'})")
        return join_lookup(candidates_df, key_days, [*self.keys, "day"], "left_semi")

    def _cell(self) -> Column:
        return col("day").cast("bigint") * _NUM_KEY_BUCKETS + pmod(
            xxhash64(*self.keys), lit(_NUM_KEY_BUCKETS)
        )
