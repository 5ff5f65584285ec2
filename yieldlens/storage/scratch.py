"""Scratch storage for intermediate data that must survive executor loss.

Data is written under the shared directory set by ``spark.checkpoint.dir``, in a per-application subdirectory
that is deleted when the application exits.
"""

import tempfile
import threading
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from yieldlens.storage import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_fallback_checkpoint_dirs: dict[tuple[str, str], str] = {}
_lock = threading.Lock()
_open_scopes: ContextVar[tuple[ExitStack, ...]] = ContextVar("open_scopes", default=())


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that is accessible to all executors."""
    checkpoint_dir = get_checkpoint_dir(spark)
    key = (spark.sparkContext.applicationId, checkpoint_dir)
    with _lock:
        if key not in _fallback_checkpoint_dirs:
            app_dir = files.join(checkpoint_dir, f"yieldlens-{uuid4().hex}")
            files.make_temporary_folder(spark, app_dir)
            _fallback_checkpoint_dirs[key] = app_dir
    return files.join(_fallback_checkpoint_dirs[key], f"{prefix}-{uuid4().hex}")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to the system temp directory in local mode only."""
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if spark.sparkContext.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can read and write"
    )


def materialize(df: DataFrame, outlive: bool = False) -> DataFrame:
    """Eagerly write ``df`` to a scratch table and return a DataFrame that reads it back.

    This truncates the lineage and gives the planner accurate size statistics, so a join broadcasts the table if it
    is under ``spark.sql.autoBroadcastJoinThreshold`` and shuffles it otherwise. The table is deleted when the
    innermost :func:`temporary_tables` block exits. Set ``outlive`` to keep a block's result for the enclosing scope.
    """
    path = new_scratch_path(df.sparkSession, "table")
    if scopes := _open_scopes.get()[: -1 if outlive else None]:
        scopes[-1].callback(files.make_removable_folder(df.sparkSession, path))
    df.write.parquet(path, mode="append")
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables() -> Iterator[None]:
    """On exit, delete the tables that :func:`materialize` wrote inside this block."""
    with ExitStack() as scope:
        scope.callback(
            _open_scopes.reset, _open_scopes.set((*_open_scopes.get(), scope))
        )
        yield


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for reuse across actions and unpersist it on exit. Lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
