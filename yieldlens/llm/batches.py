"""Helpers for running vectorized code over a task's Arrow batches in bounded-size chunks."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

# Target bytes of text per chunk. Intermediate arrays use about 20x as much memory.
RUN_BYTES = 1 << 20

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_BATCH_BYTES = 3 << 20


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap the session's Arrow batch size at a few megabytes unless it is already configured, and return ``df``.

    Spark's default lets a batch of texts reach 64 MB, and each task holds several off-heap copies of it.
    """
    if df.sparkSession.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_CONF_KEY, _MAX_BATCH_BYTES)
    return df


def text_or_empty(column: str) -> Column:
    """Return the column as valid UTF-8, replacing null with an empty string."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def runs(sizes: pa.Array, target_size: int) -> Iterator[slice]:
    """Return slices of consecutive rows whose sizes sum to about ``target_size``. Rows are never split."""
    end_offsets = np.cumsum(sizes.fill_null(0).to_numpy() + 1, dtype=np.int64)
    total = int(end_offsets.max(initial=1))
    chunk_ids = (end_offsets - 1) * max(round(total / target_size), 1) // total
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(),
        len(end_offsets),
    ]
    return (slice(start, end) for start, end in pairwise(boundaries) if end > start)


def iter_text_chunks(texts: pa.Array, target_bytes: int = RUN_BYTES) -> Iterator[slice]:
    """Return row slices covering about ``target_bytes`` of text each. See :func:`runs`."""
    return runs(pc.binary_length(texts), target_bytes)


def map_texts(
    func: Callable[[pa.Array], pa.Array], result_type: str, text_col: str
) -> Column:
    """Apply ``func`` to a text column in chunks, producing one value per row. Nulls are passed as empty strings."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in iter_text_chunks(texts)]
        )

    # Mark as nondeterministic so the optimizer does not evaluate the UDF again for a filter on its result.
    return arrow_udf(apply, result_type).asNondeterministic()(text_or_empty(text_col))


def bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts, and their start offsets followed by the total length."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_texts(
    texts: pa.Array, is_boundary: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> pa.ListArray:
    """Split each text between adjacent bytes where ``is_boundary`` is true. No bytes are dropped or copied."""
    data, offsets = bytes_and_offsets(texts)
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = is_boundary(data[:-1], data[1:])
    is_start[offsets] = True
    starts = np.flatnonzero(is_start).astype(np.int32)
    parts = pa.StringArray.from_buffers(
        len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data)
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(starts, offsets).astype(np.int32), parts
    )


def to_list_array(
    values: np.ndarray | pa.Array, lengths: np.ndarray | Sequence[int]
) -> pa.ListArray:
    """Group flat values into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one list per row."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def as_numpy(values: pa.Array) -> np.ndarray:
    """Convert an Arrow array to NumPy, copying only if its memory layout requires it."""
    return values.to_numpy(zero_copy_only=False)


def map_group_batches(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Call ``func`` on batches of complete groups, passing the group start offsets followed by the batch length.

    Unlike ``applyInArrow``, this has no per-group call overhead, which matters when most groups have two rows.
    Keys must be non-null, and the caller is responsible for bounding the group size.
    """

    def group_offsets(batch: pa.RecordBatch) -> np.ndarray:
        key_changed = np.any(
            [as_numpy(pc.not_equal(batch[key][1:], batch[key][:-1])) for key in keys],
            axis=0,
        )
        return np.flatnonzero(np.concatenate([[True], key_changed, [True]]))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending: list[pa.RecordBatch] = []
        for batch in filter(len, batches):
            # Only the last group in a batch can continue into the next batch.
            previous_row = [part[-1:] for part in pending[-1:]]
            last_start = group_offsets(
                pa.concat_batches(
                    [part.select(keys) for part in (*previous_row, batch)]
                )
            )[-2]
            if last_start:
                complete_groups = pa.concat_batches(
                    [*pending, batch[: last_start - len(previous_row)]]
                )
                pending, batch = [], batch[last_start - len(previous_row) :]
                yield from func(complete_groups, group_offsets(complete_groups))
            pending.append(batch)
        if pending:
            complete_groups = pa.concat_batches(pending)
            yield from func(complete_groups, group_offsets(complete_groups))

    return (
        limit_arrow_batch_size(df)
        .repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(process_partition, schema)
    )
