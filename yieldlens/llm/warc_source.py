"""The ``warc`` data source for ``spark.read`` and ``df.write``, on any file system that PyArrow supports.

The reader returns one row per record, with the ``HEADER_COLUMNS``, ``content_length``, ``file``, ``headers`` (keyed
by lowercase name), ``http_head`` and ``payload``. A corrupt file raises an error that includes its path. Options:

- ``pushFilters``: if ``true``, filters on the header columns and ``content_length`` are pushed down and evaluated
  before a record's block is read. Spark 4.1 caches one set of pushed filters per loaded DataFrame and reuses it in
  later queries, so every query on that DataFrame must use the same filters. ``web_archive.read_warc`` ensures this.
- ``payload``: if ``false``, ``http_head`` and ``payload`` are omitted and no blocks are decoded.
- ``headerColumns``: additional header columns, e.g. ``ip=WARC-IP-Address,page=WARC-Page-ID``.
- ``partitionBytes``: target input size per partition, in bytes. Files are not splittable, because a record boundary
  cannot be distinguished from a payload that contains WARC headers.

The writer expects the columns ``headers``, ``http_head`` and ``payload``, and appends files to a directory. Options:

- ``fileBytes``: size in bytes at which a task rolls over to a new file.
- ``level``: gzip compression level.
"""

import io
import operator
import os
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession, datasource
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    Filter,
    InputPartition,
    WriterCommitMessage,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    BinaryType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from yieldlens.llm.warc_records import compress_record, read_records, split_http

# Standard WARC headers exposed as top-level columns.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "content_type": "Content-Type",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
}

_FILTER_OPERATORS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.In: lambda value, choices: value in choices
    or (None if None in choices else False),
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
}

_WRITTEN_COLUMNS = ("headers", "http_head", "payload")
_PARTITION_BYTES = 16 << 20
_FILE_BYTES = 128 << 20
# Estimated cost of opening a file, expressed as the equivalent number of bytes read.
_OPEN_COST_BYTES = 1 << 20
_BATCH_BYTES = 4 << 20
_ROW_OVERHEAD_BYTES = 2048


def register_warc(spark: SparkSession) -> None:
    """Register the ``warc`` format with the session and enable filter pushdown for Python data sources."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


class WarcDataSource(DataSource):
    """Data source for uncompressed or gzip-compressed WARC files."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> StructType:
        types = dict.fromkeys(self._header_columns(), StringType())
        types |= {
            "content_length": LongType(),
            "file": StringType(),
            "headers": MapType(StringType(), StringType()),
        }
        if self.options.get("payload", "true").lower() == "true":
            types |= {"http_head": BinaryType(), "payload": BinaryType()}
        return StructType(
            [StructField(name, data_type) for name, data_type in types.items()]
        )

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(
            self.options["path"],
            to_arrow_schema(schema),
            self._header_columns(),
            int(self.options.get("partitionBytes", _PARTITION_BYTES)),
            self.options.get("pushFilters", "false").lower() == "true",
        )

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError(
                "archives are only added to a folder; use the mode 'append'"
            )
        file_bytes = int(self.options.get("fileBytes", _FILE_BYTES))
        level = int(self.options.get("level", 3))
        return WarcWriter(
            self.options["path"], f"_staging-{uuid4().hex}", file_bytes, level
        )

    def _header_columns(self) -> dict[str, str]:
        extra = dict(
            entry.split("=", 1)
            for entry in self.options.get("headerColumns", "").split(",")
            if entry
        )
        return {
            column.strip(): header.strip().lower()
            for column, header in (HEADER_COLUMNS | extra).items()
        }


@dataclass
class WarcReader(DataSourceReader):
    """Bin-packs files into partitions and decodes blocks only for records that match the pushed filters."""

    path: str
    schema: pa.Schema
    header_columns: dict[str, str]
    partition_bytes: int
    takes_filters: bool
    pushed: Sequence[Filter] = ()

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        if not self.takes_filters:
            return filters
        self.pushed = [condition for condition in filters if self._test_for(condition)]
        return [condition for condition in filters if not self._test_for(condition)]

    def partitions(self) -> list[InputPartition]:
        file_groups, group_bytes = [[]], 0
        for file in sorted(
            _list_archive_files(self.path), key=lambda file: (-file.size, file.path)
        ):
            if file_groups[-1] and group_bytes + file.size > self.partition_bytes:
                file_groups.append([])
                group_bytes = 0
            file_groups[-1].append(file.path)
            group_bytes += file.size + _OPEN_COST_BYTES
        return [InputPartition(paths) for paths in file_groups]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for path in partition.value:
            for row in self._rows(path):
                rows.append(row)
                buffered_bytes += len(row.get("payload", b"")) + _ROW_OVERHEAD_BYTES
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, self.schema)
                    rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self.schema)

    def _rows(self, path: str) -> Iterator[dict]:
        predicates = [self._test_for(condition) for condition in self.pushed]
        needs_block = not {"http_head", "payload"}.isdisjoint(self.schema.names)
        with io.BufferedReader(
            _resolve_filesystem(self.path)[0].open_input_file(path), _OPEN_COST_BYTES
        ) as file:
            try:
                for headers, read_block in read_records(file):
                    row = {
                        column: headers.get(header)
                        for column, header in self.header_columns.items()
                    }
                    row.update(
                        content_length=int(headers["content-length"]),
                        file=path,
                        headers=headers,
                    )
                    if all(predicate(row) for predicate in predicates):
                        if needs_block:
                            row["http_head"], row["payload"] = split_http(
                                headers, read_block()
                            )
                        yield row
            except (ValueError, EOFError, OSError, zlib.error) as error:
                raise ValueError(f"cannot read the archive {path}: {error}") from error

    def _test_for(self, condition: Filter) -> Callable[[dict], bool | None] | None:
        """Convert a filter to a row predicate, or return None if it cannot be evaluated on the headers.

        The predicate follows SQL three-valued logic, returning None for unknown.
        """
        if isinstance(condition, datasource.Not):
            child_predicate = self._test_for(condition.child)
            return child_predicate and (
                lambda row: (
                    None if (result := child_predicate(row)) is None else not result
                )
            )
        column = ".".join(condition.attribute)
        if column not in (*self.header_columns, "content_length"):
            return None
        if isinstance(condition, datasource.IsNull | datasource.IsNotNull):
            return lambda row: (row[column] is None) == isinstance(
                condition, datasource.IsNull
            )
        if isinstance(condition, datasource.EqualNullSafe):
            return lambda row: row[column] == condition.value
        compare = _FILTER_OPERATORS.get(type(condition))
        return compare and (
            lambda row: (
                None if row[column] is None else compare(row[column], condition.value)
            )
        )


@dataclass
class _WarcCommitMessage(WriterCommitMessage):
    names: list[str]


@dataclass
class WarcWriter(DataSourceArrowWriter):
    """Writes to a hidden per-job staging directory and commits only the files from successful task attempts."""

    path: str
    staging: str
    file_bytes: int
    level: int

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        file_system, output_dir = _resolve_filesystem(self.path)
        records = (
            compress_record(
                headers or [], (http_head or b"") + (payload or b""), self.level
            )
            for batch in iterator
            for headers, http_head, payload in zip(
                *(batch[name].to_pylist() for name in _WRITTEN_COLUMNS)
            )
        )
        file_names = []
        for first_record in records:
            file_names.append(f"part-{uuid4().hex}.warc.gz")
            file_system.create_dir(f"{output_dir}/{self.staging}")
            staged_path = f"{output_dir}/{self.staging}/{file_names[-1]}"
            with file_system.open_output_stream(
                staged_path, compression=None, buffer_size=_OPEN_COST_BYTES
            ) as file:
                bytes_written = file.write(first_record)
                while bytes_written < self.file_bytes and (
                    record := next(records, None)
                ):
                    bytes_written += file.write(record)
        return _WarcCommitMessage(file_names)

    def commit(self, messages: list[_WarcCommitMessage]) -> None:
        file_system, output_dir = _resolve_filesystem(self.path)
        file_system.create_dir(output_dir)
        for name in (name for message in messages for name in message.names):
            file_system.move(
                f"{output_dir}/{self.staging}/{name}", f"{output_dir}/{name}"
            )
        self._remove_staging_folder()

    def abort(self, messages: list[_WarcCommitMessage | None]) -> None:
        self._remove_staging_folder()

    def _remove_staging_folder(self) -> None:
        file_system, output_dir = _resolve_filesystem(self.path)
        if (
            file_system.get_file_info(f"{output_dir}/{self.staging}").type
            == fs.FileType.Directory
        ):
            file_system.delete_dir(f"{output_dir}/{self.staging}")


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    if location.startswith("file:"):
        return fs.LocalFileSystem(), "/" + location.removeprefix("file:").lstrip("/")
    uri = (
        location.replace("s3a://", "s3://")
        if "://" in location
        else os.path.abspath(location)
    )
    return fs.FileSystem.from_uri(uri)


def _list_archive_files(location: str) -> list[fs.FileInfo]:
    """Return the file at ``location``, or list a directory recursively, skipping names that start with ``.`` or ``_``."""
    file_system, path = _resolve_filesystem(location)
    file_info = file_system.get_file_info(path)
    if file_info.is_file:
        return [file_info]
    return [
        file
        for file in file_system.get_file_info(fs.FileSelector(path, recursive=True))
        if file.is_file
        and not any(
            part.startswith(("_", "."))
            for part in file.path.removeprefix(path).split("/")
        )
    ]
