"""Spark data source for reading and writing WARC archives.

Files are opened with ``pyarrow.fs``, so they may be in a mounted directory, HDFS, S3 or GCS.
"""

import io
import os
import posixpath
import uuid
import zlib
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as source
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import (
    BinaryType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from tripstar.llm.warc_filters import is_supported_filter, evaluate_filter
from tripstar.llm.warc_records import Record, WarcError, encode_record, read_records
from tripstar.llm.workers import Batches, prepare_workers

# Maps each header column to its field name in the WARC standard.
HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "profile": "WARC-Profile",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
_FILTERABLE_COLUMNS = {
    **dict.fromkeys(HEADER_FIELDS, StringType()),
    "content_length": LongType(),
    "file": StringType(),
    "offset": LongType(),
}
COLUMNS = {
    **_FILTERABLE_COLUMNS,
    "other_fields": MapType(StringType(), StringType()),
    "http_head": StringType(),
    "payload": BinaryType(),
}

_REQUIRED_FIELDS = ("record_type", "record_id", "date")
_BATCH_BYTES = 2**22
_OPEN_COST_BYTES = 2**22
_SPLIT_POINT_BYTES = 2**20


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = tuple(COLUMNS),
    where: Column | None = None,
) -> DataFrame:
    """Read records matching ``where`` from a file or a directory of ``.warc``/``.warc.gz`` files.

    Predicates on header columns are evaluated before a record's block is decoded, and no block is
    decoded unless ``columns`` includes ``http_head`` or ``payload``. Missing fields are null. A
    directory without archives yields no records. A corrupt archive raises an error with its path.
    """
    _register_data_source(spark)
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    reader = spark.read.format(WarcSource.name()).schema(_schema(columns))
    reader.options(
        maxPartitionBytes=max_partition_bytes,
        minPartitions=spark.sparkContext.defaultParallelism,
    )
    if where is None:
        return reader.load(path)
    # Spark 4.1 shares one set of pushed filters across all queries on a loaded Python source. Push
    # down only this condition, and add a nondeterministic filter to block any later pushdown.
    records = reader.option("pushFilters", True).load(path)
    return records.where(where).where(spark_partition_id() >= 0)


def write_warc(records: DataFrame, path: str, max_file_bytes: int = 2**30) -> None:
    """Append one record per row to a directory, committing the new files once all tasks succeed.

    ``record_type``, ``record_id`` and ``date`` must not be null. The other ``HEADER_FIELDS``,
    ``other_fields``, ``http_head`` and ``payload`` are written when present and not null.
    Any other column is ignored.
    """
    _register_data_source(records.sparkSession)
    writer = records.write.format(WarcSource.name()).option(
        "maxFileBytes", max_file_bytes
    )
    writer.save(path, mode="append")


class WarcSource(source.DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> StructType:
        return _schema(COLUMNS)

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(self.options, schema)

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError("archives can only be added to a folder")
        return WarcWriter(self.options)


class FileSplit(NamedTuple):
    """A byte range of a file. Each end resolves to the first split point at or after it."""

    path: str
    start: int
    stop: int


@dataclass
class FileSplitPartition(source.InputPartition):
    spans: list[FileSplit]


class WarcReader(source.DataSourceReader):
    def __init__(self, options: Mapping[str, str], schema: StructType):
        self.filters: list[source.Filter] = []
        self._schema = schema
        self._filesystem, self._path = _resolve_filesystem(options["path"])
        self._max_bytes = int(options.get("maxPartitionBytes", 2**27))
        self._min_partitions = int(options.get("minPartitions", 1))
        self._filterable = (
            _FILTERABLE_COLUMNS if options.get("pushFilters") == "true" else ()
        )

    def pushFilters(self, filters: list[source.Filter]) -> list[source.Filter]:
        self.filters = [f for f in filters if is_supported_filter(f, self._filterable)]
        return [f for f in filters if not is_supported_filter(f, self._filterable)]

    def partitions(self) -> list[FileSplitPartition]:
        """Bin-pack small files into partitions and split large files that have an offset index."""
        sizes = self._file_sizes()
        archives = sorted(path for path in sizes if self._is_archive(path))
        total_bytes = sum(sizes[path] + _OPEN_COST_BYTES for path in archives)
        bytes_per_partition = total_bytes // self._min_partitions
        target_bytes = max(min(self._max_bytes, bytes_per_partition), 1)

        partitions = [FileSplitPartition([])]
        current_bytes = 0
        for path in archives:
            step = (
                target_bytes
                if _get_offsets_path(path) in sizes
                else max(sizes[path], 1)
            )
            for start in range(0, sizes[path], step):
                split = FileSplit(path, start, min(start + step, sizes[path]))
                if (
                    current_bytes
                    and current_bytes + split.stop - split.start > target_bytes
                ):
                    partitions.append(FileSplitPartition([]))
                    current_bytes = 0
                partitions[-1].spans.append(split)
                current_bytes += split.stop - split.start + _OPEN_COST_BYTES
        return partitions

    def read(self, partition: FileSplitPartition) -> Batches:
        schema = to_arrow_schema(self._schema)
        rows = []
        buffered_bytes = 0
        needs_block = not {"http_head", "payload"}.isdisjoint(schema.names)
        for split in partition.spans:
            try:
                for record in self._records(split):
                    row = _extract_header_columns(record, split.path)
                    if not all(
                        evaluate_filter(condition, row) for condition in self.filters
                    ):
                        continue
                    if needs_block:
                        row["http_head"], row["payload"] = record.content()
                    rows.append(row)
                    buffered_bytes += (
                        sum(map(len, record.fields.values()))
                        + record.length * needs_block
                    )
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
            except (WarcError, zlib.error) as error:
                raise WarcError(f"{split.path}: {error}") from error
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _records(self, split: FileSplit) -> Iterator[Record]:
        with self._filesystem.open_input_file(split.path) as file:
            start, stop, size = split.start, split.stop, file.size()
            if stop - start < size:
                with self._filesystem.open_input_file(
                    _get_offsets_path(split.path)
                ) as index_file:
                    offsets = np.append(np.frombuffer(index_file.read(), "<i8"), size)
                start, stop = offsets[np.searchsorted(offsets, [start, stop])].tolist()
            yield from read_records(
                io.BufferedReader(file, _SPLIT_POINT_BYTES), start, stop
            )

    def _file_sizes(self) -> dict[str, int]:
        entries = [self._filesystem.get_file_info(self._path)]
        if not entries[0].is_file:
            entries = self._filesystem.get_file_info(
                fs.FileSelector(self._path, recursive=True)
            )
        return {entry.path: entry.size for entry in entries if entry.is_file}

    def _is_archive(self, path: str) -> bool:
        relative_path = path.removeprefix(self._path)
        is_hidden = "/_" in relative_path or "/." in relative_path
        return not relative_path or (
            relative_path.endswith((".warc", ".warc.gz")) and not is_hidden
        )


@dataclass
class WarcCommitMessage(source.WriterCommitMessage):
    names: list[str]


class WarcWriter(source.DataSourceArrowWriter):
    """Writes uniquely named files to a hidden staging directory, so retries add no duplicates."""

    def __init__(self, options: Mapping[str, str]):
        self._filesystem, self._folder = _resolve_filesystem(options["path"])
        self._staging = f"{self._folder}/_staging-{uuid.uuid4().hex}"
        self._max_bytes = int(options.get("maxFileBytes", 2**30))

    def write(self, iterator: Batches) -> WarcCommitMessage:
        rows = chain.from_iterable(batch.to_struct_array() for batch in iterator)
        members = (_encode_row(row.as_py()) for row in rows)
        return WarcCommitMessage(
            [self._write_file(chain([first], members)) for first in members]
        )

    def commit(self, messages: list[WarcCommitMessage]) -> None:
        self._filesystem.create_dir(self._staging)
        for name in chain.from_iterable(message.names for message in messages):
            staged_path = f"{self._staging}/{name}"
            final_path = f"{self._folder}/{name}"
            self._filesystem.move(
                _get_offsets_path(staged_path), _get_offsets_path(final_path)
            )
            self._filesystem.move(staged_path, final_path)
        self._filesystem.delete_dir(self._staging)

    def abort(self, messages: list[WarcCommitMessage | None]) -> None:
        if self._filesystem.get_file_info(self._staging).type == fs.FileType.Directory:
            self._filesystem.delete_dir(self._staging)

    def _write_file(self, members: Iterator[bytes]) -> str:
        """Write gzip members until the file is full, indexing a record offset every megabyte."""
        self._filesystem.create_dir(self._staging)
        name = f"part-{uuid.uuid4().hex}.warc.gz"
        path, offsets = f"{self._staging}/{name}", [0]
        with self._filesystem.open_output_stream(
            path, None, _SPLIT_POINT_BYTES
        ) as file:
            for member in members:
                if file.tell() - offsets[-1] >= _SPLIT_POINT_BYTES:
                    offsets.append(file.tell())
                file.write(member)
                if file.tell() >= self._max_bytes:
                    break
        with self._filesystem.open_output_stream(_get_offsets_path(path)) as file:
            file.write(np.array(offsets, "<i8").tobytes())
        return name


def _register_data_source(spark: SparkSession) -> None:
    prepare_workers(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def _schema(columns: Sequence[str]) -> StructType:
    return StructType([StructField(name, COLUMNS[name]) for name in columns])


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path to an Arrow filesystem and a path within it."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    if "://" not in path:
        return fs.LocalFileSystem(), os.path.abspath(path)
    filesystem, location = fs.FileSystem.from_uri(path.replace("s3a://", "s3://"))
    return filesystem, location.rstrip("/")


def _get_offsets_path(path: str) -> str:
    directory, name = posixpath.split(path)
    return f"{directory}/.{name}.offsets"


def _extract_header_columns(record: Record, path: str) -> dict[str, object]:
    other_fields = dict(record.fields)
    del other_fields["content-length"]
    headers = {
        column: other_fields.pop(field.lower(), None)
        for column, field in HEADER_FIELDS.items()
    }
    metadata = {"content_length": record.length, "file": path, "offset": record.offset}
    return {**headers, **metadata, "other_fields": other_fields}


def _encode_row(row: Mapping[str, object]) -> bytes:
    if any(row.get(column) is None for column in _REQUIRED_FIELDS):
        raise WarcError(f"a record needs {', '.join(_REQUIRED_FIELDS)}")
    fields = [(field, row.get(column)) for column, field in HEADER_FIELDS.items()]
    fields += row.get("other_fields") or []
    block = row.get("payload") or b""
    if row.get("http_head") is not None:
        block = f"{row['http_head']}\r\n\r\n".encode() + block
    return encode_record(
        [(name, value) for name, value in fields if value is not None], block
    )
