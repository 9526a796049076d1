"""Reader for the ``warc`` data source."""

import io
import operator
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import datasource as api
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegralType, StructType

from tallyhouse.llm.warc.columns import (
    BLOCK_COLUMNS,
    header_of,
    resolve_filesystem,
    split_index_path,
)
from tallyhouse.llm.warc.records import Headers, Record, read_records

SPLIT_BYTES = 128 * 1024 * 1024

# Estimated cost of opening a file, as a fraction of the partition size.
_OPEN_COST_FRACTION = 1 / 16
_BATCH_BYTES = 4 * 1024 * 1024
_ROW_BYTES = 1024
_READ_BUFFER_BYTES = 256 * 1024

# Predicates comparing a header value to a literal. As in SQL, a missing header yields NULL.
_COMPARISONS: dict[type, Callable[[Any, Any], bool | None]] = {
    api.EqualTo: operator.eq,
    api.GreaterThan: operator.gt,
    api.GreaterThanOrEqual: operator.ge,
    api.LessThan: operator.lt,
    api.LessThanOrEqual: operator.le,
    api.In: lambda value, literals: value in literals
    or (None if None in literals else False),
    api.StringStartsWith: str.startswith,
    api.StringEndsWith: str.endswith,
    api.StringContains: operator.contains,
}


@dataclass(frozen=True)
class FileRange:
    """A byte range of a file. ``start`` and ``end`` are rounded up to split points when read."""

    path: str
    start: int
    end: int
    file_size: int


class WarcReader(api.DataSourceReader):
    """Reads the columns in ``schema`` from one archive, or from all archives under a directory."""

    def __init__(self, options: Mapping[str, str], schema: StructType) -> None:
        self._location = options["path"]
        self._split_bytes = int(options.get("splitBytes", SPLIT_BYTES))
        self._takes_filters = options.get("pushFilters", "false").lower() == "true"
        self._schema = to_arrow_schema(schema)
        self._headers = {
            name: header_of(name).lower() for name in schema.names if header_of(name)
        }
        self._numbers = {
            field.name for field in schema if isinstance(field.dataType, IntegralType)
        }
        self._filters: list[api.Filter] = []

    def pushFilters(self, filters: list[api.Filter]) -> Iterable[api.Filter]:
        """Push down header predicates if enabled, and return the filters Spark must still apply."""
        if not self._takes_filters:
            return filters
        self._filters = [
            predicate for predicate in filters if self._is_on_header(predicate)
        ]
        return [predicate for predicate in filters if not self._is_on_header(predicate)]

    def partitions(self) -> list[api.InputPartition]:
        """Plan partitions by splitting large indexed archives and bin-packing small ones."""
        partitions: list[list[FileRange]] = [[]]
        remaining_bytes = self._split_bytes
        for split in self._file_ranges():
            cost = split.end - split.start + _OPEN_COST_FRACTION * self._split_bytes
            if partitions[-1] and cost > remaining_bytes:
                partitions.append([])
                remaining_bytes = self._split_bytes
            partitions[-1].append(split)
            remaining_bytes -= cost
        return [api.InputPartition(splits) for splits in partitions]

    def read(self, partition: api.InputPartition) -> Iterator[pa.RecordBatch]:
        """Yield the partition's records that match the pushed filters, in size-bounded batches."""
        rows, batch_bytes = [], 0
        for split in partition.value:
            for record in self._records(split):
                rows.append(self._row(split.path, record))
                batch_bytes += _ROW_BYTES + len(record.block or b"")
                if batch_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, self._schema)
                    rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self._schema)

    def _file_ranges(self) -> Iterator[FileRange]:
        file_system, root = resolve_filesystem(self._location)
        file_infos = [file_system.get_file_info(root)]
        if not file_infos[0].is_file:
            file_infos = file_system.get_file_info(
                fs.FileSelector(root, recursive=True)
            )
        for file in sorted(file_infos, key=lambda info: info.path):
            relative_path = file.path.removeprefix(root)
            if (
                not file.is_file
                or not file.size
                or "/_" in relative_path
                or "/." in relative_path
            ):
                continue
            is_large = file.size > self._split_bytes
            splittable = (
                is_large
                and file_system.get_file_info(split_index_path(file.path)).is_file
            )
            step = self._split_bytes if splittable else file.size
            for start in range(0, file.size, step):
                yield FileRange(
                    file.path, start, min(start + step, file.size), file.size
                )

    def _records(self, split: FileRange) -> Iterator[Record]:
        file_system, _ = resolve_filesystem(self._location)
        points = [0, split.file_size]
        if [split.start, split.end] != points:
            with file_system.open_input_stream(
                split_index_path(split.path)
            ) as index_file:
                points[1:1] = map(int, index_file.read().split())
        start, end = (
            points[bisect_left(points, offset)] for offset in (split.start, split.end)
        )
        include_blocks = any(name in self._schema.names for name in BLOCK_COLUMNS)
        with io.BufferedReader(
            file_system.open_input_file(split.path), _READ_BUFFER_BYTES
        ) as file:
            yield from read_records(file, start, end, self._is_wanted, include_blocks)

    def _row(self, path: str, record: Record) -> dict[str, Any]:
        row = {name: self._value(name, record.headers) for name in self._headers}
        row.update(
            headers=record.headers,
            file=path,
            offset=record.offset,
            payload=record.block,
        )
        if record.block and record.headers.get("content-type", "").startswith(
            "application/http"
        ):
            http_headers, separator, row["payload"] = record.block.partition(
                b"\r\n\r\n"
            )
            row["http_headers"] = http_headers + separator
        return row

    def _value(self, column: str, headers: Headers) -> str | int | None:
        value = headers.get(self._headers[column])
        if value is None or column not in self._numbers:
            return value
        return int(value) if value.removeprefix("-").isdecimal() else None

    def _is_on_header(self, predicate: api.Filter) -> bool:
        if isinstance(predicate, api.Not):
            return self._is_on_header(predicate.child)
        supported = isinstance(
            predicate, (api.IsNull, api.IsNotNull, api.EqualNullSafe, *_COMPARISONS)
        )
        return supported and predicate.attribute[0] in self._headers

    def _is_wanted(self, headers: Headers) -> bool:
        return all(self._holds(predicate, headers) for predicate in self._filters)

    def _holds(self, predicate: api.Filter, headers: Headers) -> bool | None:
        if isinstance(predicate, api.Not):
            child_result = self._holds(predicate.child, headers)
            return None if child_result is None else not child_result
        value = self._value(predicate.attribute[0], headers)
        if compare := _COMPARISONS.get(type(predicate)):
            return None if value is None else compare(value, predicate.value)
        if isinstance(predicate, api.EqualNullSafe):
            return value == predicate.value
        return (value is None) == isinstance(predicate, api.IsNull)
