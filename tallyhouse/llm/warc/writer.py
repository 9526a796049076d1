"""Writer for the ``warc`` data source.

Each task attempt writes one archive to its own hidden staging file, and only the attempts that
Spark accepts are committed. Failed or retried tasks therefore never produce duplicate records.
"""

import io
import uuid
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain
from typing import Any

import pyarrow as pa
from pyspark.sql import datasource as api

from tallyhouse.llm.warc.columns import (
    BLOCK_COLUMNS,
    header_of,
    resolve_filesystem,
    split_index_path,
)
from tallyhouse.llm.warc.records import encode_record

SPLIT_POINT_BYTES = 1024 * 1024

_PENDING_PREFIX = "_pending-"
_SUFFIXES = {"gzip": ".warc.gz", "none": ".warc"}


@dataclass(frozen=True)
class WrittenArchive(api.WriterCommitMessage):
    """Commit message with the final name of a task's archive, or None for an empty partition."""

    name: str | None


class WarcWriter(api.DataSourceArrowWriter):
    """Appends archives to a directory.

    The record type defaults to ``resource``, the id to a new UUID and the date to the current time.
    """

    def __init__(self, options: Mapping[str, str]) -> None:
        self._location = options["path"]
        self._compression = options.get("compression", "gzip")
        self._split_point_bytes = int(options.get("splitPointBytes", SPLIT_POINT_BYTES))
        self._now = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
        if self._compression not in _SUFFIXES:
            raise ValueError(
                f"compression must be gzip or none, not {self._compression}"
            )

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenArchive:
        """Write one partition to a staged archive, along with its sidecar split index."""
        records = (self._encode(row) for batch in iterator for row in _rows(batch))
        if (first_record := next(records, None)) is None:
            return WrittenArchive(None)
        file_system, out_dir = resolve_filesystem(self._location)
        file_system.create_dir(out_dir)
        name = f"part-{uuid.uuid4().hex}{_SUFFIXES[self._compression]}"

        split_points, offset = [0], 0
        stream = file_system.open_output_stream(
            f"{out_dir}/{_PENDING_PREFIX}{name}", compression=None
        )
        with io.BufferedWriter(stream, SPLIT_POINT_BYTES) as archive:
            for record in chain([first_record], records):
                if offset - split_points[-1] >= self._split_point_bytes:
                    split_points.append(offset)
                offset += archive.write(record)
        with file_system.open_output_stream(
            split_index_path(f"{out_dir}/{name}")
        ) as index_file:
            index_file.write("".join(f"{point}\n" for point in split_points).encode())
        return WrittenArchive(name)

    def commit(self, messages: list[WrittenArchive | None]) -> None:
        """Rename the staged archives of successful tasks to their final names."""
        file_system, out_dir = resolve_filesystem(self._location)
        for name in _get_archive_names(messages):
            file_system.move(f"{out_dir}/{_PENDING_PREFIX}{name}", f"{out_dir}/{name}")

    def abort(self, messages: list[WrittenArchive | None]) -> None:
        """Delete the staged archives and split indexes written by this job's completed tasks."""
        file_system, out_dir = resolve_filesystem(self._location)
        for name in _get_archive_names(messages):
            file_system.delete_file(f"{out_dir}/{_PENDING_PREFIX}{name}")
            file_system.delete_file(split_index_path(f"{out_dir}/{name}"))

    def _encode(self, row: dict[str, Any]) -> bytes:
        block = b"".join(row.get(name) or b"" for name in BLOCK_COLUMNS)
        row = row | {
            "record_type": row.get("record_type") or "resource",
            "record_id": row.get("record_id") or f"<{uuid.uuid4().urn}>",
            "date": row.get("date") or self._now,
        }
        raw_headers = [
            *(row.get("headers") or []),
            *zip(map(header_of, row), row.values()),
        ]
        headers = (
            (name, str(value))
            for name, value in raw_headers
            if name and value is not None
        )
        # Columns override matching entries in the headers map, and Content-Length is recomputed.
        headers_by_name = {header[0].lower(): header for header in headers}
        headers_by_name.pop("content-length", None)
        return encode_record(
            dict(headers_by_name.values()), block, self._compression == "gzip"
        )


def _rows(batch: pa.RecordBatch, chunk_size: int = 256) -> Iterator[dict[str, Any]]:
    for start in range(0, len(batch), chunk_size):
        yield from batch.slice(start, chunk_size).to_pylist()


def _get_archive_names(messages: Iterable[WrittenArchive | None]) -> list[str]:
    return [message.name for message in messages if message and message.name]
