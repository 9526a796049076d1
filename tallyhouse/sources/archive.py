"""Restore text files or monthly loads from an archived line table.

This allows jobs that consume text files or incremental loads to be replayed from the archive,
for example to rebuild a lost output.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from tallyhouse.functions.periods import month_of
from tallyhouse.sources.sinks import write_lossless_text
from tallyhouse.storage.filesystem import list_names
from tallyhouse.storage.scratch import (
    PARQUET_OPTIONS,
    create_scratch_folder,
    temporary_folder,
)


def restore_text_folder(lines: DataFrame, folder: str | None = None) -> str:
    """Write archived lines verbatim to a new folder of text files and return its path.

    Unreadable (null) lines are written as blank lines. ``folder`` defaults to scratch space.
    """
    folder = folder or f"{create_scratch_folder(lines.sparkSession, 'text')}/lines"
    write_lossless_text(lines.select("line").fillna(""), folder)
    return folder


@contextmanager
def as_text_folder(lines: DataFrame) -> Iterator[str]:
    """Yield a temporary folder of the archived lines as text files, deleting it on exit."""
    with temporary_folder(lines.sparkSession, "text") as folder:
        yield restore_text_folder(lines, f"{folder}/lines")


@contextmanager
def as_monthly_loads(lines: DataFrame) -> Iterator[dict[str, str]]:
    """Yield temporary line table paths keyed by landing month (``yyyy-MM``), oldest first.

    The archive is scanned once, without a shuffle, regardless of how many months it spans.
    """
    spark = lines.sparkSession
    with temporary_folder(spark, "loads") as folder:
        loads_path = f"{folder}/lines"
        monthly_lines = lines.withColumn("month", month_of("landed_at"))
        monthly_lines.write.options(**PARQUET_OPTIONS).partitionBy("month").parquet(
            loads_path
        )
        yield {
            name.removeprefix("month=").removesuffix("-01"): f"{loads_path}/{name}"
            for name in list_names(spark, loads_path)
            if name.startswith("month=")
        }
