"""Marker files for detecting stale output after a failed rerun.

Jobs never delete the paths they are given, and Spark overwrites an output folder only when the new
rows are ready. A rerun therefore marks the existing output first; the overwrite clears the marker.
"""

from pyspark.sql import SparkSession

from tallyhouse.errors import IncompleteOutputError
from tallyhouse.storage.filesystem import create_marker, exists

UNFINISHED_MARKER = "_UNFINISHED"


def mark_unfinished(spark: SparkSession, *folders: str) -> None:
    """Mark each existing folder as pending overwrite."""
    for folder in folders:
        if exists(spark, folder) and not exists(spark, f"{folder}/{UNFINISHED_MARKER}"):
            create_marker(spark, f"{folder}/{UNFINISHED_MARKER}")


def require_finished(spark: SparkSession, *folders: str) -> None:
    """Raise if any folder is still marked as pending overwrite."""
    for folder in folders:
        if exists(spark, f"{folder}/{UNFINISHED_MARKER}"):
            raise IncompleteOutputError(
                f"{folder} is out of date: its last run did not finish"
            )
