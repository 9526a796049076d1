"""Intermediate data, kept in the shared folder that ``spark.checkpoint.dir`` names.

Data there outlives any executor. Each use gets a new folder with a random name, and those
folders are the only ones that this library ever removes.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.errors import MissingSharedFolderError
from tallyhouse.session import is_local, session_settings
from tallyhouse.storage.filesystem import resolve_hadoop_path, make_folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

PARQUET_OPTIONS = {
    # Small row groups allow parallel reads of a scratch file, even one written by a single task.
    "parquet.block.size": 8 * 1024 * 1024,
    # Check sizes from the first row, since a single row can be several megabytes.
    "parquet.page.size.row.check.min": 1,
    # Raw lines rarely repeat and are never looked up; dictionaries and statistics only slow writes.
    "parquet.enable.dictionary#line": False,
    "parquet.column.statistics.enabled#line": False,
}

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

Store = Callable[[DataFrame, str], DataFrame]


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared scratch root. Only local sessions fall back to the system temp folder."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if is_local(spark):
        return f"file://{tempfile.gettempdir()}"
    raise MissingSharedFolderError(
        f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
    )


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a folder that is deleted on application exit, for data that is read lazily."""
    folder = (
        f"{get_shared_folder(spark).rstrip('/')}/tallyhouse-{label}-{uuid.uuid4().hex}"
    )
    make_folder(spark, folder)
    file_system, path = resolve_hadoop_path(spark, folder)
    file_system.deleteOnExit(path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Create a scratch folder and delete it when the ``with`` block exits."""
    folder = create_scratch_folder(spark, label)
    try:
        yield folder
    finally:
        _remove_scratch_folder(spark, folder)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, truncating its lineage.

    Unlike a checkpoint, a Parquet table gives the planner accurate size statistics and supports
    column pruning.
    """
    return _store(df, create_scratch_folder(df.sparkSession, label))


@contextmanager
def temporary_table(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the table when the ``with`` block exits."""
    with temporary_folder(df.sparkSession, label) as folder:
        yield _store(df, folder)


@contextmanager
def temporary_tables() -> Iterator[Store]:
    """Yield a function like :func:`materialize` whose tables are deleted on context exit."""
    with ExitStack() as stack:
        yield lambda df, label: stack.enter_context(temporary_table(df, label))


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes each query's shuffle files as soon as it finishes.

    Use this when every step materializes its result: only one step's shuffle files stay on disk,
    instead of all of them accumulating until the next garbage collection.
    """
    return session_settings(spark, _SHUFFLE_CLEANUP_SETTINGS)


def repeat_until(
    start: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    done: Callable[[DataFrame], bool],
    label: str,
) -> DataFrame:
    """Iterate ``step`` from ``start`` until ``done``, keeping only the last materialized state."""
    spark = start.sparkSession
    state = _store(start, folder := create_scratch_folder(spark, label))
    while not done(state):
        previous_folder = folder
        folder = create_scratch_folder(spark, label)
        state = _store(step(state), folder)
        _remove_scratch_folder(spark, previous_folder)
    return state


def _remove_scratch_folder(spark: SparkSession, folder: str) -> None:
    file_system, path = resolve_hadoop_path(spark, folder)
    file_system.delete(path, True)
    file_system.cancelDeleteOnExit(path)


def _store(df: DataFrame, folder: str) -> DataFrame:
    df.write.options(**PARQUET_OPTIONS).parquet(f"{folder}/table")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/table")
