"""Utilities to stream line tables, run streaming queries and replay archived data."""

from collections.abc import Callable, Mapping
from contextlib import AbstractContextManager, ExitStack
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.session import is_local, session_settings
from tallyhouse.sources.archive import as_monthly_loads
from tallyhouse.sources.tables import LINE_SCHEMA
from tallyhouse.storage.filesystem import move
from tallyhouse.storage.scratch import create_scratch_folder, temporary_folder

# Applied unless already set on the session. State grows with sellers and invoice numbers, so it
# is stored off-heap in RocksDB, with row count tracking disabled to avoid a read per write.
# No job here relies on no-data micro-batches to emit output.
STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

_POLL_SECONDS = 5

# Jobs in different threads share the session config, so they must start one at a time.
_STREAM_START_LOCK = Lock()


def stream_lines(
    spark: SparkSession, table_path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a line table as a stream, oldest files first."""
    # The default maxFileAge would skip a new file dated over a week before the newest one.
    reader = spark.readStream.schema(LINE_SCHEMA)
    reader = reader.options(recursiveFileLookup=True, maxFileAge="36500d")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(table_path)


def run_streams(
    spark: SparkSession,
    writers: Mapping[str, DataStreamWriter],
    folder: str,
    every: str | None,
) -> None:
    """Run named streaming queries with checkpoints in ``folder``, stopping all if one fails.

    If ``every`` is a trigger interval, such as ``"5 minutes"``, the queries run indefinitely.
    If it is ``None``, they process all available data and terminate.
    """
    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    with ExitStack() as stack:
        active_queries = []
        with _STREAM_START_LOCK, _stream_defaults(spark):
            for name, writer in writers.items():
                checkpoint = f"{folder}/checkpoints/{name}"
                active_queries.append(
                    writer.trigger(**trigger).start(checkpointLocation=checkpoint)
                )
                stack.callback(active_queries[-1].stop)
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_SECONDS)
            ]


def replay(lines: DataFrame, job: Callable[[DataFrame, str], None]) -> str:
    """Rebuild a streaming job's tables from archived lines, and return their scratch folder.

    Lines are loaded one month at a time, oldest first. The job is restarted for each month and
    resumes from its checkpoint, as a scheduled run would.
    """
    spark = lines.sparkSession
    folder = create_scratch_folder(spark, "stream")
    with as_monthly_loads(lines) as monthly_loads, temporary_folder(
        spark, "inbox"
    ) as landing_dir:
        for month, load_path in monthly_loads.items():
            move(spark, load_path, f"{landing_dir}/{month}")
            job(stream_lines(spark, landing_dir), folder)
        if not monthly_loads:
            job(stream_lines(spark, landing_dir), folder)
    return folder


def _stream_defaults(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily apply defaults to unset config keys. A query retains its config from startup."""
    defaults = dict(STREAM_DEFAULTS)
    if is_local(spark):
        # Each shuffle partition opens its own state store, and Spark defaults to 200 partitions.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    missing_settings = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    return session_settings(spark, missing_settings)
