"""Steps that several streaming jobs share."""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import DataFrame

from tallyhouse.storage.keyed_table import KeyedTable
from tallyhouse.streaming.runner import run_streams


def run_update_stream(
    updates: DataFrame,
    store: Callable[[DataFrame, int], None],
    folder: str,
    every: str | None,
    mode: Literal["update", "complete"] = "update",
) -> None:
    """Run a stream that hands each batch's changed rows, or all rows, and its number to ``store``.

    After a stop the last batch can come again, so ``store`` must give the same result twice.
    """
    writer = updates.writeStream.outputMode(mode).foreachBatch(store)
    run_streams(updates.sparkSession, {"updates": writer}, folder, every)


def merge_batch_idempotently(
    table: KeyedTable, increments: DataFrame, batch_id: int
) -> None:
    """Add a batch's increments, one row per key, to a table of sums, unless it was added before."""
    if not table.upsert(increments, load=f"batch-{batch_id}"):
        # A stream commits its state only for a batch that has been computed in full.
        increments.write.format("noop").mode("append").save()
