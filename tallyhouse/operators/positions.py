"""Scalable row numbers, ranks and running totals.

A window over a whole table, or over a heavily skewed group, runs in a single task. To avoid
this, rows stay in ordered *blocks*, such as range partitions or file splits. Only one summary
row per block passes through a window, to compute the block's offset.

Blocks are first materialized to the shared scratch directory. Their boundaries depend on
sampling or cluster size, so the summaries and the rows must be read from the same copy.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    floor,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from tallyhouse.session import get_shuffle_partitions
from tallyhouse.storage.scratch import Store, materialize

# Tied rows are joined in slices of this many positions, so large ties do not skew the join.
_SLICE_ROWS = 16_384


def with_position(
    df: DataFrame,
    sort_cols: Sequence[str | Column],
    within: Sequence[str] = (),
    name: str = "pos",
) -> DataFrame:
    """Add a 1-based row number ordered by ``sort_cols``, restarting for each ``within`` group.

    ``sort_cols`` should end in a unique key, because tied rows cannot be split across tasks.
    """
    return with_position_presorted(df.orderBy(*within, *sort_cols), within, name)


def with_position_presorted(
    df: DataFrame, within: Sequence[str] = (), name: str = "pos"
) -> DataFrame:
    """Like :func:`with_position`, for rows that have just been sorted, by ``within`` first."""
    return with_position_by_block(
        _with_partition_id(df), ["_block"], within, name
    ).drop("_block")


def with_running_total(
    df: DataFrame, sort_cols: Sequence[str | Column], value_col: str
) -> DataFrame:
    """Add ``pos``, the inclusive cumulative sum ``running_<value_col>`` and ``total_<value_col>``."""
    rows = _materialize_with_row_id(_with_partition_id(df.orderBy(*sort_cols)))
    block_stats = rows.groupBy("_block").agg(
        count("*").alias("_rows"), F.sum(value_col).alias("_sum")
    )
    offsets = block_stats.select(
        "_block",
        _sum_before("_rows", ["_block"]).alias("_rows_before"),
        _sum_before("_sum", ["_block"]).alias("_sum_before"),
        F.sum("_sum").over(Window.partitionBy()).alias(f"total_{value_col}"),
    )
    block_window = Window.partitionBy("_block").orderBy("_row")
    # Each block gets its own task, so `offsets` has one row per shuffle partition.
    repartitioned = rows.repartitionById(
        get_shuffle_partitions(df.sparkSession), "_block"
    )
    return repartitioned.join(broadcast(offsets), "_block").select(
        *df.columns,
        (col("_rows_before") + row_number().over(block_window)).alias("pos"),
        (col("_sum_before") + F.sum(value_col).over(block_window)).alias(
            f"running_{value_col}"
        ),
        f"total_{value_col}",
    )


def with_rank(
    df: DataFrame,
    tie_cols: Sequence[str],
    name: str = "place",
    position_col: str = "pos",
) -> DataFrame:
    """Add a rank to numbered rows: the minimum position among rows with equal ``tie_cols``.

    For rows numbered by descending count, this is 1 plus the number of rows with a higher count.
    """
    join_keys = [*tie_cols, "_slice"]
    sliced = df.withColumn("_slice", floor(col(position_col) / _SLICE_ROWS))
    min_positions = sliced.groupBy(*join_keys).agg(F.min(position_col).alias(name))
    ranks = min_positions.withColumn(
        name, F.min(name).over(Window.partitionBy(*tie_cols))
    )
    return _join_summaries(sliced, ranks, join_keys).drop("_slice")


def with_position_by_block(
    df: DataFrame,
    block_cols: Sequence[str],
    within: Sequence[str] = (),
    name: str = "pos",
    store: Store = materialize,
) -> DataFrame:
    """Add a 1-based row number ordered by ``block_cols``, then by existing order in each block.

    Rows with the same block and ``within`` values must be contiguous in a single partition.
    """
    join_keys = [*within, *block_cols]
    rows = _materialize_with_row_id(df, store)
    block_stats = rows.groupBy(*join_keys).agg(
        count("*").alias("_rows"), F.min("_row").alias("_first")
    )
    offset = _sum_before("_rows", block_cols, within) + 1 - col("_first")
    # Materializing gives Spark size statistics, so it broadcasts the offsets when they are small.
    offsets = store(block_stats.select(*join_keys, offset.alias("_shift")), "shifts")
    joined = _join_summaries(rows, offsets, join_keys)
    return joined.select(*df.columns, (col("_row") + col("_shift")).alias(name))


def _with_partition_id(df: DataFrame) -> DataFrame:
    return df.withColumn("_block", spark_partition_id())


def _materialize_with_row_id(df: DataFrame, store: Store = materialize) -> DataFrame:
    """Materialize ``df`` with a ``_row`` id that is consecutive within each partition."""
    return store(df.withColumn("_row", monotonically_increasing_id()), "blocks")


def _sum_before(
    value_col: str, block_cols: Sequence[str], within: Sequence[str] = ()
) -> Column:
    cumulative_window = Window.partitionBy(*within).orderBy(*block_cols)
    return F.sum(value_col).over(cumulative_window) - col(value_col)


def _join_summaries(
    df: DataFrame, summaries: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Join summaries back to their source rows using null-safe equality."""
    key_aliases = {key: f"_summary_{key}" for key in join_keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return df.join(summaries.withColumnsRenamed(key_aliases), conditions).drop(
        *key_aliases.values()
    )
