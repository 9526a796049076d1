"""Salted join of rows to their group aggregates, for heavily skewed join keys."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tallyhouse.llm.common.tasks import temp_column_name
from tallyhouse.session import get_shuffle_partitions

# Slices are hash-partitioned across tasks, so several per task are needed to balance the load.
SLICES_PER_TASK = 4


def join_skewed_groups(
    df: DataFrame,
    groups_df: DataFrame,
    join_key: str,
    group_size: Column,
    row_id: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a materialized table with one row per ``join_key``, salting hot keys.

    ``group_size`` is a group's row count and only affects partitioning. The total row count is
    divided into equal slices, a few per task, and each group gets one salt per slice it needs.
    Rows are assigned a salt by hashing ``row_id``. There are therefore fewer hot keys than slices;
    only those keys are broadcast, and only their aggregate rows are replicated.
    """
    total_rows, max_group_size = (
        n or 0 for n in groups_df.agg(F.sum(group_size), F.max(group_size)).first()
    )
    rows_per_slice = math.ceil(
        total_rows / (SLICES_PER_TASK * get_shuffle_partitions(df.sparkSession))
    )
    if max_group_size <= rows_per_slice:
        return df.join(groups_df, join_key, how)

    n_salts = greatest(ceil(group_size / rows_per_slice), lit(1))
    salt_col = temp_column_name()
    hot_keys_df = groups_df.filter(n_salts > 1).select(
        join_key, n_salts.alias(salt_col)
    )
    row_salt = coalesce(pmod(xxhash64(row_id), salt_col), lit(0))
    salted_df = df.join(broadcast(hot_keys_df), join_key, "left").withColumn(
        salt_col, row_salt
    )
    replicated_df = groups_df.withColumn(
        salt_col, explode(sequence(lit(0), n_salts - 1))
    )
    return salted_df.join(replicated_df, [join_key, salt_col], how).drop(salt_col)
