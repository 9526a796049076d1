"""Aggregations by key.

Each uses map-side partial aggregation before the shuffle, so even a heavily skewed key
shuffles only one row per task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    format_string,
    max_by,
    raise_error,
    struct,
    when,
)


def count_by_key(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Count rows per key as ``cnt``. Empty strings and nulls form separate groups."""
    return df.groupBy(*keys).agg(count("*").alias("cnt"))


def sum_of_counts(count_col: str) -> Column:
    """Return an aggregate that sums signed counts and fails only if the total overflows 64 bits.

    The sum is accumulated in a wide decimal. With a bigint, intermediate overflow would depend
    on row order.
    """
    total = F.sum(col(count_col).cast("decimal(38,0)"))
    overflow_error = raise_error(
        format_string("a total of %s does not fit 64 bits", total)
    )
    return when(total.isNotNull(), coalesce(total.try_cast("bigint"), overflow_error))


def merge_counts(df: DataFrame, key: str, count_col: str = "cnt") -> DataFrame:
    """Sum partial counts, such as per-file or daily counts, into one row per key."""
    return df.groupBy(key).agg(sum_of_counts(count_col).alias(count_col))


def deduplicate_by_key(
    df: DataFrame, key: str, value_col: str, order_by: str | Column | None = None
) -> DataFrame:
    """Return one row per key with its maximum non-null value, or its latest by ``order_by``.

    Ties on ``order_by`` resolve to the maximum value, so the result is deterministic regardless
    of input order.
    """
    if order_by is None:
        return df.groupBy(key).agg(F.max(value_col).alias(value_col))
    return df.groupBy(key).agg(
        max_by(value_col, struct(order_by, value_col)).alias(value_col)
    )
