"""Exact top-k operators, applied to final counts rather than per-file or per-task counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc

from tallyhouse.operators.ordering import CountOrder
from tallyhouse.operators.positions import with_position

DEFAULT_K = 10


def top_k(
    df: DataFrame,
    key: str,
    count_col: str = "cnt",
    k: int = DEFAULT_K,
    order: CountOrder = CountOrder.COUNT_DESC_KEY_DESC,
) -> DataFrame:
    """Return the first ``k`` rows in ``order``; by default, ties are broken by descending key.

    Each task keeps only its local top ``k`` rows, which avoids a global sort.
    """
    _validate_k(k)
    return df.orderBy(order.of(key, count_col)).limit(k)


def top_k_with_position(
    df: DataFrame,
    key: str,
    count_col: str = "cnt",
    k: int = DEFAULT_K,
    order: CountOrder = CountOrder.COUNT_DESC_KEY_DESC,
) -> DataFrame:
    """Return :func:`top_k` with a 1-based ``pos``. The window runs over only those ``k`` rows."""
    row_number = F.row_number().over(Window.orderBy(order.of(key, count_col)))
    return top_k(df, key, count_col, k, order).withColumn(
        "pos", row_number.cast("bigint")
    )


def top_k_with_ties(
    df: DataFrame, count_col: str = "cnt", k: int = DEFAULT_K
) -> DataFrame:
    """Return all rows whose ``place`` (SQL ``RANK`` by descending count) is at most ``k``.

    A tie at the cutoff can span most of the table, so only the ``k`` highest counts are ranked,
    then broadcast to select the matching rows without a shuffle.
    """
    _validate_k(k)
    top_counts = df.select(count_col).orderBy(desc(count_col)).limit(k)
    rank = F.rank().over(Window.orderBy(desc(count_col))).cast("bigint")
    ranks = top_counts.withColumn("place", rank).distinct()
    return df.join(broadcast(ranks), count_col).select(*df.columns, "place")


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    k: int = DEFAULT_K,
) -> DataFrame:
    """Return the first ``k`` rows per group, with their 1-based position in the group as ``pos``.

    Up to the window group limit threshold, Spark keeps ``k`` rows per group in each task before
    the shuffle, so no task receives all of a large group. A larger ``k`` uses a range sort.
    """
    _validate_k(k)
    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        return with_position(df, order, within=group_cols).filter(col("pos") <= k)
    numbered = df.withColumn(
        "pos", F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    )
    return numbered.filter(col("pos") <= k).withColumn("pos", col("pos").cast("bigint"))


def _validate_k(k: int) -> None:
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
