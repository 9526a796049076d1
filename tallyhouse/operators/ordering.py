"""Sort orders for count reports.

String keys compare by their UTF-8 bytes, so ``S10`` sorts before ``S9``; null keys sort last
in both directions. Global sorts are range-partitioned across all tasks.
"""

from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, asc_nulls_last, desc, desc_nulls_last, xxhash64


class CountOrder(Enum):
    """A total order of (key, count) rows."""

    KEY = "key"
    COUNT_DESC_KEY_ASC = "count-desc-key-asc"
    COUNT_DESC_KEY_DESC = "count-desc-key-desc"
    COUNT_ASC = "count-asc"

    def of(self, key: str, cnt: str = "cnt") -> list[Column]:
        """Return the sort expressions for the given key and count columns."""
        match self:
            case CountOrder.KEY:
                return [asc_nulls_last(key)]
            case CountOrder.COUNT_DESC_KEY_ASC:
                return [desc(cnt), asc_nulls_last(key)]
            case CountOrder.COUNT_DESC_KEY_DESC:
                return [desc(cnt), desc_nulls_last(key)]
            case CountOrder.COUNT_ASC:
                return [asc(cnt), asc_nulls_last(key)]


def sort_by_key(df: DataFrame, key: str) -> DataFrame:
    """Sort by ascending key."""
    return df.orderBy(CountOrder.KEY.of(key))


def sort_count_desc(df: DataFrame, cnt: str = "cnt") -> DataFrame:
    """Sort by descending count; the order of ties is unspecified.

    Most keys share a few small counts, and equal sort keys go to the same partition. A row
    hash is used as a secondary sort key to distribute ties across partitions and avoid skew.
    """
    return df.orderBy(desc(cnt), xxhash64(*df.columns))


def sort_count_desc_key_asc(df: DataFrame, key: str, cnt: str = "cnt") -> DataFrame:
    """Sort by descending count, breaking ties by ascending key."""
    return df.orderBy(CountOrder.COUNT_DESC_KEY_ASC.of(key, cnt))


def sort_count_desc_key_desc(df: DataFrame, key: str, cnt: str = "cnt") -> DataFrame:
    """Sort by descending count, breaking ties by descending key."""
    return df.orderBy(CountOrder.COUNT_DESC_KEY_DESC.of(key, cnt))


def sort_count_asc(df: DataFrame, key: str, cnt: str = "cnt") -> DataFrame:
    """Sort by ascending count, breaking ties by ascending key."""
    return df.orderBy(CountOrder.COUNT_ASC.of(key, cnt))


def sort_within_partitions(df: DataFrame, *sort_cols: str | Column) -> DataFrame:
    """Sort each partition independently, with no shuffle and no global ordering."""
    return df.sortWithinPartitions(*sort_cols)
