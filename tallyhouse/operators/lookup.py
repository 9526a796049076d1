"""Many-to-one lookup joins that add one value per key without duplicating or dropping rows.

Unmatched and null keys yield null. Duplicate keys in the lookup table resolve to their
maximum value.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from tallyhouse.operators.aggregates import deduplicate_by_key
from tallyhouse.session import get_shuffle_partitions

BROADCAST_BYTES = 64 * 1024 * 1024

# Hash table overhead per entry, excluding the key and value bytes.
_ENTRY_OVERHEAD_BYTES = 64

# Salts are hash-partitioned, so several per task are needed to balance the load.
_SALTS_PER_TASK = 4


def lookup_left_join(
    left: DataFrame, dim: DataFrame, key: str, value: str, small_left: bool = False
) -> DataFrame:
    """Add ``value`` from ``dim`` to rows without key skew, such as counts per key.

    Set ``small_left`` when ``left`` is a top-k result. Its keys are then broadcast to filter
    ``dim`` with a semi join, so a large lookup table is scanned but not shuffled.
    """
    if small_left:
        dim = dim.join(broadcast(left.select(key)), key, "left_semi")
    return left.join(deduplicate_by_key(dim, key, value), key, "left").select(
        *left.columns, value
    )


def lookup_skewed(
    left: DataFrame,
    dim: DataFrame,
    key: str,
    value: str,
    row_id: Sequence[str],
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Add ``value`` from ``dim`` to raw records whose join key may be skewed.

    If the lookup table's estimated size is at most ``broadcast_bytes``, it is broadcast and
    ``left`` is not shuffled. Otherwise the join is salted with a hash of the ``row_id``
    columns to distribute each key's records across tasks.
    """
    lookup_df = deduplicate_by_key(dim, key, value)
    if _size_in_bytes(lookup_df) <= broadcast_bytes:
        joined = left.join(broadcast(lookup_df), key, "left")
    else:
        joined = _salted_left_join(left, lookup_df, key, row_id)
    return joined.select(*left.columns, value)


def broadcast_if_small(
    df: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Scan ``df`` and add a broadcast hint if its estimated size is at most ``broadcast_bytes``."""
    return broadcast(df) if _size_in_bytes(df) <= broadcast_bytes else df


def _size_in_bytes(df: DataFrame) -> int:
    row_text = concat_ws("", *(col(name).cast("string") for name in df.columns))
    return df.agg(F.sum(octet_length(row_text) + _ENTRY_OVERHEAD_BYTES)).first()[0] or 0


def _salted_left_join(
    left: DataFrame, lookup_df: DataFrame, key: str, row_id: Sequence[str]
) -> DataFrame:
    """Join on (key, salt), replicating each lookup row only for the salts its key uses."""
    num_salts = _SALTS_PER_TASK * get_shuffle_partitions(left.sparkSession)
    salted_left = left.withColumn("_salt", pmod(xxhash64(*row_id), lit(num_salts)))
    salted_lookup = salted_left.select(key, "_salt").distinct().join(lookup_df, key)
    return salted_left.join(salted_lookup, [key, "_salt"], "left")
