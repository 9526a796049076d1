"""Bounded-size sketches for approximate key frequency queries."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    inline,
    lit,
    pmod,
    posexplode,
    shiftrightunsigned,
    spark_partition_id,
    xxhash64,
)

# Parallelism of the first merge stage: enough for sketches from a million input splits.
_MERGING_TASKS = 1000


@dataclass(frozen=True)
class CountMinSketch:
    """A count-min sketch (Cormode and Muthukrishnan, 2005), stored as a table of counters.

    It never underestimates. With probability ``confidence``, it overestimates by at most
    ``error`` times the total. Spark's built-in sketch is a binary value only JVM code can read;
    (``layer``, ``slot``, ``cnt``) rows can be merged with a sum and queried with a join.
    """

    error: float = 0.0001
    confidence: float = 0.999

    # Caps the size of the broadcast counter table.
    MAX_COUNTERS = 4_000_000

    def __post_init__(self) -> None:
        if not (0 < self.error < 1 and 0 < self.confidence < 1):
            raise ValueError("error and confidence must lie between 0 and 1")
        if self.layers * self.slots > self.MAX_COUNTERS:
            raise ValueError(f"this accuracy needs over {self.MAX_COUNTERS} counters")

    @property
    def layers(self) -> int:
        """Sketch depth: the number of independent hash functions."""
        return math.ceil(-math.log(1 - self.confidence))

    @property
    def slots(self) -> int:
        """Sketch width: the number of counters in each layer."""
        return math.ceil(math.e / self.error)

    def summarize(
        self, counts: DataFrame, key: str, per: Sequence[str] = ()
    ) -> DataFrame:
        """Build one sketch from the (``key``, ``cnt``) rows of each ``per`` group."""
        cells = counts.select(*per, "cnt", self._cells(key))
        return cells.groupBy(*per, "layer", "slot").agg(F.sum("cnt").alias("cnt"))

    def estimate(self, sketches: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
        """Merge the sketches and return ``est_cnt`` for each distinct ``key`` in ``keys_df``."""
        merged = sketches.groupBy("layer", "slot").agg(F.sum("cnt").alias("cnt"))
        cells = keys_df.select(key).distinct().select(key, self._cells(key))
        counters = cells.join(broadcast(merged), ["layer", "slot"], "left").fillna(
            0, ["cnt"]
        )
        return counters.groupBy(key).agg(F.min("cnt").alias("est_cnt"))

    @staticmethod
    def total(sketches: DataFrame) -> Column:
        """Return the exact total of the input counts, which equals the sum of any one layer."""
        first_layer = sketches.filter(col("layer") == 0)
        return first_layer.agg(coalesce(F.sum("cnt"), lit(0))).scalar()

    def _cells(self, key: str) -> Column:
        hashes = (xxhash64(lit(layer), key) for layer in range(self.layers))
        slots = array(*(pmod(value, lit(self.slots)).cast("int") for value in hashes))
        return posexplode(slots).alias("layer", "slot")


def find_heavy_hitters(
    df: DataFrame, key: str, share: float, error: float
) -> DataFrame:
    """Return keys found in at least ``share`` of rows, with ``est_cnt`` and the exact ``total``.

    Keys below ``share - error`` are never returned, and estimates are off by at most ``error``
    times the total. Each task emits one frequent-items sketch whose size depends only on
    ``error``. Sketches are merged in two stages, so no single task receives all of them.
    """
    if not 0 < error < share <= 1:
        raise ValueError("need 0 < error < share <= 1")
    max_candidates = math.ceil(1 / (share - error))
    # A sketch of m items is off by at most 3.5 / m of the total, which here is under half the
    # allowed error. A threshold midway between the two shares therefore satisfies both bounds.
    max_items = lit(max(math.ceil(8 / error), max_candidates))
    threshold = share - error / 2

    merge_bucket = pmod(spark_partition_id(), lit(_MERGING_TASKS))
    partial_sketches = df.groupBy(merge_bucket).agg(
        call_function("approx_top_k_accumulate", col(key), max_items).alias("summary"),
        count("*").alias("total"),
    )
    merged = call_function("approx_top_k_combine", col("summary"), max_items)
    top_items = call_function("approx_top_k_estimate", merged, lit(max_candidates))
    # Without a grouping key, Spark's combine function fails on an empty partition.
    global_summary = partial_sketches.groupBy(lit("all")).agg(
        top_items.alias("leaders"), F.sum("total").alias("total")
    )
    estimates = global_summary.select(inline("leaders").alias(key, "est_cnt"), "total")
    return estimates.filter(col("est_cnt") >= threshold * col("total"))


def deterministic_sample(
    df: DataFrame, row_id: Sequence[str], fraction: float, seed: int
) -> DataFrame:
    """Sample each row independently with probability ``fraction``, using a hash of ``row_id``.

    Unlike ``DataFrame.sample``, the result does not depend on partitioning.
    """
    if not 0 < fraction <= 1:
        raise ValueError(f"the fraction must be above 0 and at most 1, not {fraction}")
    normalized_hash = shiftrightunsigned(xxhash64(lit(seed), *row_id), 11) / 2.0**53
    return df.filter(normalized_hash < fraction)
