"""Partition LSH candidate buckets into size-bounded cells for ``verification``.

Bucket member rows have ``bucket``, ``band``, ``set_id``, and the bucket's ``size`` and ``pivot``.
``sets_per_tile`` is the expected number of sets on one side of a cell.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm.common.skew import join_skewed_groups
from tallyhouse.storage.scratch import Store

_BUCKET_MEMBER_COLUMNS = (
    "bucket",
    "band",
    "set_id",
    "component",
    "largest",
    "n_largest",
    "n_others",
)


def build_pivot_cells(members: DataFrame, sets_per_tile: int) -> DataFrame:
    """Build cells that each pair a pivot with a bounded subset of the sets in its buckets."""
    non_pivots = members.filter(col("set_id") != col("pivot"))
    pairs = non_pivots.groupBy("pivot", "set_id").agg(F.max("size").alias("size"))
    salt = _salt(ceil(col("size") / sets_per_tile))
    sides = posexplode(array("pivot", "set_id")).alias("side", "set_id")
    cells = pairs.select(xxhash64("pivot", salt).alias("cell"), sides).distinct()
    return cells.withColumns({"component": col("set_id"), "band": lit(0)})


def tile_cells(
    members: DataFrame, forest: DataFrame, sets_per_tile: int, store: Store
) -> DataFrame:
    """Build cells covering every pair in a bucket still unconnected after the pivot comparisons.

    Each bucket is split into chunks, and a cell holds one or two chunks. Chunks of the largest
    component are never paired with each other, so a huge component with a few outliers takes
    linear time.
    """
    candidates = members.filter((col("set_id") != col("pivot")) & (col("size") > 2))
    merged = _merge_buckets(
        _find_multi_component_buckets(
            store(with_component(candidates, forest), "members"), store
        ),
        store,
    )

    in_largest = col("component") == col("largest")
    n_largest_chunks, n_other_chunks = (
        ceil(col(name) / sets_per_tile) for name in ("n_largest", "n_others")
    )
    # The chunks of the largest component are numbered after the others.
    largest_component_chunk = n_other_chunks + _salt(n_largest_chunks)
    chunk = when(in_largest, largest_component_chunk).otherwise(_salt(n_other_chunks))
    n_paired_chunks = when(in_largest, n_other_chunks).otherwise(
        n_other_chunks + n_largest_chunks
    )
    paired_chunk = explode(sequence(lit(0), n_paired_chunks - 1)).alias("met")
    return merged.select("*", chunk.alias("piece"), paired_chunk).select(
        xxhash64("bucket", least("piece", "met"), greatest("piece", "met")).alias(
            "cell"
        ),
        expr("IF(piece = met, component, piece)").alias("side"),
        "set_id",
        "component",
        "band",
    )


def with_component(df: DataFrame, forest: DataFrame) -> DataFrame:
    """Add the ``component`` of each ``set_id``, defaulting to its own id if it has no links."""
    joined = df.join(forest.withColumnRenamed("node", "set_id"), "set_id", "left")
    return joined.withColumn("component", coalesce("parent", "set_id")).drop("parent")


def _find_multi_component_buckets(members: DataFrame, store: Store) -> DataFrame:
    """Return members of multi-component buckets, with the ``largest`` component and set counts."""
    component_sizes = members.groupBy("bucket", "component").count()
    bucket_stats = component_sizes.groupBy("bucket").agg(
        F.max(struct("count", "component"))["component"].alias("largest"),
        F.max("count").alias("n_largest"),
        (F.sum("count") - F.max("count")).alias("n_others"),
    )
    mixed_buckets = store(bucket_stats.filter(col("n_others") > 0), "mixed-buckets")
    mixed_members = join_skewed_groups(
        members, mixed_buckets, "bucket", _n_sets(), "set_id"
    )
    return store(mixed_members.select(*_BUCKET_MEMBER_COLUMNS), "mixed-members")


def _merge_buckets(members: DataFrame, store: Store) -> DataFrame:
    """Merge buckets with the same largest component when doing so reduces candidate pairs.

    A cluster of similar texts recurs in every band; merging lets it be verified only once.
    """
    outside_largest = col("component") != col("largest")
    size = _n_sets().cast("double")
    set_stats = members.groupBy("largest", "component", "set_id").agg(
        F.sum(when(outside_largest, size)).alias("n_pairs"),
        count("*").alias("n_members"),
    )
    distinct_members = store(set_stats, "crowd-members")
    group_stats = distinct_members.groupBy("largest").agg(
        count_if(~outside_largest).alias("n_largest"),
        count_if(outside_largest).alias("n_others"),
        F.sum("n_pairs").alias("n_pairs_apart"),
        F.sum("n_members").alias("n_members_apart"),
    )
    group_stats = store(group_stats, "crowds")
    should_merge = col("n_others") * size < col("n_pairs_apart")

    merged = join_skewed_groups(
        distinct_members,
        group_stats.filter(should_merge),
        "largest",
        _n_sets(),
        "set_id",
    )
    merged = merged.withColumns({"bucket": xxhash64("largest"), "band": lit(0)})
    unmerged_groups = group_stats.filter(~should_merge).select(
        "largest", "n_members_apart"
    )
    unmerged = join_skewed_groups(
        members, unmerged_groups, "largest", col("n_members_apart"), "set_id"
    )
    return unmerged.select(*_BUCKET_MEMBER_COLUMNS).union(
        merged.select(*_BUCKET_MEMBER_COLUMNS)
    )


def _n_sets() -> Column:
    return col("n_largest") + col("n_others")


def _salt(n_chunks: Column) -> Column:
    return pmod(xxhash64("set_id"), n_chunks)
