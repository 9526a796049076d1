"""Exact top-k search by inner product, with one M-tree per vector shard.

Vectors and queries are both hash-partitioned into groups of bounded size, since either side may be
too large to broadcast. A task holds one shard and one query block at a time, and emits only ``k``
rows per query to the final ranking, regardless of how many shards it searches.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    transform,
    xxhash64,
)

from tallyhouse.llm.common.arrays import get_lengths
from tallyhouse.llm.common.tasks import Batches, Columns, map_batches, ship_package
from tallyhouse.llm.search.mtree import MTree

SCALE = 1024
GROUP_ROWS = 8192

# Below this squared norm, inner products cannot overflow int64.
_MAX_SQUARED_NORM = 9e18

_MATCH_SCHEMA = pa.schema(dict.fromkeys(["query_id", "vec_id", "score"], pa.int64()))


def quantize(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """Quantize ``embedding`` as ``floor(scale * x)``, returning ``vec_id`` and ``vector``.

    Drops rows with a null id, and vectors that are null, contain a null or non-finite
    component, or are large enough for their scores to overflow int64.
    """
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    squared_norm = aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x)
    # Nulls propagate through the sum, and Spark orders NaN above every number.
    is_valid = col("vec_id").isNotNull() & (squared_norm < _MAX_SQUARED_NORM)
    vector = transform(scaled, lambda x: floor(x))
    return embeddings.filter(is_valid).select(
        col("vec_id").cast("long"), vector.alias("vector")
    )


def top_k_by_inner_product(
    queries: DataFrame, vectors: DataFrame, k: int = 10, group_rows: int = GROUP_ROWS
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` vectors.

    Both inputs must be in the format returned by :func:`quantize`. A query never matches its own
    id, and ties go to the smaller id. With fewer than ``k`` candidates, all are returned. Shorter
    vectors are zero-padded. Rows that share an id are deduplicated, keeping the highest score.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    ship_package(vectors.sparkSession)
    n_shards, n_blocks = (
        max(1, math.ceil(df.count() / group_rows)) for df in (vectors, queries)
    )
    grouped_vectors = _partition_and_replicate(
        vectors, "shard", n_shards, "block", n_blocks
    ).groupBy("shard", "block")
    grouped_queries = _partition_and_replicate(
        queries, "block", n_blocks, "shard", n_shards
    ).groupBy("shard", "block")
    matches = grouped_vectors.cogroup(grouped_queries).applyInArrow(
        lambda shard, block: _search_shard(shard, block, k),
        "query_id long, vec_id long, score long",
    )
    return top_k_per_partition(
        top_k_per_partition(matches, k).repartition("query_id"), k
    )


def top_k_per_partition(matches: DataFrame, k: int) -> DataFrame:
    """Keep each query's top ``k`` distinct ids per partition, with a partition-local ``rank``."""
    sorted_df = matches.drop("rank").sortWithinPartitions(
        "query_id", desc("score"), "vec_id"
    )
    schema = "query_id long, rank int, vec_id long, score long"
    return map_batches(sorted_df, partial(_take_top_k_distinct, k), schema)


def _take_top_k_distinct(k: int, batches: Batches) -> Iterator[Columns]:
    current_query_id, seen_ids = None, set()
    for batch in batches:
        ranks = np.zeros(len(batch), np.int32)
        query_ids, vec_ids = (
            batch[name].to_numpy().tolist() for name in ("query_id", "vec_id")
        )
        for row, (query_id, vec_id) in enumerate(zip(query_ids, vec_ids, strict=True)):
            if query_id != current_query_id:
                current_query_id, seen_ids = query_id, set()
            if len(seen_ids) < k and vec_id not in seen_ids:
                seen_ids.add(vec_id)
                ranks[row] = len(seen_ids)
        yield batch.append_column("rank", pa.array(ranks)).filter(ranks > 0)


def _partition_and_replicate(
    df: DataFrame, bucket_col: str, n_buckets: int, replica_col: str, n_replicas: int
) -> DataFrame:
    """Deduplicate rows, assign each to a hash bucket, and replicate it ``n_replicas`` times."""
    distinct_df = df.select("vec_id", "vector").distinct()
    return distinct_df.select(
        "*",
        pmod(xxhash64("vec_id", "vector"), lit(n_buckets))
        .cast("int")
        .alias(bucket_col),
        explode(sequence(lit(0), lit(n_replicas - 1))).alias(replica_col),
    )


def _search_shard(shard: pa.Table, block: pa.Table, k: int) -> pa.Table:
    if not len(shard) or not len(block):
        return _MATCH_SCHEMA.empty_table()
    ids = shard["vec_id"].to_numpy()
    query_ids = block["vec_id"].to_numpy()
    matrix = _to_padded_matrix(
        pa.chunked_array([*shard["vector"].chunks, *block["vector"].chunks])
    )
    tree = MTree(ids, matrix[: len(ids)])
    # Over-fetch, since each duplicate id can occupy a slot without adding a distinct result.
    limit = k + len(ids) - len(np.unique(ids))
    match_ids, scores = zip(
        *(
            tree.search(query, limit, query_id)
            for query_id, query in zip(query_ids, matrix[len(ids) :])
        )
    )
    columns = [
        np.repeat(query_ids, get_lengths(match_ids)),
        np.hstack(match_ids),
        np.hstack(scores),
    ]
    return pa.table(columns, schema=_MATCH_SCHEMA)


def _to_padded_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()), np.int64)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix
