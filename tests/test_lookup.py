"""Tests that lookups return each left row exactly once, regardless of join strategy."""

from collections import Counter
from functools import partial

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from tallyhouse.operators.lookup import lookup_left_join, lookup_skewed
from tallyhouse.session import session_settings
from tests.helpers import executed_plan, make_df, collect_rows

NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.mark.parametrize(
    "lookup",
    [
        pytest.param(lookup_left_join, id="plain"),
        pytest.param(partial(lookup_left_join, small_left=True), id="small-left"),
        pytest.param(partial(lookup_skewed, row_id=["id"]), id="broadcast"),
        pytest.param(
            partial(lookup_skewed, row_id=["id"], broadcast_bytes=0), id="salted"
        ),
    ],
)
def test_handles_missing_duplicate_and_null_join_keys(spark, lookup):
    left_df = make_df(
        spark, id=range(6), key=["a", "a", "missing", None, "", "nameless"]
    )
    dim_df = make_df(
        spark,
        key=["a", "a", None, "", "unused", "nameless"],
        name=["Art", "Arts", "No key", "Empty", "Unused", None],
    )
    assert sorted(collect_rows(lookup(left_df, dim_df, "key", "name"))) == [
        (0, "a", "Arts"),
        (1, "a", "Arts"),
        (2, "missing", None),
        (3, None, None),
        (4, "", "Empty"),
        (5, "nameless", None),
    ]


def test_lookup_table_is_broadcast_only_within_size_limit(spark):
    left_df = make_df(spark, id=[1], key="a")
    dim_df = make_df(spark, key="ab", name=["x" * 500] * 2)
    with session_settings(spark, NO_AUTOMATIC_BROADCAST):
        under_limit_plan = executed_plan(
            lookup_skewed(left_df, dim_df, "key", "name", ["id"], 2000)
        )
        over_limit_plan = executed_plan(
            lookup_skewed(left_df, dim_df, "key", "name", ["id"], 1000)
        )
    assert "BroadcastHashJoin" in under_limit_plan
    assert "Broadcast" not in over_limit_plan


def test_skewed_key_is_spread_across_partitions_without_broadcast(spark):
    left_df = spark.range(8000).withColumn(
        "key", when(col("id") < 7000, 0).otherwise(col("id"))
    )
    dim_df = spark.range(8000).select(col("id").alias("key"), lit("name").alias("name"))
    with session_settings(spark, NO_AUTOMATIC_BROADCAST):
        joined_df = lookup_skewed(
            left_df, dim_df, "key", "name", ["id"], broadcast_bytes=0
        )
        partition_counts = Counter(
            collect_rows(joined_df.select("name", spark_partition_id()))
        )
    assert partition_counts.total() == 8000
    assert max(partition_counts.values()) < 4000
