"""Tests for counting, sorting, row numbering and top-k, checked against plain Python."""

import random
from collections import Counter
from itertools import accumulate, groupby

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    greatest,
    lit,
    spark_partition_id,
    when,
)

from tallyhouse.operators import ordering
from tallyhouse.operators.aggregates import (
    count_by_key,
    merge_counts,
    deduplicate_by_key,
)
from tallyhouse.operators.leaders import (
    top_k_with_position,
    top_k,
    top_k_per_group,
    top_k_with_ties,
)
from tallyhouse.operators.positions import with_position, with_running_total, with_rank
from tests.helpers import executed_plan, make_df, collect_rows

COUNTS = {"S9": 2, "S10": 2, "": 1, "S2": 3, "S7": 1, None: 2}


@pytest.fixture
def counts(spark):
    return make_df(spark, key=COUNTS, cnt=COUNTS.values())


@pytest.fixture(scope="module")
def skewed():
    """Return (group, key, cnt) rows skewed toward one group and one count value."""
    rng = random.Random(1)
    groups = ["hot"] * 6 + ["a", "b", None]
    return [
        (rng.choice(groups), f"k{n}", rng.choice([1, 1, 1, n % 40]))
        for n in range(3000)
    ]


def make_counts_df(spark, rows):
    return make_df(spark, **dict(zip(["group", "key", "cnt"], zip(*rows))))


def sort_by_count_desc(rows):
    return sorted(rows, key=lambda row: (-row[2], row[1]))


def rank_within_groups(rows):
    sorted_rows = sorted(sort_by_count_desc(rows), key=lambda row: str(row[0]))
    groups = groupby(sorted_rows, key=lambda row: row[0])
    return {
        (*row, pos) for _, group_rows in groups for pos, row in enumerate(group_rows, 1)
    }


@pytest.mark.parametrize(
    ("sort", "keys"),
    [
        (ordering.sort_by_key, ["", "S10", "S2", "S7", "S9", None]),
        (ordering.sort_count_desc_key_asc, ["S2", "S10", "S9", None, "", "S7"]),
        (ordering.sort_count_desc_key_desc, ["S2", "S9", "S10", None, "S7", ""]),
        (ordering.sort_count_asc, ["", "S7", "S10", "S9", None, "S2"]),
    ],
)
def test_sorts_break_ties_by_key(counts, sort, keys):
    assert [key for key, _ in collect_rows(sort(counts, "key"))] == keys


def test_sort_count_desc_distributes_ties_across_partitions(spark):
    counts_df = spark.range(4000).withColumn("cnt", greatest(col("id") - 3990, lit(1)))
    sorted_rows = collect_rows(
        ordering.sort_count_desc(counts_df).select("cnt", spark_partition_id())
    )
    assert [cnt for cnt, _ in sorted_rows] == [*range(9, 1, -1), *[1] * 3992]
    assert max(Counter(partition_id for _, partition_id in sorted_rows).values()) < 1500


def test_sort_within_partitions_sorts_without_shuffle(spark):
    sorted_df = ordering.sort_within_partitions(
        spark.range(0, 6, numPartitions=2), desc("id")
    )
    assert [value for (value,) in collect_rows(sorted_df)] == [2, 1, 0, 5, 4, 3]
    assert "Exchange" not in executed_plan(sorted_df)


def test_merged_partial_counts_match_direct_count(spark, skewed):
    partial_df = count_by_key(
        make_counts_df(spark, skewed).withColumnRenamed("cnt", "day"), "group", "day"
    )
    assert dict(collect_rows(merge_counts(partial_df, "group"))) == Counter(
        row[0] for row in skewed
    )


def test_merge_counts_raises_only_if_final_total_overflows(spark):
    max_int64 = 2**63 - 1
    in_range_df = make_df(spark, key="aaa", cnt=[max_int64, 5, -9]).coalesce(1)
    assert collect_rows(merge_counts(in_range_df, "key")) == [("a", max_int64 - 4)]
    with pytest.raises(PySparkException, match="does not fit 64 bits"):
        merge_counts(make_df(spark, key="aa", cnt=[max_int64, 1]), "key").collect()


def test_deduplicate_by_key_keeps_max_or_latest_value(spark):
    names_df = make_df(spark, key="aaaa", name=["z", "m", "n", None], day=[1, 2, 2, 0])
    assert collect_rows(deduplicate_by_key(names_df, "key", "name")) == [("a", "z")]
    assert collect_rows(
        deduplicate_by_key(names_df, "key", "name", order_by="day")
    ) == [("a", "n")]


def test_top_k_breaks_ties_by_descending_key(counts):
    assert collect_rows(top_k(counts, "key", k=2)) == [("S2", 3), ("S9", 2)]
    assert [
        pos for *_, pos in collect_rows(top_k_with_position(counts, "key", k=99))
    ] == [1, 2, 3, 4, 5, 6]
    with pytest.raises(ValueError, match="at least 1"):
        top_k(counts, "key", k=0)


def test_top_k_with_ties_includes_all_tied_rows(counts):
    ranks = {key: rank for key, _, rank in collect_rows(top_k_with_ties(counts, k=2))}
    assert ranks == {"S2": 1, "S9": 2, "S10": 2, None: 2}


@pytest.mark.parametrize("k", [3, 1500])
def test_top_k_per_group_handles_small_and_large_k(spark, skewed, k):
    top_df = top_k_per_group(
        make_counts_df(spark, skewed), ["group"], [desc("cnt"), asc("key")], k
    )
    assert set(collect_rows(top_df)) == {
        row for row in rank_within_groups(skewed) if row[-1] <= k
    }


def test_positions_are_consecutive_across_partitions(spark, skewed):
    numbered_df = with_position(make_counts_df(spark, skewed), [desc("cnt"), "key"])
    expected = [(*row, pos) for pos, row in enumerate(sort_by_count_desc(skewed), 1)]
    assert collect_rows(numbered_df.orderBy("pos")) == expected


def test_positions_restart_per_group_when_groups_span_partitions(spark, skewed):
    numbered_df = with_position(
        make_counts_df(spark, skewed), [desc("cnt"), "key"], within=["group"]
    )
    assert set(collect_rows(numbered_df)) == rank_within_groups(skewed)


def test_running_totals_accumulate_across_partitions(spark, skewed):
    totals_df = with_running_total(
        make_counts_df(spark, skewed), [desc("cnt"), "key"], "cnt"
    )
    running_totals = list(accumulate(row[2] for row in sort_by_count_desc(skewed)))
    expected = [
        (pos, total, running_totals[-1]) for pos, total in enumerate(running_totals, 1)
    ]
    assert (
        sorted(collect_rows(totals_df.select("pos", "running_cnt", "total_cnt")))
        == expected
    )


def test_with_rank_assigns_same_rank_to_large_tie_group(spark):
    numbered_df = spark.range(1, 60_001).select(
        col("id").alias("pos"), when(col("id") <= 7, 2).otherwise(1).alias("cnt")
    )
    rank_counts_df = count_by_key(with_rank(numbered_df, ["cnt"]), "place")
    assert dict(collect_rows(rank_counts_df)) == {1: 7, 8: 59_993}
