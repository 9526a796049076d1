"""Tests comparing hierarchy roots and subtree totals with a naive ancestor traversal."""

import random
from collections import Counter
from functools import partial

import pytest
from pyspark.sql.functions import col

from tallyhouse.operators import hierarchy
from tallyhouse.session import session_settings
from tallyhouse.storage import scratch
from tests.helpers import executed_plan, make_df, collect_rows


def make_cyclic_links(seed):
    """Build a random parent map with cycles of varied sizes, fed by chains of lower-sorting codes."""
    rng = random.Random(seed)
    codes = [f"c{n}" for n in range(150)]
    parents = {code: rng.choice([*codes, *[None] * 5, "unlisted"]) for code in codes}
    for size in (1, 2, 3, 4, 5, 8, 13):
        cycle = rng.sample([f"r{size}.{n}" for n in range(size)], size)
        tail = rng.sample([f"a{size}.{n}" for n in range(20)], rng.randrange(20))
        path = [*tail, *cycle, cycle[0]]
        parents.update(zip(path, path[1:]))
    return parents


def trace_ancestors(code, parents):
    """Return the path from a code through its ancestors, and the codes in any cycle it reaches."""
    path = []
    while code is not None and code not in path:
        path.append(code)
        code = parents.get(code)
    return path, path[path.index(code) :] if code is not None else []


@pytest.mark.parametrize("seed", [1, 2])
def test_roots_match_naive_traversal(spark, seed):
    parents = make_cyclic_links(seed)
    roots_df = hierarchy.find_heads(
        make_df(spark, code=parents, parent=parents.values())
    )
    traversals = {
        code: trace_ancestors(code, parents)
        for code in {*parents, *parents.values()} - {None}
    }
    assert sorted(collect_rows(roots_df)) == sorted(
        (code, min(cycle, default=path[-1]), bool(cycle))
        for code, (path, cycle) in traversals.items()
    )


@pytest.mark.parametrize("seed", [3, 4])
def test_subtree_totals_match_naive_traversal(spark, seed):
    parents = make_cyclic_links(seed)
    weights = {code: 1 + n * n for n, code in enumerate(parents)}
    expected = Counter()
    for code, weight in weights.items():
        expected.update(dict.fromkeys(trace_ancestors(code, parents)[0], weight))
    edges_df = make_df(
        spark, code=parents, parent=parents.values(), weight=weights.values()
    )
    totals_df = hierarchy.subtree_totals(edges_df, ["weight"]).select(
        "code", "total_weight"
    )
    assert sorted(collect_rows(totals_df)) == sorted(expected.items())


@pytest.fixture
def passes(monkeypatch):
    """Capture the DataFrame materialized in each iteration."""
    captured_dfs, original_store = [], scratch._store

    def capture_and_store(df, folder):
        captured_dfs.append(df)
        return original_store(df, folder)

    monkeypatch.setattr(scratch, "_store", capture_and_store)
    # Disable scratch cleanup so tests can re-execute earlier iterations.
    monkeypatch.setattr(scratch, "_remove_scratch_folder", lambda *_: None)
    return captured_dfs


def test_iteration_count_is_logarithmic_in_depth(spark, passes):
    chain_df = spark.range(1000).select(
        col("id").alias("code"), (col("id") + 1).alias("parent")
    )
    roots_df = hierarchy.find_heads(chain_df)
    assert collect_rows(roots_df.groupBy("head", "in_ring").count()) == [
        (1000, False, 1001)
    ]
    assert len(passes) <= 11


@pytest.mark.parametrize(
    "trace",
    [hierarchy.find_heads, partial(hierarchy.subtree_totals, weights=["weight"])],
)
def test_high_fanout_parent_triggers_adaptive_skew_join(spark, passes, trace):
    star_df = spark.range(1, 40_000).selectExpr(
        "id AS code", "0 AS parent", "1 AS weight"
    )
    skew_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10KB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB",
    }
    with session_settings(spark, skew_join_settings):
        assert trace(star_df).count() == 40_000
        assert "skew=true" in executed_plan(passes[1])
