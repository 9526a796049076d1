"""Roots and subtree totals for a ``code``/``parent`` hierarchy of any depth, including cycles.

Uses pointer jumping: every node stores a pointer to an ancestor, and each iteration replaces it
with that ancestor's pointer, doubling the distance. A chain of a million nodes takes twenty
iterations. The state has one row per node throughout; the transitive closure is never built.

Each iteration is materialized to the shared scratch directory. This truncates the lineage and
makes both sides of the next join plain scans, so adaptive query execution can split the skewed
partition of an ancestor that many nodes point to.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, when

from tallyhouse.storage.scratch import materialize, repeat_until


def find_heads(links: DataFrame) -> DataFrame:
    """Return the root (``head``) of every code and parent in ``links``.

    The root is the first node without a parent on the ancestor path. If the path enters a
    cycle, the root is the minimum code in the cycle and ``in_ring`` is true. A code with
    multiple rows uses its maximum parent.
    """
    resolved = _resolve_roots(_build_nodes(links, []), [])
    return resolved.select("code", "head", col("ancestor").isNotNull().alias("in_ring"))


def subtree_totals(links: DataFrame, weights: Sequence[str]) -> DataFrame:
    """Return ``weights`` and their subtree sums, ``total_<name>``, for every code and parent.

    A total counts the node and each of its descendants once. All nodes in a cycle are
    reachable from each other, so they share the total of everything under their root.
    """
    total_cols = [f"total_{weight}" for weight in weights]
    nodes = _build_nodes(links, weights).withColumns(
        dict(zip(total_cols, map(col, weights)))
    )
    resolved = _resolve_roots(nodes, total_cols)

    # Remaining pointers all jump the same distance into cycles, so they cover every cycle node.
    cyclic_components = resolved.filter(col("ancestor").isNotNull())
    cycle_codes = cyclic_components.select(
        col("ancestor").alias("code"), "head"
    ).distinct()
    cycle_totals = cyclic_components.groupBy("head").agg(
        *(
            F.sum(weight).alias(f"ring_{total}")
            for weight, total in zip(weights, total_cols)
        )
    )
    cycle_nodes = cycle_codes.join(materialize(cycle_totals, "rings"), "head").drop(
        "head"
    )
    return resolved.join(cycle_nodes, "code", "left").select(
        "code",
        *weights,
        *(coalesce(f"ring_{total}", total).alias(total) for total in total_cols),
    )


def _build_nodes(links: DataFrame, weights: Sequence[str]) -> DataFrame:
    """Return one row per code, including codes that appear only as a parent."""
    edges = links.select("code", "parent", *weights).filter(col("code").isNotNull())
    parents = edges.select(col("parent").alias("code")).filter(col("code").isNotNull())
    return (
        edges.unionByName(parents, allowMissingColumns=True)
        .groupBy("code")
        .agg(
            F.max("parent").alias("parent"),
            *(coalesce(F.sum(weight), lit(0)).alias(weight) for weight in weights),
        )
    )


def _resolve_roots(nodes: DataFrame, total_cols: Sequence[str]) -> DataFrame:
    """Apply pointer jumping until every node's root is resolved.

    At jump distance n, ``ancestor`` is the code n levels up (null past a parentless root),
    ``least`` is the minimum of the n codes on that path, and ``total_cols`` cover nodes fewer
    than n levels below. Totals for nodes in a cycle double-count some nodes and are invalid.
    """
    initial_state = nodes.withColumnRenamed("parent", "ancestor").withColumns(
        {"least": col("code"), "head": when(col("ancestor").isNull(), col("code"))}
    )
    return repeat_until(
        initial_state,
        step=lambda state: _add_descendant_totals(
            _double_pointers(state), state, total_cols
        ),
        done=lambda state: state.filter(col("head").isNull()).isEmpty(),
        label="hierarchy",
    )


def _double_pointers(state: DataFrame) -> DataFrame:
    ancestors = state.select(
        col("code").alias("ancestor"),
        *(col(name).alias(f"above_{name}") for name in ("ancestor", "least", "head")),
    )
    # The same minimum code in two consecutive path segments indicates a cycle.
    cycle_root = when(col("least") == col("above_least"), col("least"))
    advanced = state.join(ancestors, "ancestor").withColumns(
        {
            "head": coalesce("head", "above_head", cycle_root),
            "least": least("least", "above_least"),
            "ancestor": col("above_ancestor"),
        }
    )
    return state.filter(col("ancestor").isNull()).unionByName(
        advanced.select(state.columns)
    )


def _add_descendant_totals(
    next_state: DataFrame, state: DataFrame, total_cols: Sequence[str]
) -> DataFrame:
    if not total_cols:
        return next_state
    descendant_totals = state.groupBy(col("ancestor").alias("code")).agg(
        *(F.sum(total).alias(f"below_{total}") for total in total_cols)
    )
    updated_totals = {
        total: col(total) + coalesce(f"below_{total}", lit(0)) for total in total_cols
    }
    return (
        next_state.join(descendant_totals, "code", "left")
        .withColumns(updated_totals)
        .select(state.columns)
    )
