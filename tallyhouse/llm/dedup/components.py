"""Connected components using union-find within partitions and pointer jumping across them.

Links always point from a node to a smaller one. In each iteration, every node is relinked to its
smallest grandparent, and union-find then merges each node's parents. These are the large-star
and small-star steps of Kiveris et al. (2014), so the number of iterations is polylogarithmic in
the component size. No task needs to hold an entire component.
"""

from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tallyhouse.llm.common.skew import join_skewed_groups
from tallyhouse.llm.common.tasks import Batches, Columns, map_batches
from tallyhouse.storage.scratch import Store

LINK_SCHEMA = "node long, parent long"

MAX_NODES_IN_MEMORY = 500_000


class DisjointSets:
    """Union-find structure in which each set's root is its smallest node."""

    def __init__(self) -> None:
        self._parents: dict[int, int] = {}

    def __len__(self) -> int:
        return len(self._parents)

    def find(self, node: int) -> int:
        """Return the root of the set containing ``node``."""
        while (parent := self._parents.get(node)) is not None:
            self._parents[node] = grandparent = self._parents.get(parent, parent)
            node = grandparent
        return node

    def union(self, first: int, second: int) -> None:
        """Merge the sets containing the two nodes."""
        min_root, max_root = sorted((self.find(first), self.find(second)))
        if min_root != max_root:
            self._parents[max_root] = min_root

    def links(self) -> Columns:
        """Return every non-root ``node`` with its root as ``parent``."""
        nodes = list(self._parents)
        return {"node": nodes, "parent": [self.find(node) for node in nodes]}


def connected_components(
    links: DataFrame, store: Store, nodes_in_memory: int = MAX_NODES_IN_MEMORY
) -> DataFrame:
    """Map each node to the smallest node in its component, treating ``links`` as undirected.

    The smallest node itself has no output row. ``store`` materializes each iteration's results.
    """
    while True:
        forest = store(_merge_parents(links, nodes_in_memory), "forest")
        junctions = store(_find_junction_nodes(forest), "junctions")
        if junctions.filter(col("grandparent").isNotNull()).isEmpty():
            return forest
        joined = join_skewed_groups(
            forest, junctions, "parent", col("n_links"), "node", "left"
        )
        links = joined.select("node", coalesce("grandparent", "parent").alias("parent"))


def _merge_parents(links: DataFrame, limit: int) -> DataFrame:
    """Run union-find map-side to reduce links per node, then again after repartitioning by node."""
    reduced = map_batches(links, partial(_union_find, limit, False), LINK_SCHEMA)
    by_node = reduced.repartition("node").sortWithinPartitions("node")
    return map_batches(by_node, partial(_union_find, limit, True), LINK_SCHEMA)


def _union_find(
    limit: int, keep_nodes_whole: bool, batches: Batches
) -> Iterator[Columns]:
    sets, previous_node = DisjointSets(), None
    for batch in batches:
        nodes, parents = (
            batch[name].to_numpy().tolist() for name in ("node", "parent")
        )
        for node, parent in zip(nodes, parents, strict=True):
            if len(sets) >= limit and not (keep_nodes_whole and node == previous_node):
                yield sets.links()
                sets = DisjointSets()
            sets.union(node, parent)
            previous_node = node
    yield sets.links()


def _find_junction_nodes(forest: DataFrame) -> DataFrame:
    """Return nodes of degree > 1 as ``parent``, with their smallest parent as ``grandparent``.

    ``grandparent`` is null for roots. The forest has converged once all these nodes are roots.
    """
    endpoints = forest.union(forest.select("parent", lit(None)))
    nodes = endpoints.groupBy("node").agg(
        F.min("parent").alias("grandparent"), count("*").alias("n_links")
    )
    return nodes.filter(col("n_links") > 1).withColumnRenamed("node", "parent")
