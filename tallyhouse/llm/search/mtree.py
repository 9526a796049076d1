"""An M-tree for exact maximum inner product search.

The tree (Ciaccia, Patella and Zezula, 1997) requires a metric. Vectors are augmented with an extra
coordinate that equalizes their norms, so a query's nearest neighbour has the largest inner product.
Distances are used only for pruning; results are ranked by exact integer scores.
"""

import heapq
import math
from dataclasses import dataclass

import numpy as np

PAGE_CAPACITY = 128

# Upper bound on the rounding error of a computed distance, relative to the vectors' norm.
_ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class Page:
    """A tree node. Leaf entries are vectors; internal entries route to child pages."""

    entries: np.ndarray
    parent_distances: np.ndarray
    covering_radii: np.ndarray
    children: np.ndarray | None


class MTree:
    """A bulk-loaded tree over the rows of an integer matrix, which must not be empty."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, capacity: int = PAGE_CAPACITY
    ) -> None:
        self._ids = ids
        self._vectors = vectors
        self._capacity = capacity
        squared_norms = (vectors * vectors).sum(axis=1)
        self._norm = math.sqrt(squared_norms.max())
        self._points = np.column_stack(
            (vectors, np.sqrt(squared_norms.max() - squared_norms))
        )
        self.pages: list[Page] = []
        self.distances_computed = 0
        self._root = self._load(np.arange(len(ids)), router=0)

    def search(
        self, query: np.ndarray, k: int, excluded_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` ids and scores, ordered by descending score, then ascending id."""
        # Scaling the query to the common norm preserves the ranking and tightens the bounds.
        scale = self._norm / (math.sqrt(query @ query) or 1)
        point = np.append(query * scale, 0)
        squared_norm_sum = point @ point + self._norm**2
        best_ids = np.empty(0, np.int64)
        best_scores = np.empty(0, np.int64)
        radius = math.inf

        queue = [(0.0, float(np.linalg.norm(self._points[0] - point)), self._root)]
        while queue and queue[0][0] <= radius:
            _, router_distance, page_id = heapq.heappop(queue)
            page = self.pages[page_id]
            # Prune with the triangle inequality, using only precomputed distances.
            lower_bounds = (
                np.abs(page.parent_distances - router_distance) - page.covering_radii
            )
            is_candidate = lower_bounds <= radius
            rows = page.entries[is_candidate]
            distances = np.sqrt(
                np.maximum(squared_norm_sum - 2 * (self._points[rows] @ point), 0)
            )
            self.distances_computed += len(rows)

            if page.children is not None:
                bounds = np.maximum(distances - page.covering_radii[is_candidate], 0)
                children = page.children[is_candidate].tolist()
                for item in zip(
                    bounds.tolist(), distances.tolist(), children, strict=True
                ):
                    if item[0] <= radius:
                        heapq.heappush(queue, item)
            elif len(rows := rows[distances <= radius]):
                rows = rows[self._ids[rows] != excluded_id]
                ids = np.concatenate((best_ids, self._ids[rows]))
                scores = np.concatenate((best_scores, self._vectors[rows] @ query))
                top_k = np.lexsort((ids, -scores))[:k]
                best_ids, best_scores = ids[top_k], scores[top_k]
                if len(top_k) == k:
                    kth_distance = math.sqrt(
                        max(squared_norm_sum - 2 * scale * best_scores[-1], 0)
                    )
                    radius = kth_distance + _ROUNDING_TOLERANCE * self._norm
        return best_ids, best_scores

    def _load(self, rows: np.ndarray, router: int) -> int:
        """Build the subtree for ``rows`` under routing object ``router`` and return its page id."""
        if len(rows) <= self._capacity:
            page = Page(rows, self._distances(rows, router), np.zeros(len(rows)), None)
        else:
            groups = self._split(rows)
            routers = np.array([self._most_central(group) for group in groups])
            subtrees = list(zip(groups, routers, strict=True))
            page = Page(
                routers,
                self._distances(routers, router),
                np.array([self._distances(*subtree).max() for subtree in subtrees]),
                np.array([self._load(*subtree) for subtree in subtrees]),
            )
        self.pages.append(page)
        return len(self.pages) - 1

    def _split(self, rows: np.ndarray) -> list[np.ndarray]:
        """Cluster rows by nearest sampled seed, or split evenly if duplicates skew the clusters."""
        n_groups = min(self._capacity, math.ceil(2 * len(rows) / self._capacity))
        seeds = np.random.default_rng(len(rows)).choice(rows, n_groups, replace=False)
        nearest = (self._points[rows] @ self._points[seeds].T).argmax(axis=1)
        sizes = np.bincount(nearest)
        sorted_rows = rows[np.argsort(nearest, kind="stable")]
        if 4 * sizes.max() > 3 * len(rows):
            return np.array_split(sorted_rows, n_groups)
        return np.split(sorted_rows, np.cumsum(sizes[sizes > 0])[:-1])

    def _most_central(self, rows: np.ndarray) -> int:
        points = self._points[rows]
        return rows[(points @ points.mean(axis=0)).argmax()]

    def _distances(self, rows: np.ndarray, target_row: int) -> np.ndarray:
        return np.linalg.norm(self._points[rows] - self._points[target_row], axis=1)
