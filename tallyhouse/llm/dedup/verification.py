"""Verify the candidate pairs produced by LSH banding.

Candidates arrive in *cells*: small groups of shingle sets, in which two sets are compared if they
differ in both ``side`` and ``component``. Pairs are first filtered by set size and signature, so
only the texts of likely matches are shuffled. These are then compared exactly, skipping pairs that
are already connected, so a cell yields fewer links than it has members.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.common.arrays import (
    bounded_slices,
    segment_ids,
    concat_ranges,
    run_start_mask,
    unpack_rows,
)
from tallyhouse.llm.common.tasks import (
    Batches,
    Columns,
    split_batches,
    map_batches,
    to_bytes,
    align_batches_to_groups,
)
from tallyhouse.llm.dedup.components import LINK_SCHEMA, DisjointSets
from tallyhouse.llm.dedup.shingles import are_similar, shingle_sets
from tallyhouse.llm.dedup.superminhash import SLOT_DTYPE

_PAIRS_PER_CHUNK = 16_384


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard similarity threshold and LSH banding parameters for linking texts.

    For a pair exactly at ``percent``, banding has a false negative rate of about ``miss_chance``
    and the signature filter has a lower one. Both rates drop sharply for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 75
    band_slots: int = 4
    miss_chance: float = 1e-8

    def __post_init__(self) -> None:
        if not 0 < self.percent < 100:
            raise ValueError(f"percent must lie between 0 and 100, not {self.percent}")

    @property
    def bands(self) -> int:
        """The number of LSH bands."""
        band_mismatch_prob = 1 - (self.percent / 100) ** self.band_slots
        return math.ceil(math.log(self.miss_chance) / math.log(band_mismatch_prob))

    @property
    def slots(self) -> int:
        """The number of slots in a signature."""
        return self.bands * self.band_slots

    @property
    def least_equal_slots(self) -> float:
        """The minimum matching slot count: 6.5 standard deviations below its mean at ``percent``."""
        threshold = self.percent / 100
        return self.slots * threshold - 6.5 * math.sqrt(
            self.slots * threshold * (1 - threshold)
        )


def find_verified_links(
    cells: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return links between components that connect all similar pairs in the cells.

    ``cells`` has columns ``cell``, ``set_id``, ``side``, ``component`` and ``band``; a pair that
    also matches in an earlier band is handled by that band. ``sets`` has columns ``set_id``,
    ``n_shingles``, ``signature`` and ``text``.
    """
    with_signatures = cells.join(sets.drop("text"), "set_id")
    candidates = map_batches(
        with_signatures.repartition("cell").sortWithinPartitions("cell", "side"),
        partial(_filter_candidates, similarity),
        "cell long, side long, set_id long, component long, partners array<long>",
    )
    with_texts = candidates.join(sets.select("set_id", "text"), "set_id")
    sorted_candidates = with_texts.repartition("cell").sortWithinPartitions(
        "cell", "side"
    )
    return map_batches(
        sorted_candidates, partial(_verify_candidates, similarity), LINK_SCHEMA
    )


def _filter_candidates(
    similarity: SimilarityConfig, batches: Batches
) -> Iterator[Columns]:
    """Keep rows with a likely match, listing their matches from earlier sides in ``partners``."""
    for batch in align_batches_to_groups(batches, "cell"):
        set_ids = batch["set_id"].to_numpy()
        is_candidate = np.zeros(len(batch), bool)
        partners = defaultdict(list)
        for later, earlier in _iter_candidate_pairs(batch, similarity):
            is_candidate[later] = is_candidate[earlier] = True
            for row, partner_id in zip(
                later.tolist(), set_ids[earlier].tolist(), strict=True
            ):
                partners[row].append(partner_id)
        candidates = batch.filter(is_candidate)
        yield {name: candidates[name] for name in candidates.schema.names} | {
            "partners": [partners[row] for row in np.flatnonzero(is_candidate).tolist()]
        }


def _iter_candidate_pairs(
    batch: pa.RecordBatch, similarity: SimilarityConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    cell, side, component, band, n_shingles = (
        batch[name].to_numpy()
        for name in ("cell", "side", "component", "band", "n_shingles")
    )
    signatures = unpack_rows(batch["signature"], SLOT_DTYPE)[0].reshape(len(batch), -1)
    cell_start = _last_marked_indices(run_start_mask(cell))
    pair_counts = (
        _last_marked_indices(run_start_mask(cell) | run_start_mask(side)) - cell_start
    )

    for chunk in bounded_slices(pair_counts, _PAIRS_PER_CHUNK):
        later = chunk.start + segment_ids(pair_counts[chunk])
        earlier = concat_ranges(cell_start[chunk], pair_counts[chunk])
        sizes = n_shingles[later], n_shingles[earlier]
        is_eligible = 100 * np.minimum(*sizes) >= similarity.percent * np.maximum(
            *sizes
        )
        is_eligible &= component[later] != component[earlier]
        later = later[is_eligible]
        earlier = earlier[is_eligible]

        equal_slots = signatures[later] == signatures[earlier]
        is_candidate = (
            np.count_nonzero(equal_slots, axis=1) >= similarity.least_equal_slots
        )
        later = later[is_candidate]
        earlier = earlier[is_candidate]
        equal_bands = (
            equal_slots[is_candidate]
            .reshape(-1, similarity.bands, similarity.band_slots)
            .all(axis=2)
        )
        no_earlier_match = equal_bands.argmax(axis=1) >= band[later]
        yield later[no_earlier_match], earlier[no_earlier_match]


def _last_marked_indices(mask: np.ndarray) -> np.ndarray:
    """Return the index of the last true value at or before each position."""
    return np.maximum.accumulate(np.where(mask, np.arange(len(mask)), 0))


def _verify_candidates(
    similarity: SimilarityConfig, batches: Batches
) -> Iterator[Columns]:
    current_cell = None
    sets_by_id = {}
    union_find = DisjointSets()
    for batch in split_batches(batches, "text"):
        links = {"node": [], "parent": []}
        sets = shingle_sets(to_bytes(batch["text"]), similarity.shingle_words)
        for row, shingles in zip(
            batch.drop_columns("text").to_pylist(), sets, strict=True
        ):
            if row["cell"] != current_cell:
                current_cell = row["cell"]
                sets_by_id = {}
                union_find = DisjointSets()
            component = row["component"]
            sets_by_id[row["set_id"]] = component, shingles
            for other_component, other_shingles in map(
                sets_by_id.__getitem__, row["partners"]
            ):
                disconnected = union_find.find(component) != union_find.find(
                    other_component
                )
                if disconnected and are_similar(
                    shingles, other_shingles, similarity.percent
                ):
                    union_find.union(component, other_component)
                    links["node"].append(component)
                    links["parent"].append(other_component)
        yield links
