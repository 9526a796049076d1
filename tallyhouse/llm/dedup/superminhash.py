"""SuperMinHash signatures (Ertl, 2017).

Each element permutes the signature slots and generates the candidate value ``j + r`` for the
``j``-th slot, with ``r`` uniform in [0, 1). Each slot keeps its minimum. Spreading an element's
values over all ranks makes the slots negatively correlated, so the Jaccard similarity estimate has
lower variance than with plain MinHash. Values increase with ``j``, so a set can stop early once all
of its slots are filled. A large set needs only the first value of each element.
"""

from collections.abc import Sequence

import numpy as np

from tallyhouse.llm.common.arrays import (
    GOLDEN_GAMMA,
    bounded_slices,
    get_lengths,
    segment_ids,
    mix64,
)

# Each output slot stores 16 random bits of its minimum value.
SLOT_DTYPE = np.dtype("<u2")

_FRACTION_BITS = 44
_EMPTY_SLOT = np.iinfo(np.uint64).max

# Limits the memory used by the partial slot permutations of one chunk of elements.
_SHUFFLE_CELLS = 1 << 23


def compute_signatures(sets: Sequence[np.ndarray], n_slots: int) -> np.ndarray:
    """Return one signature row of ``n_slots`` slots for each set of distinct 64-bit hashes."""
    set_sizes = get_lengths(sets)
    elements = np.concatenate([np.empty(0, np.uint64), *sets])
    set_ids = segment_ids(set_sizes)
    minimums = np.full((len(sets), n_slots), _EMPTY_SLOT, np.uint64)
    chunk_size = _SHUFFLE_CELLS // n_slots
    for group in bounded_slices(set_sizes, chunk_size):
        group_start, group_end = np.searchsorted(set_ids, [group.start, group.stop])
        for start in range(group_start, group_end, chunk_size):
            chunk = slice(start, min(start + chunk_size, group_end))
            _update_slot_minimums(
                elements[chunk], set_ids[chunk] - group.start, minimums[group]
            )
    return minimums.astype(SLOT_DTYPE)


def _update_slot_minimums(
    states: np.ndarray, set_ids: np.ndarray, minimums: np.ndarray
) -> None:
    """Update ``minimums`` in place with candidate values, using each element as a PRNG seed."""
    n_slots = minimums.shape[1]
    permutations = np.tile(
        np.arange(n_slots, dtype=np.min_scalar_type(n_slots)), len(states)
    )
    offsets = np.arange(0, len(permutations), n_slots)
    active_sets = np.ones(len(minimums), bool)
    for rank in range(n_slots):
        states = states + GOLDEN_GAMMA
        random_bits = mix64(states)
        # Draw each element's next slot with one step of a Fisher-Yates shuffle.
        draws = (random_bits >> _FRACTION_BITS) * (n_slots - rank) >> (
            64 - _FRACTION_BITS
        )
        swap_indices = offsets + rank + draws.view(np.int64)
        slots = permutations[swap_indices]
        permutations[swap_indices] = permutations[offsets + rank]
        candidates = random_bits & ((1 << _FRACTION_BITS) - 1) | rank << _FRACTION_BITS
        np.minimum.at(minimums.reshape(-1), set_ids * n_slots + slots, candidates)

        active_sets[active_sets] = (
            minimums[active_sets].max(axis=1) >> _FRACTION_BITS > rank
        )
        is_active = active_sets[set_ids]
        if not is_active.all():
            states = states[is_active]
            set_ids = set_ids[is_active]
            offsets = offsets[is_active]
        if not len(states):
            return
