"""Find identical fixed-length substrings using the Burrows-Wheeler transform (BWT).

The longest common prefix (LCP) lengths of adjacent suffixes in the suffix array are computed in
ascending order by breadth-first backward extension of intervals (Beller, Gog, Ohlebusch and
Schnattinger, 2013). The search stops at the requested length: any boundary still unvisited lies
between two suffixes whose common prefix is at least that long.

The text is treated as cyclic, so it needs no sentinel and may contain any byte.
"""

import numpy as np

from tallyhouse.llm.common.arrays import offsets_of, run_start_mask


def substring_classes(text: np.ndarray, length: int) -> np.ndarray:
    """Return an equivalence class id for the ``length``-byte substring at each position."""
    suffixes = suffix_array(text, length)
    bwt = text[suffixes - 1]
    classes = np.empty(len(text), np.int64)
    classes[suffixes] = np.cumsum(lcp_array(bwt, length) < length) - 1
    return classes


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return suffix start positions, sorted by at least the first ``depth`` bytes.

    Backward extension up to that depth does not depend on the order beyond it.
    """
    suffixes = np.argsort(text, kind="stable")
    ranks = text.astype(np.int64)
    sorted_depth = 1
    while sorted_depth < depth:
        # Pack as many ranks as fit into one integer sort key, multiplying the sorted depth.
        rank_bits = int(ranks.max(initial=1)).bit_length()
        ranks_per_key = min(63 // rank_bits, -(-depth // sorted_depth))
        keys = ranks
        for i in range(1, ranks_per_key):
            keys = keys << rank_bits | np.roll(ranks, -i * sorted_depth)
        suffixes = np.argsort(keys)
        ranks[suffixes] = np.cumsum(run_start_mask(keys[suffixes])) - 1
        sorted_depth *= ranks_per_key
    return suffixes


def lcp_array(bwt: np.ndarray, max_length: int) -> np.ndarray:
    """Return each suffix's LCP length with its suffix array predecessor, capped at ``max_length``."""
    levels = _wavelet_levels(bwt)
    lcp = np.full(len(bwt) + 1, max_length, np.min_scalar_type(max_length))
    lcp[[0, -1]] = 0
    starts = np.zeros(1, np.int32)
    ends = np.full(1, len(bwt), np.int32)
    for length in range(max_length):
        starts, ends = _extend_backwards(levels, starts, ends)
        # Prune intervals whose end was already visited; they cannot yield new boundaries.
        unvisited = np.flatnonzero(lcp[ends] == max_length)
        starts, ends = starts[unvisited], ends[unvisited]
        lcp[ends] = length
    return lcp[:-1]


def _wavelet_levels(bwt: np.ndarray) -> list[np.ndarray]:
    """Build wavelet matrix levels: cumulative zero counts per bit, in LSD radix sort order."""
    codes = np.cumsum(np.bincount(bwt, minlength=1) > 0) - 1
    symbols, levels = codes.astype(np.uint8)[bwt], []
    for bit in range(int(codes[-1]).bit_length()):
        is_zero = symbols & (1 << bit) == 0
        levels.append(offsets_of(is_zero).astype(np.int32))
        symbols = np.concatenate(
            (symbols.compress(is_zero), symbols.compress(~is_zero))
        )
    return levels


def _extend_backwards(
    levels: list[np.ndarray], starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Given the intervals of strings ``w``, return those of all extensions ``cw`` in the text."""
    for zero_counts in levels:
        start_ranks = zero_counts.take(starts)
        end_ranks = zero_counts.take(ends)
        starts = np.concatenate((start_ranks, starts - start_ranks + zero_counts[-1]))
        ends = np.concatenate((end_ranks, ends - end_ranks + zero_counts[-1]))
        non_empty = np.flatnonzero(starts < ends)
        starts, ends = starts[non_empty], ends[non_empty]
    return starts, ends
