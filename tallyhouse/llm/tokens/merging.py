"""Byte pair merging using a segment tree over byte positions.

Leaf ``i`` stores the merge rank of the token starting at byte ``i`` and the next active token,
with ``i`` in its low bits. Each internal node stores the minimum of its children, so the root is
the leftmost pair with the lowest rank. A merge updates three leaves, so a piece of ``n`` bytes
takes O(n log n) time in the worst case.
"""

from collections.abc import Mapping, Sequence

import numpy as np

from tallyhouse.llm.common.arrays import (
    get_lengths,
    offsets_of,
    pack_rows,
    concat_ranges,
)
from tallyhouse.llm.common.int_table import MISSING, IntHashTable
from tallyhouse.llm.common.tasks import to_bytes
from tallyhouse.llm.tokens.pretokens import TOKEN_ID_DTYPE

_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_NO_PAIR = np.iinfo(np.int64).max

# Sentinel for padding after a piece and for positions consumed by a merge.
_NO_TOKEN = np.iinfo(np.int32).max

# With fewer pieces of the same width, vectorization overhead outweighs the speedup.
_MIN_VECTORIZED_PIECES = 16
# Approximate total leaves per vectorized batch, sized to fit in the CPU cache.
_LEAVES_PER_BATCH = 1 << 16


class PairMerger:
    """Encodes pieces of text by applying BPE merges. Each token's rank is also its id."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self._ranks = ranks
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        pair_ranks = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._joined = IntHashTable(
            np.fromiter(pair_ranks, np.uint64), np.fromiter(pair_ranks.values(), int)
        )

    def encode(self, pieces: Sequence[bytes]) -> list[bytes]:
        """Return the packed ids of each piece. Pieces already in the vocabulary skip merging."""
        piece_ids = np.array(
            [self._ranks.get(piece, MISSING) for piece in pieces], np.int64
        )
        encoded = to_bytes(
            pack_rows(piece_ids.astype(TOKEN_ID_DTYPE), np.arange(len(pieces) + 1))
        )
        depths = np.where(piece_ids == MISSING, np.frexp(get_lengths(pieces))[1], 0)
        for depth in np.unique(depths[depths > 0]).tolist():
            indices = np.flatnonzero(depths == depth).tolist()
            batch_size = max(1, _LEAVES_PER_BATCH >> depth)
            for start in range(0, len(indices), batch_size):
                batch_indices = indices[start : start + batch_size]
                merged = self._merge([pieces[index] for index in batch_indices], depth)
                for index, ids in zip(batch_indices, merged, strict=True):
                    encoded[index] = ids
        return encoded

    def _merge(self, pieces: list[bytes], depth: int) -> list[bytes]:
        """Apply BPE merges to pieces that are all shorter than ``2 ** depth`` bytes."""
        if len(pieces) < _MIN_VECTORIZED_PIECES:
            return [self._merge_alone(piece, depth) for piece in pieces]
        return self._merge_in_step(pieces, depth)

    def _merge_alone(self, piece: bytes, depth: int) -> bytes:
        size, width = len(piece), 1 << depth
        next_pos = list(range(1, size + 2))
        prev_pos = list(range(-1, size))
        tree = [_NO_PAIR] * (2 * width)

        def set_leaf(position: int, rank: int | None) -> None:
            node = width + position
            min_value = _NO_PAIR if rank is None else rank << _POSITION_BITS | position
            while node and tree[node] != min_value:
                tree[node] = min_value
                min_value = min(min_value, tree[node ^ 1])
                node >>= 1

        def get_pair_rank(position: int) -> int | None:
            right = next_pos[position]
            return (
                self._ranks.get(piece[position : next_pos[right]])
                if right < size
                else None
            )

        for position in range(size):
            set_leaf(position, get_pair_rank(position))
        while tree[1] != _NO_PAIR:
            left = tree[1] & _POSITION_MASK
            right = next_pos[left]
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[right]] = left
            set_leaf(right, None)
            set_leaf(left, get_pair_rank(left))
            if left:
                set_leaf(prev_pos[left], get_pair_rank(prev_pos[left]))

        ids, position = [], 0
        while position < size:
            ids.append(self._ranks[piece[position : next_pos[position]]])
            position = next_pos[position]
        return np.array(ids, TOKEN_ID_DTYPE).tobytes()

    def _merge_in_step(self, pieces: list[bytes], depth: int) -> list[bytes]:
        """Apply vectorized merges, one per piece per step, using a subtree for each piece.

        Every subtree ends in at least one padding position, which prevents merges across pieces.
        """
        width = 1 << depth
        n_leaves = len(pieces) * width
        tokens = np.full(n_leaves + 1, _NO_TOKEN, np.int64)
        byte_positions = concat_ranges(
            np.arange(0, n_leaves, width), get_lengths(pieces)
        )
        tokens[byte_positions] = self._byte_ids[
            np.frombuffer(b"".join(pieces), np.uint8)
        ]
        positions = np.arange(n_leaves)
        next_pos = positions + 1
        prev_pos = np.roll(positions, 1)

        def compute_leaves(indices: np.ndarray) -> np.ndarray:
            pairs = tokens[indices] << 32 | tokens[next_pos[indices]]
            ranks = self._joined.get(pairs.view(np.uint64)).astype(np.int64)
            return np.where(
                ranks == MISSING, _NO_PAIR, ranks << _POSITION_BITS | indices
            )

        tree = np.empty(2 * n_leaves, np.int64)
        tree[n_leaves:] = compute_leaves(positions)
        left_child, right_child = tree[::2], tree[1::2]
        for level in range(depth):
            nodes = slice(n_leaves >> (level + 1), n_leaves >> level)
            tree[nodes] = np.minimum(left_child[nodes], right_child[nodes])

        roots = np.arange(len(pieces), 2 * len(pieces))
        while len(roots := roots[tree[roots] != _NO_PAIR]):
            left = tree[roots] & _POSITION_MASK
            right = next_pos[left]
            tokens[left], tokens[right] = tree[roots] >> _POSITION_BITS, _NO_TOKEN
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[right]] = left
            affected = np.concatenate((prev_pos[left], left))
            tree[n_leaves + affected], tree[n_leaves + right] = (
                compute_leaves(affected),
                _NO_PAIR,
            )
            nodes = n_leaves + np.concatenate((affected, right))
            for _ in range(depth):
                nodes >>= 1
                tree[nodes] = np.minimum(left_child[nodes], right_child[nodes])

        token_positions = np.flatnonzero(tokens != _NO_TOKEN)
        counts = np.bincount(token_positions >> depth, minlength=len(pieces))
        return to_bytes(
            pack_rows(
                tokens[token_positions].astype(TOKEN_ID_DTYPE), offsets_of(counts)
            )
        )
