"""Split texts into fragments so that identical byte windows get the same partition key.

A window's *anchor* is its minimizer: the minimum hash over its substrings of about half the window
length. It depends only on the window's contents, and adjacent windows usually share it. A
*fragment* is a run of consecutive windows with the same anchor.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tallyhouse.llm.common.arrays import (
    GOLDEN_GAMMA,
    offsets_of,
    pack_rows,
    concat_ranges,
    run_start_mask,
    mix64,
)
from tallyhouse.llm.common.text import TextBlock

# Cap the run length, since a text that repeats a short pattern has the same anchor throughout.
_MAX_RUN_LENGTH = 1024
_WINDOWS_PER_CHUNK = 256 * _MAX_RUN_LENGTH


@dataclass(frozen=True)
class Fragments:
    """Runs of windows in a block, each with a start offset, window count and anchor."""

    starts: np.ndarray
    n_windows: np.ndarray
    anchors: np.ndarray

    def __getitem__(self, index: np.ndarray) -> "Fragments":
        return Fragments(self.starts[index], self.n_windows[index], self.anchors[index])

    def single_windows(self) -> "Fragments":
        """Split into one fragment per window."""
        starts = concat_ranges(self.starts, self.n_windows)
        return Fragments(
            starts, np.ones_like(starts), np.repeat(self.anchors, self.n_windows)
        )

    def ends(self, window: int) -> np.ndarray:
        """Return the end offset of each fragment's last window."""
        return self.starts + self.n_windows + window - 1

    def contents(self, block: TextBlock, window: int) -> pa.Array:
        """Return the bytes of each fragment."""
        lengths = self.n_windows + window - 1
        return pack_rows(
            block.data[concat_ranges(self.starts, lengths)], offsets_of(lengths)
        )


def iter_fragments(block: TextBlock, window: int) -> Iterator[Fragments]:
    """Yield fragments in bounded chunks, covering every window of every text exactly once."""
    # The first position in each text where a full window no longer fits.
    tail_starts = np.maximum(block.ends - window + 1, block.offsets[:-1])
    boundaries = np.concatenate((block.offsets, tail_starts))
    for offset in range(0, len(block.data) - window, _WINDOWS_PER_CHUNK):
        anchors = _compute_anchors(
            block.data[offset : offset + _WINDOWS_PER_CHUNK + window - 1], window
        )
        is_start = run_start_mask(anchors)
        is_start[::_MAX_RUN_LENGTH] = True
        is_start[
            boundaries[(boundaries >= offset) & (boundaries < offset + len(is_start))]
            - offset
        ] = True
        starts = np.flatnonzero(is_start)
        fragments = Fragments(
            offset + starts, np.diff(starts, append=len(is_start)), anchors[starts]
        )
        fragments = fragments[
            fragments.starts < tail_starts[block.text_at(fragments.starts)]
        ]
        # Minimum hashes skew toward small values, so rehash them for a uniform distribution.
        yield Fragments(fragments.starts, fragments.n_windows, mix64(fragments.anchors))


def _compute_anchors(data: np.ndarray, window: int) -> np.ndarray:
    """Compute the anchor of every window in ``data``."""
    word_bytes = 8 if window >= 16 else 1
    words = np.ndarray(
        len(data) - word_bytes + 1, f"<u{word_bytes}", data, strides=1
    ).astype(np.uint64)
    anchor_bytes = max(1, window // 2 // word_bytes) * word_bytes
    hashes = np.ones(len(data) - anchor_bytes + 1, np.uint64)
    for start in range(0, anchor_bytes, word_bytes):
        hashes ^= hashes >> 32
        hashes += words[start : start + len(hashes)]
        hashes *= GOLDEN_GAMMA

    width, target_width = 1, window - anchor_bytes + 1
    while width < target_width:
        step = min(width, target_width - width)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        width += step
    return hashes
