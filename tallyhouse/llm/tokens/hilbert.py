"""Hilbert curve indexing: points with nearby keys are close in space."""

import numpy as np


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of ``points``, whose coordinates have ``bits`` bits.

    This follows Skilling, "Programming the Hilbert curve" (2004). The key has ``bits`` bits per
    dimension, and the total must not exceed 63.
    """
    axes = list(points.T.astype(np.int64))
    # Starting at the coarsest level, invert or swap the low bits to undo each cell's rotation.
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            should_invert = (axis >> level) & 1 == 1
            swap_mask = np.where(should_invert, 0, (axes[0] ^ axis) & low_mask)
            axis ^= swap_mask
            axes[0] ^= np.where(should_invert, low_mask, swap_mask)

    gray_code = np.zeros(len(points), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            gray_code = gray_code << 1 | (axis >> level) & 1
    keys = gray_code
    for shift in (1, 2, 4, 8, 16, 32):
        keys = keys ^ (keys >> shift)
    return keys
