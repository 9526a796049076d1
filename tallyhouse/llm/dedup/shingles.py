"""Build and compare sets of word shingles, represented as 64-bit hashes."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from tallyhouse.llm.common.arrays import (
    GOLDEN_GAMMA,
    hash_strings,
    offsets_of,
    concat_ranges,
    run_start_mask,
    mix64,
)
from tallyhouse.llm.common.text import TextBlock


def shingle_sets(texts: Sequence[bytes], shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text after ASCII lowercasing.

    A text with fewer than ``shingle_words`` words yields one shingle, or none if it has no words.
    """
    words = TextBlock([text.lower() for text in texts]).words
    n_words = np.diff(words.offsets)
    # Zero-pad each text so that shingles do not cross text boundaries.
    text_starts = words.offsets[:-1] + shingle_words * np.arange(len(texts))
    padded = np.zeros(len(words) + shingle_words * (len(texts) + 1), np.uint64)
    padded[concat_ranges(text_starts, n_words)] = hash_strings(words.vocabulary)[
        words.ids
    ]

    window_hashes = np.zeros(len(padded) - shingle_words, np.uint64)
    for offset in range(shingle_words):
        window_hashes *= GOLDEN_GAMMA
        window_hashes += padded[offset : offset + len(window_hashes)]
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    shingles = mix64(window_hashes[concat_ranges(text_starts, n_shingles)])
    sorted_shingles = (
        np.sort(shingles[start:end]) for start, end in pairwise(offsets_of(n_shingles))
    )
    return [hashes[run_start_mask(hashes)] for hashes in sorted_shingles]


def are_similar(left: np.ndarray, right: np.ndarray, min_percent: int) -> bool:
    """Return whether the Jaccard similarity of two shingle sets is at least ``min_percent``."""
    union_size = np.count_nonzero(
        run_start_mask(np.sort(np.concatenate((left, right)), kind="stable"))
    )
    return 100 * (len(left) + len(right) - union_size) >= min_percent * union_size
