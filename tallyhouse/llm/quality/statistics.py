"""Per-line statistics for a block of texts, shared by the quality rules and the ranker."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc

from tallyhouse.llm.common.arrays import GOLDEN_GAMMA, pack_rows, mix64
from tallyhouse.llm.common.int_table import MISSING, IntHashTable
from tallyhouse.llm.common.text import (
    DIGITS,
    LEAD_BYTES,
    LOWER_CASE,
    TRAIL_BYTES,
    UPPER_CASE,
    WHITESPACE,
    Spans,
    TextBlock,
    build_byte_table,
    count_classes,
    segment_sums,
)

REPEAT_WINDOW_WORDS = 8

# Non-ASCII characters count as lowercase letters, and unlisted characters as punctuation.
_CHARACTER_CLASSES = {
    "punctuation": b"",
    "small_letters": LOWER_CASE + LEAD_BYTES,
    "capitals": UPPER_CASE,
    "digits": DIGITS,
    "symbols": b"#*$%&|<>",
    "exclamations": b"!?",
    "uncounted": WHITESPACE + TRAIL_BYTES,
}
_CHARACTER_TABLE = build_byte_table(dict(enumerate(_CHARACTER_CLASSES.values())))

# Byte-level regexes for word classes. The last matches keywords from menus and legal notices.
_WORD_PATTERNS = {
    "separator_words": r"^[^A-Za-z0-9\x80-\xff]+$",
    "capitalized_words": r"^[A-Z]",
    "notice_words": (
        r"(?i)^\W*(advertisement|cookies?|copyright|javascript|log-?in|menu|newsletter|privacy"
        r"|reserved|sign-?up|sitemap|(un)?subscribe)\W*$"
    ),
}


@dataclass(frozen=True)
class LineCounts:
    """Named per-line counts, with the offset of each text's first line."""

    counts: dict[str, np.ndarray]
    offsets: np.ndarray

    def __getitem__(self, name: str) -> np.ndarray:
        return self.counts[name]

    def per_text(self) -> dict[str, np.ndarray]:
        """Sum the per-line counts for each text."""
        return {
            name: segment_sums(values, self.offsets)
            for name, values in self.counts.items()
        }


def count_lines(texts: Sequence[bytes]) -> LineCounts:
    """Compute character, word and repetition counts for each line of the texts."""
    block = TextBlock(texts)
    words, lines = block.words, block.lines
    line_offsets = np.append(lines.starts, len(block.data))
    class_counts = count_classes(
        block.classify(_CHARACTER_TABLE), line_offsets, len(_CHARACTER_CLASSES)
    )
    counts = dict(zip(_CHARACTER_CLASSES, class_counts.T, strict=True))
    counts["word_chars"] = np.diff(line_offsets) - counts.pop("uncounted")

    word_flags = {
        name: np.asarray(pc.match_substring_regex(words.distinct, pattern))[words.ids]
        for name, pattern in _WORD_PATTERNS.items()
    }
    text_word_keys = words.text << 32 | words.ids
    word_flags["echoed_words"] = np.diff(text_word_keys, prepend=-1) == 0
    word_flags["repeat_words"] = _repeated_window_mask(words)
    word_offsets = np.searchsorted(words.starts, line_offsets)
    counts |= {
        name: segment_sums(flags, word_offsets) for name, flags in word_flags.items()
    }
    counts["words"] = np.diff(word_offsets)

    counts["lines"] = has_words = counts["words"] > 0
    last_bytes = block.data[np.append(0, words.ends)[word_offsets[1:]] - 1]
    counts["finished_lines"] = has_words & np.isin(last_bytes, list(b'.?!"'))
    counts["duplicate_lines"] = has_words.copy()
    counts["duplicate_lines"][
        np.unique(lines.text << 32 | lines.ids, return_index=True)[1]
    ] = False
    return LineCounts(counts, lines.offsets)


def _repeated_window_mask(words: Spans) -> np.ndarray:
    """Return a mask of the words in any window that occurs more than once in the same text."""
    size = REPEAT_WINDOW_WORDS
    n_windows = max(0, len(words) - size + 1)
    word_hashes = mix64(np.arange(1, len(words.distinct) + 1, dtype=np.uint64))[
        words.ids
    ]
    hashes = words.text[:n_windows].astype(np.uint64)
    for offset in range(size):
        hashes *= GOLDEN_GAMMA
        hashes += word_hashes[offset : offset + n_windows]

    # Use hashes to find the few candidate duplicate windows, then compare those word by word.
    sorted_hashes = np.sort(hashes)
    duplicates = np.unique(sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]])
    starts = np.flatnonzero(
        IntHashTable(duplicates, np.zeros(len(duplicates))).get(hashes) != MISSING
    )
    starts = starts[words.text[starts] == words.text[starts + size - 1]]
    word_indices = starts[:, None] + np.arange(size)
    windows = np.column_stack(
        (words.text[starts].astype(np.int32), words.ids[word_indices])
    )
    packed = pack_rows(windows.ravel(), np.arange(len(starts) + 1) * (size + 1))
    window_ids = packed.dictionary_encode().indices.to_numpy()
    is_repeated = np.zeros(len(words), bool)
    is_repeated[word_indices[np.bincount(window_ids)[window_ids] > 1]] = True
    return is_repeated
