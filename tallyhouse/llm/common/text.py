"""Blocks of UTF-8 texts stored as one byte array, with words and lines represented as spans."""

import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from tallyhouse.llm.common.arrays import get_lengths, offsets_of, pack_rows
from tallyhouse.llm.common.tasks import to_bytes

WHITESPACE = b" \t\n\x0b\x0c\r"
LOWER_CASE = string.ascii_lowercase.encode()
UPPER_CASE = string.ascii_uppercase.encode()
DIGITS = string.digits.encode()
# Lead and continuation bytes of multi-byte UTF-8 characters.
LEAD_BYTES = bytes(range(0xC0, 0x100))
TRAIL_BYTES = bytes(range(0x80, 0xC0))


def build_byte_table(bytes_by_class: Mapping[int, bytes], default: int = 0) -> bytes:
    """Build a byte-to-class lookup table for :meth:`TextBlock.classify`."""
    class_by_byte = {
        byte: class_id
        for class_id, members in bytes_by_class.items()
        for byte in members
    }
    return bytes(class_by_byte.get(byte, default) for byte in range(256))


_WORD_BYTE_TABLE = build_byte_table({False: WHITESPACE}, default=True)


class TextBlock:
    """Concatenated texts, each terminated by a newline so that no span crosses a text boundary."""

    def __init__(self, texts: Sequence[bytes]) -> None:
        self.raw = b"\n".join([*texts, b""])
        self.data = np.frombuffer(self.raw, np.uint8)
        self.offsets = offsets_of(get_lengths(texts) + 1)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def ends(self) -> np.ndarray:
        """The end offset of each text, i.e. the position of its appended newline."""
        return self.offsets[1:] - 1

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def classify(self, table: bytes) -> np.ndarray:
        """Map every byte to its class using a lookup table."""
        return np.frombuffer(self.raw.translate(table), np.uint8)

    @cached_property
    def words(self) -> "Spans":
        """Word spans, delimited by ASCII whitespace."""
        boundaries = np.flatnonzero(
            np.diff(self.classify(_WORD_BYTE_TABLE).view(bool), prepend=False)
        )
        return Spans(self.data, self.offsets, boundaries[::2], boundaries[1::2])

    @cached_property
    def lines(self) -> "Spans":
        """Line spans, delimited by newlines; every text has at least one."""
        ends = np.flatnonzero(self.data == ord("\n"))
        return Spans(
            self.data, self.offsets, np.concatenate(([0], ends + 1))[:-1], ends
        )


@dataclass(frozen=True)
class Spans:
    """Sorted, non-overlapping byte ranges within a block."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def offsets(self) -> np.ndarray:
        """The index of each text's first span, followed by the total span count."""
        return np.searchsorted(self.starts, self.text_offsets)

    @cached_property
    def text(self) -> np.ndarray:
        """The index of the text containing each span."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    @cached_property
    def ids(self) -> np.ndarray:
        """Each span's index into :attr:`distinct`; ids match if and only if the contents do."""
        return self._encoded.indices.to_numpy()

    @property
    def distinct(self) -> pa.Array:
        """The distinct span values."""
        return self._encoded.dictionary

    @cached_property
    def vocabulary(self) -> list[bytes]:
        """:attr:`distinct` as a list."""
        return to_bytes(self.distinct)

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        boundaries = np.append(
            np.column_stack((self.starts, self.ends)), len(self.data)
        )
        spans_and_gaps = pack_rows(self.data, boundaries)
        return spans_and_gaps.take(np.arange(0, 2 * len(self), 2)).dictionary_encode()


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum integer or boolean ``values`` between each pair of consecutive offsets."""
    return np.diff(offsets_of(values)[offsets])


def count_classes(
    classes: np.ndarray, offsets: np.ndarray, n_classes: int
) -> np.ndarray:
    """Count occurrences of each class per segment. ``offsets`` must cover all of ``classes``."""
    n_bins = (len(offsets) - 1) * n_classes
    bins = np.repeat(np.arange(0, n_bins, n_classes), np.diff(offsets))
    bins += classes
    return np.bincount(bins, minlength=n_bins).reshape(-1, n_classes)
