"""Pre-tokenization and caching. A pre-token is a span of text that is tokenized independently.

Words repeat so often that, with a cache, a worker only tokenizes a small fraction of its input.
"""

import os
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa

from tallyhouse.llm.common.arrays import unpack_rows
from tallyhouse.llm.common.text import (
    LOWER_CASE,
    UPPER_CASE,
    WHITESPACE,
    Spans,
    TextBlock,
    build_byte_table,
)

# Token ids are stored in binary columns as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

CACHE_ENTRIES = 650_000
MAX_CACHED_PRETOKEN_BYTES = 40

_SPACE, _CONTROL, _LETTER, _STOP, _TWO_BYTE_SPACE, _THREE_BYTE_SPACE = range(1, 7)
_BYTE_CLASSES = build_byte_table(
    {
        _CONTROL: bytes(range(0x20)),
        _SPACE: WHITESPACE,
        _LETTER: LOWER_CASE + UPPER_CASE,
        _STOP: b",.",
        # Every non-ASCII whitespace character starts with one of these UTF-8 lead bytes.
        _TWO_BYTE_SPACE: b"\xc2",
        _THREE_BYTE_SPACE: b"\xe1\xe2\xe3",
    }
)

Value = TypeVar("Value")


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"]) / name)


class PretokenCache(Generic[Value]):
    """A cache keyed by pre-token, bounded to about ``capacity`` entries.

    When full, it evicts the newest entries (LIFO), since frequent pre-tokens tend to appear early.
    """

    def __init__(self, capacity: int = CACHE_ENTRIES) -> None:
        self._capacity = capacity
        self._values: dict[bytes, Value] = {}

    def get(
        self,
        pretokens: Sequence[bytes],
        compute: Callable[[list[bytes]], Iterable[Value]],
    ) -> list[Value]:
        """Return each pre-token's value, resolving all cache misses in one ``compute`` call."""
        values = list(map(self._values.get, pretokens))
        miss_indices = [i for i, value in enumerate(values) if value is None]
        uncached = [pretokens[i] for i in miss_indices]
        for i, pretoken, value in zip(
            miss_indices, uncached, compute(uncached), strict=True
        ):
            values[i] = value
            if len(pretoken) <= MAX_CACHED_PRETOKEN_BYTES:
                self._values[pretoken] = value
        if len(self._values) > self._capacity:
            for _ in range(len(self._values) - self._capacity * 3 // 4):
                self._values.popitem()
        return values


def byte_level_pretokens(block: TextBlock) -> Spans:
    """Split texts losslessly at positions where the byte-level regex is guaranteed to split.

    These are the start of a whitespace run, and a comma or period after a letter. A span may
    still contain several regex matches, which are the same when it is matched in isolation.
    """
    classes = block.classify(_BYTE_CLASSES)
    is_boundary = classes == _SPACE
    is_boundary[1:] &= (classes[:-1] != _SPACE) & (classes[:-1] != _CONTROL)
    is_boundary[2:] &= classes[:-2] != _TWO_BYTE_SPACE
    is_boundary[3:] &= classes[:-3] != _THREE_BYTE_SPACE
    is_boundary[1:] |= (classes[1:] == _STOP) & (classes[:-1] == _LETTER)
    is_boundary[block.offsets[:-1]] = is_boundary[block.ends] = True
    boundaries = np.flatnonzero(is_boundary)
    start_idx = np.delete(
        np.arange(len(boundaries)), np.searchsorted(boundaries, block.ends)
    )
    return Spans(
        block.data, block.offsets, boundaries[start_idx], boundaries[start_idx + 1]
    )


def is_plain_word(text: str) -> bool:
    """Return whether ``text`` is letters with an optional leading space (a single regex match)."""
    return text.removeprefix(" ").isalpha()


class CachingEncoder:
    """Encodes texts for a byte-level tokenizer, caching the packed ids of pre-tokens."""

    def __init__(
        self, encode_pretokens: Callable[[list[bytes]], Iterable[bytes]]
    ) -> None:
        self._encode_pretokens = encode_pretokens
        self._cache: PretokenCache[bytes] = PretokenCache()

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        pretokens = byte_level_pretokens(TextBlock(texts))
        packed = self._cache.get(pretokens.vocabulary, self._encode_pretokens)
        encoded_pretokens = pa.array(packed, pa.large_binary()).take(pretokens.ids)
        ids, offsets = unpack_rows(encoded_pretokens, TOKEN_ID_DTYPE)
        return ids, offsets[pretokens.offsets]
