"""Regex-based secret detection."""

import re
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc

# Maps each kind to a regex that captures the secret, and the secret's minimum length. The order
# breaks ties between secrets that start at the same offset.
PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}

_COMPILED_PATTERNS = [
    (kind, re.compile(regex.encode()), min_length)
    for kind, (regex, min_length) in PATTERNS.items()
]
_ANY_PATTERN = "|".join(regex for regex, _ in PATTERNS.values())


class Secret(NamedTuple):
    """The half-open span of a secret and the kind of detector that found it."""

    kind: str
    start: int
    end: int


def match_patterns(
    texts: Sequence[bytes], whole_matches: bool = False
) -> list[list[Secret]]:
    """Return the byte spans of each pattern's leftmost non-overlapping matches in each text.

    A span covers only the secret, or the full regex match if ``whole_matches`` is set.
    """
    # Prefilter with Arrow: most texts have no match, and it rules them out much faster than ``re``.
    has_match = pc.match_substring_regex(
        pa.array(texts, pa.large_binary()), _ANY_PATTERN
    )
    group = 0 if whole_matches else 1
    return [
        _match_text(text, group) if hit else []
        for text, hit in zip(texts, has_match.to_pylist())
    ]


def _match_text(text: bytes, group: int) -> list[Secret]:
    return [
        Secret(kind, *match.span(group))
        for kind, pattern, min_length in _COMPILED_PATTERNS
        for match in pattern.finditer(text)
        if len(match[1]) >= min_length
    ]
