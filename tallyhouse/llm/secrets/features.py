"""Tokenization and feature extraction for the secret tagger.

A token is a run of characters used in keys, a run of non-ASCII characters, or any other single
non-whitespace character. Each line is one CRF chain.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.common.arrays import run_start_mask, unpack_rows
from tallyhouse.llm.common.crf import Chains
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
    segment_sums,
)

_SPACE, _KEY_CHARACTER, _NON_ASCII, _MARK = range(4)
_CONNECTORS = b"_-+/"
_TOKEN_CLASSES = build_byte_table(
    {
        _SPACE: WHITESPACE,
        _KEY_CHARACTER: LOWER_CASE + UPPER_CASE + DIGITS + _CONNECTORS,
        _NON_ASCII: LEAD_BYTES + TRAIL_BYTES,
    },
    default=_MARK,
)

# Bit flags for the character classes a token can contain.
_LOWER, _UPPER, _DIGIT, _CONNECTOR = 1, 2, 4, 8
_ALPHABETS = np.frombuffer(
    build_byte_table(
        {
            _LOWER: LOWER_CASE,
            _UPPER: UPPER_CASE,
            _DIGIT: DIGITS,
            _CONNECTOR: _CONNECTORS,
        }
    ),
    np.uint8,
)
_LENGTH_BINS = (2, 4, 6, 8, 12, 16, 20, 24, 32, 48)
_SWITCH_BINS = (1, 2, 4, 7, 12)

# Coarse token shapes: punctuation that is informative near a secret, then all other tokens.
_PUNCTUATION_SHAPES = np.frombuffer(
    build_byte_table({1: b"=", 2: b":", 3: b"\"'`", 4: b".", 5: b"@"}), np.uint8
)
_EQUALS, _COLON = 1, 2
_WORD, _NUMBER, _MIXED, _LONG_MIXED, _N_SHAPES = range(6, 11)

# Cue words for secrets, cue words for non-secret identifiers, and well-known key prefixes.
_SECRET_CUE_PATTERN = (
    r"(?i)pass(w|phrase|code|$)|pwd|secret|token|key$|credential|bearer|basic|auth"
)
_NON_SECRET_CUE_PATTERN = (
    r"(?i)^(sha\d*|md5|checksum|commit|version|etag|order|(.*[_-]|uu|gu)?id)$"
)
_KEY_PREFIX_PATTERN = (
    r"^(gh[pousr]_|github_pat_|glpat-|[sr]k[_-]|xox[abpr]-|AKIA|ASIA|AIza|eyJ|hf_).{12}"
)


def tokenize(block: TextBlock) -> Spans:
    """Return the token spans of all texts in the block."""
    classes = block.classify(_TOKEN_CLASSES)
    boundaries = np.flatnonzero(run_start_mask(classes) | (classes == _MARK))
    start_indices = np.flatnonzero(classes[boundaries] != _SPACE)
    return Spans(
        block.data,
        block.offsets,
        boundaries[start_indices],
        boundaries[start_indices + 1],
    )


def build_token_chains(block: TextBlock, tokens: Spans) -> Chains:
    """Build CRF chains with features for each token's shape, neighbours and file type."""
    line_offsets = np.append(
        np.searchsorted(tokens.starts, block.lines.starts), len(tokens)
    )
    is_first = np.zeros(len(tokens) + 1, bool)
    is_first[line_offsets] = True
    is_first, is_last = is_first[:-1], is_first[1:]

    shape, spelling, switches, cue, has_prefix = _extract_token_features(
        tokens.distinct
    )[:, tokens.ids]
    is_adjacent = tokens.starts == np.roll(tokens.ends, 1)
    left_context = np.where(
        is_first, 2 * _N_SHAPES, 2 * np.roll(shape, 1) + is_adjacent
    )
    right_context = np.where(
        is_last, 2 * _N_SHAPES, np.roll(2 * shape + is_adjacent, -1)
    )

    # Index of the previous word on each token's line, or -1 if there is none.
    word_or_start = np.where(is_first | (shape >= _WORD), np.arange(len(tokens)), -1)
    prev_word = np.append(
        np.where(is_first, -1, np.roll(np.maximum.accumulate(word_or_start), 1)), -1
    )
    prev_cue = np.append(cue, 0)[prev_word]
    is_assignment = (shape == _EQUALS) | (shape == _COLON)
    n_assignments = np.cumsum(is_assignment)
    follows_assignment = ~is_first & (n_assignments > n_assignments[prev_word[:-1]])

    n_assignment_lines = segment_sums(
        segment_sums(is_assignment, line_offsets) > 0, block.lines.offsets
    )
    is_config_file = 2 * n_assignment_lines > np.diff(block.lines.offsets)
    has_private_key = np.array(
        [
            block.raw.find(b"PRIVATE KEY--", *span) >= 0
            for span in zip(block.offsets, block.ends)
        ]
    )
    file_type = np.where(has_private_key, 2, is_config_file)[tokens.text]

    templates = [
        (spelling, 16 * (len(_LENGTH_BINS) + 1)),
        (switches, len(_SWITCH_BINS) + 1),
        (has_prefix, 2),
        (cue, 3),
        *(
            (context * _N_SHAPES + shape, n_values * _N_SHAPES)
            for context, n_values in (
                (left_context, 2 * _N_SHAPES + 1),
                (right_context, 2 * _N_SHAPES + 1),
                (2 * prev_cue[:-1] + follows_assignment, 6),
                (prev_cue[prev_word[:-1]], 3),
                (file_type, 3),
            )
        ),
    ]
    return Chains.of(templates, is_first)


def _extract_token_features(tokens: pa.Array) -> np.ndarray:
    """Return one row per feature: shape, spelling, character class switches, cue and key prefix."""
    data, offsets = unpack_rows(tokens, np.uint8)
    starts, lengths = offsets[:-1], np.diff(offsets)
    char_classes = np.bitwise_or.reduceat(_ALPHABETS[data], starts)
    is_switch = run_start_mask(_ALPHABETS[data])
    is_switch[starts] = False
    switches = np.digitize(segment_sums(is_switch, offsets), _SWITCH_BINS)

    has_letters = char_classes & (_LOWER | _UPPER) > 0
    has_digits = char_classes & _DIGIT > 0
    shape = np.select(
        [has_letters & has_digits, has_digits, has_letters | (data[starts] >= 0x80)],
        [np.where(lengths < 16, _MIXED, _LONG_MIXED), _NUMBER, _WORD],
        _PUNCTUATION_SHAPES[data[starts]],
    )
    spelling = 16 * np.digitize(lengths, _LENGTH_BINS) + char_classes
    is_secret_cue, is_non_secret_cue, has_prefix = (
        np.asarray(pc.match_substring_regex(tokens, pattern))
        for pattern in (
            _SECRET_CUE_PATTERN,
            _NON_SECRET_CUE_PATTERN,
            _KEY_PREFIX_PATTERN,
        )
    )
    cue = np.where(is_secret_cue, 2, is_non_secret_cue)
    return np.array([shape, spelling, switches, cue, has_prefix], np.int16)
