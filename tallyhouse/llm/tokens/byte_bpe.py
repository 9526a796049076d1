"""Byte-level BPE encoding and decoding from a rank file, compatible with tiktoken.

Each runs as a single map stage. The fixed-size vocabulary is broadcast, and each worker
caches the ids of the pre-tokens it has encoded.
"""

import base64
from collections.abc import Mapping
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from tallyhouse.llm.common.arrays import pack_rows, unpack_rows
from tallyhouse.llm.common.tasks import Columns, with_batch_columns, utf8
from tallyhouse.llm.tokens.merging import PairMerger
from tallyhouse.llm.tokens.pretokens import (
    TOKEN_ID_DTYPE,
    CachingEncoder,
    is_plain_word,
)

# Pre-tokenization regex for the 50k byte-level vocabularies. Tokens never cross match boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_UNKNOWN_TOKEN = "\N{REPLACEMENT CHARACTER}".encode()


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file with one base64-encoded token and its rank per line."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class BytePairCodec:
    """Batch encoder and decoder for a BPE vocabulary."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self.encoder = CachingEncoder(partial(_encode_pretokens, PairMerger(ranks)))
        id_to_token = {rank: token for token, rank in ranks.items()}
        tokens = [
            id_to_token.get(rank, _UNKNOWN_TOKEN)
            for rank in range(max(id_to_token) + 2)
        ]
        self._tokens = pa.array(tokens, pa.large_binary())

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode ``ids`` to bytes, with one row per pair of consecutive offsets."""
        tokens = self._tokens.take(np.minimum(ids, len(self._tokens) - 1))
        text, byte_offsets = unpack_rows(tokens, np.uint8)
        return pack_rows(text, byte_offsets[offsets])


def encode_texts(
    docs: DataFrame, ranks_path: str, and_decode: bool = False
) -> DataFrame:
    """Add ``n_tokens`` and ``token_ids``, packed as little-endian unsigned 32-bit integers.

    There are no special tokens. Null or empty text produces no ids, and invalid UTF-8 bytes
    are read as U+FFFD. Each row is encoded independently. ``and_decode`` also adds the output of
    :func:`decode_ids`, which avoids a second Python worker per task.
    """
    codec = _broadcast_codec(docs, ranks_path)

    def encode(texts: list[bytes]) -> Columns:
        ids, offsets = codec.value.encoder.encode(texts)
        columns = {"n_tokens": np.diff(offsets), "token_ids": pack_rows(ids, offsets)}
        return columns | (
            {"decoded": codec.value.decode(ids, offsets)} if and_decode else {}
        )

    schema = "n_tokens long, token_ids binary"
    return with_batch_columns(
        docs, encode, f"{schema}, decoded binary" if and_decode else schema
    )


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Decode the packed ``token_ids`` into a binary ``decoded`` column.

    Null ids decode to empty bytes, and out-of-vocabulary ids decode to U+FFFD.
    """
    codec = _broadcast_codec(encoded, ranks_path)

    def decode(packed_ids: list[bytes]) -> Columns:
        ids, offsets = unpack_rows(
            pa.array(packed_ids, pa.large_binary()), TOKEN_ID_DTYPE
        )
        return {"decoded": codec.value.decode(ids, offsets)}

    return with_batch_columns(encoded, decode, "decoded binary", utf8("token_ids"))


def _broadcast_codec(df: DataFrame, ranks_path: str) -> Broadcast[BytePairCodec]:
    return df.sparkSession.sparkContext.broadcast(BytePairCodec(read_ranks(ranks_path)))


def _encode_pretokens(merger: PairMerger, pretokens: list[bytes]) -> list[bytes]:
    # This engine matches the same Unicode letters as tiktoken; the regex module adds newer ones.
    split = Split(Regex(SPLIT_PATTERN), "isolated").pre_tokenize_str
    matches, offsets = [], [0]
    for pretoken in pretokens:
        text = pretoken.decode(errors="replace")
        matches += (
            [pretoken]
            if is_plain_word(text)
            else [part.encode() for part, _ in split(text)]
        )
        offsets.append(len(matches))
    ids = merger.encode(matches)
    return [b"".join(ids[start:end]) for start, end in pairwise(offsets)]
