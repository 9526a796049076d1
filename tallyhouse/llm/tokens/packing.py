"""Pack documents into training sequences, placing similar documents next to each other.

Each document's tokens are feature-hashed into a vector, projected to a few dimensions and mapped
to a Hilbert curve key. Only keys and lengths are range-sorted. The running total of the lengths
gives each document's offset in a global token stream, which is split into fixed-length sequences.
"""

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    monotonically_increasing_id,
    rpad,
    struct,
    when,
)

from tallyhouse.llm.common.arrays import (
    offsets_of,
    segment_ids,
    pack_rows,
    concat_ranges,
    mix64,
    unpack_rows,
)
from tallyhouse.llm.common.tasks import (
    Batches,
    Columns,
    with_batch_columns,
    split_batches,
    map_batches,
    to_bytes,
)
from tallyhouse.llm.common.text import count_classes
from tallyhouse.llm.tokens.hilbert import hilbert_keys
from tallyhouse.llm.tokens.pretokens import TOKEN_ID_DTYPE, CachingEncoder
from tallyhouse.llm.tokens.tokenizer_files import ByteLevelTokenizer
from tallyhouse.operators.positions import with_running_total
from tallyhouse.storage.scratch import materialize

SEQUENCE_LENGTH = 1024

_VECTOR_BITS = 9
_CURVE_DIMENSIONS = 4
_CURVE_BITS = 15
# Fibonacci hashing: 2**32 divided by the golden ratio spreads consecutive ids across buckets.
_ID_MULTIPLIER = np.uint32(0x9E3779B9)

_PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
    "offset long, token_ids binary"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    sequence_length: int = SEQUENCE_LENGTH,
    separator_id: int = 0,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with its position in a sequence.

    Each document is encoded with a byte-level ``tokenizers`` file and terminated with
    ``separator_id``, for a total of ``doc_tokens`` tokens. A piece holds ``length`` of those
    tokens from index ``start``, packed in ``token_ids`` with the checksum ``ids_crc32``, and is
    placed at ``offset`` in sequence ``sequence_id``. Sequences are numbered from 0, and all but
    the last are full.

    Null or empty text produces only the separator. Every row is packed, including duplicates and
    rows with a null id. Documents with the same Hilbert key are ordered by id.
    """
    if sequence_length < 1:
        raise ValueError(f"sequence_length must be at least 1, not {sequence_length}")
    tokenizer = ByteLevelTokenizer(tokenizer_path)
    stored_id = np.min_scalar_type(max(tokenizer.n_ids - 1, separator_id))

    encoded = materialize(
        _encode(docs, tokenizer, separator_id, stored_id), "token-ids"
    )
    sort_keys = ["curve_key", "doc_id", "checksum", "row"]
    totals = with_running_total(
        encoded.select(*sort_keys, "doc_tokens"), sort_keys, "doc_tokens"
    )
    first_token = (col("running_doc_tokens") - col("doc_tokens")).alias("first_token")
    joined = encoded.select("row", "doc_id", "ids").join(
        totals.select("row", first_token), "row"
    )
    return map_batches(
        joined, partial(_split_into_pieces, sequence_length, stored_id), _PIECE_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = SEQUENCE_LENGTH, padding_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one row per sequence, with ``token_ids`` and unpadded ``n_tokens``.

    A short sequence is padded to ``sequence_length`` unless its length is a power of two.
    """
    sorted_pieces = array_sort(collect_list(struct("offset", "token_ids")))["token_ids"]
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        aggregate(sorted_pieces, lit(b""), lambda acc, x: concat(acc, x)).alias(
            "token_ids"
        ),
    )
    padding = lit(np.array([padding_id], TOKEN_ID_DTYPE).tobytes())
    padded = rpad("token_ids", sequence_length * TOKEN_ID_DTYPE.itemsize, padding)
    is_pow2 = bit_count("n_tokens") == 1
    return sequences.withColumn(
        "token_ids", when(is_pow2, col("token_ids")).otherwise(padded)
    )


def document_hilbert_keys(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute each document's Hilbert key from its token ids, delimited by ``offsets``."""
    n_buckets = 1 << _VECTOR_BITS
    counts = count_classes(
        (ids * _ID_MULTIPLIER) >> (32 - _VECTOR_BITS), offsets, n_buckets
    )
    # The square root downweights frequent tokens. Integer sums are reproducible across machines.
    vectors = np.sqrt(counts * 256).astype(np.int64)
    random_bits = (
        mix64(np.arange(1, n_buckets * _CURVE_DIMENSIONS + 1, dtype=np.uint64)) >> 63
    )
    projection_matrix = np.where(random_bits, 1, -1).reshape(
        n_buckets, _CURVE_DIMENSIONS
    )
    norms = np.sqrt(np.maximum((vectors * vectors).sum(axis=1, keepdims=True), 1))
    # Projections of a unit vector are roughly standard normal; a sigmoid maps them to (0, 1).
    projected = vectors @ projection_matrix / norms
    coordinates = (1 + projected / np.sqrt(1 + projected * projected)) / 2
    return hilbert_keys(coordinates * (1 << _CURVE_BITS), _CURVE_BITS)


def _encode(
    docs: DataFrame,
    tokenizer: ByteLevelTokenizer,
    separator_id: int,
    stored_id: np.dtype,
) -> DataFrame:
    """Encode each document in the compact dtype ``stored_id``, adding a Hilbert key and row id."""
    encoder = docs.sparkSession.sparkContext.broadcast(
        CachingEncoder(tokenizer.packed_ids)
    )

    def encode_batch(texts: list[bytes]) -> Columns:
        ids, offsets = encoder.value.encode(texts)
        ids_with_separators = np.insert(
            ids.astype(stored_id), offsets[1:], separator_id
        )
        lengths = np.diff(offsets) + 1
        return {
            "curve_key": document_hilbert_keys(ids, offsets),
            "doc_tokens": lengths,
            "ids": pack_rows(ids_with_separators, offsets_of(lengths)),
        }

    texts = docs.select(col("doc_id").cast("long"), "text")
    encoded = with_batch_columns(
        texts, encode_batch, "curve_key long, doc_tokens long, ids binary"
    ).drop("text")
    return encoded.withColumns(
        {"checksum": crc32("ids"), "row": monotonically_increasing_id()}
    )


def _split_into_pieces(
    sequence_length: int, stored_id: np.dtype, batches: Batches
) -> Iterator[Columns]:
    for batch in split_batches(batches, "ids"):
        ids, offsets = unpack_rows(batch["ids"], stored_id)
        starts = batch["first_token"].to_numpy()
        ends = starts + np.diff(offsets)
        n_pieces = (ends - 1) // sequence_length - starts // sequence_length + 1
        doc_idx = segment_ids(n_pieces)
        seq_ids = concat_ranges(starts // sequence_length, n_pieces)
        piece_starts = np.maximum(starts[doc_idx], seq_ids * sequence_length)
        lengths = (
            np.minimum(ends[doc_idx], (seq_ids + 1) * sequence_length) - piece_starts
        )
        token_ids = pack_rows(ids.astype(TOKEN_ID_DTYPE), offsets_of(lengths))
        yield {
            "doc_id": batch["doc_id"].take(doc_idx),
            "start": piece_starts - starts[doc_idx],
            "length": lengths,
            "ids_crc32": list(map(zlib.crc32, to_bytes(token_ids))),
            "doc_tokens": (ends - starts)[doc_idx],
            "sequence_id": seq_ids,
            "offset": piece_starts % sequence_length,
            "token_ids": token_ids,
        }
