"""Store a corpus as compressed blocks of whole texts.

Per-block results from one pass can be joined back to the blocks without shuffling raw text.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from tallyhouse.llm.common.arrays import unpack_rows
from tallyhouse.llm.common.tasks import Batches, Columns, split_batches, map_batches
from tallyhouse.llm.common.text import TextBlock

_BLOCK_SCHEMA = "doc_ids array<long>, text_keys array<long>, offsets array<long>, n_bytes long, packed binary"


@dataclass(frozen=True)
class StoredBlock:
    """The texts of one block, sorted by document ID."""

    doc_ids: np.ndarray
    text_keys: np.ndarray
    texts: TextBlock


def pack_text_blocks(texts: DataFrame) -> DataFrame:
    """Pack rows of ``doc_id``, ``text_key`` and ``text`` into compressed blocks.

    Materialize the result to keep ``block_id`` stable.
    """
    blocks = map_batches(texts, _pack_batches, _BLOCK_SCHEMA)
    return blocks.withColumn("block_id", monotonically_increasing_id())


def unpack_text_blocks(
    batches: Batches,
) -> Iterator[tuple[StoredBlock, pa.StructScalar]]:
    """Decompress blocks one at a time, yielding each with its source row."""
    for batch in batches:
        for row in batch.to_struct_array():
            doc_ids, text_keys, offsets = (
                row[name].values.to_numpy()
                for name in ("doc_ids", "text_keys", "offsets")
            )
            text_bytes = zstandard.decompress(row["packed"].as_py())
            texts = TextBlock(
                [text_bytes[start:end] for start, end in pairwise(offsets)]
            )
            yield StoredBlock(doc_ids, text_keys, texts), row


def _pack_batches(batches: Batches) -> Iterator[Columns]:
    for batch in split_batches(batches, "text"):
        block = batch.sort_by("doc_id")
        text_bytes, offsets = unpack_rows(block["text"], np.uint8)
        yield {
            "doc_ids": [block["doc_id"].to_numpy()],
            "text_keys": [block["text_key"].to_numpy()],
            "offsets": [offsets],
            "n_bytes": [len(text_bytes)],
            "packed": [zstandard.compress(text_bytes)],
        }
