"""Find anchors that occur in more than one document.

Only fragments with a shared anchor can contain a repeated window, so no other text is shuffled.
Anchors are shuffled as packed 32-bit fingerprints, deduplicated within each block. A fingerprint
collision only sends some extra text to the exact comparison.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list

from tallyhouse.llm.common.arrays import (
    offsets_of,
    segment_ids,
    pack_rows,
    run_start_mask,
    unpack_rows,
)
from tallyhouse.llm.common.tasks import (
    Batches,
    Columns,
    split_batches,
    coalesce_batches,
    map_batches,
)
from tallyhouse.llm.dedup.fragments import iter_fragments
from tallyhouse.llm.dedup.text_blocks import unpack_text_blocks
from tallyhouse.session import get_shuffle_partitions

# Input text size per fingerprint bucket. A task holds one bucket in memory.
_TEXT_BYTES_PER_BUCKET = 16 * 1024 * 1024
# Buckets are hash-partitioned, so each task needs several to balance the load.
_BUCKETS_PER_TASK = 4

_REPORT_SCHEMA = (
    "block_id long, bucket long, fingerprints binary, counts binary, shared binary"
)

# Occurrence record for one anchor in one block.
_OCCURRENCE_DTYPE = np.dtype(
    [("key", "u8"), ("block_id", "i8"), ("count", "u4"), ("shared", "?")]
)
# Sentinel block ID that keeps an anchor marked as hot after its occurrences have been emitted.
_ANSWERED = -1


@dataclass(frozen=True)
class AnchorCensus:
    """Counts anchors across text blocks. Anchors in more than ``hot_count`` fragments are *hot*."""

    window: int
    hot_count: int
    n_buckets: int
    # Pending occurrences are recounted for every batch of reports, so avoid small batches.
    report_bytes: int = 8 * 1024 * 1024

    @classmethod
    def for_blocks(
        cls, blocks: DataFrame, window: int, hot_count: int
    ) -> "AnchorCensus":
        """Create an instance with the bucket count sized for ``blocks``."""
        n_bytes = blocks.agg(F.sum("n_bytes")).first()[0] or 0
        min_buckets = _BUCKETS_PER_TASK * get_shuffle_partitions(blocks.sparkSession)
        return cls(
            window,
            hot_count,
            max(min_buckets, math.ceil(n_bytes / _TEXT_BYTES_PER_BUCKET)),
        )

    def keys_of(self, anchors: np.ndarray) -> np.ndarray:
        """Return anchor keys: the bucket in the upper 32 bits, the fingerprint in the lower 32."""
        return ((anchors >> 32) * self.n_buckets >> 32 << 32) | anchors & 0xFFFFFFFF

    def take(self, blocks: DataFrame) -> DataFrame:
        """Return arrays of packed ``shared`` and ``hot`` keys per ``block_id`` that has any."""
        reports = map_batches(blocks, self._report, _REPORT_SCHEMA)
        by_bucket = reports.repartition("bucket").sortWithinPartitions("bucket")
        block_keys = map_batches(
            by_bucket, self._answer, "block_id long, shared binary, hot binary"
        )
        aggregations = (collect_list(name).alias(name) for name in ("shared", "hot"))
        return block_keys.groupBy("block_id").agg(*aggregations)

    def _report(self, batches: Batches) -> Iterator[Columns]:
        """Yield fingerprints and counts per block and bucket, flagging those in multiple texts."""
        for block, row in unpack_text_blocks(batches):
            fragments = list(iter_fragments(block.texts, self.window))
            keys = self.keys_of(np.concatenate([chunk.anchors for chunk in fragments]))
            text_ids = block.texts.text_at(
                np.concatenate([chunk.starts for chunk in fragments])
            )
            order = np.argsort(keys)
            starts = np.flatnonzero(run_start_mask(keys[order]))
            unique_keys = keys[order[starts]]
            text_ids = text_ids[order]
            shared = np.minimum.reduceat(text_ids, starts) != np.maximum.reduceat(
                text_ids, starts
            )
            buckets = (unique_keys >> 32).astype(np.int64)
            offsets = np.append(np.flatnonzero(run_start_mask(buckets)), len(buckets))
            pack_by_bucket = partial(pack_rows, offsets=offsets)
            yield {
                "block_id": np.full(len(offsets) - 1, row["block_id"].as_py()),
                "bucket": buckets[offsets[:-1]],
                "fingerprints": pack_by_bucket(unique_keys.astype(np.uint32)),
                "counts": pack_by_bucket(
                    np.diff(starts, append=len(keys)).astype(np.uint32)
                ),
                "shared": pack_by_bucket(shared),
            }

    def _answer(self, batches: Batches) -> Iterator[Columns]:
        """Yield the shared and hot anchors of each block from reports sorted by bucket.

        Occurrences are buffered until their bucket is complete. A hot anchor may appear in every
        block, so its occurrences are emitted as soon as it is known to be hot.
        """
        pending = np.empty(0, _OCCURRENCE_DTYPE)
        for reports in split_batches(
            coalesce_batches(batches, self.report_bytes), "fingerprints", row_bytes=0
        ):
            occurrences = np.concatenate((pending, _unpack_occurrences(reports)))
            shared, hot = self._judge(occurrences)
            in_last_bucket = occurrences["key"] >> 32 == occurrences["key"][-1] >> 32
            emit_mask = hot | (shared & ~in_last_bucket)
            yield _group_anchors_by_block(occurrences[emit_mask], hot[emit_mask])
            hot_keys = np.unique(occurrences["key"][hot & in_last_bucket])
            sentinels = [(key, _ANSWERED, self.hot_count + 1, True) for key in hot_keys]
            pending = np.concatenate(
                (
                    occurrences[in_last_bucket & ~hot],
                    np.array(sentinels, _OCCURRENCE_DTYPE),
                )
            )
        shared, hot = self._judge(pending)
        yield _group_anchors_by_block(pending[shared], hot[shared])

    def _judge(self, occurrences: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of the occurrences whose anchor is shared, and both shared and hot."""
        _, inverse, n_blocks = np.unique(
            occurrences["key"], return_inverse=True, return_counts=True
        )
        shared = occurrences["shared"] | (n_blocks > 1)[inverse]
        return (
            shared,
            shared
            & (np.bincount(inverse, occurrences["count"]) > self.hot_count)[inverse],
        )


def _unpack_occurrences(reports: pa.RecordBatch) -> np.ndarray:
    fingerprints, offsets = unpack_rows(reports["fingerprints"], np.uint32)
    row_indices = segment_ids(np.diff(offsets))
    occurrences = np.empty(len(row_indices), _OCCURRENCE_DTYPE)
    occurrences["key"] = (reports["bucket"].to_numpy() << 32)[
        row_indices
    ] | fingerprints
    occurrences["block_id"] = reports["block_id"].to_numpy()[row_indices]
    occurrences["count"] = unpack_rows(reports["counts"], np.uint32)[0]
    occurrences["shared"] = unpack_rows(reports["shared"], bool)[0]
    return occurrences


def _group_anchors_by_block(occurrences: np.ndarray, hot: np.ndarray) -> Columns:
    non_sentinels = np.flatnonzero(occurrences["block_id"] != _ANSWERED)
    order = non_sentinels[np.argsort(occurrences["block_id"][non_sentinels])]
    block_ids = occurrences["block_id"][order]
    keys = occurrences["key"][order]
    hot = hot[order]
    offsets = np.append(np.flatnonzero(run_start_mask(block_ids)), len(block_ids))
    return {
        "block_id": block_ids[offsets[:-1]],
        "shared": pack_rows(keys, offsets),
        "hot": pack_rows(keys[hot], offsets_of(hot)[offsets]),
    }
