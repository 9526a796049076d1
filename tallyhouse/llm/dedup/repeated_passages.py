"""Remove passages that already occur in an earlier document, using sharded suffix arrays.

A corpus-wide suffix array is too large for one task, but identical windows only need to be
co-located in *some* shard:

1. Exact duplicates are reduced to their first document, and the texts are stored in blocks.
2. A counting pass finds the anchors shared by multiple documents (see ``fragments``).
3. Fragments with a shared anchor are partitioned by that anchor. Those with a hot anchor are
   partitioned per window instead, so a very common passage is spread across tasks.
4. Each task builds suffix arrays over size-bounded blocks of its fragments, and finds identical
   windows by interval expansion on the Burrows-Wheeler transform (see ``bwt``).

Hashes are used only for routing. Window equality is always determined from the actual bytes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    inline,
    length,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm.common.arrays import (
    hash_strings,
    merge_spans,
    offsets_of,
    segment_ids,
    pack_rows,
    concat_ranges,
    run_start_mask,
    unpack_rows,
)
from tallyhouse.llm.common.int_table import IntHashTable
from tallyhouse.llm.common.tasks import (
    Batches,
    Columns,
    with_batch_columns,
    split_batches,
    map_batches,
    to_bytes,
    temp_column_name,
    utf8,
)
from tallyhouse.llm.dedup.bwt import substring_classes
from tallyhouse.llm.dedup.fragments import Fragments, iter_fragments
from tallyhouse.llm.dedup.shared_anchors import AnchorCensus
from tallyhouse.llm.dedup.text_blocks import (
    StoredBlock,
    unpack_text_blocks,
    pack_text_blocks,
)
from tallyhouse.storage.scratch import (
    eager_shuffle_cleanup,
    materialize,
    temporary_tables,
)

MIN_BYTES = 50
HOT_ANCHOR_THRESHOLD = 1024

_MAX_CACHED_WINDOWS = 300_000

_SHARED, _HOT = range(2)
_SPAN_SCHEMA = "doc_id long, text_key long, start int, end int"
# ``places`` holds the fragment's packed start offsets within the text. Rows with a null fragment
# are known repeats, and hold the packed start and end of each span instead.
_ROUTED_SCHEMA = "doc_id long, text_key long, route int, fragment binary, places binary"
_POSITION_DTYPE = np.dtype("<i4")
_SPANS_TYPE = "array<struct<start:int,end:int>>"


def find_repeated_passages(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    whole_characters: bool = False,
    hot_count: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Add ``removed`` (maximal spans of repeated bytes) and ``remaining`` (all other bytes).

    A byte is repeated if it lies in a window of ``min_bytes`` UTF-8 bytes that also occurs in a
    document with a smaller id. Matches never cross document boundaries, repeats within a document
    are ignored, and all matching uses the original input. Spans are half-open and may split a
    character; with ``whole_characters``, the rest of that character is dropped from ``remaining``.

    Null texts are treated as empty. Rows with the same id never count as earlier than each other,
    and rows with a null id are excluded from matching. ``hot_count`` only affects partitioning.
    """
    if min_bytes < 1:
        raise ValueError(f"min_bytes must be at least 1, not {min_bytes}")
    match_col = temp_column_name()
    spans = _find_spans_in_distinct_texts(docs, min_bytes, hot_count).select(
        struct("*").alias(match_col)
    )
    canonical = col(match_col)
    join_condition = (col("doc_id") == canonical.doc_id) & (
        xxhash64(utf8()) == canonical.text_key
    )
    # An eligible text with no match in the join is an exact duplicate of an earlier document.
    full_span = array(struct(lit(0), length(utf8()))).cast(_SPANS_TYPE)
    exact_duplicate_spans = when(
        col("doc_id").isNotNull() & (length(utf8()) >= min_bytes), full_span
    )
    return with_batch_columns(
        docs.join(spans, join_condition, "left"),
        partial(_remove_spans, whole_characters),
        f"removed {_SPANS_TYPE}, remaining binary",
        utf8(),
        coalesce(canonical.spans, exact_duplicate_spans, array()),
    ).drop(match_col)


def remove_repeated_passages(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove the spans found by :func:`find_repeated_passages` from each ``text``.

    Partially removed characters are dropped entirely, as are documents whose text is fully
    removed. Texts with no repeated spans are unchanged, including null and empty ones.
    """
    rows = docs.select("doc_id", "text", struct("*").alias("row"))
    annotated = find_repeated_passages(rows, min_bytes, whole_characters=True)
    is_unchanged = size("removed") == 0
    text = when(is_unchanged, col("text")).otherwise(col("remaining").cast("string"))
    retained_docs = annotated.filter(is_unchanged | (length("remaining") > 0))
    return retained_docs.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _find_spans_in_distinct_texts(
    docs: DataFrame, window: int, hot_count: int
) -> DataFrame:
    """Return possibly overlapping repeated ``spans`` for the first document with each text.

    Texts shorter than ``window`` bytes are skipped.
    """
    texts = docs.select(col("doc_id").cast("long"), utf8().alias("text"))
    texts = texts.filter(col("doc_id").isNotNull() & (length("text") >= window))
    distinct_texts = texts.groupBy("text").agg(F.min("doc_id").alias("doc_id"))
    with eager_shuffle_cleanup(docs.sparkSession), temporary_tables() as store:
        blocks = store(
            pack_text_blocks(distinct_texts.withColumn("text_key", xxhash64("text"))),
            "texts",
        )
        census = AnchorCensus.for_blocks(blocks, window, hot_count)
        candidate_blocks = blocks.join(
            store(census.take(blocks), "shared-anchors"), "block_id"
        )
        routed = map_batches(
            candidate_blocks, partial(_route_fragments, census), _ROUTED_SCHEMA
        )
        shards = routed.repartition("route").sortWithinPartitions("route", "doc_id")
        repeats = map_batches(
            shards, partial(_find_repeated_spans, window), _SPAN_SCHEMA
        )

        all_doc_keys = blocks.select(
            inline(arrays_zip("doc_ids", "text_keys")), lit(None)
        )
        spans = repeats.select(
            "doc_id", "text_key", struct("start", "end").alias("span")
        )
        by_text = spans.union(all_doc_keys).groupBy("doc_id", "text_key")
        return materialize(
            by_text.agg(collect_list("span").alias("spans")), "repeated-spans"
        )


class _HotWindowCache:
    """Size-bounded, per-task cache of the minimum document id seen for each hot window."""

    def __init__(self) -> None:
        self._least_ids: dict[bytes, int] = {}

    def lower(self, windows: list[bytes], doc_ids: np.ndarray) -> np.ndarray:
        """Update and return the minimum cached id for each window. Windows must be distinct."""
        if len(self._least_ids) > _MAX_CACHED_WINDOWS:
            self._least_ids.clear()
        min_ids = np.minimum(
            doc_ids, list(map(self._least_ids.get, windows, doc_ids.tolist()))
        )
        self._least_ids.update(zip(windows, min_ids.tolist(), strict=True))
        return min_ids


def _route_fragments(census: AnchorCensus, batches: Batches) -> Iterator[Columns]:
    hot_cache = _HotWindowCache()
    for block, row in unpack_text_blocks(batches):
        shared_keys, hot_keys = (
            unpack_rows(row[name].values, np.uint64)[0] for name in ("shared", "hot")
        )
        status_by_key = IntHashTable(
            shared_keys, np.where(np.isin(shared_keys, hot_keys), _HOT, _SHARED)
        )
        for fragments in iter_fragments(block.texts, census.window):
            status = status_by_key.get(census.keys_of(fragments.anchors))
            yield from _build_shuffle_rows(
                block, fragments[status == _SHARED], census.window
            )
            hot_windows = fragments[status == _HOT].single_windows()
            yield from _build_shuffle_rows(block, hot_windows, census.window, hot_cache)


def _build_shuffle_rows(
    block: StoredBlock,
    fragments: Fragments,
    window: int,
    hot_cache: _HotWindowCache | None = None,
) -> Iterator[Columns]:
    """Yield shuffle rows keyed by anchor, or by content hash if ``hot_cache`` is given.

    Identical fragments are combined map-side. Only the lowest-id document emits the fragment, in
    one row covering all its occurrences. Other documents emit it as a known repeated span.
    """
    if not len(fragments.starts):
        return
    contents = fragments.contents(block.texts, window)
    encoded = contents.dictionary_encode()
    fragment_ids = encoded.indices.to_numpy()
    text_idx = block.texts.text_at(fragments.starts)
    min_ids = _min_by_group(block.doc_ids[text_idx], fragment_ids)
    if hot_cache:
        min_ids = hot_cache.lower(to_bytes(encoded.dictionary), min_ids)
    in_first_doc = block.doc_ids[text_idx] == min_ids[fragment_ids]

    sorted_idx = np.flatnonzero(in_first_doc)[
        np.argsort(fragment_ids[in_first_doc], kind="stable")
    ]
    run_starts = np.flatnonzero(
        run_start_mask(fragment_ids[sorted_idx]) | run_start_mask(text_idx[sorted_idx])
    )
    payloads = contents.take(sorted_idx[run_starts])
    routes = (
        hash_strings(to_bytes(payloads))
        if hot_cache
        else fragments.anchors[sorted_idx[run_starts]]
    )
    rows = _pack_position_runs(block, fragments.starts[sorted_idx], run_starts)
    yield rows | {"route": routes.astype(np.int32), "fragment": payloads}

    boundaries = np.column_stack(
        merge_spans(
            fragments.starts[~in_first_doc], fragments.ends(window)[~in_first_doc]
        )
    )
    run_starts = np.flatnonzero(run_start_mask(block.texts.text_at(boundaries.ravel())))
    rows = _pack_position_runs(block, boundaries.ravel(), run_starts)
    yield rows | {
        "route": rows["text_key"].astype(np.int32),
        "fragment": [None] * len(run_starts),
    }


def _pack_position_runs(
    block: StoredBlock, positions: np.ndarray, run_starts: np.ndarray
) -> dict:
    """Pack each run of positions within a text into one row of text-relative offsets."""
    text_idx = block.texts.text_at(positions)
    relative_positions = (positions - block.texts.offsets[text_idx]).astype(
        _POSITION_DTYPE
    )
    return {
        "doc_id": block.doc_ids[text_idx[run_starts]],
        "text_key": block.text_keys[text_idx[run_starts]],
        "places": pack_rows(
            relative_positions, np.append(run_starts, len(relative_positions))
        ),
    }


def _find_repeated_spans(window: int, batches: Batches) -> Iterator[Columns]:
    """Yield the repeated spans in fragments sorted by route and document id.

    A fragment can only repeat earlier content with the same route. When a route crosses a block
    boundary, only its distinct fragments need to be carried over to the next block.
    """
    carryover: list[pa.RecordBatch] = []
    for block in split_batches(batches, "fragment", row_bytes=0):
        known_repeats = block.filter(block["fragment"].is_null())
        boundaries, offsets = unpack_rows(known_repeats["places"], _POSITION_DTYPE)
        yield _build_span_columns(
            known_repeats,
            segment_ids(np.diff(offsets) // 2),
            boundaries[::2],
            boundaries[1::2],
        )
        rows = pa.concat_batches(
            [*carryover, block.filter(block["fragment"].is_valid())]
        )
        if len(rows):
            encoded = rows["fragment"].dictionary_encode()
            yield _find_repeats_in_block(rows, encoded, window)
            routes = rows["route"].to_numpy()
            last_route_start = np.searchsorted(routes, routes[-1])
            _, first_idx = np.unique(
                encoded.indices.to_numpy()[last_route_start:], return_index=True
            )
            carryover = [rows.take(last_route_start + np.sort(first_idx))]


def _find_repeats_in_block(
    rows: pa.RecordBatch, fragments: pa.DictionaryArray, window: int
) -> Columns:
    """Index the distinct fragments and return runs of windows also found in a lower-id document."""
    text, offsets = unpack_rows(fragments.dictionary, np.uint8)
    fragment_ids = fragments.indices.to_numpy()
    doc_ids = rows["doc_id"].to_numpy()
    n_windows = (np.diff(offsets) - window + 1)[fragment_ids]
    row_idx = segment_ids(n_windows)
    classes = substring_classes(text, window)[
        concat_ranges(offsets[fragment_ids], n_windows)
    ]
    is_repeated = doc_ids[row_idx] > _min_by_group(doc_ids[row_idx], classes)[classes]

    boundaries = np.flatnonzero(run_start_mask(is_repeated) | run_start_mask(row_idx))
    run_starts = boundaries[is_repeated[boundaries]]
    lengths = np.diff(boundaries, append=len(row_idx))[is_repeated[boundaries]]
    row_idx = row_idx[run_starts]
    offsets_in_fragment = run_starts - offsets_of(n_windows)[row_idx]
    positions, offsets = unpack_rows(rows["places"], _POSITION_DTYPE)
    n_positions = np.diff(offsets)[row_idx]
    run_idx = segment_ids(n_positions)
    starts = (
        positions[concat_ranges(offsets[row_idx], n_positions)]
        + offsets_in_fragment[run_idx]
    )
    return _build_span_columns(
        rows, row_idx[run_idx], starts, starts + lengths[run_idx] + window - 1
    )


def _build_span_columns(
    rows: pa.RecordBatch, row_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Columns:
    key_columns = {name: rows[name].take(row_idx) for name in ("doc_id", "text_key")}
    return key_columns | {"start": starts, "end": ends}


def _min_by_group(values: np.ndarray, groups: np.ndarray) -> np.ndarray:
    min_values = np.full(groups.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_values, groups, values)
    return min_values


def _remove_spans(
    whole_characters: bool, texts: list[bytes], spans: pa.ListArray
) -> Columns:
    offsets = offsets_of(spans.value_lengths().to_numpy())
    all_starts, all_ends = (field.to_numpy() for field in spans.flatten().flatten())
    removed = [[] for _ in texts]
    remaining = list(texts)
    for row_idx in np.flatnonzero(np.diff(offsets)):
        text, span_slice = texts[row_idx], slice(offsets[row_idx], offsets[row_idx + 1])
        starts, ends = (
            bounds.tolist()
            for bounds in merge_spans(all_starts[span_slice], all_ends[span_slice])
        )
        parts = [
            text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])
        ]
        if whole_characters:
            parts = [part.decode(errors="ignore").encode() for part in parts]
        removed[row_idx], remaining[row_idx] = list(zip(starts, ends)), b"".join(parts)
    return {"removed": removed, "remaining": remaining}
