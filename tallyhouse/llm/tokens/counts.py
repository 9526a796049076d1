"""Token counting with a two-tier map-side lookup.

The first pass finds frequent pre-tokens: each task keeps a bounded summary, and only those
summaries are merged. The token count of each is broadcast in a compact hash table. The second
pass looks up each pre-token in that table, then in a worker-local cache, and runs the tokenizer
only when both miss. Neither texts nor their pre-tokens are shuffled.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallyhouse.llm.common.arrays import hash_strings
from tallyhouse.llm.common.int_table import MISSING, IntHashTable
from tallyhouse.llm.common.tasks import (
    Batches,
    Columns,
    with_batch_columns,
    split_batches,
    map_batches,
    to_bytes,
    utf8,
)
from tallyhouse.llm.common.text import TextBlock, segment_sums
from tallyhouse.llm.tokens.pretokens import MAX_CACHED_PRETOKEN_BYTES, PretokenCache
from tallyhouse.llm.tokens.tokenizer_files import WordTokenizer

# The broadcast table takes 24 bytes per entry.
TABLE_ENTRIES = 131_072

# Tree aggregation: summaries are merged by up to this many tasks, then by a single task.
_MERGE_TASKS = 64
_SUMMARY_SCHEMA = "pretokens array<binary>, counts array<long>"


def count_tokens(
    docs: DataFrame, tokenizer_path: str, table_entries: int = TABLE_ENTRIES
) -> DataFrame:
    """Add ``n_tokens``, the token count of the full text according to a ``tokenizers`` file.

    The tokenizer must drop whitespace, as word-level BPE and WordPiece do; others are rejected.
    No special tokens are added, but any in the text count as one token each. Null or empty text
    has zero tokens. Each row is counted independently. ``table_entries`` affects only performance.
    """
    counter = TokenCounter(
        WordTokenizer(tokenizer_path), find_frequent_pretokens(docs, table_entries)
    )
    counter_bc = docs.sparkSession.sparkContext.broadcast(counter)
    return with_batch_columns(
        docs, lambda texts: {"n_tokens": counter_bc.value.count(texts)}, "n_tokens long"
    )


def find_frequent_pretokens(docs: DataFrame, limit: int) -> list[bytes]:
    """Return up to ``limit`` frequent pre-tokens, estimated by merging bounded summaries."""
    texts = docs.select(utf8().alias("text"))
    summaries = map_batches(texts, partial(_summarize_texts, limit), _SUMMARY_SCHEMA)
    n_merge_tasks = min(_MERGE_TASKS, docs.sparkSession.sparkContext.defaultParallelism)
    for n_partitions in (n_merge_tasks, 1):
        merge = partial(_merge_summaries, limit)
        summaries = map_batches(
            summaries.repartition(n_partitions), merge, _SUMMARY_SCHEMA
        )
    return to_bytes(
        pc.list_flatten(summaries.select("pretokens").toArrow()["pretokens"])
    )


class TokenCounter:
    """Counts tokens using a table of frequent pre-tokens, falling back to a worker-local cache."""

    def __init__(
        self, tokenizer: WordTokenizer, frequent_pretokens: Sequence[bytes]
    ) -> None:
        self._tokenizer = tokenizer
        self._frequent = IntHashTable(
            hash_strings(frequent_pretokens),
            np.array(tokenizer.lengths(frequent_pretokens)),
        )
        self._cache: PretokenCache[int] = PretokenCache()

    def count(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the number of tokens in each text."""
        words = TextBlock(texts).words
        lengths = self._frequent.get(hash_strings(words.vocabulary))
        is_missing = lengths == MISSING
        missing_pretokens = to_bytes(words.distinct.filter(is_missing))
        lengths[is_missing] = self._cache.get(
            missing_pretokens, self._tokenizer.lengths
        )
        return segment_sums(lengths[words.ids], words.offsets)


def _summarize_texts(limit: int, batches: Batches) -> Iterator[Columns]:
    def count_pretokens(block: pa.RecordBatch) -> pa.Table:
        words = TextBlock(to_bytes(block["text"])).words
        counts = pa.table(
            {"pretokens": words.distinct, "counts": np.bincount(words.ids)}
        )
        return counts.filter(
            pc.less_equal(pc.binary_length(words.distinct), MAX_CACHED_PRETOKEN_BYTES)
        )

    return _aggregate_counts(
        map(count_pretokens, split_batches(batches, "text")), limit
    )


def _merge_summaries(limit: int, batches: Batches) -> Iterator[Columns]:
    counts = (
        pa.table({name: batch[name][row].values for name in batch.schema.names})
        for batch in batches
        for row in range(len(batch))
    )
    return _aggregate_counts(counts, limit)


def _aggregate_counts(counts: Iterable[pa.Table], limit: int) -> Iterator[Columns]:
    """Sum counts by pre-token, pruning to the top ``limit`` whenever the buffer fills."""
    buffer: list[pa.Table] = []
    for table in counts:
        buffer.append(table)
        if sum(map(len, buffer)) > 4 * limit:
            buffer = [_top_counts(buffer, limit)]
    if buffer:
        summary = _top_counts(buffer, limit)
        yield {
            name: pa.ListArray.from_arrays(
                [0, len(summary)], summary[name].combine_chunks()
            )
            for name in summary.column_names
        }


def _top_counts(counts: list[pa.Table], limit: int) -> pa.Table:
    grouped = pa.concat_tables(counts).group_by("pretokens", use_threads=False)
    totals = grouped.aggregate([("counts", "sum")]).rename_columns(
        {"counts_sum": "counts"}
    )
    return totals.sort_by([("counts", "descending")])[:limit]
