"""Quality rules: fixed length and repetition thresholds, followed by line classification.

A linear-chain conditional random field labels each line as content or boilerplate, based on its
features and the neighbouring labels. A document is kept if its content ratio is high enough.
Applying the rules takes a single map stage.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, struct

from tallyhouse.llm.common.crf import (
    ChainModel,
    Chains,
    fit_chain_model,
    sample_training_examples,
)
from tallyhouse.llm.common.sampling import sample_by_id
from tallyhouse.llm.common.tasks import Columns, with_batch_columns, to_bytes, utf8
from tallyhouse.llm.common.text import segment_sums
from tallyhouse.llm.quality.example_pages import generate_example_pages
from tallyhouse.llm.quality.labels import resolve_quality_labels
from tallyhouse.llm.quality.statistics import LineCounts, count_lines

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
MIN_CONTENT_RATIO = 0.5

BOILERPLATE, CONTENT = range(2)

# Line features as (numerator count, denominator count, bin edges).
_LINE_FEATURES = (
    ("words", "lines", (1, 2, 4, 8, 16, 32)),
    ("word_chars", "words", (2, 3, 8, 12, 20)),
    ("capitals", "word_chars", (0.1, 0.2, 0.35, 0.5)),
    ("digits", "word_chars", (0.05, 0.2, 0.5)),
    ("symbols", "word_chars", (0.005, 0.03, 0.08)),
    ("exclamations", "word_chars", (0.03, 0.1)),
    ("separator_words", "words", (0.05, 0.15, 0.3)),
    ("capitalized_words", "words", (0.3, 0.6, 0.9)),
    ("notice_words", "words", (0.01, 0.08)),
    ("echoed_words", "words", (0.1, 0.25, 0.45)),
    ("repeat_words", "words", (0.3, 0.8)),
    ("finished_lines", "lines", (1,)),
    ("duplicate_lines", "lines", (1,)),
)

_RULE_RESULT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, content_share double, content_lines array<boolean>"
)


def fit_line_model(
    docs: DataFrame,
    labels: DataFrame | None = None,
    max_documents: int = 2000,
    max_chains: int = 3000,
) -> ChainModel:
    """Fit the line classifier on synthetic example pages and, if given, labelled documents.

    Lines inherit their document's label: content for ``quality`` 1 and boilerplate for 0. At most
    ``max_documents`` labelled documents and ``max_chains`` line sequences are sampled.
    """
    texts, is_content = generate_example_pages()
    synthetic_chains = _build_line_chains(count_lines(texts))
    examples = [synthetic_chains.labelled(np.array(is_content))]
    if labels is not None:
        sampled_labels = sample_by_id(resolve_quality_labels(labels), max_documents)
        labelled = docs.select("doc_id", utf8().alias("text")).join(
            broadcast(sampled_labels), "doc_id"
        )
        examples += sample_training_examples(
            labelled, _propagate_document_labels, max_chains
        )
    return fit_chain_model(examples, synthetic_chains.n_features, n_labels=2)


def apply_quality_rules(
    docs: DataFrame, model: ChainModel, min_content_ratio: float = MIN_CONTENT_RATIO
) -> DataFrame:
    """Add text statistics, line labels and a ``kept`` flag to each document.

    Words are delimited by ASCII whitespace and lines by line feeds.

    - ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (count of ``#*$%&|<>``).
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words in any eight-word window that occurs more than once in the text.
    - ``base_failed``: under ``MIN_WORDS`` words, or over ``MAX_REPEAT_PERCENT`` of them repeated.
    - ``content_lines``: one flag per line, true for content.
    - ``content_share``: the fraction of word characters that are in content lines.
    - ``kept``: not ``base_failed``, and ``content_share`` is at least ``min_content_ratio``.

    Null or empty text has no words and is rejected. Each row is evaluated independently.
    """
    return with_batch_columns(
        docs, lambda texts: _judge(texts, model, min_content_ratio), _RULE_RESULT_SCHEMA
    )


def filter_by_quality_rules(docs: DataFrame, model: ChainModel) -> DataFrame:
    """Return the rows of ``docs`` that pass :func:`apply_quality_rules`, unchanged."""
    evaluated = apply_quality_rules(
        docs.select("text", struct("*").alias("row")), model
    )
    return evaluated.filter("kept").select("row.*")


def _judge(
    texts: Sequence[bytes], model: ChainModel, min_content_ratio: float
) -> Columns:
    line_counts = count_lines(texts)
    totals = line_counts.per_text()
    too_repetitive = 100 * totals["repeat_words"] > MAX_REPEAT_PERCENT * totals["words"]
    base_failed = (totals["words"] < MIN_WORDS) | too_repetitive
    is_content = model.decode(_build_line_chains(line_counts)) == CONTENT
    content_chars = segment_sums(
        line_counts["word_chars"] * is_content, line_counts.offsets
    )
    content_ratio = content_chars / np.maximum(totals["word_chars"], 1)
    return {
        "n_words": totals["words"],
        "word_chars": totals["word_chars"],
        "n_symbols": totals["symbols"],
        "n_dup_lines": totals["duplicate_lines"],
        "n_repeat_words": totals["repeat_words"],
        "base_failed": base_failed,
        "content_lines": pa.ListArray.from_arrays(line_counts.offsets, is_content),
        "content_share": content_ratio,
        "kept": ~base_failed & (content_ratio >= min_content_ratio),
    }


def _build_line_chains(line_counts: LineCounts) -> Chains:
    is_first = np.zeros(line_counts.offsets[-1], bool)
    is_first[line_counts.offsets[:-1]] = True
    templates = [
        (
            np.digitize(line_counts[num] / np.maximum(line_counts[denom], 1), edges),
            len(edges) + 1,
        )
        for num, denom, edges in _LINE_FEATURES
    ]
    is_last = np.roll(is_first, -1)
    return Chains.of([*templates, (is_last, 2)], is_first)


def _propagate_document_labels(block: pa.RecordBatch) -> pa.RecordBatch:
    line_counts = count_lines(to_bytes(block["text"]))
    return _build_line_chains(line_counts).labelled(
        np.repeat(block["quality"].to_numpy(), np.diff(line_counts.offsets))
    )
