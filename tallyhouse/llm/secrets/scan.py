"""Secret detection and redaction using regexes and a conditional random field (CRF).

The CRF assigns each token a BIO (begin, inside, outside) tag, which lets it detect keys and
passwords that the regexes miss. Scanning runs as a single map stage.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col

from tallyhouse.llm.common.arrays import merge_spans
from tallyhouse.llm.common.crf import (
    ChainModel,
    fit_chain_model,
    sample_training_examples,
)
from tallyhouse.llm.common.sampling import sample_by_id
from tallyhouse.llm.common.tasks import (
    Columns,
    with_batch_columns,
    to_bytes,
    temp_column_name,
    utf8,
)
from tallyhouse.llm.common.text import TextBlock
from tallyhouse.llm.secrets.example_files import generate_example_files
from tallyhouse.llm.secrets.features import build_token_chains, tokenize
from tallyhouse.llm.secrets.patterns import Secret, match_patterns

OUTSIDE, BEGIN, INSIDE = range(3)

TAGGED = "tagged"
PLACEHOLDER = "[REDACTED]"


def fit_secret_tagger(
    docs: DataFrame, max_documents: int = 500, max_chains: int = 1500
) -> ChainModel:
    """Train the tagger on synthetic example files and a regex-labelled sample of ``docs``.

    The sample provides examples of ordinary text from this corpus. It is limited to
    ``max_documents`` ids and ``max_chains`` token sequences.
    """
    sampled_ids = sample_by_id(docs.select("doc_id"), max_documents)
    texts = docs.select("doc_id", utf8().alias("text")).join(
        broadcast(sampled_ids), "doc_id", "semi"
    )
    examples = [
        _build_training_examples(*generate_example_files()),
        *sample_training_examples(texts, _label_with_patterns, max_chains),
    ]
    empty_block = TextBlock([])
    return fit_chain_model(
        examples, build_token_chains(empty_block, tokenize(empty_block)).n_features, 3
    )


def scan_secrets(
    docs: DataFrame, tagger: ChainModel, whole_matches: bool = False
) -> DataFrame:
    """Add ``secrets``, an array of (``kind``, ``start``, ``end``) character spans sorted by start.

    The kinds are the keys of ``patterns.PATTERNS``, followed by ``tagged`` for tagger detections.
    A secret can be reported under several kinds, with ties in that order. Null or empty text
    has no secrets. Each row is scanned independently.

    An ``assign`` span covers the assigned value. With ``whole_matches`` it starts at the keyword,
    such as ``password``, instead.
    """

    def scan(texts: list[bytes]) -> Columns:
        detections = find_secrets(texts, tagger, whole_matches)
        return {"secrets": list(map(_to_char_offsets, texts, detections))}

    return with_batch_columns(
        docs, scan, "secrets array<struct<kind:string,start:long,end:long>>"
    )


def redact_secrets(
    docs: DataFrame, tagger: ChainModel, placeholder: str = PLACEHOLDER
) -> DataFrame:
    """Redact each merged secret span in ``text``. Null and secret-free texts are unchanged."""
    redacted_col = temp_column_name()

    def redact(texts: list[bytes]) -> Columns:
        pairs = zip(texts, find_secrets(texts, tagger), strict=True)
        return {
            redacted_col: [
                _redact_spans(*pair, placeholder) if pair[1] else None for pair in pairs
            ]
        }

    text = coalesce(col(redacted_col).cast("string"), "text")
    return (
        with_batch_columns(docs, redact, f"{redacted_col} binary")
        .withColumn("text", text)
        .drop(redacted_col)
    )


def find_secrets(
    texts: Sequence[bytes], tagger: ChainModel, whole_matches: bool = False
) -> list[list[Secret]]:
    """Return each text's secrets as byte spans. See :func:`scan_secrets` for ``whole_matches``."""
    block = TextBlock(texts)
    tokens = tokenize(block)
    chains = build_token_chains(block, tokens)
    tags = tagger.decode(chains)
    is_continuation = (tags == INSIDE) & (np.roll(tags, 1) != OUTSIDE) & ~chains.first
    start_tokens = np.flatnonzero((tags != OUTSIDE) & ~is_continuation)
    end_tokens = np.flatnonzero((tags != OUTSIDE) & ~np.roll(is_continuation, -1))

    detections = match_patterns(texts, whole_matches)
    text_indices = tokens.text[start_tokens]
    starts, ends = (
        np.array([tokens.starts[start_tokens], tokens.ends[end_tokens]])
        - block.offsets[text_indices]
    )
    for index, start, end in zip(
        text_indices.tolist(), starts.tolist(), ends.tolist(), strict=True
    ):
        detections[index].append(Secret(TAGGED, start, end))
    return [sorted(secrets, key=lambda secret: secret.start) for secrets in detections]


def _to_char_offsets(text: bytes, secrets: list[Secret]) -> list[Secret]:
    if not secrets or text.isascii():
        return secrets
    char_starts = np.flatnonzero(np.frombuffer(text, np.uint8) >> 6 != 0b10)
    return [
        Secret(kind, *np.searchsorted(char_starts, span).tolist())
        for kind, *span in secrets
    ]


def _redact_spans(text: bytes, secrets: list[Secret], placeholder: str) -> bytes:
    _, starts, ends = zip(*secrets, strict=True)
    starts, ends = merge_spans(np.array(starts), np.array(ends))
    non_secret_spans = zip([0, *ends], [*starts, len(text)], strict=True)
    return placeholder.encode().join(text[start:end] for start, end in non_secret_spans)


def _label_with_patterns(block: pa.RecordBatch) -> pa.RecordBatch:
    texts = to_bytes(block["text"])
    return _build_training_examples(texts, match_patterns(texts))


def _build_training_examples(
    texts: Sequence[bytes], secrets: Sequence[Sequence[Secret]]
) -> pa.RecordBatch:
    block = TextBlock(texts)
    tokens = tokenize(block)
    tags = np.full(len(tokens), OUTSIDE)
    for offset, text_secrets in zip(block.offsets, secrets):
        for secret in text_secrets:
            start_token = np.searchsorted(tokens.ends, offset + secret.start, "right")
            tags[start_token : np.searchsorted(tokens.starts, offset + secret.end)] = (
                INSIDE
            )
            tags[start_token] = BEGIN
    return build_token_chains(block, tokens).labelled(tags)
