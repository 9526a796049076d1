"""Linear-chain conditional random fields (CRFs) over categorical features.

Features are extracted on the executors. A bounded sample of short labelled chains is collected to
the driver for training. The fitted model, a few kilobytes, decodes the corpus in a map stage.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from tallyhouse.llm.common.arrays import (
    offsets_of,
    pack_rows,
    concat_ranges,
    unpack_rows,
)
from tallyhouse.llm.common.optimize import minimize
from tallyhouse.llm.common.tasks import Batches, Columns, split_batches, map_batches

# Maximum chain length during training; longer chains are split. Does not apply to decoding.
TRAINING_CHAIN_ITEMS = 24

_FEATURE = np.dtype("<i2")
_PENALTY = 0.1


@dataclass(frozen=True)
class Chains:
    """Flattened chains, with one row of feature IDs per template and a mask of chain starts."""

    features: np.ndarray
    first: np.ndarray
    n_features: int

    @classmethod
    def of(
        cls, templates: Sequence[tuple[np.ndarray, int]], start_mask: np.ndarray
    ) -> "Chains":
        """Assign feature IDs, given each template's per-item values and cardinality."""
        offsets = offsets_of([n_values for _, n_values in templates])
        features = np.empty((len(templates), len(start_mask)), _FEATURE)
        for row, (values, _), offset in zip(features, templates, offsets):
            row[:] = values
            row += offset
        return cls(features, start_mask, int(offsets[-1]))

    def labelled(self, labels: np.ndarray) -> pa.RecordBatch:
        """Build examples with one row of packed ``features`` and ``labels`` per training chain."""
        lengths = np.diff(np.flatnonzero(self.first), append=len(labels))
        positions = concat_ranges(np.zeros_like(lengths), lengths)
        offsets = np.append(
            np.flatnonzero(positions % TRAINING_CHAIN_ITEMS == 0), len(labels)
        )
        features = pack_rows(self.features.T.ravel(), offsets * len(self.features))
        columns = {
            "features": features,
            "labels": pack_rows(labels.astype(np.int8), offsets),
        }
        return pa.record_batch(
            {name: rows.cast(pa.binary()) for name, rows in columns.items()}
        )


@dataclass(frozen=True)
class ChainModel:
    """CRF weights: emission (label, feature), start (label) and transition (label, next label)."""

    weights: np.ndarray
    starts: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Return each item's emission scores, with labels along the first axis."""
        return sum(self.weights.take(row, axis=1) for row in features)

    def decode(self, chains: Chains) -> np.ndarray:
        """Return the most likely label sequence for each chain using the Viterbi algorithm.

        Items are split into equal-length chunks that are decoded in parallel, once per possible
        preceding label, so one long chain takes no more steps than many short ones.
        """
        n_items = len(chains.first)
        n_labels = len(self.starts)
        chunk_size = math.isqrt(n_items) + 1
        padding = -n_items % chunk_size
        emissions = np.pad(self.emissions(chains.features), ((0, 0), (0, padding)))
        emissions = (
            emissions.reshape(n_labels, -1, chunk_size).transpose(2, 0, 1).copy()
        )
        start_mask = (
            np.pad(chains.first, (0, padding), constant_values=True)
            .reshape(-1, chunk_size)
            .T
        )

        def score_transitions(step: int) -> np.ndarray:
            """Return scores by (label, next label, chunk); chain starts ignore the prior label."""
            return np.where(
                start_mask[step],
                self.starts[None, :, None],
                self.transitions[:, :, None],
            )

        # Best scores, indexed by (step, label preceding the chunk, current label, chunk).
        best_scores = [np.where(np.eye(n_labels), 0, -np.inf)[:, :, None]]
        for step in range(chunk_size):
            best_scores.append(
                (best_scores[-1][:, :, None] + score_transitions(step)).max(axis=1)
                + emissions[step]
            )

        boundary_labels = _viterbi_path(best_scores[-1].transpose(2, 0, 1))
        chunk_ids = np.arange(start_mask.shape[1])
        labels = [boundary_labels[1:]]
        for step in range(chunk_size - 1, 0, -1):
            prefix_scores = best_scores[step][boundary_labels[:-1], :, chunk_ids]
            labels.append(
                (
                    prefix_scores + score_transitions(step)[:, labels[-1], chunk_ids].T
                ).argmax(axis=1)
            )
        return np.column_stack(labels[::-1]).ravel()[:n_items]


def sample_training_examples(
    docs: DataFrame,
    label_batch: Callable[[pa.RecordBatch], pa.RecordBatch],
    max_chains: int,
) -> list[pa.RecordBatch]:
    """Apply ``label_batch`` to document batches and collect at most ``max_chains`` examples."""

    def generate_examples(batches: Batches) -> Iterator[Columns]:
        return map(label_batch, split_batches(batches, "text"))

    chains_df = map_batches(docs, generate_examples, "features binary, labels binary")
    return (
        chains_df.orderBy(xxhash64(*chains_df.columns))
        .limit(max_chains)
        .toArrow()
        .to_batches()
    )


def fit_chain_model(
    examples: Sequence[pa.RecordBatch], n_features: int, n_labels: int
) -> ChainModel:
    """Fit a CRF by maximum likelihood with L2 regularization."""
    batch = pa.concat_batches(examples)
    labels, offsets = unpack_rows(batch["labels"], np.int8)
    features = (
        unpack_rows(batch["features"], _FEATURE)[0]
        .reshape(len(labels), -1)
        .T.astype(int)
    )
    # Sort longest first so the chains active at each step are a prefix of the previous step's.
    starts = offsets[np.argsort(-np.diff(offsets), kind="stable")]
    lengths = np.sort(np.diff(offsets))[::-1]
    items_by_step = [starts[lengths > step] + step for step in range(lengths[0])]

    def build_model(params: np.ndarray) -> ChainModel:
        rows = params.reshape(n_labels, -1)
        return ChainModel(
            rows[:, :n_features].copy(), rows[:, n_features], rows[:, -n_labels:]
        )

    def count_features(
        marginals: np.ndarray, transition_counts: np.ndarray
    ) -> np.ndarray:
        """Return the feature count for each weight, given per-item label probabilities."""
        emission_counts = [
            sum(np.bincount(row, probs, n_features) for row in features)
            for probs in marginals
        ]
        return np.column_stack(
            (emission_counts, marginals[:, starts].sum(axis=1), transition_counts)
        ).ravel()

    one_hot = np.eye(n_labels)[:, labels]
    non_starts = np.delete(np.arange(len(labels)), starts)
    observed_counts = count_features(
        one_hot, one_hot[:, non_starts - 1] @ one_hot[:, non_starts].T
    )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        log_partition, *expectations = _forward_backward(
            build_model(params), features, items_by_step
        )
        loss = (
            log_partition - observed_counts @ params + _PENALTY * (params @ params) / 2
        )
        return loss, count_features(*expectations) - observed_counts + _PENALTY * params

    return build_model(minimize(objective, len(observed_counts)))


def _viterbi_path(scores: np.ndarray) -> np.ndarray:
    """Return the best label path, including both endpoints, for (step, label, next label) scores."""
    best_scores = np.zeros(scores.shape[1])
    backpointers = []
    for step_scores in scores:
        candidates = best_scores[:, None] + step_scores
        best_scores = candidates.max(axis=0)
        backpointers.append(candidates.argmax(axis=0))
    path = [best_scores.argmax()]
    for prev_labels in reversed(backpointers):
        path.append(prev_labels[path[-1]])
    return np.array(path[::-1])


def _forward_backward(
    model: ChainModel, features: np.ndarray, items_by_step: Sequence[np.ndarray]
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the log partition function, label marginals and expected transition counts."""
    emissions = model.emissions(features)
    emissions[:, items_by_step[0]] += model.starts[:, None]
    max_scores = emissions.max(axis=0)
    exp_emissions = np.exp(emissions - max_scores)
    exp_transitions = np.exp(model.transitions)

    alphas = []
    scaled_emissions = []
    log_partition = max_scores.sum()
    for items in items_by_step:
        prior = exp_transitions.T @ alphas[-1][:, : len(items)] if alphas else 1
        normalizer = (prior * exp_emissions[:, items]).sum(axis=0)
        scaled_emissions.append(exp_emissions[:, items] / normalizer)
        alphas.append(prior * scaled_emissions[-1])
        log_partition += np.log(normalizer).sum()

    marginals = np.empty_like(exp_emissions)
    transition_counts = np.zeros_like(exp_transitions)
    weighted_beta = np.empty((len(exp_transitions), 0))
    for items, alpha, step_emissions in reversed(
        list(zip(items_by_step, alphas, scaled_emissions))
    ):
        beta = np.ones_like(alpha)
        beta[:, : weighted_beta.shape[1]] = exp_transitions @ weighted_beta
        transition_counts += exp_transitions * (
            alpha[:, : weighted_beta.shape[1]] @ weighted_beta.T
        )
        marginals[:, items] = alpha * beta
        weighted_beta = step_emissions * beta
    return log_partition, marginals, transition_counts
