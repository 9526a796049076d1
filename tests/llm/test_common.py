"""Tests for the utilities shared by the corpus operators."""

from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tallyhouse.llm.common.arrays import merge_spans
from tallyhouse.llm.common.crf import ChainModel, Chains, fit_chain_model
from tallyhouse.llm.common.int_table import MISSING, IntHashTable
from tallyhouse.llm.common.optimize import minimize
from tallyhouse.llm.common.sampling import sample_by_id
from tallyhouse.llm.common.tasks import with_batch_columns, align_batches_to_groups
from tallyhouse.llm.common.text import TextBlock
from tests.helpers import executed_plan, collect_rows
from tests.llm.corpus import documents

KEYS = st.integers(0, 2**64 - 1)


@given(st.dictionaries(KEYS, st.integers(0, 1000)), st.lists(KEYS))
def test_hash_table_lookup_matches_dict(entries, extra_keys):
    table = IntHashTable(
        np.array(list(entries), np.uint64), np.array(list(entries.values()))
    )
    lookup_keys = [*entries, *extra_keys]
    expected = [entries.get(key, MISSING) for key in lookup_keys]
    assert table.get(np.array(lookup_keys, np.uint64)).tolist() == expected


@given(st.lists(st.tuples(st.integers(0, 40), st.integers(1, 6))))
def test_merged_spans_preserve_coverage_and_are_not_adjacent(spans):
    starts, lengths = np.array(spans, int).reshape(-1, 2).T
    merged = list(zip(*merge_spans(starts, starts + lengths)))
    covered = {pos for start, length in spans for pos in range(start, start + length)}
    assert [pos for span in merged for pos in range(*span)] == sorted(covered)
    assert all(prev[1] < curr[0] for prev, curr in pairwise(merged))


@given(st.lists(st.text(" \n\tab\x00é").map(str.encode)))
def test_text_block_matches_bytes_split(texts):
    block = TextBlock(texts)
    for spans, separator in ((block.words, None), (block.lines, b"\n")):
        actual = [
            [spans.vocabulary[i] for i in spans.ids[start:end]]
            for start, end in pairwise(spans.offsets)
        ]
        assert actual == [text.split(separator) for text in texts]


@given(st.lists(st.integers(0, 5)), st.integers(1, 4))
def test_aligned_batches_never_split_a_group(keys, batch_size):
    batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(
        batch_size
    )
    batch_keys = [
        batch["key"].to_pylist() for batch in align_batches_to_groups(batches, "key")
    ]
    assert sum(batch_keys, []) == sorted(keys)
    assert all(prev[-1] < curr[0] for prev, curr in pairwise(batch_keys))


def test_with_batch_columns_overwrites_existing_columns_and_evaluates_once(spark):
    docs = documents(spark, [(1, "abc"), (2, None)]).withColumns(
        {"size": lit("old"), "a.b": lit(7), "c0": lit(8)}
    )
    result = with_batch_columns(
        docs, lambda texts: {"size": list(map(len, texts))}, "size long"
    )
    assert result.columns == docs.columns
    assert sorted(collect_rows(result)) == [(1, "abc", 3, 7, 8), (2, None, 0, 7, 8)]
    assert executed_plan(result.filter("size > 0")).count("ArrowEvalPython") == 1


@pytest.mark.parametrize("n_rows", [0, 7, 5000])
def test_sample_is_bounded_and_independent_of_partitioning(spark, n_rows):
    single_partition, multi_partition = (
        spark.range(0, n_rows, 1, n_partitions).toDF("doc_id")
        for n_partitions in (1, 9)
    )
    sample = collect_rows(sample_by_id(single_partition, 10))
    assert len(sample) == min(10, n_rows) and sample == collect_rows(
        sample_by_id(multi_partition, 10)
    )


def test_minimize_converges_on_ill_conditioned_quadratic():
    coeffs = np.array([1.0, 30.0, 900.0])
    optimum = np.array([3.0, -2.0, 0.5])
    actual = minimize(
        lambda x: (coeffs @ (x - optimum) ** 2, 2 * coeffs * (x - optimum)), 3
    )
    assert actual == pytest.approx(optimum, abs=1e-3)


@pytest.mark.parametrize("lengths", [[], [1], [7], [3, 1, 6, 2, 7, 5, 1, 1, 4]])
def test_viterbi_matches_brute_force_search(lengths):
    rng = np.random.default_rng(len(lengths))
    model = ChainModel(*(rng.normal(size=shape) for shape in ((3, 99), 3, (3, 3))))
    is_start = np.array([pos == 0 for length in lengths for pos in range(length)], bool)
    chains = Chains.of([(np.arange(len(is_start)), 99)], is_start)

    def find_best_path(start, length):
        def score_path(path):
            emission_score = model.weights[path, range(start, start + length)].sum()
            return (
                model.starts[path[0]]
                + emission_score
                + sum(model.transitions[x] for x in pairwise(path))
            )

        return max(product(range(3), repeat=length), key=score_path)

    expected = [
        label
        for path in map(find_best_path, np.flatnonzero(is_start), lengths)
        for label in path
    ]
    assert model.decode(chains).tolist() == expected


def test_fitted_crf_propagates_labels_across_uninformative_items():
    labels = np.repeat(np.arange(60) % 2, 6)
    is_start = np.arange(len(labels)) % 6 == 0
    chains = Chains.of([(np.where(is_start, labels, 2), 3)], is_start)
    model = fit_chain_model([chains.labelled(labels)], chains.n_features, 2)
    assert model.decode(chains).tolist() == labels.tolist()
