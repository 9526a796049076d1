"""Test repeated passage removal against a brute-force index of all byte windows."""

from collections import Counter
from hashlib import sha256
from itertools import compress, groupby, pairwise
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tallyhouse.llm import queries
from tallyhouse.llm.common.text import TextBlock
from tallyhouse.llm.dedup.bwt import lcp_array, substring_classes, suffix_array
from tallyhouse.llm.dedup.fragments import Fragments, iter_fragments
from tallyhouse.llm.dedup.repeated_passages import (
    find_repeated_passages,
    remove_repeated_passages,
)
from tallyhouse.llm.dedup.shared_anchors import AnchorCensus
from tallyhouse.llm.dedup.text_blocks import pack_text_blocks
from tallyhouse.session import session_settings
from tallyhouse.storage.scratch import materialize
from tests.helpers import collect_rows
from tests.llm.corpus import documents, prose, encode_utf8

CYCLIC_BYTE_STRINGS = st.one_of(
    st.binary(min_size=1), st.text("ab\x00", min_size=1).map(str.encode)
)


def brute_force_keep_masks(corpus, window_size):
    """Return a byte mask for each row, with 1 for retained bytes and 0 for removed bytes."""
    first_doc_by_window = {}
    masks = {row: bytearray([1]) * len(encode_utf8(row[1])) for row in corpus}
    for doc_id, text in sorted(
        (row for row in masks if row[0] is not None), key=lambda row: row[0]
    ):
        data = encode_utf8(text)
        for start in range(len(data) - window_size + 1):
            if (
                first_doc_by_window.setdefault(
                    data[start : start + window_size], doc_id
                )
                < doc_id
            ):
                masks[doc_id, text][start : start + window_size] = bytes(window_size)
    return [masks[row] for row in corpus]


def rotations(text, length):
    return [(text * (length + 1))[start : start + length] for start in range(len(text))]


@given(CYCLIC_BYTE_STRINGS, st.integers(1, 12))
def test_suffix_and_lcp_arrays_match_brute_force(text, limit):
    data = np.frombuffer(text, np.uint8)
    suffixes = suffix_array(data, limit)
    sorted_rotations = [rotations(text, limit)[start] for start in suffixes]
    assert sorted_rotations == sorted(sorted_rotations)
    expected = [0, *(len(commonprefix(pair)) for pair in pairwise(sorted_rotations))]
    assert lcp_array(data[suffixes - 1], limit).tolist() == expected


@given(CYCLIC_BYTE_STRINGS, st.integers(1, 12))
def test_substrings_share_class_iff_equal(text, length):
    classes = substring_classes(np.frombuffer(text, np.uint8), length).tolist()
    windows = rotations(text, length)
    assert len(set(zip(classes, windows))) == len(set(classes)) == len(set(windows))


@given(
    st.lists(st.text("ab", max_size=80).map(str.encode)),
    st.sampled_from([1, 5, 16, 50]),
)
def test_fragments_cover_each_window_once_with_consistent_anchors(texts, window_size):
    block = TextBlock(texts * 2)
    actual = [
        (block.raw[start : start + window_size], anchor)
        for windows in map(Fragments.single_windows, iter_fragments(block, window_size))
        for start, anchor in zip(windows.starts, windows.anchors)
    ]
    expected = [
        text[i : i + window_size]
        for text in texts * 2
        for i in range(len(text) - window_size + 1)
    ]
    assert [content for content, _ in actual] == expected
    assert len(set(actual)) == len(set(expected))


def test_query_matches_brute_force(spark, corpus_dir, corpus):
    expected = Counter(
        (
            doc_id,
            len(mask),
            mask.count(0),
            sum(not is_kept for is_kept, _ in groupby(mask)),
            sha256(bytes(compress(encode_utf8(text), mask))).hexdigest(),
        )
        for (doc_id, text), mask in zip(corpus, brute_force_keep_masks(corpus, 50))
    )
    assert (
        Counter(collect_rows(queries.query_repeated_passages(spark, corpus_dir)))
        == expected
    )


@pytest.mark.parametrize(("window", "hot_count"), [(50, 3), (50, 10**6), (12, 20)])
def test_removes_frequent_and_periodic_passages_across_arrow_batches(
    spark, window, hot_count
):
    rng, passage = Random(window), prose(0, 4)

    def make_segment():
        start = rng.randrange(len(passage))
        candidates = (
            passage[start : start + rng.randint(45, 70)],
            "é-" * rng.randint(1, 600),
        )
        return rng.choice((*candidates, prose(rng.random(), 1)))

    corpus = [
        (rng.randrange(-90, 90), "".join(make_segment() for _ in range(4)))
        for _ in range(150)
    ]
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}
    ):
        actual_df = find_repeated_passages(
            documents(spark, corpus), window, hot_count=hot_count
        )
    assert Counter(collect_rows(actual_df["doc_id", "remaining"])) == Counter(
        (doc_id, bytes(compress(encode_utf8(text), mask)))
        for (doc_id, text), mask in zip(corpus, brute_force_keep_masks(corpus, window))
    )


def test_anchor_census_is_unchanged_when_buckets_span_batches(spark):
    corpus = [
        (n, f"{prose(0, 2)} {prose(n // 2 + 1, 2)} {prose(n + 99, 2)}")
        for n in range(24)
    ]
    texts_df = documents(spark, corpus, 12).selectExpr(
        "doc_id", "0L AS text_key", "binary(text)"
    )
    blocks_df = materialize(pack_text_blocks(texts_df), "blocks")

    def collect_anchors(census):
        return {
            (row.block_id, kind, key)
            for row in census.take(blocks_df).collect()
            for kind in ("shared", "hot")
            for key in np.frombuffer(b"".join(row[kind]), np.uint64)
        }

    expected = collect_anchors(AnchorCensus(50, hot_count=5, n_buckets=9))
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        assert (
            collect_anchors(AnchorCensus(50, hot_count=5, n_buckets=9, report_bytes=0))
            == expected
        )
    kind_counts = Counter(kind for _, kind, _ in expected)
    assert 0 < kind_counts["hot"] < kind_counts["shared"]


def test_removal_preserves_columns_and_utf8_character_boundaries(spark):
    passage = "".join(f"{n:02}" for n in range(25))
    corpus = [
        (1, f"é{passage}é"),
        (2, f"<©{passage}è>"),
        (3, passage),
        (4, passage[1:]),
        (5, None),
    ]
    extra_cols = {name: lit(name) for name in ("row", "removed", "remaining", "spans")}
    cleaned_df = remove_repeated_passages(
        documents(spark, corpus).withColumns(extra_cols)
    )
    expected = [corpus[0], (2, "<>"), *corpus[3:]]
    assert sorted(collect_rows(cleaned_df)) == [(*row, *extra_cols) for row in expected]
