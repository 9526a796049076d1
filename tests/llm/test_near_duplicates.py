"""Test near-duplicate grouping against a brute-force pairwise comparison."""

from collections import Counter
from itertools import combinations
from random import Random
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql.functions import collect_list, lit, struct

from tallyhouse.llm import queries
from tallyhouse.llm.common.arrays import GOLDEN_GAMMA, mix64
from tallyhouse.llm.dedup.cells import tile_cells
from tallyhouse.llm.dedup.components import connected_components
from tallyhouse.llm.dedup.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tallyhouse.llm.dedup.superminhash import compute_signatures
from tallyhouse.storage.scratch import temporary_tables
from tests.helpers import make_df, collect_rows
from tests.llm.corpus import documents, prose, encode_utf8


def shingles(text):
    words = encode_utf8(text).lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_clusters(corpus):
    shingle_sets = [shingles(text) for _, text in corpus]
    groups = [{idx} for idx in range(len(corpus))]
    valid_indices = [
        idx
        for idx, (doc_id, _) in enumerate(corpus)
        if doc_id is not None and shingle_sets[idx]
    ]
    for a, b in combinations(valid_indices, 2):
        min_size, max_size = sorted((len(shingle_sets[a]), len(shingle_sets[b])))
        if 4 * min_size >= 3 * max_size and 7 * len(
            shingle_sets[a] & shingle_sets[b]
        ) >= 3 * (min_size + max_size):
            merged = groups[a] | groups[b]
            groups = [
                merged if idx in merged else group for idx, group in enumerate(groups)
            ]
    component_ids = [min(corpus[idx][0] for idx in group) for group in groups]
    return Counter(
        (i, len(s), c, i == c)
        for (i, _), s, c in zip(corpus, shingle_sets, component_ids)
    )


def make_numbered_words(start, stop):
    return " ".join(f"w{n}" for n in range(start, stop))


def collect_duplicate_groups(spark, corpus, **kwargs):
    groups_df = find_near_duplicate_groups(documents(spark, corpus), **kwargs)
    return Counter(collect_rows(groups_df.drop("text_key")))


def test_query_matches_brute_force(spark, corpus_dir, corpus):
    assert Counter(
        collect_rows(queries.query_near_duplicates(spark, corpus_dir))
    ) == brute_force_clusters(corpus)


def test_similarity_threshold_is_exact_and_grouping_is_transitive(spark):
    texts = [
        make_numbered_words(0, 104),
        make_numbered_words(0, 79),
        make_numbered_words(26, 104),
    ]
    texts += [
        make_numbered_words(1000 + shift, 1104 + shift) for shift in (30, 20, 10, 0)
    ]
    texts += ["Two WORDS", "two\n words", "two words more", "É", "é"]
    actual = sorted(collect_duplicate_groups(spark, list(enumerate(texts))))
    assert [row[2] for row in actual] == [0, 0, 2, 3, 3, 3, 3, 7, 7, 9, 10, 11]
    assert [row[1] for row in actual[:3]] == [100, 75, 74]


def test_skewed_buckets_match_brute_force(spark):
    rng = Random(0)
    passage = make_numbered_words(0, 60)
    # All texts share a passage. Some are near-duplicates of it; some match only one other text.
    texts = [f"{passage} x{n}" for n in range(60)]
    texts += [
        f"{passage} {make_numbered_words(n * 100, n * 100 + 17 + n % 6)}"
        for n in range(1, 90)
    ]
    texts += [f"{text} more" for text in texts[-30:]] + [texts[0]] * 40
    rng.shuffle(texts)
    corpus = list(enumerate(texts))
    assert collect_duplicate_groups(spark, corpus, tile_sets=8) == brute_force_clusters(
        corpus
    )


def test_variants_similar_only_to_source_are_grouped_without_tiling(spark):
    source = make_numbered_words(0, 104)
    corpus = [
        (n, f"{source} {make_numbered_words(n * 1000, n * 1000 + 25)}")
        for n in range(1, 200)
    ]

    def empty_tile_cells(members_df, *args):
        return tile_cells(members_df.limit(0), *args)

    with patch("tallyhouse.llm.dedup.near_duplicates.tile_cells", empty_tile_cells):
        assert {
            row[2] for row in collect_duplicate_groups(spark, [*corpus, (200, source)])
        } == {1}


@pytest.mark.parametrize(
    ("shift", "most_rows"), [(0, 400), (60, 8 * 400)], ids=["same", "apart"]
)
def test_tiles_have_bounded_size_and_cover_all_unconnected_pairs(
    spark, shift, most_rows
):
    # Eight buckets, where all sets except every tenth belong to the same component.
    buckets = [range(1 + band * shift, 61 + band * shift) for band in range(8)]
    members_df = spark.createDataFrame(
        [
            (band, band, set_id, 61, 0)
            for band, set_ids in enumerate(buckets)
            for set_id in set_ids
        ],
        "bucket long, band int, set_id long, size long, pivot long",
    )
    forest_df = (
        spark.range(500).filter("id % 10 > 0").selectExpr("id AS node", "0L AS parent")
    )
    with temporary_tables() as store:
        tiles = tile_cells(members_df, forest_df, 4, store).groupBy("cell")
        cells = [
            row[1]
            for row in tiles.agg(collect_list(struct("set_id", "side"))).collect()
        ]
    pairs = (pair for cell in cells for pair in combinations(sorted(cell), 2))
    covered_pairs = {(a.set_id, b.set_id) for a, b in pairs if a.side != b.side}
    candidate_pairs = {pair for set_ids in buckets for pair in combinations(set_ids, 2)}
    assert covered_pairs == {
        (a, b) for a, b in candidate_pairs if a % 10 == 0 or b % 10 == 0
    }
    assert max(map(len, cells)) < 20 and sum(map(len, cells)) < most_rows


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    corpus = [
        (5, prose(1)),
        (3, prose(1) + " end"),
        (3, prose(1) + " end"),
        (7, None),
        (None, "a"),
    ]
    extra_cols = {name: lit(name) for name in ("key", "row", "kept", "text_key")}
    assert Counter(
        collect_rows(
            drop_near_duplicates(documents(spark, corpus).withColumns(extra_cols))
        )
    ) == {(*row, *extra_cols): 1 for row in corpus[2:]}


@pytest.mark.parametrize("n_elements", [1, 5, 400])
def test_early_termination_preserves_signatures(n_elements):
    size = 16
    elements = mix64(np.arange(1, n_elements + 1, dtype=np.uint64))
    slot_minima = [(size, 0)] * size
    for element in elements:
        slots = list(range(size))
        draws = mix64(
            element + GOLDEN_GAMMA * np.arange(1, size + 1, dtype=np.uint64)
        ).tolist()
        for rank, draw in enumerate(draws):
            swap_idx = rank + ((draw >> 44) * (size - rank) >> 20)
            slots[rank], slots[swap_idx] = slots[swap_idx], slots[rank]
            slot_minima[slots[rank]] = min(
                slot_minima[slots[rank]], (rank, draw % 2**44)
            )
    assert compute_signatures([elements], size)[0].tolist() == [
        min_hash % 2**16 for _, min_hash in slot_minima
    ]


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    unions = mix64(np.arange(1, 40_001, dtype=np.uint64)).reshape(1000, 40)
    estimates = (
        compute_signatures(unions[:, :30], 128)
        == compute_signatures(unions[:, 10:], 128)
    ).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.7 * (0.5 * 0.5 / 128)


def test_connected_components_handles_chains_and_hubs_with_limited_memory(spark):
    chain = Random(0).sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), (7, 7)]
    edges += [(1999, leaf) for leaf in range(1000, 1200)]
    edges += [(2000, leaf) for leaf in range(2001, 2200)]
    edges_df = make_df(
        spark, node=[a for a, _ in edges], parent=[b for _, b in edges]
    ).repartition(4)
    with temporary_tables() as store:
        actual = sorted(
            collect_rows(connected_components(edges_df, store, nodes_in_memory=20))
        )
    nodes = sorted({node for edge in edges for node in edge if node % 1000})
    assert actual == [(node, node // 1000 * 1000) for node in nodes]
