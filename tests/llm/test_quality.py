"""Test quality rules against a Python reference, and both models on held-out labels."""

import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit

from tallyhouse.llm import queries
from tallyhouse.llm.quality.ranker import (
    classify_quality,
    fit_ranker_from_preferences,
    with_features,
)
from tallyhouse.llm.quality.rules import (
    apply_quality_rules,
    filter_by_quality_rules,
    fit_line_model,
)
from tallyhouse.sources.tables import read_table
from tests.helpers import make_df, collect_rows
from tests.llm.corpus import documents, prose, read_table_rows

# Synthetic boilerplate.
NAV_MENU = "Home | Products | Pricing | Careers | Login"
COPYRIGHT_NOTICE = "Copyright 2021 Example Ltd. All rights reserved."


def base_statistics(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_statistics_match_python_reference(spark, corpus_dir, corpus):
    verdicts = queries.query_quality_verdicts(spark, corpus_dir).collect()
    expected = Counter(
        (doc_id, *base_statistics(text or "")) for doc_id, text in corpus
    )
    assert Counter(row[:7] for row in verdicts) == expected
    assert all(
        row.kept == (not row.base_failed and row.content_share >= 0.5)
        for row in verdicts
    )


def test_repetition_is_counted_per_document(spark):
    ngram = "a b c d e f g h"
    filler = " ".join(f"w{n}" for n in range(38))
    texts = [
        ngram,
        ngram,
        f"{ngram} {filler} {ngram}",
        f"{ngram} {filler[3:]} {ngram}",
        "z " * 9,
    ]
    texts += ["x\nx\n \n \nx \nx\r\n", "a b c d", "e f g h"]
    docs_df = documents(spark, enumerate(texts), partitions=1)
    actual = sorted(collect_rows(apply_quality_rules(docs_df, fit_line_model(docs_df))))
    assert [row[2:8] for row in actual] == list(map(base_statistics, texts))
    assert [row[7] for row in actual[2:4]] == [False, True]


def test_filters_documents_by_content_share(spark):
    article = "\n".join([NAV_MENU, prose(1), "Short line.", prose(2), COPYRIGHT_NOTICE])
    menus = (f"{NAV_MENU} | Page {n}".replace("P", f"P{n}") for n in range(9))
    portal = "\n".join([*menus, prose(3, 2)])
    docs_df = documents(spark, [(1, article), (2, portal)]).withColumn(
        "kept", lit("own")
    )
    model = fit_line_model(docs_df)
    article_row, portal_row = (
        apply_quality_rules(docs_df, model).sort("doc_id").collect()
    )
    assert (
        article_row.content_lines == [False, True, True, True, False]
        and article_row.kept
    )
    assert not portal_row.base_failed and not portal_row.kept
    assert collect_rows(filter_by_quality_rules(docs_df, model)) == [
        (1, article, "own")
    ]


def test_rules_match_held_out_labels(spark, sample_dir):
    docs_df, labels_df = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    verdicts_df = apply_quality_rules(
        docs_df, fit_line_model(docs_df, labels_df.filter("doc_id % 2 = 0"))
    )
    held_out_df = verdicts_df.filter("n_words >= 20").join(
        labels_df.filter("doc_id % 2 = 1"), "doc_id"
    )
    pass_rates = dict(
        collect_rows(held_out_df.groupBy("quality").agg(avg(col("kept").cast("int"))))
    )
    assert pass_rates[1] > 0.95 and pass_rates[0] < 0.05


def test_every_row_has_consistent_score_and_prediction(spark, corpus_dir, corpus):
    scored_rows = queries.query_quality_scores(spark, corpus_dir).collect()
    assert Counter(row[:2] for row in scored_rows) == Counter(
        (i, i is not None and zlib.crc32(str(i).encode()) % 3 == 1) for i, _ in corpus
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scored_rows
    )


def test_classifier_predicts_held_out_labels(spark, large_dir):
    labels_by_doc = dict(read_table_rows(large_dir, "labels", "doc_id", "quality"))
    held_out_rows = (
        queries.query_quality_scores(spark, large_dir).filter("held_out").collect()
    )
    for label in (0, 1):
        is_correct = [
            row.predicted == label
            for row in held_out_rows
            if labels_by_doc.get(row.doc_id) == label
        ]
        assert np.mean(is_correct) > 0.97


@pytest.mark.parametrize("share", [0, 0.3, 1])
def test_rejects_requested_fraction_of_documents(spark, sample_dir, share):
    docs_df, labels_df = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    scored_df = classify_quality(
        docs_df.withColumn("quality", lit("own")), labels_df, reject_share=share
    )
    assert 1 - scored_df.agg(avg("predicted")).first()[0] == pytest.approx(
        share, abs=0.01
    )


def test_duplicate_and_invalid_labels_do_not_affect_row_count_or_predictions(spark):
    docs_df = documents(
        spark, [(1, prose(1)), (2, NAV_MENU), (3, prose(1)), (4, NAV_MENU)]
    )
    labels_df = make_df(
        spark, doc_id=[1, 1, 2, 2, 3, None, 9], quality=[1, 1, 0, 1, None, 0, 0]
    )
    scored_rows = sorted(collect_rows(classify_quality(docs_df, labels_df)))
    assert [row[-1] for row in scored_rows] == [1, 0, 1, 0]
    assert scored_rows[0][1:] == scored_rows[2][1:]


def test_ranker_recovers_full_ranking_from_adjacent_preferences(spark):
    docs_df = documents(spark, [(n, prose(0) + " ###" * n) for n in range(1, 8)])
    features_df = with_features(docs_df)
    preferences_df = make_df(
        spark, winner_id=[1, 2, 3, 5, 6, 99], loser_id=[2, 3, 4, 6, 7, 1]
    )
    strength = fit_ranker_from_preferences(features_df, preferences_df).strength()
    assert [row.doc_id for row in features_df.sort(strength.desc()).collect()] == list(
        range(1, 8)
    )
