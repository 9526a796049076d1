"""Audit tests on small inputs with hand-computed expected results."""

from collections import Counter
from datetime import datetime
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from tallyhouse.plans.catalog_audits import find_shifted_book_records
from tallyhouse.plans.invoice_audits import (
    compute_net_seller_totals,
    find_seller_code_variants,
)
from tallyhouse.plans.resent_files import (
    select_lines_to_compare,
    overlapping_files,
    resent_files,
)
from tallyhouse.plans.stored_reports import audit_count_files
from tallyhouse.session import session_settings
from tallyhouse.sources.records import parse_invoices
from tests.helpers import (
    book,
    make_file_rows,
    make_df,
    invoice,
    make_lines_df,
    make_lines_df_from_text,
    collect_rows,
)


@pytest.mark.parametrize(
    "numbers",
    [
        pytest.param(range(1, 6), id="one-stretch"),
        pytest.param(range(2**16 - 2, 2**16 + 3), id="two-stretches"),
        pytest.param([-(2**63), 7, 2**20, 2**40, 2**63 - 1], id="far-apart"),
    ],
)
def test_sort_order_flags_are_independent_of_line_numbering(spark, numbers):
    sequences = [
        digits for length in range(1, 6) for digits in product("123", repeat=length)
    ]
    files = {"".join(digits): list(digits) for digits in sequences}
    lines = [
        (path, line_no, datetime(2024, 1, 1), f"S{digit}\t{digit}")
        for path, digits in files.items()
        for line_no, digit in zip(numbers, digits)
    ]
    audit_df = audit_count_files(make_lines_df(spark, lines))
    assert set(
        collect_rows(
            audit_df.select("file_path", "by_code", "by_count_asc", "by_count_desc")
        )
    ) == {
        (
            path,
            digits == sorted(digits),
            digits == sorted(digits),
            digits[::-1] == sorted(digits),
        )
        for path, digits in files.items()
    }


def test_resent_file_detection_is_exact_despite_checksum_collisions(spark):
    contents = {
        "f1": "aab",
        "f2": "abb",
        "f3": "baa",
        "f4": "bab",
        "f5": "xyz",
        "f6": "bba",
    }
    lines = [
        row
        for path, text in contents.items()
        for row in make_file_rows(path, "2024-01-02", text)
    ]
    lines += make_file_rows("landed first", "2024-01-01", "aba")
    resent_df = resent_files(make_lines_df(spark, lines), line_hash=lambda _: lit(0))
    assert sorted(collect_rows(resent_df)) == [
        ("f1", "landed first", 3),
        ("f3", "landed first", 3),
        ("f4", "f2", 3),
        ("f6", "f2", 3),
    ]


def test_truncated_resent_file_overlaps_original(spark):
    lines = make_file_rows("whole", "2024-01-01", ["a", "b", "c", "d", "", None])
    lines += make_file_rows("cut short", "2024-01-02", ["b", "a", "a", "c-"])
    lines += make_file_rows("one repeat", "2024-01-03", ["a", "x", "y", "", " ", None])
    assert collect_rows(overlapping_files(make_lines_df(spark, lines))) == [
        ("cut short", "whole", 2, 3)
    ]


@pytest.mark.parametrize("stretch_files", [1, 2, 4096])
def test_detects_subset_of_file_containing_lines_from_older_files(
    spark, monkeypatch, stretch_files
):
    monkeypatch.setattr("tallyhouse.plans.resent_files._STRETCH_FILES", stretch_files)
    contents = {
        "1": "abcd",
        "2": "efgh",
        "3": "abcdefghij",
        "4": "aeuvwxyz",
        "5": "abcefgi",
    }
    lines = [
        row
        for path, text in contents.items()
        for row in make_file_rows(path, "2024-01-02", text)
    ]
    assert collect_rows(overlapping_files(make_lines_df(spark, lines))) == [
        ("5", "3", 7, 7)
    ]


def test_large_resent_file_is_spread_across_partitions_without_broadcast(spark):
    texts = [str(n) for n in range(1000)]
    files = {"original": texts, "resent": texts[::-1], "other": ["x"] * 1000}
    rows = [
        row for path in files for row in make_file_rows(path, "2024-01-01", files[path])
    ]
    lines_df = make_lines_df(spark, rows)
    candidates_df = make_df(spark, file_path=["resent"], original_path=["original"])
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        comparison_df = select_lines_to_compare(
            candidates_df, lines_df, broadcast_bytes=0
        )
        partition_counts = Counter(
            collect_rows(comparison_df.select("file_path", spark_partition_id()))
        )
        assert collect_rows(resent_files(lines_df, broadcast_bytes=0)) == [
            ("resent", "original", 1000)
        ]
    assert partition_counts.total() == 2000 and max(partition_counts.values()) < 600


def test_resent_invoice_does_not_revert_correction(spark):
    original, corrected = (
        invoice("S", "7", amount=amount) for amount in ("10.00", "8.00")
    )
    lines = make_file_rows("first", "2024-01-01", [original]) + make_file_rows(
        "fix", "2024-01-02", [corrected]
    )
    lines += make_file_rows("first again", "2024-01-03", [original + " "])
    totals_df = compute_net_seller_totals(parse_invoices(make_lines_df(spark, lines)))
    assert collect_rows(totals_df) == [("S", 3, 1, Decimal(28), Decimal(8))]


def test_net_totals_use_only_latest_version_of_numbered_invoice(spark):
    versions = [
        ("7", "10.00"),
        ("7", "10.00"),
        ("7", "8.00"),
        ("", "1.00"),
        ("", "1.00"),
    ]
    lines_df = make_lines_df_from_text(
        spark, [invoice("S", number, amount=amount) for number, amount in versions]
    )
    assert collect_rows(compute_net_seller_totals(parse_invoices(lines_df))) == [
        ("S", 5, 3, Decimal(30), Decimal(10))
    ]


def test_matches_seller_code_variants_but_not_distinct_codes(spark):
    variants = [
        "ab-1",
        '"AB-1"',
        "AB-1#",
        "AB\t-1",
        "\N{FULLWIDTH LATIN CAPITAL LETTER A}B-1",
    ]
    codes = ["AB-1", "AB-1", *variants, "AB-2", "AB1", "AB-1#2", "", "--"]
    codes += ["北京1", "北京1", "上海1", "Ö7", "Ö7", "Ä7", "ö7"]
    variants_df = find_seller_code_variants(
        parse_invoices(make_lines_df_from_text(spark, map(invoice, codes)))
    )
    expected = [*((code, 1, "AB-1", 2) for code in variants), ("ö7", 1, "Ö7", 2)]
    assert sorted(collect_rows(variants_df)) == sorted(expected)


def test_detects_book_records_with_missing_or_extra_field(spark):
    category = "41.01.00.00.00.00"
    short_line = book(category).removeprefix("1\t")
    long_line = book(category, title="a\tb")
    shifted_df = find_shifted_book_records(
        make_lines_df_from_text(
            spark, [book(category), book("none"), short_line, long_line]
        )
    )
    assert collect_rows(shifted_df) == [
        ("file", 3, 9, category, None),
        ("file", 4, 11, category, "x"),
    ]
