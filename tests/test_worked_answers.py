"""Test ranking and audit queries on a small dataset against hand-calculated results."""

from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest

from tallyhouse.catalog import discover_queries
from tallyhouse.cli import main
from tests.helpers import book, make_file_rows, invoice, collect_rows, write_tables

SECTION = "41.00.00.00.00.00"
SHELF = "41.21.00.00.00.00"
LEAF = "41.21.20.00.00.00"
UNLISTED = "07.00.00.00.00.00"
UNUSED = "99.00.00.00.00.00"

JANUARY = [
    invoice("A", "1", "2024-01-30T10:00:00", "10.00"),
    invoice("A", "1", "2024-01-30T10:00:00", "10.00") + " ",
    invoice("B", "2", "2024-01-28T10:00:00", "50"),
    "too short",
    None,
]
FEBRUARY = [
    invoice("A", "1", "2024-01-30T10:00:00", "10.0"),
    invoice("B", "", "2024-02-01T10:00:00", "-0.50"),
    invoice("C", "3", "2024-02-01T10:00:00", "1,00"),
    invoice("", "4", "2024-02-30T10:00:00", "30.00"),
    invoice("C") + " long",
]
TABLES = {
    "invoice_lines": [
        *make_file_rows("jan", "2024-01-31", JANUARY),
        *make_file_rows("feb", "2024-02-02", FEBRUARY),
    ],
    "count_lines": make_file_rows(
        "old", "2023-12-01", ["B\t+4", "B\t-1", "C\t3", "D\t1", "A\tn/a"]
    ),
    "seller_units": [
        ("A", "Alpha", "North", None),
        ("A", "Alpha Ltd", None, None),
        ("B", None, "North", None),
        ("E", "Echo", "South", None),
        (None, "No code", "South", None),
    ],
    "book_lines": [
        *make_file_rows(
            "b1",
            "2024-01-10",
            [book(LEAF, "1"), book(LEAF, "1"), book(SHELF, "2", "上海🙂")],
        ),
        *make_file_rows(
            "b2", "2024-01-20", [book(LEAF, ""), book(UNLISTED), book("bad")]
        ),
        *make_file_rows("b3", "2024-01-20", [f"{SHELF}\t\t"]),
    ],
    "category_lines": make_file_rows(
        "list",
        "2024-01-01",
        [f"{SECTION}\tArts", f"{LEAF}\tOil", f"{LEAF}\tOils", f"{UNUSED}\t\tx"],
    ),
    "category_edit_lines": [
        *make_file_rows("e1", "2024-01-15", [f"{LEAF}\tOils", "short"]),
        *make_file_rows(
            "e2", "2024-01-20", [f"{LEAF}\tWrong", f"{LEAF}\tPaint", "4.1\tNew"]
        ),
    ],
}
EDITED_AT = datetime(2024, 1, 20)

EXPECTED_RESULTS = {
    "lifetime_seller_ranking": [
        ("B", 2, 3, 5, 1),
        ("C", 1, 3, 4, 2),
        ("A", 3, 0, 3, 3),
        ("", 1, 0, 1, 4),
        ("D", 0, 1, 1, 5),
    ],
    "seller_rank_changes": [
        ("A", 3, None, 1, None, None),
        ("B", 2, 3, 2, 1, -1),
        ("C", 1, 3, 3, 1, -2),
        ("", 1, None, 3, None, None),
        ("D", None, 1, None, 3, None),
    ],
    "seller_amount_ranking": [
        ("B", 2, 0, Decimal("49.50"), 1),
        ("", 1, 0, Decimal(30), 2),
        ("A", 3, 0, Decimal(30), 3),
        ("C", 1, 1, Decimal(0), 4),
    ],
    "monthly_top_sellers": [
        ("2024-01", "A", 3, 1, 0),
        ("2024-01", "B", 1, 2, 0),
        ("2024-02", "B", 1, 1, 1),
        ("2024-02", "C", 1, 2, 0),
    ],
    "top_sellers_named": [
        ("A", 3, "Alpha Ltd", 1),
        ("B", 2, None, 2),
        ("", 1, None, 3),
        ("C", 1, None, 4),
    ],
    "top_sellers_per_region": [
        ("A", "North", 3, 1, 5),
        ("B", "North", 2, 2, 5),
        ("", None, 1, 1, 2),
        ("C", None, 1, 2, 2),
    ],
    "region_month_totals": [
        ("region_month", "North", "2024-01", 3, 2),
        ("region_month", "North", "2024-02", 2, 2),
        ("region_month", None, "2024-02", 2, 2),
        ("region", "North", None, 5, 2),
        ("region", None, None, 2, 2),
        ("month", None, "2024-01", 3, 2),
        ("month", None, "2024-02", 4, 4),
        ("all", None, None, 7, 4),
    ],
    "seller_register_gaps": [
        ("", "unregistered", 1, None),
        ("C", "unregistered", 1, None),
        ("E", "idle", 0, "Echo"),
    ],
    "invoice_file_audit": [("jan", 5, 1, 1, 0, 3, 0), ("feb", 5, 0, 0, 1, 4, 1)],
    "seller_repeat_counts": [
        ("A", 3, 2, 1, 1),
        ("B", 2, 2, 1, 0),
        ("C", 1, 1, 1, 0),
        ("", 1, 1, 1, 0),
    ],
    "invoice_landing_delays": [
        ("2024-01", 1, 2, 2 / 3),
        ("2024-01", 3, 1, 1.0),
        ("2024-02", 1, 2, 2 / 3),
        ("2024-02", 3, 1, 1.0),
    ],
    "category_tree_counts": [
        (SECTION, "Arts", 0, 4),
        (SHELF, None, 1, 4),
        (LEAF, "Oils", 3, 3),
        (UNLISTED, None, 1, 1),
    ],
    "top_categories_per_section": [
        (LEAF, "Oils", SECTION, "Arts", 3, 1),
        (SHELF, None, SECTION, "Arts", 1, 2),
        (UNLISTED, None, UNLISTED, None, 1, 1),
    ],
    "top_book_field_values": [
        (2, "author", 6, 1),
        (3, "publisher", 6, 1),
        (10, LEAF, 3, 1),
        (10, "bad", 1, 2),
        (10, SHELF, 1, 3),
        (10, UNLISTED, 1, 4),
    ],
    "category_coverage": [
        (SECTION, "Arts", 0, 0, "unused"),
        (UNUSED, "", 0, 0, "unused"),
        (LEAF, "Oils", 3, 1, "used"),
        *((category, None, 1, 1, "unlisted") for category in (SHELF, UNLISTED, "bad")),
    ],
    "category_list_audit": [
        ("list", "list", 2, "conflicting_name", LEAF),
        ("list", "list", 3, "conflicting_name", LEAF),
        ("list", "list", 4, "empty_name", UNUSED),
        ("edits", "e1", 2, "short_line", "short"),
        ("edits", "e2", 3, "malformed_id", "4.1"),
    ],
    "book_field_profile": [
        (0, 7, 1, 4, 17, 0),
        (1, 6, 0, 2, 5, 0),
        (2, 6, 0, 1, 6, 0),
        (3, 6, 0, 1, 9, 0),
        *((field, 6, 0, 1, 1, 0) for field in range(4, 10)),
        (10, 6, 0, 4, 17, 3),
    ],
    "category_name_history": [
        (LEAF, 0, "Oils", None, EDITED_AT, 2),
        (LEAF, 1, "Paint", EDITED_AT, None, 1),
        ("4.1", 0, None, None, EDITED_AT, 0),
        ("4.1", 1, "New", EDITED_AT, None, 0),
        (SECTION, 0, "Arts", None, None, 0),
        (UNUSED, 0, "", None, None, 0),
        *((category, 0, None, None, None, 1) for category in (SHELF, UNLISTED, "bad")),
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("worked"), TABLES)


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_returns_expected_rows(spark, data_dir, name):
    assert Counter(collect_rows(discover_queries()[name](spark, data_dir))) == Counter(
        EXPECTED_RESULTS[name]
    )


def test_name_history_cli_writes_expected_rows(spark, data_dir, tmp_path):
    table_paths = [
        f"{data_dir}/{name}_lines.parquet"
        for name in ("book", "category", "category_edit")
    ]
    assert main(["name-history", *table_paths, str(tmp_path), "--archived"]) == 0
    assert set(collect_rows(spark.read.parquet(str(tmp_path)))) == set(
        EXPECTED_RESULTS["category_name_history"]
    )
