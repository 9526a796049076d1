"""Tests for crash recovery, idempotency and out-of-order batches in incremental loads."""

from datetime import date
from unittest.mock import patch

import pytest

from tallyhouse.cli import main
from tallyhouse.plans import incremental_counts, upserts
from tallyhouse.plans.incremental_counts import (
    apply_daily_load,
    apply_seller_load,
    read_daily_counts,
    seller_totals_table,
)
from tallyhouse.sources.records import parse_books, parse_invoices
from tests.helpers import (
    book,
    make_file_rows,
    executed_plan,
    invoice,
    make_lines_df,
    make_lines_df_from_text,
    collect_rows,
    stop_at,
    crash_at_commit,
    count_parquet_rows,
    write_text,
)


def make_invoice_batch(spark, landed_at, *sellers_and_days):
    texts = [
        invoice(seller, issued=f"{day}T09:00:00") for seller, day in sellers_and_days
    ]
    return parse_invoices(
        make_lines_df(spark, make_file_rows(landed_at, landed_at, texts))
    )


def test_seller_load_is_applied_exactly_once_after_crash_and_retry(spark, tmp_path):
    table_dir = str(tmp_path)
    table = seller_totals_table(spark, str(tmp_path))
    january_df = make_invoice_batch(
        spark, "2024-01-05", ("A", "2024-01-04"), ("B", "2024-01-04")
    )
    february_df = make_invoice_batch(
        spark, "2024-02-05", ("A", "2024-02-04"), ("C", "2024-02-04")
    )
    assert apply_seller_load(january_df, table_dir, "january")
    with crash_at_commit():
        apply_seller_load(february_df, table_dir, "february")
    assert sorted(collect_rows(table.read().select("seller_code", "cnt"))) == [
        ("A", 1),
        ("B", 1),
    ]
    assert apply_seller_load(february_df, table_dir, "february")
    assert not apply_seller_load(february_df, table_dir, "february")
    assert not apply_seller_load(january_df, table_dir, "january")
    january_date = date(2024, 1, 5)
    february_date = date(2024, 2, 5)
    assert sorted(collect_rows(table.read())) == [
        ("A", 2, 2, january_date, february_date),
        ("B", 1, 1, january_date, january_date),
        ("C", 1, 1, february_date, february_date),
    ]


def test_backfill_is_idempotent_and_rewrites_only_affected_partitions(spark, tmp_path):
    def get_partition_file_mtimes(day):
        partition_dir = tmp_path / "daily" / f"issue_day={day}"
        return {
            (file.name, file.stat().st_mtime_ns) for file in partition_dir.iterdir()
        }

    initial_invoices = [("A", "2024-01-01"), ("B", "2024-01-01"), ("A", "2024-01-02")]
    apply_daily_load(
        make_invoice_batch(spark, "2024-01-03", *initial_invoices), str(tmp_path), "007"
    )
    mtimes_before = get_partition_file_mtimes("2024-01-02")
    late_df = make_invoice_batch(
        spark, "2024-01-09", ("A", "2024-01-01"), ("C", "2024-01-08"), ("D", "")
    )
    with stop_at(incremental_counts, "replace_partitions", call=2):
        apply_daily_load(late_df, str(tmp_path), "7")
    for _ in range(2):
        apply_daily_load(late_df, str(tmp_path), "7")
        assert sorted(collect_rows(read_daily_counts(spark, str(tmp_path)))) == [
            ("A", 1, "007", date(2024, 1, 2)),
            ("A", 2, "7", date(2024, 1, 1)),
            ("B", 1, "7", date(2024, 1, 1)),
            ("C", 1, "7", date(2024, 1, 8)),
        ]
    assert get_partition_file_mtimes("2024-01-02") == mtimes_before


def test_backfill_uses_dynamic_partition_pruning_instead_of_date_literals(
    spark, tmp_path
):
    batch_df = make_invoice_batch(
        spark, "2024-01-03", ("A", "0001-01-01"), ("A", "9999-12-31")
    )
    original_replace = incremental_counts.replace_partitions
    with patch.object(
        incremental_counts, "replace_partitions", wraps=original_replace
    ) as replace_spy:
        apply_daily_load(batch_df, str(tmp_path), "first")
    plan = executed_plan(replace_spy.call_args.args[0])
    assert "dynamicpruningexpression(issue_day" in plan and "9999-12-31" not in plan
    assert read_daily_counts(spark, str(tmp_path)).count() == 2


def test_small_load_does_not_rewrite_existing_rows(spark, tmp_path):
    for size in (500, 2):
        invoices_df = parse_invoices(
            make_lines_df_from_text(spark, [invoice(f"S{n}") for n in range(size)])
        )
        apply_seller_load(invoices_df, str(tmp_path / "totals"), str(size))
        books_df = parse_books(
            make_lines_df_from_text(spark, [book("c", str(n)) for n in range(size)])
        )
        upserts.apply_book_load(books_df, str(tmp_path / "catalog"))
    assert (
        count_parquet_rows(tmp_path / "totals")
        == count_parquet_rows(tmp_path / "catalog")
        == 502
    )


def test_edits_from_reused_file_path_do_not_overwrite_earlier_edits(spark, tmp_path):
    store = upserts.CategoryNameStore(spark, str(tmp_path))
    for day, texts in (
        ("2024-01-01", ["a\tFirst", "x"]),
        ("2024-01-02", ["a\tSecond", "y"]),
    ):
        store.apply_edits(make_lines_df(spark, make_file_rows("edits.tsv", day, texts)))
    assert collect_rows(store.read()) == [("a", "Second", None, 2, "added")]
    assert sorted(collect_rows(store.quarantine.read().select("line"))) == [
        ("x",),
        ("y",),
    ]


def test_category_edits_tolerate_late_arrival_replay_and_crash(spark, tmp_path):
    category_list_df = make_lines_df(
        spark, make_file_rows("list", "2024-03-01", ["a\tOld", "b\tKept", "short"])
    )
    newer_edits_df = make_lines_df(
        spark, make_file_rows("e1", "2024-02-01", ["a\tNewest", "c\tAdded", None])
    )
    older_edits_df = make_lines_df(
        spark, make_file_rows("e2", "2024-01-01", ["a\tOlder"])
    )
    store = upserts.CategoryNameStore(spark, str(tmp_path))
    store.store_list(category_list_df)
    store.apply_edits(newer_edits_df)
    with crash_at_commit(call=3):
        store.apply_edits(older_edits_df)
    store.apply_edits(older_edits_df.union(newer_edits_df))
    expected = [
        ("a", "Newest", "Old", 2, "renamed"),
        ("b", "Kept", "Kept", 0, "kept"),
        ("c", "Added", None, 1, "added"),
    ]
    assert sorted(collect_rows(store.read())) == expected
    store.store_list(category_list_df)
    assert sorted(collect_rows(store.read())) == expected
    assert sorted(
        collect_rows(store.quarantine.read().select("source", "line", "reason"))
    ) == [
        ("edits", None, "blank"),
        ("list", "short", "short"),
    ]


def test_book_upserts_tolerate_late_arrival_replay_and_crash(spark, tmp_path):
    def make_book_batch(landed_at, *texts):
        return parse_books(
            make_lines_df(spark, make_file_rows(landed_at, landed_at, texts))
        )

    table_dir = str(tmp_path)
    january_date = date(2024, 1, 5)
    february_date = date(2024, 2, 5)
    january_df = make_book_batch(
        "2024-01-05", book("old", "1", "Old"), book("c", "2", "Two"), book("c", "")
    )
    february_df = make_book_batch(
        "2024-02-05", book("z", "1", "Z"), book("new", "1", "")
    )
    upserts.apply_book_load(february_df, table_dir)
    with crash_at_commit():
        upserts.apply_book_load(january_df, table_dir)
    assert collect_rows(upserts.read_book_catalog(spark, table_dir)) == [
        ("1", "", "new", february_date, february_date)
    ]
    upserts.apply_book_load(january_df, table_dir)
    upserts.apply_book_load(january_df, table_dir)
    assert sorted(collect_rows(upserts.read_book_catalog(spark, table_dir))) == [
        ("1", "", "new", january_date, february_date),
        ("2", "Two", "c", january_date, january_date),
    ]


@pytest.mark.parametrize(
    ("table", "updates", "expected"),
    [
        ("seller-totals", {"update-seller-totals --load a": invoice("S")}, ("S", 1, 1)),
        ("daily-counts", {"update-daily-counts --load a": invoice("S")}, ("S", 1, "a")),
        ("book-catalog", {"update-book-catalog": book("c", "9", "T")}, ("9", "T", "c")),
        (
            "category-names",
            {"store-category-list": "c\tOld", "edit-category-names": "c\tNew"},
            ("c", "New", "Old"),
        ),
    ],
)
def test_cli_updates_tables_from_text_files(spark, tmp_path, table, updates, expected):
    table_dir = str(tmp_path / "job")
    snapshot_dir = str(tmp_path / "snapshot")
    assert main(["snapshot", table, table_dir, snapshot_dir]) == 1
    for command, line in updates.items():
        assert (
            main(
                [*command.split(), write_text(tmp_path / command, a=[line]), table_dir]
            )
            == 0
        )
    assert main(["snapshot", table, table_dir, snapshot_dir]) == 0
    assert [row[:3] for row in collect_rows(spark.read.parquet(snapshot_dir))] == [
        expected
    ]
