"""Tests that streams match batch results regardless of micro-batching and recover on restart."""

import os
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from datetime import date, timedelta
from functools import partial
from threading import Event
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from tallyhouse.cli import main
from tallyhouse.session import session_settings
from tallyhouse.sources.tables import read_categories
from tallyhouse.storage.keyed_table import KeyedTable
from tallyhouse.streaming import categories, intake, sellers
from tallyhouse.streaming.runner import STREAM_DEFAULTS, run_streams, stream_lines
from tests.awkward_tables import BOOK_LINES, INVOICE_LINES
from tests.helpers import (
    LINE_SCHEMA,
    make_arrow_table,
    assert_matches_sql,
    book,
    make_file_rows,
    invoice,
    collect_rows,
    count_shuffled_rows,
    crash_at_commit,
    count_parquet_rows,
    write_text,
)


class FileStreamFixture:
    """Manage a source line table, appended one file at a time, and the consuming job's directory."""

    def __init__(self, spark, root):
        self.spark = spark
        self.table = root / "inbox"
        self.folder = str(root / "job")
        self.table.mkdir()

    def land(self, rows, base_mtime=1_700_000_000):
        file_index = len(list(self.table.iterdir()))
        file_path = self.table / f"{file_index}.parquet"
        pq.write_table(make_arrow_table(rows, LINE_SCHEMA), file_path)
        os.utime(file_path, (0, base_mtime + file_index))

    def run(self, job):
        job(stream_lines(self.spark, str(self.table), files_per_batch=1), self.folder)


@pytest.fixture
def inbox(spark, tmp_path):
    return FileStreamFixture(spark, tmp_path)


def split_newest_first(rows):
    sorted_rows = sorted(rows, key=lambda row: row[2])
    return sorted_rows[-3:], sorted_rows[20:-3], sorted_rows[:20]


def make_table_reader(table_factory):
    return lambda spark, folder: table_factory(spark, folder).read()


@pytest.mark.parametrize(
    ("job", "read", "sql", "files"),
    [
        (
            sellers.keep_seller_counts,
            make_table_reader(sellers.seller_counts_table),
            sellers.SELLER_COUNTS_SQL,
            split_newest_first(INVOICE_LINES),
        ),
        (
            sellers.keep_daily_seller_counts,
            make_table_reader(sellers.daily_counts_table),
            sellers.ON_TIME_COUNTS_SQL,
            split_newest_first(INVOICE_LINES),
        ),
        (
            sellers.keep_distinct_seller_counts,
            make_table_reader(sellers.distinct_counts_table),
            sellers.DISTINCT_COUNTS_SQL,
            split_newest_first(INVOICE_LINES),
        ),
        (
            categories.keep_top_categories,
            make_table_reader(categories.top_categories_table),
            categories.PUBLISHED_TOP_CATEGORIES_SQL,
            split_newest_first(BOOK_LINES),
        ),
        (
            categories.keep_weekly_top_categories,
            make_table_reader(categories.weekly_top_table),
            categories.WEEKLY_TOP_CATEGORIES_SQL,
            split_newest_first(BOOK_LINES),
        ),
        (
            categories.keep_current_category_counts,
            categories.read_current_category_counts,
            categories.CURRENT_CATEGORY_COUNTS_SQL,
            split_newest_first(BOOK_LINES),
        ),
    ],
    ids=["sellers", "daily", "distinct", "top", "weekly", "current"],
)
def test_stream_recovers_from_crashes_before_and_after_commit(
    spark, inbox, awkward_dir, job, read, sql, files
):
    if job is categories.keep_top_categories:
        job = partial(job, categories=read_categories(spark, awkward_dir))
    inbox.land(files[0])
    inbox.run(job)
    inbox.land(files[1])
    inbox.land(files[2])
    with crash_at_commit():
        inbox.run(job)
    with crash_at_commit(after=True):
        inbox.run(job)
    inbox.run(job)
    assert_matches_sql(read(spark, inbox.folder), sql, awkward_dir)


def test_book_category_change_is_applied_once_on_batch_replay(spark, inbox):
    def read_counts():
        return dict(
            collect_rows(categories.read_current_category_counts(spark, inbox.folder))
        )

    inbox.land(
        make_file_rows(
            "a", "2024-01-01", [book("old", "1"), book("old", "2"), book("only", "3")]
        )
    )
    inbox.run(categories.keep_current_category_counts)
    assert read_counts() == {"old": 2, "only": 1}
    inbox.land(make_file_rows("b", "2024-01-02", [book("new", "1"), book("new", "3")]))
    with crash_at_commit(call=2):
        inbox.run(categories.keep_current_category_counts)
    with crash_at_commit(after=True):
        inbox.run(categories.keep_current_category_counts)
    inbox.run(categories.keep_current_category_counts)
    assert read_counts() == {"old": 1, "new": 2}


def test_file_with_old_mtime_is_still_counted(spark, inbox):
    for mtime in (1_700_000_000, 1_600_000_000):
        inbox.land(make_file_rows(str(mtime), "2024-01-01", [invoice("S")]), mtime)
        inbox.run(sellers.keep_seller_counts)
    assert sellers.seller_counts_table(spark, inbox.folder).read().first().cnt == 2


def test_intake_resumes_after_failed_batch(spark, inbox):
    inbox.land(make_file_rows("a", "2024-01-01", [invoice("A"), "too short", None]))
    inbox.land(
        make_file_rows(
            "b", "2024-01-02", [invoice("B"), invoice("B"), invoice("B") + " more"]
        )
    )
    second_file = inbox.table / "1.parquet"
    original_bytes = second_file.read_bytes()
    # Corrupt the second file to fail its batch, then restore it before restarting.
    second_file.write_bytes(bytes(len(original_bytes)))
    args = ["stream-intake", str(inbox.table), inbox.folder, "--files-per-batch", "1"]
    assert main(args) == 1
    second_file.write_bytes(original_bytes)
    assert main(args) == main(args) == 0

    invoices_df = intake.read_intake(spark, inbox.folder, "invoices")
    assert sorted(collect_rows(invoices_df["seller_code", "line_no"])) == [
        ("A", 1),
        ("B", 1),
        ("B", 2),
    ]
    assert dict(
        collect_rows(
            intake.read_intake(spark, inbox.folder, "quarantine")["reason", "line"]
        )
    ) == {
        "short": "too short",
        "blank": None,
        "long": invoice("B") + " more",
    }


def test_every_invoice_is_counted_or_excluded_with_reason(spark, inbox):
    reasons = {
        "2024-01-10T00:00:00": None,
        "2024-01-07T00:00:00": None,
        "2024-01-06T23:59:59": "late",
        "2024-01-10T00:00:01": "future",
        "2042-01-01T00:00:00": "future",
        "2024-02-30T00:00:00": "undated",
    }
    for path in "abc":
        inbox.land(
            make_file_rows(
                path,
                "2024-01-10",
                [invoice("S", issued=issued_at) for issued_at in reasons],
            )
        )
    inbox.run(sellers.keep_daily_seller_counts)
    assert sorted(
        collect_rows(sellers.daily_counts_table(spark, inbox.folder).read())
    ) == [
        (date(2024, 1, 7), "S", 3),
        (date(2024, 1, 10), "S", 3),
    ]
    assert Counter(
        collect_rows(
            sellers.read_excluded_invoices(spark, inbox.folder)["line", "reason"]
        )
    ) == {
        (invoice("S", issued=issued_at), reason): 3
        for issued_at, reason in reasons.items()
        if reason
    }


def test_months_old_out_of_order_file_is_counted_by_default(spark, inbox):
    for day in ("2024-03-01", "2024-03-02", "2024-01-01"):
        inbox.land(
            make_file_rows(
                day, f"{day} 12:00", [invoice("S", issued=f"{day}T09:00:00")]
            )
        )
    args = [
        "stream-daily-counts",
        str(inbox.table),
        inbox.folder,
        "--files-per-batch",
        "1",
    ]
    assert main(args) == 0
    assert sellers.daily_counts_table(spark, inbox.folder).read().count() == 3


@pytest.mark.parametrize(
    ("job", "step"),
    [
        (categories.keep_weekly_top_categories, (categories, "_touched_windows")),
        (categories.keep_current_category_counts, (KeyedTable, "read")),
    ],
    ids=["weekly", "current"],
)
def test_small_batch_does_not_shuffle_or_rewrite_full_history(spark, inbox, job, step):
    days = [str(date(2020, 1, 1) + timedelta(n)) for n in range(1000)]
    inbox.land(
        [
            row
            for day in days
            for row in make_file_rows(day, day, [book("c", book_id=day)])
        ]
    )
    original_fn = getattr(*step)
    shuffled_row_counts = []

    def record_shuffled_rows(*args):
        shuffled_row_counts.append(count_shuffled_rows(original_fn(*args)))
        return original_fn(*args)

    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        inbox.run(job)
        row_count_before = count_parquet_rows(inbox.folder)
        inbox.land(make_file_rows("late", days[500], [book("d", book_id=days[0])]))
        with patch.object(*step, record_shuffled_rows):
            inbox.run(job)
    assert len(shuffled_row_counts) == 1 and shuffled_row_counts[0] < 60
    assert 0 < count_parquet_rows(inbox.folder) - row_count_before < 20


@pytest.mark.parametrize(
    ("command", "expected"),
    [
        ("stream-seller-counts", ("S", 1, date(2024, 1, 2))),
        ("stream-daily-counts", (date(2024, 1, 1), "S", 1)),
        ("stream-distinct-counts", ("S", 1, 0)),
        ("stream-top-categories", ("c", 1, "Art", 1)),
        ("stream-weekly-categories", (date(2024, 1, 2), "c", 1, 1)),
        ("stream-category-books", ("c", 1)),
    ],
)
def test_stream_cli_commands_produce_expected_snapshot(
    spark, inbox, tmp_path, command, expected
):
    inbox.land(make_file_rows("a", "2024-01-02", [invoice("S"), book("c")]))
    lookup_args = (
        [write_text(tmp_path / "names", a=["c\tArt"])] if "top" in command else []
    )
    assert main([command, str(inbox.table), *lookup_args, inbox.folder]) == 0
    assert main(["snapshot", command, inbox.folder, str(tmp_path / "snapshot")]) == 0
    assert max(collect_rows(spark.read.parquet(str(tmp_path / "snapshot")))) == expected
    assert all(spark.conf.get(setting, None) is None for setting in STREAM_DEFAULTS)


def test_stream_with_trigger_interval_runs_until_stopped(spark, inbox):
    inbox.land(make_file_rows("a", "2024-01-01", ["line"]))
    batch_processed = Event()
    writer = stream_lines(spark, str(inbox.table)).writeStream.foreachBatch(
        lambda *_: batch_processed.set()
    )
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            run_streams, spark, {"test": writer}, inbox.folder, "1 second"
        )
        try:
            assert batch_processed.wait(timeout=60)
            with suppress(TimeoutError):
                future.result(timeout=2)
            assert not future.done()
        finally:
            for query in spark.streams.active:
                query.stop()
        future.result(timeout=60)
