"""Streaming jobs that maintain category rankings and counts from book lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    date_add,
    date_sub,
    explode,
    lit,
    sequence,
    struct,
)

from tallyhouse.functions.periods import day_of
from tallyhouse.operators.aggregates import count_by_key, deduplicate_by_key
from tallyhouse.operators.leaders import DEFAULT_K, top_k_with_position, top_k_per_group
from tallyhouse.operators.lookup import lookup_left_join
from tallyhouse.plans.category_reports import LARGEST_FIRST
from tallyhouse.sources.records import parse_books
from tallyhouse.sources.records_sql import (
    BOOKS_CTE,
    CATEGORY_COUNTS_CTE,
    CATEGORY_NAMES_CTE,
)
from tallyhouse.sources.tables import (
    ARRIVAL_ORDER,
    ARRIVAL_SCHEMA,
    read_categories,
    read_lines,
)
from tallyhouse.storage.keyed_table import KeyedTable
from tallyhouse.storage.scratch import temporary_table, temporary_tables
from tallyhouse.streaming.runner import replay
from tallyhouse.streaming.steps import merge_batch_idempotently, run_update_stream

WINDOW_DAYS = 7


def top_categories_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the output table of top categories by record count, with their names."""
    schema = "category_id string, cnt bigint, category_name string, pos bigint"
    return KeyedTable(spark, f"{folder}/top", schema, ["category_id"])


def keep_top_categories(
    lines: DataFrame,
    folder: str,
    categories: DataFrame,
    every: str | None = None,
    k: int = DEFAULT_K,
) -> None:
    """Overwrite :func:`top_categories_table` after each micro-batch.

    The streaming state tracks every category, so one that enters the top k has its full count.
    """
    table = top_categories_table(lines.sparkSession, folder)

    def write_batch(counts: DataFrame, _: int) -> None:
        top_k = top_k_with_position(counts, "category_id", k=k)
        table.replace(
            lookup_left_join(top_k, categories, "category_id", "category_name")
        )

    run_update_stream(
        count_by_key(parse_books(lines), "category_id"),
        write_batch,
        folder,
        every,
        "complete",
    )


def weekly_top_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of top categories by new records per seven-day sliding window.

    A window's ranking never shrinks, so upserting on ``window_start`` and ``pos`` fully replaces it.
    """
    schema = "window_start date, category_id string, cnt bigint, pos bigint"
    return KeyedTable(spark, f"{folder}/top", schema, ["window_start", "pos"])


def keep_weekly_top_categories(
    lines: DataFrame, folder: str, every: str | None = None, k: int = DEFAULT_K
) -> None:
    """Incrementally update :func:`weekly_top_table`. Lines may arrive out of order.

    Records are pre-aggregated by day rather than counted in each of their seven windows. The
    windows affected by a batch are then recomputed from only the stored days that they cover.
    """
    spark = lines.sparkSession
    schema = "day date, category_id string, cnt bigint"
    daily_table = KeyedTable(
        spark, f"{folder}/days", schema, ["day", "category_id"], {"cnt": F.sum}
    )
    top_table = weekly_top_table(spark, folder)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with temporary_table(
            count_by_key(batch, "day", "category_id"), "batch"
        ) as increments:
            merge_batch_idempotently(daily_table, increments, batch_id)
            counts = _touched_windows(daily_table, increments)
            order = LARGEST_FIRST.of("category_id")
            top_table.upsert(top_k_per_group(counts, ["window_start"], order, k))

    records = parse_books(lines).select(day_of("landed_at").alias("day"), "category_id")
    run_update_stream(records, write_batch, folder, every)


def read_current_category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current book count of each non-empty category."""
    return _book_counts_table(spark, folder).read().filter(col("n_books") > 0)


def keep_current_category_counts(
    lines: DataFrame, folder: str, every: str | None = None
) -> None:
    """Maintain book counts per category as newer listings move books between categories.

    A move requires the book's previous category, which a streaming aggregation does not expose,
    so each book's latest listing is stored in a table instead of the state store. Counts are
    committed before listings so that a batch retried after a failure still detects its changes.
    The batch's book IDs are broadcast to filter that table, which avoids shuffling its other rows.
    """
    spark = lines.sparkSession
    schema = f"book_id string, listing struct<{ARRIVAL_SCHEMA}, category_id string>"
    books_table = KeyedTable(spark, f"{folder}/books", schema, ["book_id"])
    counts_table = _book_counts_table(spark, folder)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with temporary_tables() as materialize:
            latest = materialize(
                deduplicate_by_key(batch, "book_id", "listing"), "batch"
            )
            existing = books_table.read(latest).withColumnRenamed("listing", "before")
            is_newer = col("before").isNull() | (col("listing") > col("before"))
            changes = materialize(
                latest.join(existing, "book_id", "left").filter(is_newer), "moves"
            )
            merge_batch_idempotently(
                counts_table, _net_category_changes(changes), batch_id
            )
            books_table.upsert(changes)

    listing = struct(*ARRIVAL_ORDER, "category_id").alias("listing")
    listings = (
        parse_books(lines).filter(col("book_id") != "").select("book_id", listing)
    )
    run_update_stream(listings, write_batch, folder, every)


def _book_counts_table(spark: SparkSession, folder: str) -> KeyedTable:
    schema = "category_id string, n_books bigint"
    return KeyedTable(
        spark, f"{folder}/counts", schema, ["category_id"], {"n_books": F.sum}
    )


def _net_category_changes(changes: DataFrame) -> DataFrame:
    """Return the net change in book count per category: additions minus removals."""
    relisted = changes.filter(col("before").isNotNull())
    removals = relisted.select("before.category_id", lit(-1).alias("n_books"))
    additions = changes.select("listing.category_id", lit(1).alias("n_books"))
    return (
        removals.unionByName(additions)
        .groupBy("category_id")
        .agg(F.sum("n_books").alias("n_books"))
    )


def _touched_windows(daily_table: KeyedTable, increments: DataFrame) -> DataFrame:
    """Recompute category counts for every window that contains a ``day`` in ``increments``."""
    min_day, max_day = increments.agg(
        F.min("day").cast("string"), F.max("day").cast("string")
    ).first()
    margin_days = WINDOW_DAYS - 1
    # Unlike a join, a range predicate is pushed down to the scan, which skips days outside it.
    in_range = col("day").between(
        date_sub(lit(min_day), margin_days), date_add(lit(max_day), margin_days)
    )
    # Small enough to broadcast: there is at most one window per calendar day.
    affected_windows = broadcast(increments.select(_explode_window_starts()).distinct())
    window_rows = (
        daily_table.read()
        .filter(in_range)
        .select(_explode_window_starts(), "category_id", "cnt")
    )
    affected_rows = window_rows.join(affected_windows, "window_start", "left_semi")
    return affected_rows.groupBy("window_start", "category_id").agg(
        F.sum("cnt").alias("cnt")
    )


def _explode_window_starts() -> Column:
    """Explode ``day`` into the start date of each window that contains it."""
    starts = sequence(date_sub("day", WINDOW_DAYS - 1), col("day"))
    return explode(starts).alias("window_start")


def query_stream_top_categories_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all book lines and return the final top ten categories with their names."""
    categories = read_categories(spark, data_dir)
    folder = replay(
        read_lines(spark, data_dir, "book_lines"),
        lambda lines, folder: keep_top_categories(lines, folder, categories),
    )
    return top_categories_table(spark, folder).read()


def query_stream_weekly_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all book lines and return the top ten categories per seven-day window."""
    folder = replay(
        read_lines(spark, data_dir, "book_lines"), keep_weekly_top_categories
    )
    return weekly_top_table(spark, folder).read()


def query_stream_current_category_counts(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Replay all book lines and return the current book count per category."""
    folder = replay(
        read_lines(spark, data_dir, "book_lines"), keep_current_category_counts
    )
    return read_current_category_counts(spark, folder)


PUBLISHED_TOP_CATEGORIES_SQL = f"""
WITH {CATEGORY_COUNTS_CTE}, {CATEGORY_NAMES_CTE}
SELECT category_id, cnt, category_name,
       row_number() OVER (ORDER BY cnt DESC, category_id DESC) AS pos
FROM category_counts LEFT JOIN names USING (category_id) QUALIFY pos <= 10"""

WEEKLY_TOP_CATEGORIES_SQL = f"""
WITH {BOOKS_CTE},
counts AS (
    SELECT landed_at::DATE - days_back::INTEGER AS window_start, category_id, count(*) AS cnt
    FROM (SELECT landed_at, category_id, unnest(range(7)) AS days_back FROM books) GROUP BY 1, 2)
SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY cnt DESC, category_id DESC) AS pos
FROM counts QUALIFY pos <= 10"""

CURRENT_CATEGORY_COUNTS_SQL = f"""
WITH {BOOKS_CTE}
SELECT category_id, count(*) AS n_books
FROM (SELECT last(category_id ORDER BY landed_at, file_path, line_no) AS category_id
      FROM books WHERE book_id <> '' GROUP BY book_id)
GROUP BY category_id"""
