"""Streaming jobs that maintain invoice counts per seller.

Lines may arrive out of order, and each micro-batch writes only the rows that it changed.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    lit,
    make_dt_interval,
    when,
)

from tallyhouse.functions.periods import day_of
from tallyhouse.operators.aggregates import count_by_key
from tallyhouse.operators.rows import with_column_once
from tallyhouse.sources.records import parse_invoices
from tallyhouse.sources.records_sql import INVOICES_CTE
from tallyhouse.sources.tables import LINE_SCHEMA, read_lines
from tallyhouse.storage.keyed_table import KeyedTable
from tallyhouse.streaming.runner import replay, run_streams
from tallyhouse.streaming.steps import merge_batch_idempotently, run_update_stream

# An invoice is on time if it lands within this many days (24-hour periods) of being issued.
MAX_LATENESS_DAYS = 3


def seller_counts_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of each seller's total invoice count and latest arrival date."""
    schema = "seller_code string, cnt bigint, last_day date"
    aggregations = {"cnt": F.sum, "last_day": F.max}
    return KeyedTable(spark, f"{folder}/counts", schema, ["seller_code"], aggregations)


def keep_seller_counts(lines: DataFrame, folder: str, every: str | None = None) -> None:
    """Incrementally update :func:`seller_counts_table`. Late invoices are always counted."""
    table = seller_counts_table(lines.sparkSession, folder)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        by_seller = parse_invoices(batch).groupBy("seller_code")
        increments = by_seller.agg(
            count("*").alias("cnt"), F.max(day_of("landed_at")).alias("last_day")
        )
        merge_batch_idempotently(table, increments, batch_id)

    run_update_stream(lines.select("landed_at", "line"), write_batch, folder, every)


def daily_counts_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of on-time invoice counts per issue day and seller."""
    schema = "issue_day date, seller_code string, cnt bigint"
    key_cols = ["issue_day", "seller_code"]
    return KeyedTable(spark, f"{folder}/counts", schema, key_cols, {"cnt": F.sum})


def read_excluded_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Read invoice lines excluded from the daily counts as ``late``, ``future`` or ``undated``."""
    return spark.read.schema(f"{LINE_SCHEMA}, reason string").parquet(
        f"{folder}/set_aside"
    )


def keep_daily_seller_counts(
    lines: DataFrame,
    folder: str,
    every: str | None = None,
    on_time_days: int = MAX_LATENESS_DAYS,
) -> None:
    """Incrementally update :func:`daily_counts_table` and write excluded invoices separately.

    Whether an invoice is on time depends only on its issue and arrival times. Batch counts are
    added to the stored days, so no day is finalized and batch boundaries and order do not matter.
    """
    table = daily_counts_table(lines.sparkSession, folder)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        merge_batch_idempotently(
            table, count_by_key(batch, "issue_day", "seller_code"), batch_id
        )

    parsed = with_column_once(parse_invoices(lines), "issued_at", col("issued_at"))
    invoices = parsed.withColumn("reason", _exclusion_reason(on_time_days))
    on_time = invoices.filter(col("reason").isNull())
    on_time_keys = on_time.select(day_of("issued_at").alias("issue_day"), "seller_code")
    excluded = invoices.filter(col("reason").isNotNull()).select(
        *lines.columns, "reason"
    )
    writers = {
        "updates": on_time_keys.writeStream.foreachBatch(write_batch),
        "set_aside": excluded.writeStream.format("parquet").option(
            "path", f"{folder}/set_aside"
        ),
    }
    run_streams(lines.sparkSession, writers, folder, every)


def distinct_counts_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table counting distinct invoice numbers and unnumbered invoices per seller."""
    schema = "seller_code string, n_numbered bigint, n_unnumbered bigint"
    aggregations = {"n_numbered": F.sum, "n_unnumbered": F.sum}
    return KeyedTable(spark, f"{folder}/counts", schema, ["seller_code"], aggregations)


def keep_distinct_seller_counts(
    lines: DataFrame, folder: str, every: str | None = None
) -> None:
    """Incrementally update :func:`distinct_counts_table`, deduplicating resends and corrections.

    Duplicates can arrive at any time, so invoice numbers are never evicted from state. This uses
    an aggregation because ``dropDuplicates`` would shuffle all copies of an invoice to one task.
    An invoice number is new if its earliest and latest batch timestamps are equal.
    """
    table = distinct_counts_table(lines.sparkSession, folder)
    # In a stream, current_timestamp() is constant within a batch and unchanged on retry.
    batch_ts = current_timestamp()
    has_number = col("invoice_no") != ""
    # Unnumbered invoices cannot be deduplicated, so they form a new group in each batch.
    by_invoice = parse_invoices(lines).groupBy(
        "seller_code", "invoice_no", when(~has_number, batch_ts)
    )
    invoice_state = by_invoice.agg(
        (F.min(batch_ts) == F.max(batch_ts)).alias("is_new"), count("*").alias("cnt")
    )

    def write_batch(updates: DataFrame, batch_id: int) -> None:
        increments = updates.groupBy("seller_code").agg(
            count_if(has_number & col("is_new")).alias("n_numbered"),
            F.sum(when(has_number, 0).otherwise(col("cnt"))).alias("n_unnumbered"),
        )
        merge_batch_idempotently(table, increments, batch_id)

    run_update_stream(invoice_state, write_batch, folder, every)


def _exclusion_reason(on_time_days: int) -> Column:
    issued_at = col("issued_at")
    landed_at = col("landed_at")
    return (
        when(issued_at.isNull(), "undated")
        .when(landed_at < issued_at, "future")
        .when(landed_at - issued_at > make_dt_interval(lit(on_time_days)), "late")
    )


def query_stream_seller_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all invoice lines and return the invoice counts per seller."""
    folder = replay(read_lines(spark, data_dir, "invoice_lines"), keep_seller_counts)
    return seller_counts_table(spark, folder).read()


def query_stream_daily_seller_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all invoice lines and return the daily on-time invoice counts per seller."""
    folder = replay(
        read_lines(spark, data_dir, "invoice_lines"), keep_daily_seller_counts
    )
    return daily_counts_table(spark, folder).read()


def query_stream_distinct_seller_counts(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Replay all invoice lines and return the distinct invoice counts per seller."""
    folder = replay(
        read_lines(spark, data_dir, "invoice_lines"), keep_distinct_seller_counts
    )
    return distinct_counts_table(spark, folder).read()


SELLER_COUNTS_SQL = f"""
WITH {INVOICES_CTE}
SELECT seller_code, count(*) AS cnt, max(landed_at)::DATE AS last_day FROM invoices GROUP BY 1"""

ON_TIME_COUNTS_SQL = f"""
WITH {INVOICES_CTE}
SELECT issued_at::DATE AS issue_day, seller_code, count(*) AS cnt FROM invoices
WHERE landed_at BETWEEN issued_at AND issued_at + INTERVAL 72 HOURS GROUP BY 1, 2"""

DISTINCT_COUNTS_SQL = f"""
WITH {INVOICES_CTE}
SELECT seller_code, count(DISTINCT nullif(invoice_no, '')) AS n_numbered,
       count(*) FILTER (invoice_no = '') AS n_unnumbered
FROM invoices GROUP BY seller_code"""
