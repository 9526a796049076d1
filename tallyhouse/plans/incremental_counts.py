"""Stored seller counts, updated incrementally without reprocessing earlier invoices.

A *load* is a batch of newly landed lines with a unique name, such as its month or day. Loads
are idempotent: one that is replayed, after a failure or by mistake, is still counted only once.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit

from tallyhouse.functions.periods import day_of
from tallyhouse.operators.aggregates import count_by_key
from tallyhouse.sources.archive import as_monthly_loads
from tallyhouse.sources.records import filter_dated_invoices, parse_invoices
from tallyhouse.sources.records_sql import INVOICES_CTE
from tallyhouse.sources.sinks import replace_partitions
from tallyhouse.sources.tables import get_last_landing_day, read_line_table, read_lines
from tallyhouse.storage.keyed_table import KeyedTable
from tallyhouse.storage.scratch import create_scratch_folder

_TOTALS_SCHEMA = (
    "seller_code string, cnt bigint, n_loads bigint, first_day date, last_day date"
)
_DAILY_SCHEMA = "seller_code string, cnt bigint, written_by string, issue_day date"


def seller_totals_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of invoice count, load count and first and last landing day per seller."""
    aggregations = {
        "cnt": F.sum,
        "n_loads": F.sum,
        "first_day": F.min,
        "last_day": F.max,
    }
    return KeyedTable(spark, folder, _TOTALS_SCHEMA, ["seller_code"], aggregations)


def apply_seller_load(invoices: DataFrame, folder: str, load: str) -> bool:
    """Upsert one load into the seller totals, writing only the sellers in that load.

    Returns false if the load was already applied.
    """
    load_totals = invoices.groupBy("seller_code").agg(
        count("*").alias("cnt"),
        lit(1).alias("n_loads"),
        F.min(day_of("landed_at")).alias("first_day"),
        F.max(day_of("landed_at")).alias("last_day"),
    )
    return seller_totals_table(invoices.sparkSession, folder).upsert(load_totals, load)


def read_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Read invoice counts per issue day and seller. ``written_by`` is the last load to write the day."""
    return spark.read.schema(_DAILY_SCHEMA).parquet(f"{folder}/daily")


def apply_daily_load(invoices: DataFrame, folder: str, load: str) -> None:
    """Apply one load to the daily counts, overwriting only the affected ``issue_day`` partitions.

    The load's counts are first stored under its name. Each affected day is then recomputed from
    the counts of all loads. Both steps overwrite rather than append, so rerunning a load repairs
    any partial output from an interrupted run.
    """
    counts = count_by_key(
        filter_dated_invoices(invoices),
        day_of("issued_at").alias("issue_day"),
        "seller_code",
    )
    load_counts = counts.hint("rebalance", "issue_day").withColumn("load", lit(load))
    all_loads = replace_partitions(load_counts, f"{folder}/loads", "issue_day", "load")

    # Distinct days are few enough to broadcast, and the join prunes the scan to their partitions.
    affected_days = broadcast(
        all_loads.filter(col("load") == load).select("issue_day").distinct()
    )
    daily_counts = (
        all_loads.join(affected_days, "issue_day", "left_semi")
        .groupBy("issue_day", "seller_code")
        .agg(F.sum("cnt").alias("cnt"), lit(load).alias("written_by"))
    )
    replace_partitions(
        daily_counts.hint("rebalance", "issue_day"), f"{folder}/daily", "issue_day"
    )


def query_incremental_seller_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build seller totals one landing month at a time, then replay the last month."""
    folder = create_scratch_folder(spark, "seller-totals")
    with as_monthly_loads(read_lines(spark, data_dir, "invoice_lines")) as loads:
        months = list(loads)
        for month in months + months[-1:]:
            apply_seller_load(
                parse_invoices(read_line_table(spark, loads[month])), folder, month
            )
    return seller_totals_table(spark, folder).read()


def query_backfill_daily_seller_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill daily counts with the latest landing day; ``touched`` flags the rewritten days."""
    folder = create_scratch_folder(spark, "daily-counts")
    lines = read_lines(spark, data_dir, "invoice_lines")
    is_latest = day_of("landed_at") == lit(get_last_landing_day(lines))
    apply_daily_load(parse_invoices(lines.filter(~is_latest)), folder, "earlier")
    apply_daily_load(parse_invoices(lines.filter(is_latest)), folder, "latest")
    is_affected = (col("written_by") == "latest").alias("touched")
    return read_daily_counts(spark, folder).select(
        "issue_day", "seller_code", "cnt", is_affected
    )


SELLER_TOTALS_SQL = f"""
WITH {INVOICES_CTE}
SELECT seller_code, count(*) AS cnt, count(DISTINCT date_trunc('month', landed_at)) AS n_loads,
       min(landed_at)::DATE AS first_day, max(landed_at)::DATE AS last_day
FROM invoices GROUP BY seller_code"""

DAILY_COUNTS_SQL = f"""
WITH {INVOICES_CTE},
counts AS (
    SELECT issued_at::DATE AS issue_day, seller_code, count(*) AS cnt,
           max(landed_at)::DATE = (SELECT max(landed_at)::DATE FROM invoice_lines) AS has_new
    FROM invoices WHERE issued_at IS NOT NULL GROUP BY 1, 2)
SELECT issue_day, seller_code, cnt, bool_or(has_new) OVER (PARTITION BY issue_day) AS touched
FROM counts"""
