"""Readers for the tables in a data folder, each stored as ``<name>.parquet``.

A *line table* archives raw text with one row per source line: ``file_path`` and ``line_no``
identify the line, ``landed_at`` is its arrival time in UTC, and ``line`` is its text, or null
if it was unreadable. The library's ``query_*`` functions take a data folder as input; the
README lists its tables.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.periods import day_of
from tallyhouse.sources.records import (
    parse_books,
    parse_categories,
    parse_counts,
    parse_invoices,
)
from tallyhouse.storage.filesystem import exists

LINE_SCHEMA = "file_path string, line_no bigint, landed_at timestamp_ntz, line string"

# Sort key that orders a line table from oldest to newest.
ARRIVAL_ORDER = ("landed_at", "file_path", "line_no")
ARRIVAL_SCHEMA = "landed_at timestamp_ntz, file_path string, line_no bigint"


def has_table(spark: SparkSession, data_dir: str, table_name: str) -> bool:
    """Return whether the table exists in the data folder."""
    return exists(spark, f"{data_dir}/{table_name}.parquet")


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a typed table, inferring the schema from its Parquet files."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_line_table(spark: SparkSession, *paths: str) -> DataFrame:
    """Read a line table from the given paths."""
    return spark.read.schema(LINE_SCHEMA).parquet(*paths, recursiveFileLookup=True)


def read_lines(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the named line table from the data folder."""
    return read_line_table(spark, f"{data_dir}/{table_name}.parquet")


def read_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse invoices from ``invoice_lines``."""
    return parse_invoices(read_lines(spark, data_dir, "invoice_lines"))


def read_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse catalog records from ``book_lines``."""
    return parse_books(read_lines(spark, data_dir, "book_lines"))


def read_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read IDs and names from ``category_lines``, dropping lines with too few fields."""
    categories = parse_categories(
        read_lines(spark, data_dir, "category_lines"), on_bad="drop"
    )
    return categories.select("category_id", "category_name")


def read_stored_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read previously reported counts from ``count_lines``, dropping invalid lines."""
    return parse_counts(read_lines(spark, data_dir, "count_lines"), on_bad="drop")


def read_seller_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the seller dimension. Columns are nullable; codes may have conflicting duplicates."""
    schema = (
        "seller_code string, seller_name string, region_name string, parent_code string"
    )
    return spark.read.schema(schema).parquet(f"{data_dir}/seller_units.parquet")


def get_last_landing_day(lines: DataFrame) -> date | None:
    """Return the latest ``landed_at`` date, or ``None`` for an empty table."""
    return lines.agg(F.max(day_of("landed_at"))).first()[0]
