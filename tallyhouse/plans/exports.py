"""Text exports of every invoice and every book record, for systems that read flat files.

Both take raw lines from a line table or a text file scan. All columns other than ``line`` are
lineage columns, used as a salt to spread skewed keys across tasks.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.lookup import lookup_skewed
from tallyhouse.operators.rows import format_row
from tallyhouse.sources.records import parse_books, parse_invoices
from tallyhouse.sources.records_sql import BOOKS_CTE, INVOICES_CTE, CATEGORY_NAMES_CTE
from tallyhouse.sources.sinks import sink_overwrite
from tallyhouse.sources.tables import read_categories, read_lines
from tallyhouse.sources.text import scan_report
from tallyhouse.storage.scratch import create_scratch_folder

EXPORTED_BOOK_COLUMNS = ("book_id", "title", "category_id", "category_name")


def export_invoices_by_seller(lines: DataFrame, output: str) -> None:
    """Overwrite ``output`` with the raw invoice lines, sorted by seller and then by line text.

    Read the part files in name order to get the sorted export. A high-volume seller or a heavily
    duplicated line can span several part files.
    """
    sort_keys = ["seller_code", "line", F.hash(*_lineage_columns(lines))]
    sink_overwrite(parse_invoices(lines), output, sort_keys, columns=["line"])


def enrich_books_with_category_names(
    lines: DataFrame, categories: DataFrame
) -> DataFrame:
    """Parse book lines and add ``category_name`` and a tab-separated ``export_line``."""
    books = parse_books(lines)
    enriched = lookup_skewed(
        books, categories, "category_id", "category_name", _lineage_columns(lines)
    )
    return format_row(enriched, EXPORTED_BOOK_COLUMNS, name="export_line")


def export_books_with_names(
    lines: DataFrame, categories: DataFrame, output: str
) -> DataFrame:
    """Overwrite ``output`` with one line per enriched record, unsorted, and return the records."""
    enriched = enrich_books_with_category_names(lines, categories)
    sink_overwrite(enriched, output, columns=["export_line"])
    return enriched


def _lineage_columns(lines: DataFrame) -> list[str]:
    return lines.drop("line").columns


def query_export_invoices_by_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all invoices sorted by seller and read back the exported lines."""
    output = create_scratch_folder(spark, "invoice-export")
    export_invoices_by_seller(read_lines(spark, data_dir, "invoice_lines"), output)
    return parse_invoices(scan_report(spark, output)).select(
        "pos", "seller_code", "line"
    )


def query_export_books_with_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return every book record with its category name."""
    lines = read_lines(spark, data_dir, "book_lines")
    categories = read_categories(spark, data_dir)
    enriched = export_books_with_names(
        lines, categories, create_scratch_folder(spark, "book-export")
    )
    return enriched.select(
        "file_path", "line_no", "category_id", "category_name", "export_line"
    )


INVOICES_BY_SELLER_SQL = f"""
WITH {INVOICES_CTE}
SELECT row_number() OVER (ORDER BY seller_code, line) AS pos, seller_code, line FROM invoices"""

BOOKS_WITH_NAMES_SQL = f"""
WITH {BOOKS_CTE}, {CATEGORY_NAMES_CTE}
SELECT file_path, line_no, category_id, category_name,
       concat_ws(chr(9), book_id, title, category_id, coalesce(category_name, 'null'))
           AS export_line
FROM books LEFT JOIN names USING (category_id)"""
