"""Diagnostic views of the raw lines, one per parsing step, for debugging incorrect counts."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.delimited import SPACE, TAB
from tallyhouse.operators.aggregates import count_by_key
from tallyhouse.operators.rows import (
    filter_exact_fields,
    filter_min_fields,
    format_row,
    parse_count,
    project_fields,
    split_fields,
    tag_by_path,
    union_inputs,
)
from tallyhouse.plans.loads import COUNT_FILE_MARKER
from tallyhouse.sources.archive import restore_text_folder
from tallyhouse.sources.records import BOOK_LAYOUT, INVOICE_LAYOUT
from tallyhouse.sources.records_sql import (
    BOOKS_CTE,
    BOOK_FIELDS,
    CATEGORY_EDIT_FIELDS,
    INVOICES_CTE,
    INVOICE_FIELDS,
    STORED_COUNTS_CTE,
)
from tallyhouse.sources.tables import read_lines, read_seller_units
from tallyhouse.sources.text import (
    scan_books,
    scan_categories,
    scan_counts,
    scan_invoices,
    scan_lines,
)

_LINE_ID_COLUMNS = ("file_path", "line_no")


def query_scan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all raw invoice lines from text files, including blank and malformed lines."""
    return scan_lines(
        spark, _restore_text_files(spark, data_dir, "invoice_lines")
    ).select("line")


INVOICE_TEXT_SQL = "SELECT coalesce(line, '') AS line FROM invoice_lines"


def query_scan_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read invoices from text files, parsed as in the seller reports."""
    invoices = scan_invoices(
        spark, _restore_text_files(spark, data_dir, "invoice_lines")
    )
    return invoices.select(*INVOICE_LAYOUT.positions)


SCANNED_INVOICES_SQL = f"""
WITH {INVOICES_CTE} SELECT invoice_no, seller_code, buyer_code, issued_at, amount, kind FROM invoices"""


def query_scan_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read book records from text files, parsed as in the category reports."""
    return scan_books(spark, _restore_text_files(spark, data_dir, "book_lines")).select(
        *BOOK_LAYOUT.positions
    )


SCANNED_BOOKS_SQL = (
    f"WITH {BOOKS_CTE} SELECT book_id, title, author, publisher, category_id FROM books"
)


def query_scan_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ids and names from the manual category edit files, dropping malformed lines."""
    edits_dir = _restore_text_files(spark, data_dir, "category_edit_lines")
    return scan_categories(spark, edits_dir, on_bad="drop")


SCANNED_EDITS_SQL = f"""
SELECT f[1] AS category_id, f[2] AS category_name FROM {CATEGORY_EDIT_FIELDS} WHERE len(f) >= 2"""


def query_scan_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read seller codes and counts from stored report files, dropping malformed lines."""
    return scan_counts(
        spark, _restore_text_files(spark, data_dir, "count_lines"), on_bad="drop"
    )


SCANNED_COUNTS_SQL = (
    f"WITH {STORED_COUNTS_CTE} SELECT seller_code, cnt FROM stored_counts"
)


def query_split_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every invoice line into fields without validating the field count."""
    lines = read_lines(spark, data_dir, "invoice_lines")
    return split_fields(lines, SPACE).select(*_LINE_ID_COLUMNS, "fields")


INVOICE_FIELDS_SQL = f"SELECT file_path, line_no, f AS fields FROM {INVOICE_FIELDS}"


def query_filter_exact_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw invoice lines that have exactly six fields."""
    lines = split_fields(read_lines(spark, data_dir, "invoice_lines"), SPACE)
    return filter_exact_fields(lines, INVOICE_LAYOUT.width).select(
        *_LINE_ID_COLUMNS, "line"
    )


ACCEPTED_INVOICE_LINES_SQL = (
    f"WITH {INVOICES_CTE} SELECT file_path, line_no, line FROM invoices"
)


def query_filter_min_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw book lines that have at least eleven fields."""
    lines = split_fields(read_lines(spark, data_dir, "book_lines"), TAB)
    return filter_min_fields(lines, BOOK_LAYOUT.width).select(*_LINE_ID_COLUMNS, "line")


ACCEPTED_BOOK_LINES_SQL = (
    f"SELECT file_path, line_no, line FROM {BOOK_FIELDS} WHERE len(f) >= 11"
)


def query_project_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each book line's category field and its adjacent fields to reveal misaligned ids."""
    lines = split_fields(read_lines(spark, data_dir, "book_lines"), TAB)
    index = BOOK_LAYOUT.positions["category_id"]
    positions = {
        "field_before": index - 1,
        "category_id": index,
        "field_after": index + 1,
    }
    return project_fields(lines, positions, keep=_LINE_ID_COLUMNS)


CATEGORY_NEIGHBOURS_SQL = f"""
SELECT file_path, line_no, f[10] AS field_before, f[11] AS category_id, f[12] AS field_after
FROM {BOOK_FIELDS}"""


def query_parse_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw text and parsed value of each valid count in the stored reports."""
    lines = split_fields(read_lines(spark, data_dir, "count_lines"), TAB)
    raw_counts = project_fields(
        lines, {"count_text": 1, "cnt": 1}, keep=_LINE_ID_COLUMNS
    )
    return parse_count(raw_counts, "cnt", on_bad="drop")


PARSED_COUNTS_SQL = f"""
WITH {STORED_COUNTS_CTE} SELECT file_path, line_no, f[2] AS count_text, cnt FROM stored_counts"""


def query_format_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each seller register row as a tab-separated line, with missing values as ``null``."""
    units = read_seller_units(spark, data_dir)
    return format_row(units, units.columns).select("seller_code", "line")


REGISTER_LINES_SQL = """
SELECT seller_code,
       concat_ws(chr(9), coalesce(seller_code, 'null'), coalesce(seller_name, 'null'),
                 coalesce(region_name, 'null'), coalesce(parent_code, 'null')) AS line
FROM seller_units"""


def query_tag_by_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines in each stored report and tag it as ``counts`` or ``names`` by path alone."""
    line_counts = count_by_key(read_lines(spark, data_dir, "count_lines"), "file_path")
    return tag_by_path(line_counts, COUNT_FILE_MARKER, "counts", "names")


TAGGED_REPORTS_SQL = """
SELECT file_path, count(*) AS cnt, if(contains(file_path, 'part-r'), 'counts', 'names') AS side
FROM count_lines GROUP BY file_path"""


def query_union_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the book, category and category edit lines, keeping duplicates."""
    tables = ("book_lines", "category_lines", "category_edit_lines")
    return union_inputs(*(read_lines(spark, data_dir, table) for table in tables))


CATALOG_LINES_SQL = """
SELECT file_path, line_no, landed_at, line
FROM (FROM book_lines UNION ALL FROM category_lines UNION ALL FROM category_edit_lines)"""


def _restore_text_files(spark: SparkSession, data_dir: str, table: str) -> str:
    return restore_text_folder(read_lines(spark, data_dir, table))
