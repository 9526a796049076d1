"""Load raw lines into typed tables for downstream reports.

Malformed lines are written to a quarantine table with their file, line number, text and rejection
reason, so the loaded and quarantined lines together reconcile exactly with the input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, format_string, size

from tallyhouse.functions.delimited import TAB
from tallyhouse.operators.rows import OnBad, validate_rows, tag_by_path, union_inputs
from tallyhouse.sources.archive import as_text_folder
from tallyhouse.sources.records import (
    BOOK_LAYOUT,
    INVOICE_LAYOUT,
    RecordLayout,
    classify_counts,
    parse_books,
    parse_invoices,
)
from tallyhouse.sources.records_sql import (
    BOOKS_CTE,
    CATEGORY_EDIT_FIELDS,
    CATEGORY_FIELDS,
    COUNT_FIELDS,
    INVOICES_CTE,
    STORED_COUNTS_CTE,
)
from tallyhouse.sources.sinks import replace_table
from tallyhouse.sources.tables import read_lines
from tallyhouse.sources.text import Paths, as_list, scan_categories
from tallyhouse.storage.overlap import require_disjoint_paths, require_no_input_overlap
from tallyhouse.storage.scratch import create_scratch_folder

# Path substring that distinguishes stored count reports from name lookup files.
COUNT_FILE_MARKER = "part-r"

_KEY_VALUE_LAYOUT = RecordLayout(TAB, 2, {"key_text": 0, "value_text": 1})


def invoice_table(lines: DataFrame) -> DataFrame:
    """Return one typed row per invoice, with its source file and line number."""
    return parse_invoices(lines).select(
        "file_path", "line_no", *INVOICE_LAYOUT.positions
    )


def build_book_table(lines: DataFrame) -> DataFrame:
    """Return one row per book record. Field counts vary, so all fields are kept as an array."""
    n_fields = size("fields").alias("n_fields")
    return parse_books(lines).select(
        "file_path", "line_no", "book_id", "title", "category_id", n_fields, "fields"
    )


def build_category_lookup(categories: DataFrame) -> DataFrame:
    """Return one row per category id with its maximum name, line count and distinct name count."""
    name_counts = categories.groupBy("category_id", "category_name").agg(
        count("*").alias("n_lines")
    )
    return name_counts.groupBy("category_id").agg(
        F.max("category_name").alias("category_name"),
        F.sum("n_lines").alias("n_lines"),
        count("*").alias("n_names"),
    )


def build_stored_count_table(lines: DataFrame, strict: bool = True) -> DataFrame:
    """Parse each stored report line into a typed row with a validation ``status``.

    If ``strict``, fail on the first line that is not ``ok``; otherwise return all lines.
    """
    counts = classify_counts(lines)
    if strict:
        error_message = format_string("not a valid count line: '%s'", "line")
        counts = validate_rows(counts, col("status") == "ok", "fail", error_message)
    return counts.select("file_path", "line_no", "status", "seller_code", "cnt")


def tag_lines_by_path(*inputs: DataFrame, mark: str = COUNT_FILE_MARKER) -> DataFrame:
    """Union the key-value lines of all inputs and tag each as ``counts`` or ``names`` by path.

    Each input is a line table or a text file scan. A line is tagged ``counts`` if its path
    contains ``mark``, regardless of its content.
    """
    lines = union_inputs(*(df.select("file_path", "line") for df in inputs))
    tagged = tag_by_path(_KEY_VALUE_LAYOUT.accepted(lines), mark, "counts", "names")
    return tagged.select("file_path", "side", "key_text", "value_text")


def load_invoices(lines: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Overwrite the invoice and quarantine tables, and return the loaded invoices."""
    require_no_input_overlap(lines, table_path, quarantine_path)
    replace_table(INVOICE_LAYOUT.rejected(lines), quarantine_path)
    return replace_table(invoice_table(lines), table_path)


def load_books(lines: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Overwrite the book and quarantine tables, and return the loaded records."""
    require_no_input_overlap(lines, table_path, quarantine_path)
    replace_table(BOOK_LAYOUT.rejected(lines), quarantine_path)
    return replace_table(build_book_table(lines), table_path)


def load_categories(
    spark: SparkSession, input_paths: Paths, table_path: str, on_bad: OnBad = "fail"
) -> DataFrame:
    """Overwrite the category lookup table from text files, and return it."""
    require_disjoint_paths(spark, as_list(input_paths), [table_path])
    categories = scan_categories(spark, input_paths, on_bad)
    # Force validation so malformed input fails the job before the existing table is overwritten.
    categories.count()
    return replace_table(build_category_lookup(categories), table_path)


def load_stored_counts(
    lines: DataFrame, table_path: str, strict: bool = True
) -> DataFrame:
    """Overwrite ``table_path`` with the parsed lines of stored reports, and return the table."""
    counts = build_stored_count_table(lines, strict)
    if strict:
        # Force validation so a malformed report fails the job before the table is overwritten.
        counts.count()
    return replace_table(counts, table_path)


def query_load_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the typed invoice table, quarantining malformed lines."""
    scratch_dir = create_scratch_folder(spark, "invoices")
    lines = read_lines(spark, data_dir, "invoice_lines")
    return load_invoices(lines, f"{scratch_dir}/table", f"{scratch_dir}/quarantine")


def query_load_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the book table with all fields, quarantining lines that have too few fields."""
    scratch_dir = create_scratch_folder(spark, "books")
    lines = read_lines(spark, data_dir, "book_lines")
    return load_books(lines, f"{scratch_dir}/table", f"{scratch_dir}/quarantine")


def query_load_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the category lookup table with one name per id, failing on malformed input."""
    with as_text_folder(
        read_lines(spark, data_dir, "category_lines")
    ) as categories_dir:
        return load_categories(
            spark, categories_dir, create_scratch_folder(spark, "categories")
        )


def query_load_stored_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored report line as a typed row with its validation status."""
    return build_stored_count_table(
        read_lines(spark, data_dir, "count_lines"), strict=False
    )


def query_tag_lines_by_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored count, category and category edit lines, and tag them by path."""
    tables = ("count_lines", "category_lines", "category_edit_lines")
    return tag_lines_by_path(*(read_lines(spark, data_dir, table) for table in tables))


INVOICE_TABLE_SQL = f"""
WITH {INVOICES_CTE}
SELECT file_path, line_no, invoice_no, seller_code, buyer_code, issued_at, amount, kind
FROM invoices"""

BOOK_TABLE_SQL = f"""
WITH {BOOKS_CTE}
SELECT file_path, line_no, book_id, title, category_id, len(f)::INTEGER AS n_fields, f AS fields
FROM books"""

CATEGORY_LOOKUP_SQL = f"""
SELECT f[1] AS category_id, max(f[2]) AS category_name, count(*) AS n_lines,
       count(DISTINCT f[2]) AS n_names
FROM {CATEGORY_FIELDS} GROUP BY 1"""

STORED_COUNT_TABLE_SQL = f"""
WITH {STORED_COUNTS_CTE}
SELECT file_path, line_no,
       CASE WHEN len(f) < 2 THEN 'short' WHEN cnt IS NULL THEN 'bad_count' ELSE 'ok' END AS status,
       CASE WHEN len(f) >= 2 THEN seller_code END AS seller_code, cnt
FROM count_rows"""

TAGGED_LINES_SQL = f"""
SELECT file_path, CASE WHEN contains(file_path, 'part-r') THEN 'counts' ELSE 'names' END AS side,
       f[1] AS key_text, f[2] AS value_text
FROM ({COUNT_FIELDS} UNION ALL {CATEGORY_FIELDS} UNION ALL {CATEGORY_EDIT_FIELDS})
WHERE len(f) >= 2"""
