"""DuckDB SQL equivalents of the record layouts.

Each query has a reference implementation in an adjacent ``*_SQL`` constant, and the tests
compare the two. This module defines the common table expressions those constants share.
DuckDB list indexes are 1-based.
"""


def build_fields_subquery(table: str, separator: str) -> str:
    """Build a subquery that adds the split fields to each row of a line table as list ``f``."""
    trimmed = f"rtrim(line, chr({ord(separator)}))"
    fields = f"string_split({trimmed}, chr({ord(separator)}))"
    return f"(SELECT *, CASE WHEN {trimmed} <> '' THEN {fields} ELSE [] END AS f FROM {table})"


INVOICE_FIELDS = build_fields_subquery("invoice_lines", " ")
BOOK_FIELDS = build_fields_subquery("book_lines", "\t")
CATEGORY_FIELDS = build_fields_subquery("category_lines", "\t")
CATEGORY_EDIT_FIELDS = build_fields_subquery("category_edit_lines", "\t")
COUNT_FIELDS = build_fields_subquery("count_lines", "\t")

WELL_FORMED_ID_PREDICATE = r"regexp_full_match(category_id, '\d\d(\.\d\d){5}')"

INVOICES_CTE = rf"""
invoices AS (
    SELECT file_path, line_no, landed_at, line, f,
           f[1] AS invoice_no, f[2] AS seller_code, f[3] AS buyer_code,
           CASE WHEN regexp_full_match(f[4], '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                 AND f[4] >= '0001'
                THEN try_strptime(f[4], '%Y-%m-%dT%H:%M:%S') END AS issued_at,
           CASE WHEN regexp_full_match(f[5], '-?\d{{1,16}}(\.\d\d?)?')
                THEN try_cast(f[5] AS DECIMAL(18, 2)) END AS amount,
           f[6] AS kind
    FROM {INVOICE_FIELDS} WHERE len(f) = 6)"""

SELLER_COUNTS_CTE = f"""{INVOICES_CTE},
sellers AS (SELECT seller_code, count(*) AS cnt FROM invoices GROUP BY seller_code)"""

BOOKS_CTE = f"""
books AS (
    SELECT file_path, line_no, landed_at, f, f[1] AS book_id, f[2] AS title, f[3] AS author,
           f[4] AS publisher, f[11] AS category_id
    FROM {BOOK_FIELDS} WHERE len(f) >= 11)"""

CATEGORY_COUNTS_CTE = f"""{BOOKS_CTE},
category_counts AS (SELECT category_id, count(*) AS cnt FROM books GROUP BY category_id)"""

CATEGORY_NAMES_CTE = f"""
names AS (
    SELECT f[1] AS category_id, max(f[2]) AS category_name
    FROM {CATEGORY_FIELDS} WHERE len(f) >= 2 GROUP BY 1)"""

STORED_COUNTS_CTE = rf"""
count_rows AS (
    SELECT *, f[1] AS seller_code,
           CASE WHEN regexp_full_match(f[2], '[+-]?\d+') THEN try_cast(f[2] AS BIGINT) END AS cnt
    FROM {COUNT_FIELDS}),
stored_counts AS (SELECT * FROM count_rows WHERE cnt IS NOT NULL)"""

SELLER_UNITS_CTE = """
units AS (
    SELECT seller_code, max(seller_name) AS seller_name, max(region_name) AS region_name,
           max(parent_code) AS parent_code
    FROM seller_units WHERE seller_code IS NOT NULL GROUP BY seller_code)"""
