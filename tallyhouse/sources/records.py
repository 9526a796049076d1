"""The four record layouts, and parsers that split a ``line`` column into named columns.

The parsers preserve input columns and work on text files, tables and streams.
Fields are never trimmed, unquoted or repaired: empty strings, ``\\N`` and ``null`` stay literal.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, format_string, lit, size, when

from tallyhouse.functions.delimited import SPACE, TAB, count_fields
from tallyhouse.functions.values import to_amount, to_count, to_time
from tallyhouse.operators.rows import (
    OnBad,
    filter_exact_fields,
    filter_min_fields,
    parse_count,
    project_fields,
    validate_rows,
    split_fields,
    with_column_once,
)


@dataclass(frozen=True)
class RecordLayout:
    """The separator, required field count and named field positions of a record type."""

    separator: str
    width: int
    positions: Mapping[str, int]
    exact_width: bool = False

    def split(self, lines: DataFrame) -> DataFrame:
        """Add the ``fields`` array and named columns to every line; missing fields are null."""
        split_df = split_fields(lines, self.separator)
        return project_fields(split_df, self.positions, keep=split_df.columns)

    def accepted(self, lines: DataFrame) -> DataFrame:
        """Split the lines and keep those with a valid field count."""
        width_filter = filter_exact_fields if self.exact_width else filter_min_fields
        return width_filter(self.split(lines), self.width)

    def rejected(self, lines: DataFrame) -> DataFrame:
        """Return the raw lines with an invalid field count, adding a rejection ``reason``.

        Filtering on the separator count avoids splitting the accepted lines again.
        """
        width = count_fields(col("line"), self.separator)
        invalid_df = lines.filter(
            width != self.width if self.exact_width else width < self.width
        )
        return self.split(invalid_df).select(
            *lines.columns, self.status().alias("reason")
        )

    def status(self) -> Column:
        """Classify a split line as ``accepted``, ``blank``, ``short`` or ``long``."""
        width = size("fields")
        return (
            when(width == 0, "blank")
            .when(width < self.width, "short")
            .when(lit(self.exact_width) & (width > self.width), "long")
            .otherwise("accepted")
        )


# Separator, field count and 0-based field positions for each record type.
INVOICE_LAYOUT = RecordLayout(
    SPACE,
    6,
    {
        "invoice_no": 0,
        "seller_code": 1,
        "buyer_code": 2,
        "issued_at": 3,
        "amount": 4,
        "kind": 5,
    },
    exact_width=True,
)
BOOK_LAYOUT = RecordLayout(
    TAB, 11, {"book_id": 0, "title": 1, "author": 2, "publisher": 3, "category_id": 10}
)
CATEGORY_LAYOUT = RecordLayout(TAB, 2, {"category_id": 0, "category_name": 1})
COUNT_LAYOUT = RecordLayout(TAB, 2, {"seller_code": 0, "cnt": 1})


def parse_invoices(
    lines: DataFrame, layout: RecordLayout = INVOICE_LAYOUT
) -> DataFrame:
    """Parse six-field invoice lines. A malformed time or amount becomes null; the row is kept."""
    return layout.accepted(lines).withColumns(
        {"issued_at": to_time(col("issued_at")), "amount": to_amount(col("amount"))}
    )


def filter_dated_invoices(invoices: DataFrame) -> DataFrame:
    """Keep invoices with a valid ``issued_at`` timestamp."""
    parsed = with_column_once(invoices, "issued_at", col("issued_at"))
    return parsed.filter(col("issued_at").isNotNull())


def parse_books(lines: DataFrame, layout: RecordLayout = BOOK_LAYOUT) -> DataFrame:
    """Parse catalog lines, dropping those with fewer than eleven fields."""
    return layout.accepted(lines)


def parse_categories(lines: DataFrame, on_bad: OnBad = "fail") -> DataFrame:
    """Parse (id, name) lines. Lines with fewer than two fields fail the job or are dropped."""
    error_message = format_string("a category line has under two fields: '%s'", "line")
    is_valid = size("fields") >= CATEGORY_LAYOUT.width
    return validate_rows(CATEGORY_LAYOUT.split(lines), is_valid, on_bad, error_message)


def parse_counts(lines: DataFrame, on_bad: OnBad = "fail") -> DataFrame:
    """Parse (seller, count) lines. Lines without a valid count fail the job or are dropped."""
    return parse_count(COUNT_LAYOUT.split(lines), "cnt", on_bad)


def classify_counts(lines: DataFrame) -> DataFrame:
    """Label each count line with a ``status`` of ``ok``, ``short`` or ``bad_count``.

    ``seller_code`` is null for short lines, and ``cnt`` is null unless the status is ``ok``.
    """
    counts = with_column_once(COUNT_LAYOUT.split(lines), "cnt", to_count(col("cnt")))
    is_short = size("fields") < COUNT_LAYOUT.width
    status = (
        when(is_short, "short").when(col("cnt").isNull(), "bad_count").otherwise("ok")
    )
    seller_code = when(~is_short, col("seller_code"))
    return counts.select(
        *lines.columns, status.alias("status"), seller_code.alias("seller_code"), "cnt"
    )
