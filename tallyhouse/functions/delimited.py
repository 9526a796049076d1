"""Split and join delimited text that has no header, quoting or escaping."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    monotonically_increasing_id,
    octet_length,
    replace,
    rtrim,
    shiftleft,
    spark_partition_id,
    split,
    when,
)

SPACE = " "
TAB = "\t"
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Representation of null values in text output.
NULL_TEXT = "null"


def split_line(line: Column, separator: str) -> Column:
    """Split a line into fields, dropping empty fields only at the end of the line.

    Returns an empty array if the line is null, empty or contains only separators.
    """
    trimmed = _strip_trailing_separators(line, separator)
    pattern = separator if separator.isalnum() else "\\" + separator
    empty_array = array().cast("array<string>")
    return when(trimmed != "", split(trimmed, pattern)).otherwise(empty_array)


def count_fields(line: Column, separator: str) -> Column:
    """Count the fields that :func:`split_line` would return, without materializing them."""
    trimmed = _strip_trailing_separators(line, separator)
    separator_bytes = octet_length(trimmed) - octet_length(
        replace(line, lit(separator))
    )
    n_separators = (separator_bytes / len(separator.encode())).cast("int")
    return when(trimmed != "", n_separators + 1).otherwise(0)


def join_values(columns: Sequence[str], separator: str = TAB) -> Column:
    """Concatenate columns into a delimited line. Nulls are written as ``null``, not skipped."""
    fields = [coalesce(col(name).cast("string"), lit(NULL_TEXT)) for name in columns]
    return concat_ws(separator, *fields)


def escape_leading_bom(line: Column) -> Column:
    """Escape a leading byte order mark (BOM) so it round-trips, assuming one file per partition.

    Readers strip a BOM at the start of a file, so it is doubled on each partition's first line.
    """
    # Row IDs store the partition ID above their lower 33 bits.
    first_row_id = shiftleft(spark_partition_id().cast("bigint"), 33)
    needs_escape = (monotonically_increasing_id() == first_row_id) & line.startswith(
        BYTE_ORDER_MARK
    )
    return when(needs_escape, concat(lit(BYTE_ORDER_MARK), line)).otherwise(line)


def _strip_trailing_separators(line: Column, separator: str) -> Column:
    if len(separator) != 1:
        raise ValueError(f"the separator must be one character, not {separator!r}")
    # rtrim with a custom character scans the whole line, so only apply it where needed.
    return when(line.endswith(separator), rtrim(line, lit(separator))).otherwise(line)
