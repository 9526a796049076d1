"""Row-level operators for parsing and formatting delimited lines. None requires a shuffle."""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat_ws,
    explode,
    format_string,
    get,
    raise_error,
    size,
    when,
)

from tallyhouse.functions.delimited import TAB, join_values, split_line
from tallyhouse.functions.values import to_count

OnBad = Literal["fail", "drop"]


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column that is evaluated once per row, however often it is referenced.

    Catalyst inlines a regular column's expression into each filter on it, but cannot inline
    generator output. Using a generator halves the time spent splitting and filtering lines.
    """
    return df.withColumn(name, explode(array(expr)))


def split_fields(df: DataFrame, sep: str, col: str = "line") -> DataFrame:
    """Add ``fields`` by splitting ``col`` on ``sep`` and dropping trailing empty fields."""
    return with_column_once(df, "fields", split_line(F.col(col), sep))


def filter_exact_fields(df: DataFrame, n: int = 6) -> DataFrame:
    """Keep the rows that have exactly ``n`` fields."""
    return df.filter(size("fields") == n)


def filter_min_fields(df: DataFrame, n: int = 11) -> DataFrame:
    """Keep the rows that have at least ``n`` fields."""
    return df.filter(size("fields") >= n)


def project_fields(
    df: DataFrame, positions: Mapping[str, int], keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns, then fields by 0-based index; missing fields are null."""
    return df.select(
        *keep, *(get("fields", idx).alias(name) for name, idx in positions.items())
    )


def validate_rows(
    df: DataFrame, is_valid: Column, on_bad: OnBad, error_message: Column
) -> DataFrame:
    """Keep rows matching ``is_valid``. Others are dropped or fail the job with ``error_message``.

    The error includes the file path and line number when available. The check is a filter
    rather than a column, so column pruning cannot remove it.
    """
    if on_bad == "drop":
        return df.filter(is_valid)
    if on_bad == "fail":
        location_cols = [
            name for name in ("file_path", "line_no") if name in df.columns
        ]
        error = raise_error(concat_ws(": ", *location_cols, error_message))
        return df.filter(when(is_valid, True).otherwise(error))
    raise ValueError(f"on_bad must be 'fail' or 'drop', not {on_bad!r}")


def parse_count(df: DataFrame, col: str, on_bad: OnBad = "fail") -> DataFrame:
    """Parse the string column ``col`` as a bigint, failing on or dropping invalid rows."""
    parsed = with_column_once(df, "_count", to_count(F.col(col)))
    error_message = format_string("not a count: '%s'", col)
    valid_df = validate_rows(parsed, F.col("_count").isNotNull(), on_bad, error_message)
    return valid_df.withColumn(col, F.col("_count")).drop("_count")


def format_row(
    df: DataFrame, cols: Sequence[str], sep: str = TAB, name: str = "line"
) -> DataFrame:
    """Add ``name`` by concatenating ``cols`` with ``sep``, unquoted, writing nulls as ``null``."""
    return df.withColumn(name, join_values(cols, sep))


def tag_by_path(
    df: DataFrame, substring: str, match_tag: str, default_tag: str, name: str = "side"
) -> DataFrame:
    """Add ``name``: ``match_tag`` if ``file_path`` contains ``substring``, else ``default_tag``."""
    tag = when(F.col("file_path").contains(substring), match_tag).otherwise(default_tag)
    return df.withColumn(name, tag)


def union_inputs(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Union the inputs by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, others, first)
