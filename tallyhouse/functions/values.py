"""Strict parsers for field values. Malformed input returns null.

A plain cast would accept padding, exponents and partial timestamps, and would round amounts.
"""

from pyspark.sql import Column
from pyspark.sql.functions import when

# Accepted formats for counts, monetary amounts and timestamps.
COUNT_PATTERN = r"[+-]?[0-9]+"
AMOUNT_PATTERN = r"-?[0-9]{1,16}(?:\.[0-9]{1,2})?"
TIMESTAMP_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"


def matches_pattern(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches. Avoids ``$``, which allows a trailing U+2028."""
    return text.rlike(rf"\A(?:{pattern})\z")


def to_count(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a bigint, returning null on overflow."""
    return when(matches_pattern(text, COUNT_PATTERN), text.try_cast("bigint"))


def to_amount(text: Column) -> Column:
    """Parse an amount with at most two decimal places as an exact decimal(18,2)."""
    return when(matches_pattern(text, AMOUNT_PATTERN), text.try_cast("decimal(18,2)"))


def to_time(text: Column) -> Column:
    """Parse a valid timestamp formatted like ``2024-03-05T11:43:23`` as ``timestamp_ntz``."""
    has_valid_year = ~text.startswith("0000")
    return when(
        matches_pattern(text, TIMESTAMP_PATTERN) & has_valid_year,
        text.try_cast("timestamp_ntz"),
    )
