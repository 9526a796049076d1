"""Day and month expressions for ``timestamp_ntz`` values, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, substring_index, trunc, unix_micros


def day_of(timestamp_col: str) -> Column:
    """Return the date of a timestamp column."""
    return col(timestamp_col).cast("date")


def month_of(timestamp_col: str) -> Column:
    """Truncate to the first day of the month. Group before formatting: date keys are cheaper."""
    return trunc(day_of(timestamp_col), "month")


def month_label(date_col: str) -> Column:
    """Format a date column as ``yyyy-MM``."""
    return substring_index(col(date_col).cast("string"), "-", 2)


def to_utc_timestamp_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to ``timestamp_ntz`` in UTC."""
    since_epoch = unix_micros(timestamp) * expr("INTERVAL '0.000001' SECOND")
    return lit("1970-01-01").cast("timestamp_ntz") + since_epoch
