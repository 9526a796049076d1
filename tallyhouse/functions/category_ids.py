"""The structure of category ids such as ``41.21.20.00.00.00``.

An id has six two-digit levels. Trailing ``00`` levels are unused and the first is the section.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    concat,
    lit,
    substring_index,
    when,
)

from tallyhouse.functions.values import matches_pattern

LEVELS = 6
CATEGORY_ID_PATTERN = r"[0-9]{2}(?:\.[0-9]{2}){5}"


def is_well_formed(category_id: Column) -> Column:
    """Check whether an ID is exactly six dot-separated groups of two ASCII digits."""
    return matches_pattern(category_id, CATEGORY_ID_PATTERN)


def section_of(category_id: Column) -> Column:
    """Return the two-digit section, or null for a malformed ID."""
    return when(is_well_formed(category_id), substring_index(category_id, ".", 1))


def ancestor_at(category_id: Column, level: int) -> Column:
    """Return a well-formed ID's ancestor at ``level`` (1-based), with deeper levels set to ``00``."""
    return concat(
        substring_index(category_id, ".", level), lit(".00" * (LEVELS - level))
    )


def self_and_ancestors(category_id: Column) -> Column:
    """Return a deduplicated array of a well-formed ID and its ancestors."""
    ancestors = [ancestor_at(category_id, level) for level in range(1, LEVELS + 1)]
    return array_distinct(array(*ancestors))
