"""Catalog rankings: top-k with ties, top-k per section, hierarchy rollups and top field values.

Records are counted per category first, so name lookups and id parsing run on one row per
category.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, get, inline, lit, struct, when

from tallyhouse.functions.category_ids import (
    ancestor_at,
    is_well_formed,
    self_and_ancestors,
)
from tallyhouse.operators.aggregates import count_by_key
from tallyhouse.operators.leaders import DEFAULT_K, top_k_per_group, top_k_with_ties
from tallyhouse.operators.lookup import lookup_left_join
from tallyhouse.operators.rows import with_column_once
from tallyhouse.plans.category_reports import LARGEST_FIRST
from tallyhouse.sources.records import BOOK_LAYOUT
from tallyhouse.sources.records_sql import (
    BOOKS_CTE,
    CATEGORY_COUNTS_CTE,
    CATEGORY_NAMES_CTE,
    WELL_FORMED_ID_PREDICATE,
)
from tallyhouse.sources.tables import read_books, read_categories

RANKED_FIELDS = tuple(
    BOOK_LAYOUT.positions[name] for name in ("author", "publisher", "category_id")
)


def top_categories_with_ties(
    books: DataFrame, categories: DataFrame, k: int = DEFAULT_K
) -> DataFrame:
    """Return the top ``k`` categories, including ties, with names and ``share`` of all records."""
    counts = count_by_key(books, "category_id")
    share = col("cnt") / counts.agg(F.sum("cnt")).scalar()
    enriched = _with_category_names(top_k_with_ties(counts, k=k), categories)
    return enriched.select(
        "category_id", "category_name", "cnt", "place", share.alias("share")
    )


def top_categories_per_section(
    books: DataFrame, categories: DataFrame, k: int = DEFAULT_K
) -> DataFrame:
    """Return the top ``k`` well-formed categories per section, with category and section names."""
    section_id = ancestor_at(col("category_id"), 1)
    counts = _count_well_formed_ids(books).withColumn("section_id", section_id)
    top_counts = top_k_per_group(
        counts, ["section_id"], LARGEST_FIRST.of("category_id"), k
    )
    sections = categories.select(
        col("category_id").alias("section_id"),
        col("category_name").alias("section_name"),
    )
    with_section_names = lookup_left_join(
        top_counts, sections, "section_id", "section_name"
    )
    return _with_category_names(with_section_names, categories).select(
        "category_id", "category_name", "section_id", "section_name", "cnt", "pos"
    )


def category_tree_counts(books: DataFrame, categories: DataFrame) -> DataFrame:
    """Return each category's ``own_cnt`` and its ``total_cnt``, which includes all descendants."""
    exploded = _count_well_formed_ids(books).select(
        col("category_id").alias("counted_id"),
        "cnt",
        explode(self_and_ancestors(col("category_id"))).alias("category_id"),
    )
    is_self = col("category_id") == col("counted_id")
    rollup = exploded.groupBy("category_id").agg(
        F.sum(when(is_self, col("cnt")).otherwise(0)).alias("own_cnt"),
        F.sum("cnt").alias("total_cnt"),
    )
    enriched = _with_category_names(rollup, categories)
    return enriched.select("category_id", "category_name", "own_cnt", "total_cnt")


def top_field_values(
    records: DataFrame, positions: Sequence[int] = RANKED_FIELDS, k: int = DEFAULT_K
) -> DataFrame:
    """Return the ``k`` most frequent values at each given field position, in a single scan."""
    field_structs = [
        struct(
            lit(index).alias("field_index"), get("fields", index).alias("field_value")
        )
        for index in sorted(set(positions))
    ]
    values = records.select(inline(array(*field_structs))).filter(
        col("field_value").isNotNull()
    )
    counts = count_by_key(values, "field_index", "field_value")
    return top_k_per_group(counts, ["field_index"], LARGEST_FIRST.of("field_value"), k)


def _count_well_formed_ids(books: DataFrame) -> DataFrame:
    """Count records per well-formed id, validating once per id rather than once per record."""
    counts = count_by_key(books, "category_id")
    flagged = with_column_once(
        counts, "well_formed", is_well_formed(col("category_id"))
    )
    return flagged.filter("well_formed").drop("well_formed")


def _with_category_names(counts: DataFrame, categories: DataFrame) -> DataFrame:
    return lookup_left_join(counts, categories, "category_id", "category_name")


def query_top_categories_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten categories, including ties at the cutoff."""
    return top_categories_with_ties(
        read_books(spark, data_dir), read_categories(spark, data_dir)
    )


def query_top_categories_per_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten categories in each section of the catalog."""
    return top_categories_per_section(
        read_books(spark, data_dir), read_categories(spark, data_dir)
    )


def query_category_tree_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up record counts through the six levels of the category hierarchy."""
    return category_tree_counts(
        read_books(spark, data_dir), read_categories(spark, data_dir)
    )


def query_top_book_field_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent authors, publishers and categories."""
    return top_field_values(read_books(spark, data_dir))


TOP_CATEGORIES_WITH_TIES_SQL = f"""
WITH {CATEGORY_COUNTS_CTE}, {CATEGORY_NAMES_CTE}
SELECT category_id, category_name, cnt, rank() OVER (ORDER BY cnt DESC) AS place,
       cnt / sum(cnt) OVER () AS share
FROM category_counts LEFT JOIN names USING (category_id) QUALIFY place <= 10"""

TOP_CATEGORIES_PER_SECTION_SQL = f"""
WITH {CATEGORY_COUNTS_CTE}, {CATEGORY_NAMES_CTE},
in_sections AS (
    SELECT *, category_id[:2] || '.00.00.00.00.00' AS section_id
    FROM category_counts WHERE {WELL_FORMED_ID_PREDICATE})
SELECT category_id, category_name, section_id, section_name, cnt,
       row_number() OVER (PARTITION BY section_id ORDER BY cnt DESC, category_id DESC) AS pos
FROM in_sections
LEFT JOIN names USING (category_id)
LEFT JOIN names AS sections(section_id, section_name) USING (section_id)
QUALIFY pos <= 10"""

CATEGORY_TREE_COUNTS_SQL = f"""
WITH {CATEGORY_COUNTS_CTE}, {CATEGORY_NAMES_CTE},
reached AS (
    SELECT DISTINCT category_id AS counted_id, cnt,
           category_id[:3 * depth - 1] || repeat('.00', 6 - depth) AS node
    FROM (SELECT *, unnest(range(1, 7)) AS depth FROM category_counts WHERE {WELL_FORMED_ID_PREDICATE})),
tree AS (
    SELECT node AS category_id, sum(if(node = counted_id, cnt, 0))::BIGINT AS own_cnt,
           sum(cnt)::BIGINT AS total_cnt
    FROM reached GROUP BY node)
SELECT category_id, category_name, own_cnt, total_cnt
FROM tree LEFT JOIN names USING (category_id)"""

TOP_FIELD_VALUES_SQL = f"""
WITH {BOOKS_CTE},
counts AS (
    SELECT field_index, f[field_index + 1] AS field_value, count(*) AS cnt
    FROM (SELECT f, unnest([2, 3, 10]) AS field_index FROM books) GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY field_index ORDER BY cnt DESC, field_value DESC) AS pos
FROM counts QUALIFY pos <= 10"""
