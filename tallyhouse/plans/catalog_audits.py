"""Data quality checks on the book files and category list, to run before trusting a category report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    length,
    lit,
    posexplode,
    size,
    transform,
    when,
)

from tallyhouse.functions.category_ids import is_well_formed
from tallyhouse.operators.aggregates import count_by_key, deduplicate_by_key
from tallyhouse.operators.lookup import lookup_skewed
from tallyhouse.sources.records import BOOK_LAYOUT, CATEGORY_LAYOUT
from tallyhouse.sources.records_sql import (
    BOOKS_CTE,
    BOOK_FIELDS,
    CATEGORY_EDIT_FIELDS,
    CATEGORY_FIELDS,
    CATEGORY_NAMES_CTE,
    WELL_FORMED_ID_PREDICATE,
)
from tallyhouse.sources.tables import read_books, read_categories, read_lines


def book_field_profile(lines: DataFrame, categories: DataFrame) -> DataFrame:
    """Profile each field position of the headerless book lines, regardless of field count.

    ``n_category_ids`` counts the values that match an id in the category list. It confirms which
    position holds the category; matches at adjacent positions indicate shifted records.
    """
    fields = BOOK_LAYOUT.split(lines).select(
        posexplode("fields").alias("field_index", "value")
    )
    value_counts = count_by_key(fields, "field_index", "value")
    category_ids = (
        categories.select("category_id").filter(col("category_id") != "").distinct()
    )
    joined = value_counts.join(category_ids, col("value") == col("category_id"), "left")
    cnt = col("cnt")
    is_category_id = col("category_id").isNotNull()
    return joined.groupBy("field_index").agg(
        F.sum(cnt).alias("n_values"),
        F.sum(when(col("value") == "", cnt).otherwise(0)).alias("n_empty"),
        count("*").alias("n_distinct"),
        F.max(length("value")).alias("max_length"),
        F.sum(when(is_category_id, cnt).otherwise(0)).alias("n_category_ids"),
    )


def find_shifted_book_records(lines: DataFrame) -> DataFrame:
    """Find book lines whose category id is shifted by a missing or extra field.

    ``category_id`` is the first well-formed id in the line and ``field_index`` is its position.
    ``counted_as`` is the value the reports use as the id, or null if they drop the line.
    """
    records = BOOK_LAYOUT.split(lines).withColumnRenamed("category_id", "counted_as")
    has_valid_id = coalesce(is_well_formed(col("counted_as")), lit(False))
    first_id_index = array_position(transform("fields", is_well_formed), True) - 1
    candidates = records.filter(~has_valid_id).withColumn(
        "field_index", first_id_index.cast("int")
    )
    return candidates.filter(col("field_index") >= 0).select(
        "file_path",
        "line_no",
        "field_index",
        get("fields", "field_index").alias("category_id"),
        "counted_as",
    )


def category_list_audit(list_lines: DataFrame, edit_lines: DataFrame) -> DataFrame:
    """Validate the category list and its edits, returning one row per line and problem.

    A ``short_line`` would fail the category reports and is not flagged for anything else. Other
    lines are checked for ``malformed_id``, ``empty_name`` and ``conflicting_name``. The conflict
    check applies only to the list, since an edit is expected to change the previous name.
    """
    entries = _with_conflicts(CATEGORY_LAYOUT.split(list_lines)).withColumn(
        "source", lit("list")
    )
    edits = CATEGORY_LAYOUT.split(edit_lines).withColumn("source", lit("edits"))
    checks = array(
        when(~is_well_formed(col("category_id")), "malformed_id"),
        when(col("category_name") == "", "empty_name"),
        when(col("conflicts"), "conflicting_name"),
    )
    is_short = size("fields") < CATEGORY_LAYOUT.width
    problems = when(is_short, array(lit("short_line"))).otherwise(array_compact(checks))
    return entries.unionByName(edits, allowMissingColumns=True).select(
        "source",
        "file_path",
        "line_no",
        explode(problems).alias("problem"),
        coalesce("category_id", lit("")).alias("category_id"),
    )


def category_coverage(books: DataFrame, categories: DataFrame) -> DataFrame:
    """Count records and distinct books per category; label it ``used``, ``unused`` or ``unlisted``."""
    book_counts = count_by_key(books, "category_id", "book_id")
    category_counts = book_counts.groupBy("category_id").agg(
        F.sum("cnt").alias("cnt"), count_if(col("book_id") != "").alias("n_books")
    )
    names = deduplicate_by_key(categories, "category_id", "category_name")
    status = (
        when(col("category_name").isNull(), "unlisted")
        .when(col("cnt") == 0, "unused")
        .otherwise("used")
    )
    joined = names.join(category_counts, "category_id", "full").fillna(
        0, ["cnt", "n_books"]
    )
    return joined.withColumn("status", status)


def _with_conflicts(entries: DataFrame) -> DataFrame:
    """Add ``conflicts``: true if the line's id has multiple distinct names in the list, else null."""
    has_conflict = F.min("category_name") != F.max("category_name")
    conflicts = (
        entries.groupBy("category_id")
        .agg(has_conflict.alias("conflicts"))
        .filter("conflicts")
    )
    return lookup_skewed(
        entries, conflicts, "category_id", "conflicts", ["file_path", "line_no"]
    )


def query_book_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every field position of the book files."""
    lines = read_lines(spark, data_dir, "book_lines")
    return book_field_profile(lines, read_categories(spark, data_dir))


def query_shifted_book_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the book lines that are dropped or miscounted because of shifted fields."""
    return find_shifted_book_records(read_lines(spark, data_dir, "book_lines"))


def query_category_list_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return category list and edit lines that would fail a job or produce unreliable names."""
    return category_list_audit(
        read_lines(spark, data_dir, "category_lines"),
        read_lines(spark, data_dir, "category_edit_lines"),
    )


def query_category_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coverage for all categories, including unlisted ids and listed ids without books."""
    return category_coverage(
        read_books(spark, data_dir), read_categories(spark, data_dir)
    )


BOOK_FIELD_PROFILE_SQL = f"""
WITH {CATEGORY_NAMES_CTE},
cells AS (
    SELECT (generate_subscripts(f, 1) - 1)::INTEGER AS field_index, unnest(f) AS cell
    FROM {BOOK_FIELDS})
SELECT field_index, count(*) AS n_values, count(*) FILTER (cell = '') AS n_empty,
       count(DISTINCT cell) AS n_distinct, max(length(cell))::INTEGER AS max_length,
       count(*) FILTER (category_id <> '') AS n_category_ids
FROM cells LEFT JOIN names ON cell = category_id GROUP BY field_index"""

SHIFTED_BOOK_RECORDS_SQL = f"""
WITH cells AS (
    SELECT file_path, line_no, (generate_subscripts(f, 1) - 1)::INTEGER AS field_index,
           unnest(f) AS category_id, f[11] AS counted_as
    FROM {BOOK_FIELDS})
SELECT * FROM cells WHERE {WELL_FORMED_ID_PREDICATE}
WINDOW same_line AS (PARTITION BY file_path, line_no)
QUALIFY field_index = min(field_index) OVER same_line
    AND NOT bool_or(field_index = 10) OVER same_line"""

CATEGORY_LIST_AUDIT_SQL = f"""
WITH entries AS (
    SELECT *, coalesce(f[1], '') AS category_id, f[2] AS name,
           count(DISTINCT f[2]) OVER (PARTITION BY source, f[1]) AS n_names,
           unnest(['short_line', 'malformed_id', 'empty_name', 'conflicting_name']) AS problem
    FROM (SELECT 'list' AS source, * FROM {CATEGORY_FIELDS}
          UNION ALL SELECT 'edits', * FROM {CATEGORY_EDIT_FIELDS}))
SELECT source, file_path, line_no, problem, category_id FROM entries
WHERE CASE WHEN len(f) < 2 THEN problem = 'short_line'
           WHEN problem = 'malformed_id' THEN NOT {WELL_FORMED_ID_PREDICATE}
           WHEN problem = 'empty_name' THEN name = ''
           WHEN problem = 'conflicting_name' THEN source = 'list' AND n_names > 1 END"""

CATEGORY_COVERAGE_SQL = f"""
WITH {BOOKS_CTE}, {CATEGORY_NAMES_CTE}
SELECT category_id, category_name, count(book_id) AS cnt,
       count(DISTINCT nullif(book_id, '')) AS n_books,
       CASE WHEN category_name IS NULL THEN 'unlisted' WHEN count(book_id) = 0 THEN 'unused'
            ELSE 'used' END AS status
FROM books FULL JOIN names USING (category_id) GROUP BY category_id, category_name"""
