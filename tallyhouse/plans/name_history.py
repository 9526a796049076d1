"""Category name history (SCD Type 2), with the count of book records landed under each version."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    asc_nulls_first,
    coalesce,
    col,
    collect_list,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    struct,
)

from tallyhouse.operators.aggregates import count_by_key
from tallyhouse.operators.lookup import lookup_skewed
from tallyhouse.sources.records import CATEGORY_LAYOUT
from tallyhouse.sources.records_sql import (
    BOOKS_CTE,
    CATEGORY_EDIT_FIELDS,
    CATEGORY_NAMES_CTE,
)
from tallyhouse.sources.sinks import replace_table
from tallyhouse.sources.tables import read_books, read_categories, read_lines
from tallyhouse.storage.overlap import require_no_input_overlap
from tallyhouse.storage.scratch import create_scratch_folder, temporary_table


def write_name_history(
    books: DataFrame, categories: DataFrame, edits: DataFrame, output_path: str
) -> DataFrame:
    """Overwrite ``output_path`` with one row per ``category_id`` and ``version``, and return it.

    Version 0 has the id's maximum name in ``categories`` (null if absent) and a null
    ``valid_from``. Each edit that changes the name starts a new version at its landing time; of
    edits with the same landing time, only the last applies. ``cnt`` is the number of book records
    that landed in ``[valid_from, valid_to)``, so every record is counted exactly once.
    """
    for source in (categories, edits):
        require_no_input_overlap(source, output_path)
    with temporary_table(
        _build_name_versions(categories, edits), "name-versions"
    ) as versions:
        history = versions.join(
            _count_books_per_version(books, versions),
            ["category_id", "version"],
            "full",
        )
        return replace_table(history.fillna(0, ["cnt"]), output_path)


def _build_name_versions(categories: DataFrame, edits: DataFrame) -> DataFrame:
    """Build name versions for all listed or edited ids. Windows span only one id's edits."""
    all_categories = categories.unionByName(
        edits.select("category_id"), allowMissingColumns=True
    )
    initial_names = all_categories.groupBy("category_id").agg(
        F.max("category_name").alias("category_name")
    )
    edited_names = edits.groupBy(
        "category_id", col("landed_at").alias("valid_from")
    ).agg(
        max_by("category_name", struct("file_path", "line_no")).alias("category_name")
    )
    history_window = Window.partitionBy("category_id").orderBy(
        asc_nulls_first("valid_from")
    )
    names = initial_names.unionByName(edited_names, allowMissingColumns=True)
    names = names.withColumn("name_before", lag("category_name").over(history_window))
    is_new_version = col("valid_from").isNull() | ~names.category_name.eqNullSafe(
        names.name_before
    )
    return names.filter(is_new_version).select(
        "category_id",
        (row_number().over(history_window) - 1).alias("version"),
        "category_name",
        "valid_from",
        lead("valid_from").over(history_window).alias("valid_to"),
    )


def _count_books_per_version(books: DataFrame, versions: DataFrame) -> DataFrame:
    """Count books per id and version, using each id's change timestamps to avoid a range join."""
    changes = versions.groupBy("category_id").agg(
        collect_list("valid_from").alias("changes")
    )
    landing_counts = count_by_key(books, "category_id", "landed_at")
    joined = lookup_skewed(
        landing_counts, changes, "category_id", "changes", row_id=["landed_at"]
    )
    version = array_size(
        F.filter("changes", lambda changed_at: changed_at <= col("landed_at"))
    )
    by_version = joined.groupBy(
        "category_id", coalesce(version, lit(0)).alias("version")
    )
    return by_version.agg(F.sum("cnt").alias("cnt"))


def query_category_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's name history, with the count of records landed per version."""
    edits = CATEGORY_LAYOUT.accepted(read_lines(spark, data_dir, "category_edit_lines"))
    books = read_books(spark, data_dir)
    categories = read_categories(spark, data_dir)
    return write_name_history(
        books, categories, edits, create_scratch_folder(spark, "name-history")
    )


NAME_HISTORY_SQL = f"""
WITH {BOOKS_CTE}, {CATEGORY_NAMES_CTE},
edits AS (
    SELECT f[1] AS category_id, landed_at, last(f[2] ORDER BY file_path, line_no) AS category_name
    FROM {CATEGORY_EDIT_FIELDS} WHERE len(f) >= 2 GROUP BY 1, 2),
ids AS (
    SELECT category_id FROM books UNION SELECT category_id FROM names
    UNION SELECT category_id FROM edits),
changes AS (
    SELECT * FROM (FROM edits UNION ALL BY NAME FROM ids LEFT JOIN names USING (category_id))
    QUALIFY landed_at IS NULL OR category_name IS DISTINCT FROM
        lag(category_name) OVER (PARTITION BY category_id ORDER BY landed_at NULLS FIRST)),
versions AS (
    SELECT category_id, (row_number() OVER in_time - 1)::INTEGER AS version, category_name,
           landed_at AS valid_from, lead(landed_at) OVER in_time AS valid_to
    FROM changes WINDOW in_time AS (PARTITION BY category_id ORDER BY landed_at NULLS FIRST))
SELECT v.*, count(b.category_id) AS cnt
FROM versions v LEFT JOIN books b ON b.category_id = v.category_id
    AND coalesce(b.landed_at >= valid_from, true) AND coalesce(b.landed_at < valid_to, true)
GROUP BY ALL"""
