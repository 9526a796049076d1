"""Upserts into lookup tables that keep the latest row per key: category names and the book catalog.

The latest row is determined by arrival order: landing time, then file path, then line number.
Processing order does not affect the result, so late and replayed updates are safe.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by, struct, when

from tallyhouse.functions.periods import day_of
from tallyhouse.operators.aggregates import deduplicate_by_key
from tallyhouse.sources.archive import as_monthly_loads
from tallyhouse.sources.records import CATEGORY_LAYOUT, parse_books
from tallyhouse.sources.records_sql import (
    BOOKS_CTE,
    CATEGORY_EDIT_FIELDS,
    CATEGORY_NAMES_CTE,
)
from tallyhouse.sources.tables import (
    ARRIVAL_ORDER,
    ARRIVAL_SCHEMA,
    LINE_SCHEMA,
    read_line_table,
    read_lines,
)
from tallyhouse.storage.keyed_table import KeyedTable
from tallyhouse.storage.scratch import create_scratch_folder


class CategoryNameStore:
    """The category lookup table in ``folder``, with its edit history and quarantined lines."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        name_schema = "category_id string, category_name string"
        # File paths can be reused, so the line's content is part of the key.
        line_key = ["file_path", "line_no"]
        merge_rules = {"landed_at": F.max}
        self.lookup = KeyedTable(
            spark,
            f"{folder}/lookup",
            f"{name_schema}, old_name string, n_edits bigint",
            ["category_id"],
        )
        self.edits = KeyedTable(
            spark,
            f"{folder}/edits",
            f"{ARRIVAL_SCHEMA}, {name_schema}",
            ["category_id", "category_name", *line_key],
            merge_rules,
        )
        self.quarantine = KeyedTable(
            spark,
            f"{folder}/quarantine",
            f"source string, {LINE_SCHEMA}, reason string",
            ["source", *line_key, "line"],
            merge_rules,
        )

    def store_list(self, lines: DataFrame) -> None:
        """Upsert a master list as the ``old_name`` values. Existing edits still take precedence."""
        self._set_aside(lines, "list")
        names = deduplicate_by_key(
            CATEGORY_LAYOUT.accepted(lines), "category_id", "category_name"
        )
        old_names = names.withColumnRenamed("category_name", "old_name")
        self.lookup.upsert(_apply_name_edits(old_names, self._edits_of(old_names)))

    def apply_edits(self, lines: DataFrame) -> None:
        """Rename and add categories. Replaying previously applied edit lines has no effect."""
        self._set_aside(lines, "edits")
        edits = CATEGORY_LAYOUT.accepted(lines)
        self.edits.upsert(edits)
        affected_ids = edits.select("category_id").distinct()
        old_names = self.lookup.read(affected_ids).select("category_id", "old_name")
        self.lookup.upsert(_apply_name_edits(old_names, self._edits_of(affected_ids)))

    def read(self) -> DataFrame:
        """Return the lookup table with each id's ``outcome``: ``added``, ``renamed`` or ``kept``."""
        outcome = (
            when(col("old_name").isNull(), "added")
            .when(col("old_name") == col("category_name"), "kept")
            .otherwise("renamed")
        )
        return self.lookup.read().withColumn("outcome", outcome)

    def _edits_of(self, ids: DataFrame) -> DataFrame:
        """Return the latest edited name and the edit count for each given id that has edits."""
        return (
            self.edits.read(ids)
            .groupBy("category_id")
            .agg(
                max_by("category_name", struct(*ARRIVAL_ORDER)).alias("edited_name"),
                count("*").alias("n_edits"),
            )
        )

    def _set_aside(self, lines: DataFrame, source: str) -> None:
        self.quarantine.upsert(
            CATEGORY_LAYOUT.rejected(lines).withColumn("source", lit(source))
        )


def _apply_name_edits(old_names: DataFrame, edits: DataFrame) -> DataFrame:
    joined = old_names.join(edits, "category_id", "full").fillna(0, ["n_edits"])
    return joined.withColumn("category_name", coalesce("edited_name", "old_name"))


def apply_book_load(books: DataFrame, folder: str) -> None:
    """Upsert book records into the stored catalog without reading its existing rows.

    Records without a book id are dropped.
    """
    listings = books.filter(col("book_id") != "").select(
        "book_id",
        struct(*ARRIVAL_ORDER, "title", "category_id").alias("listing"),
        day_of("landed_at").alias("first_day"),
    )
    catalog = _catalog_table(books.sparkSession, folder)
    agg_exprs = (
        agg_func(name).alias(name) for name, agg_func in catalog.combine.items()
    )
    catalog.upsert(listings.groupBy("book_id").agg(*agg_exprs))


def read_book_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per book with its latest title and category, and first and last listing day."""
    catalog = _catalog_table(spark, folder).read()
    last_day = day_of("listing.landed_at").alias("last_day")
    return catalog.select(
        "book_id", "listing.title", "listing.category_id", "first_day", last_day
    )


def _catalog_table(spark: SparkSession, folder: str) -> KeyedTable:
    listing_type = f"struct<{ARRIVAL_SCHEMA}, title string, category_id string>"
    schema = f"book_id string, listing {listing_type}, first_day date"
    return KeyedTable(
        spark, folder, schema, ["book_id"], {"listing": F.max, "first_day": F.min}
    )


def query_upsert_category_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored category lookup after applying all renames and additions."""
    store = CategoryNameStore(spark, create_scratch_folder(spark, "category-names"))
    store.store_list(read_lines(spark, data_dir, "category_lines"))
    store.apply_edits(read_lines(spark, data_dir, "category_edit_lines"))
    return store.read()


def query_upsert_book_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the catalog incrementally by landing month and return the latest row per book."""
    folder = create_scratch_folder(spark, "book-catalog")
    with as_monthly_loads(read_lines(spark, data_dir, "book_lines")) as loads:
        for load in loads.values():
            apply_book_load(parse_books(read_line_table(spark, load)), folder)
    return read_book_catalog(spark, folder)


CATEGORY_NAMES_SQL = f"""
WITH {CATEGORY_NAMES_CTE},
edits AS (
    SELECT f[1] AS category_id, last(f[2] ORDER BY landed_at, file_path, line_no) AS edited_name,
           count(*) AS n_edits
    FROM {CATEGORY_EDIT_FIELDS} WHERE len(f) >= 2 GROUP BY 1)
SELECT category_id, coalesce(edited_name, old_name) AS category_name, old_name,
       coalesce(n_edits, 0) AS n_edits,
       CASE WHEN old_name IS NULL THEN 'added' WHEN edited_name <> old_name THEN 'renamed'
            ELSE 'kept' END AS outcome
FROM names AS listed(category_id, old_name) FULL JOIN edits USING (category_id)"""

BOOK_CATALOG_SQL = f"""
WITH {BOOKS_CTE}
SELECT book_id, last(title ORDER BY landed_at, file_path, line_no) AS title,
       last(category_id ORDER BY landed_at, file_path, line_no) AS category_id,
       min(landed_at)::DATE AS first_day, max(landed_at)::DATE AS last_day
FROM books WHERE book_id <> '' GROUP BY book_id"""
