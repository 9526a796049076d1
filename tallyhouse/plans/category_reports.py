"""Reports of the top book categories by record count, with their names.

Category ids are opaque strings. Ties are broken by descending id, so the greater ids are kept
at the cutoff. A missing or duplicate name never removes or adds a category.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.functions.delimited import TAB
from tallyhouse.operators.aggregates import count_by_key
from tallyhouse.operators.leaders import DEFAULT_K, top_k
from tallyhouse.operators.lookup import lookup_left_join
from tallyhouse.operators.ordering import CountOrder
from tallyhouse.operators.rows import parse_count, project_fields, split_fields
from tallyhouse.sources.archive import as_text_folder
from tallyhouse.sources.records_sql import CATEGORY_COUNTS_CTE, CATEGORY_NAMES_CTE
from tallyhouse.sources.sinks import sink_overwrite
from tallyhouse.sources.tables import read_categories, read_lines
from tallyhouse.sources.text import (
    Paths,
    as_list,
    scan_books,
    scan_categories,
    scan_short_report,
)
from tallyhouse.storage.overlap import require_disjoint_paths
from tallyhouse.storage.scratch import create_scratch_folder, temporary_folder
from tallyhouse.storage.unfinished import mark_unfinished

LARGEST_FIRST = CountOrder.COUNT_DESC_KEY_DESC


def top_categories(books: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Return ``category_id`` and ``cnt`` for the top ``k`` categories, by descending count."""
    return top_k(count_by_key(books, "category_id"), "category_id", k=k)


def top_categories_named(
    books: DataFrame, categories: DataFrame, k: int = DEFAULT_K
) -> DataFrame:
    """Return the top ``k`` categories with ``category_name``, sorted by descending count."""
    return join_category_names(top_categories(books, k), categories)


def top_categories_by_id(
    books: DataFrame, categories: DataFrame, k: int = DEFAULT_K
) -> DataFrame:
    """Return the top ``k`` categories with ``category_name``, sorted by id."""
    return join_category_names(top_categories(books, k), categories, CountOrder.KEY)


def join_category_names(
    top_counts: DataFrame, categories: DataFrame, order: CountOrder = LARGEST_FIRST
) -> DataFrame:
    """Add ``category_name`` to a top-k result, null for unlisted ids, and sort by ``order``."""
    enriched = lookup_left_join(
        top_counts, categories, "category_id", "category_name", small_left=True
    )
    return enriched.orderBy(order.of("category_id"))


def write_top_categories(
    spark: SparkSession, inputs: Paths, output: str, k: int = DEFAULT_K
) -> None:
    """Overwrite ``output`` with a single file of the top ``k`` categories as ``id TAB count``."""
    require_disjoint_paths(spark, as_list(inputs), [output])
    mark_unfinished(spark, output)
    top_counts = top_categories(scan_books(spark, inputs), k)
    sink_overwrite(
        top_counts, output, LARGEST_FIRST.of("category_id"), single_file=True
    )


def write_named_top_categories(
    spark: SparkSession,
    inputs: Paths,
    categories: str,
    intermediate: str,
    output: str,
    order: CountOrder = LARGEST_FIRST,
    k: int = DEFAULT_K,
) -> None:
    """Stage the top ``k`` categories in ``intermediate``, then write them with names to ``output``.

    The report is a single file of ``id TAB count TAB name`` lines, with ``null`` for a missing
    name. If counting fails or a category line has too few fields, no report is written and any
    previous output in the two folders is marked as unfinished.
    """
    require_disjoint_paths(
        spark, [*as_list(inputs), categories], [intermediate, output]
    )
    mark_unfinished(spark, intermediate, output)
    names = scan_categories(spark, categories, on_bad="fail")
    # Fail fast on a malformed list before the expensive aggregation, even if no name is needed.
    names.count()
    write_top_categories(spark, inputs, intermediate, k)
    top_counts = read_category_report(spark, intermediate).select("category_id", "cnt")
    report = join_category_names(top_counts, names, order)
    sink_overwrite(report, output, order.of("category_id"), single_file=True)


def read_category_report(spark: SparkSession, folder: str) -> DataFrame:
    """Read a report as ``category_id``, ``cnt``, ``pos`` (line number) and ``report_line``."""
    fields = split_fields(scan_short_report(spark, folder), TAB)
    rows = project_fields(fields, {"category_id": 0, "cnt": 1}, keep=["pos", "line"])
    return parse_count(rows, "cnt").select(
        "category_id", "cnt", "pos", col("line").alias("report_line")
    )


def query_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back the top ten categories by record count."""
    output = create_scratch_folder(spark, "top-categories")
    with as_text_folder(read_lines(spark, data_dir, "book_lines")) as books_dir:
        write_top_categories(spark, books_dir, output)
    return read_category_report(spark, output).drop("report_line")


def query_top_categories_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back the top ten categories with names, sorted by descending count."""
    return _named_report_from_archive(spark, data_dir, LARGEST_FIRST)


def query_top_categories_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back the top ten categories with names, sorted by id."""
    return _named_report_from_archive(spark, data_dir, CountOrder.KEY)


def _named_report_from_archive(
    spark: SparkSession, data_dir: str, order: CountOrder
) -> DataFrame:
    report_dir = create_scratch_folder(spark, "category-report")
    with (
        temporary_folder(spark, "top-categories") as staging_dir,
        as_text_folder(read_lines(spark, data_dir, "book_lines")) as books_dir,
        as_text_folder(read_lines(spark, data_dir, "category_lines")) as categories_dir,
    ):
        write_named_top_categories(
            spark, books_dir, categories_dir, staging_dir, report_dir, order
        )
    # Look up names again: the text report cannot distinguish a missing name from a literal "null".
    report = read_category_report(spark, report_dir)
    names = read_categories(spark, data_dir)
    enriched = lookup_left_join(report, names, "category_id", "category_name")
    return enriched.select("category_id", "cnt", "category_name", "pos", "report_line")


_TOP_CATEGORIES_CTE = f"""{CATEGORY_COUNTS_CTE},
leaders AS (SELECT * FROM category_counts ORDER BY cnt DESC, category_id DESC LIMIT 10)"""

_REPORT_LINE_EXPR = (
    "concat_ws(chr(9), category_id, cnt, coalesce(category_name, 'null'))"
)

TOP_CATEGORIES_SQL = f"""
WITH {_TOP_CATEGORIES_CTE}
SELECT category_id, cnt, row_number() OVER (ORDER BY cnt DESC, category_id DESC) AS pos
FROM leaders"""

TOP_CATEGORIES_NAMED_SQL = f"""
WITH {_TOP_CATEGORIES_CTE}, {CATEGORY_NAMES_CTE}
SELECT category_id, cnt, category_name,
       row_number() OVER (ORDER BY cnt DESC, category_id DESC) AS pos, {_REPORT_LINE_EXPR} AS report_line
FROM leaders LEFT JOIN names USING (category_id)"""

TOP_CATEGORIES_BY_ID_SQL = f"""
WITH {_TOP_CATEGORIES_CTE}, {CATEGORY_NAMES_CTE}
SELECT category_id, cnt, category_name,
       row_number() OVER (ORDER BY category_id) AS pos, {_REPORT_LINE_EXPR} AS report_line
FROM leaders LEFT JOIN names USING (category_id)"""
