"""Count books per category and join the category names, in two stages that can run separately.

The first stage writes the counts as text. The second reads them together with the category list
and distinguishes the two by a path marker, so it also accepts count files from other systems.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.functions.delimited import TAB
from tallyhouse.operators.aggregates import count_by_key, merge_counts
from tallyhouse.operators.lookup import lookup_left_join
from tallyhouse.operators.rows import (
    parse_count,
    project_fields,
    split_fields,
    tag_by_path,
)
from tallyhouse.plans.category_reports import LARGEST_FIRST
from tallyhouse.plans.loads import COUNT_FILE_MARKER
from tallyhouse.sources.archive import as_text_folder
from tallyhouse.sources.records import parse_categories
from tallyhouse.sources.records_sql import CATEGORY_COUNTS_CTE, CATEGORY_NAMES_CTE
from tallyhouse.sources.sinks import write_lossless_text, sink_overwrite
from tallyhouse.sources.tables import read_categories, read_lines
from tallyhouse.sources.text import Paths, as_list, scan_books, scan_lines, scan_report
from tallyhouse.storage.overlap import require_disjoint_paths
from tallyhouse.storage.scratch import create_scratch_folder, temporary_folder
from tallyhouse.storage.unfinished import mark_unfinished, require_finished


def count_and_name(
    spark: SparkSession,
    input_paths: Paths,
    categories: str,
    counts_dir: str,
    output_path: str,
    mark: str = COUNT_FILE_MARKER,
) -> None:
    """Write ``id TAB count`` per category to ``counts_dir``, then run :func:`write_named_counts`.

    Count files go into a subdirectory named ``mark`` unless their path already contains it.
    Existing counts and reports are marked as unfinished until the run succeeds.
    """
    require_disjoint_paths(
        spark, [*as_list(input_paths), categories], [counts_dir, output_path]
    )
    mark_unfinished(spark, counts_dir, output_path)
    category_counts = count_by_key(scan_books(spark, input_paths), "category_id")
    subdir = None if mark in f"{counts_dir}/part-" else mark
    write_lossless_text(category_counts, counts_dir, subdir)
    write_named_counts(spark, counts_dir, categories, output_path, mark)


def write_named_counts(
    spark: SparkSession,
    count_paths: Paths,
    categories: str,
    output_path: str,
    mark: str = COUNT_FILE_MARKER,
) -> None:
    """Overwrite ``output_path`` with ``id TAB count TAB name`` lines.

    An input line is read as a count if its file path contains ``mark``, and as a name otherwise.
    Counts are summed per id, and a missing name is written as ``null``. Output is sorted by count,
    then id, both descending. A line with too few fields fails the job.
    """
    input_paths = [*as_list(count_paths), categories]
    require_disjoint_paths(spark, input_paths, [output_path])
    mark_unfinished(spark, output_path)
    require_finished(spark, *as_list(count_paths))
    lines = tag_by_path(
        parse_categories(scan_lines(spark, input_paths)), mark, "counts", "names"
    )
    names = lines.filter(col("side") == "names")
    # Force validation so a malformed category list fails the job even if no name is looked up.
    names.count()
    raw_counts = lines.filter(col("side") == "counts").withColumnRenamed(
        "category_name", "cnt"
    )
    totals = merge_counts(parse_count(raw_counts, "cnt"), "category_id")
    named_counts = lookup_left_join(totals, names, "category_id", "category_name")
    sink_overwrite(named_counts, output_path, LARGEST_FIRST.of("category_id"))


def query_name_stored_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report of all category counts and names, and read it back as one row per line."""
    report_path = create_scratch_folder(spark, "named-counts")
    with (
        as_text_folder(read_lines(spark, data_dir, "book_lines")) as books_dir,
        as_text_folder(read_lines(spark, data_dir, "category_lines")) as categories_dir,
        temporary_folder(spark, "counts") as counts_dir,
    ):
        count_and_name(
            spark,
            books_dir,
            categories_dir,
            counts_dir,
            report_path,
            mark=counts_dir.rpartition("/")[2],
        )
    fields = split_fields(scan_report(spark, report_path), TAB).withColumnRenamed(
        "line", "report_line"
    )
    rows = project_fields(
        fields, {"category_id": 0, "cnt": 1}, keep=["pos", "report_line"]
    )
    # Join the names again because the text report cannot distinguish a missing name from "null".
    names = read_categories(spark, data_dir)
    named_counts = lookup_left_join(
        parse_count(rows, "cnt"), names, "category_id", "category_name"
    )
    return named_counts.select(
        "category_id", "cnt", "category_name", "pos", "report_line"
    )


NAMED_COUNTS_SQL = f"""
WITH {CATEGORY_COUNTS_CTE}, {CATEGORY_NAMES_CTE}
SELECT category_id, cnt, category_name,
       row_number() OVER (ORDER BY cnt DESC, category_id DESC) AS pos,
       concat_ws(chr(9), category_id, cnt, coalesce(category_name, 'null')) AS report_line
FROM category_counts LEFT JOIN names USING (category_id)"""
