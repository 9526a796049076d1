"""Merge, sort and audit stored ``seller TAB count`` reports whose source invoices are unavailable."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    lag,
    lit,
    replace,
    right,
    shiftright,
    xxhash64,
)

from tallyhouse.operators.ordering import CountOrder
from tallyhouse.operators.positions import with_position
from tallyhouse.operators.rows import format_row
from tallyhouse.sources.records import classify_counts, parse_counts
from tallyhouse.sources.records_sql import STORED_COUNTS_CTE
from tallyhouse.sources.sinks import replace_table, sink_overwrite, write_per_group
from tallyhouse.sources.tables import read_lines, read_stored_counts
from tallyhouse.storage.overlap import require_no_input_overlap
from tallyhouse.storage.scratch import materialize, create_scratch_folder

# A file's sort order is checked in chunks of at most 2**16 lines or sub-chunks.
_CHUNK_BITS = 16
_ORDER_FLAGS = ("by_code", "by_count_desc", "by_count_asc")


def merged_counts(counts: DataFrame) -> DataFrame:
    """Return each seller's exact ``total`` across reports and its number of reports, ``n_files``.

    ``cnt`` is the total cast to bigint, or null if it overflows 64 bits.
    """
    per_file = counts.groupBy("seller_code", "file_path").agg(
        F.sum(col("cnt").cast("decimal(38,0)")).alias("total")
    )
    return per_file.groupBy("seller_code").agg(
        F.sum("total").try_cast("bigint").alias("cnt"),
        count("*").alias("n_files"),
        F.sum("total").alias("total"),
    )


def write_merged_counts(
    lines: DataFrame, output: str, quarantine_path: str, overflow_path: str
) -> DataFrame:
    """Overwrite ``output`` with a report of the totals, which can be merged again, and return them.

    Lines without a valid count overwrite the table at ``quarantine_path``. Sellers whose total
    overflows bigint are excluded from the report and overwrite the table at ``overflow_path``.
    """
    require_no_input_overlap(lines, output, quarantine_path, overflow_path)
    invalid_lines = classify_counts(lines).filter(col("status") != "ok")
    replace_table(
        invalid_lines.select(*lines.columns, col("status").alias("reason")),
        quarantine_path,
    )
    totals = materialize(merged_counts(parse_counts(lines, on_bad="drop")), "totals")
    fits_bigint = col("cnt").isNotNull()
    replace_table(
        totals.filter(~fits_bigint).select("seller_code", "total"), overflow_path
    )
    order = CountOrder.KEY.of("seller_code")
    sink_overwrite(
        totals.filter(fits_bigint), output, order, columns=["seller_code", "cnt"]
    )
    return totals.drop("total")


def sort_per_file(counts: DataFrame) -> DataFrame:
    """Add ``pos``, each line's position within its file after a stable sort by ascending count."""
    lines = counts.select("file_path", "line_no", "seller_code", "cnt")
    return with_position(lines, ["cnt", "line_no"], within=["file_path"])


def write_sorted_per_file(counts: DataFrame, output: str) -> DataFrame:
    """Overwrite ``output`` with one sorted file per report, and return the sorted lines.

    Each file is written to a ``report=<name>`` folder. Sorting is distributed across tasks, even
    within a single large report.
    """
    require_no_input_overlap(counts, output)
    ranked = sort_per_file(counts)
    lines = format_row(ranked, ["seller_code", "cnt"]).withColumn(
        "report", _folder_name()
    )
    write_per_group(lines, output, ["report"])
    return ranked


def audit_count_files(lines: DataFrame) -> DataFrame:
    """Count each report's valid lines, invalid lines and duplicate codes, and check its sort order.

    ``by_code``, ``by_count_desc`` and ``by_count_asc`` consider only valid lines, and are all
    true for a report with fewer than two valid lines.
    """
    classified = classify_counts(lines)
    is_valid = col("status") == "ok"
    per_code = classified.groupBy("file_path", "seller_code").agg(
        count_if(is_valid).alias("n_valid"), count_if(~is_valid).alias("n_invalid")
    )
    file_stats = per_code.groupBy("file_path").agg(
        F.sum("n_valid").alias("n_valid"),
        F.sum("n_invalid").alias("n_invalid"),
        count_if(col("n_valid") > 1).alias("n_repeated_codes"),
    )
    order_flags = _detect_sort_orders(classified.filter(is_valid))
    return file_stats.join(order_flags, "file_path", "left").fillna(True)


def _detect_sort_orders(counts: DataFrame) -> DataFrame:
    """Compute each file's sort order flags without processing a whole file in a single task.

    Lines are grouped into chunks by the high bits of their line numbers, and chunks are merged
    hierarchically up to the file level. This bounds window partition size for any line numbering.
    """
    chunks = counts.select(
        "file_path",
        col("line_no").alias("place"),
        *(col("seller_code").alias(bound) for bound in ("least_code", "greatest_code")),
        *(col("cnt").alias(bound) for bound in ("least_cnt", "greatest_cnt")),
        *(lit(True).alias(flag) for flag in _ORDER_FLAGS),
    )
    for _ in range(64 // _CHUNK_BITS - 1):
        with_parent = chunks.withColumn("stretch", shiftright("place", _CHUNK_BITS))
        chunks = _merge_order_flags(
            with_parent, "file_path", "stretch"
        ).withColumnRenamed("stretch", "place")
    return _merge_order_flags(chunks, "file_path").select("file_path", *_ORDER_FLAGS)


def _merge_order_flags(chunks: DataFrame, *group_cols: str) -> DataFrame:
    """Merge chunk flags and bounds; a group is sorted if all chunks and boundaries are in order."""

    def lag_value(name: str) -> Column:
        return lag(name).over(Window.partitionBy(*group_cols).orderBy("place"))

    boundary_checks = {
        "by_code": lag_value("greatest_code") <= col("least_code"),
        "by_count_desc": lag_value("least_cnt") >= col("greatest_cnt"),
        "by_count_asc": lag_value("greatest_cnt") <= col("least_cnt"),
    }
    checked = chunks.withColumns(
        {
            flag: col(flag) & coalesce(is_ordered, lit(True))
            for flag, is_ordered in boundary_checks.items()
        }
    )
    return checked.groupBy(*group_cols).agg(
        *(F.min(bound).alias(bound) for bound in ("least_code", "least_cnt")),
        *(F.max(bound).alias(bound) for bound in ("greatest_code", "greatest_cnt")),
        *(bool_and(flag).alias(flag) for flag in _ORDER_FLAGS),
    )


def _folder_name() -> Column:
    """Build a folder name from a path suffix that fits file system limits and the full path's hash."""
    suffix = replace(right("file_path", lit(50)), lit("/"), lit("_"))
    return concat_ws("-", suffix, F.hex(xxhash64("file_path")))


def query_merge_stored_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the stored reports of all months and sites into one total per seller."""
    folder = create_scratch_folder(spark, "merged-counts")
    lines = read_lines(spark, data_dir, "count_lines")
    outputs = (f"{folder}/{name}" for name in ("report", "quarantine", "oversized"))
    return write_merged_counts(lines, *outputs)


def query_sort_counts_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort each stored report independently by ascending count."""
    counts = read_stored_counts(spark, data_dir)
    return write_sorted_per_file(counts, create_scratch_folder(spark, "sorted-counts"))


def query_count_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each stored report for invalid lines, duplicate codes and sort order."""
    return audit_count_files(read_lines(spark, data_dir, "count_lines"))


MERGED_COUNTS_SQL = f"""
WITH {STORED_COUNTS_CTE}
SELECT seller_code, try_cast(sum(cnt) AS BIGINT) AS cnt, count(DISTINCT file_path) AS n_files
FROM stored_counts GROUP BY seller_code"""

SORTED_PER_FILE_SQL = f"""
WITH {STORED_COUNTS_CTE}
SELECT file_path, line_no, seller_code, cnt,
       row_number() OVER (PARTITION BY file_path ORDER BY cnt, line_no) AS pos
FROM stored_counts"""

COUNT_FILE_AUDIT_SQL = f"""
WITH {STORED_COUNTS_CTE},
steps AS (
    SELECT *, cnt IS NOT NULL AS valid, lag(seller_code) OVER earlier AS code_before,
           lag(cnt) OVER earlier AS cnt_before,
           count(cnt) OVER (PARTITION BY file_path, seller_code) AS code_lines
    FROM count_rows WINDOW earlier AS (PARTITION BY file_path, cnt IS NULL ORDER BY line_no))
SELECT file_path, count(cnt) AS n_valid, count(*) - count(cnt) AS n_invalid,
       count(DISTINCT seller_code) FILTER (code_lines > 1) AS n_repeated_codes,
       count(*) FILTER (valid AND seller_code < code_before) = 0 AS by_code,
       count(*) FILTER (cnt > cnt_before) = 0 AS by_count_desc,
       count(*) FILTER (cnt < cnt_before) = 0 AS by_count_asc
FROM steps GROUP BY file_path"""
