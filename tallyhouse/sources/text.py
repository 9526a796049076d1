"""Readers for folders of text files.

LF, CRLF and CR are line terminators, and compression is inferred from the file extension.
Folders are read recursively, skipping files and folders whose names start with ``_`` or ``.``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
    when,
)

from tallyhouse.functions.delimited import BYTE_ORDER_MARK
from tallyhouse.functions.periods import to_utc_timestamp_ntz
from tallyhouse.operators.positions import with_position_by_block
from tallyhouse.operators.rows import OnBad, union_inputs
from tallyhouse.sources.records import (
    parse_books,
    parse_categories,
    parse_counts,
    parse_invoices,
)
from tallyhouse.storage.scratch import Store, materialize
from tallyhouse.storage.unfinished import require_finished

Paths = str | Sequence[str]

_SPLIT_COLUMNS = ["file_name", "file_block_start"]
_MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"


def as_list(paths: Paths) -> list[str]:
    """Normalize one or more paths to a list."""
    return [paths] if isinstance(paths, str) else list(paths)


def scan_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read one row per ``line`` with source file metadata, keeping blank and duplicate lines.

    ``file_path`` is a URI and ``split_start`` is the byte offset of the input split.
    ``landed_at`` is the file's modification time in UTC.
    """
    # Without the glob filter, Spark reads hidden files with "=" in their name as partitions.
    raw_df = spark.read.text(
        as_list(paths), recursiveFileLookup=True, pathGlobFilter="[!_.]*"
    )
    return raw_df.select(
        col("_metadata.file_path").alias("file_path"),
        col("_metadata.file_block_start").alias("split_start"),
        to_utc_timestamp_ntz(col("_metadata.file_modification_time")).alias(
            "landed_at"
        ),
        col("value").alias("line"),
    )


def scan_folders(spark: SparkSession, folders: Mapping[str, Paths]) -> DataFrame:
    """Union the lines of several named folders, adding each name as the ``folder`` column."""
    scans = (
        scan_lines(spark, paths).withColumn("folder", lit(name))
        for name, paths in folders.items()
    )
    return union_inputs(*scans)


def scan_invoices(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read invoices from text files, dropping lines without exactly six fields."""
    return parse_invoices(scan_lines(spark, paths))


def scan_books(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read catalog records from text files, dropping lines with fewer than eleven fields."""
    return parse_books(scan_lines(spark, paths))


def scan_categories(
    spark: SparkSession, paths: Paths, on_bad: OnBad = "fail"
) -> DataFrame:
    """Read (``category_id``, ``category_name``) records from text files."""
    return parse_categories(scan_lines(spark, paths), on_bad).select(
        "category_id", "category_name"
    )


def scan_counts(
    spark: SparkSession, paths: Paths, on_bad: OnBad = "fail", key: str = "seller_code"
) -> DataFrame:
    """Read ``key TAB count`` reports into the columns ``key`` and ``cnt``."""
    counts = parse_counts(scan_lines(spark, paths), on_bad)
    return counts.select(col("seller_code").alias(key), "cnt")


def scan_numbered_lines(
    spark: SparkSession, paths: Paths, store: Store = materialize
) -> DataFrame:
    """Read text files into the line table schema, for jobs that need ``line_no``.

    Lines are numbered from 1 per file, even when it spans multiple splits. The input is
    materialized once in scratch space, so every pass sees the same lines even if the files change.
    """
    lines = scan_lines(spark, paths)
    numbered = with_position_by_block(
        lines, ["split_start"], ["file_path"], "line_no", store
    )
    return numbered.select("file_path", "line_no", "landed_at", "line")


def scan_report(spark: SparkSession, folder: str) -> DataFrame:
    """Read a report written by this library as ``pos`` (1-based across part files) and ``line``.

    Lines are not copied or shuffled: one scan counts the lines per split, and a second applies
    the cumulative offsets. The folder must therefore not change while the result is in use.
    """
    _pin_split_size(spark)
    lines = _read_lines_with_metadata(spark, folder)
    split_stats = lines.groupBy(*_SPLIT_COLUMNS, "file_size").agg(
        count("*").alias("n_lines"),
        F.min("row").alias("first_row"),
        F.sum("n_bytes").alias("n_bytes"),
    )
    offsets = split_stats.select(
        *_SPLIT_COLUMNS,
        "first_row",
        (F.sum("n_lines").over(Window.orderBy(*_SPLIT_COLUMNS)) - col("n_lines")).alias(
            "before"
        ),
        (_is_bom_stripped() & (col("file_block_start") == 0)).alias("lost_mark"),
    )
    pos_in_split = col("row") - col("first_row") + 1
    # Safe to broadcast: there is one offset per split, and the scan plan already lists every split.
    return lines.join(broadcast(offsets), _SPLIT_COLUMNS).select(
        (col("before") + pos_in_split).alias("pos"),
        _restore_bom(col("lost_mark") & (pos_in_split == 1)),
    )


def scan_short_report(spark: SparkSession, folder: str) -> DataFrame:
    """Like :func:`scan_report`, but use one scan and one task, for small top-k reports."""
    pos = row_number().over(Window.orderBy(*_SPLIT_COLUMNS, "row")).cast("bigint")
    lines = _read_lines_with_metadata(spark, folder)
    return lines.select(pos.alias("pos"), _restore_bom(_is_bom_stripped() & (pos == 1)))


def _read_lines_with_metadata(spark: SparkSession, folder: str) -> DataFrame:
    require_finished(spark, folder)
    return spark.read.text(folder).select(
        *(f"_metadata.{name}" for name in (*_SPLIT_COLUMNS, "file_size")),
        col("value").alias("line"),
        (octet_length("value") + 1).alias("n_bytes"),
        monotonically_increasing_id().alias("row"),
    )


def _is_bom_stripped() -> Column:
    """Detect whether Spark stripped a leading BOM, which leaves three bytes unaccounted for."""
    missing_bytes = col("file_size") - F.sum("n_bytes").over(
        Window.partitionBy("file_name")
    )
    return missing_bytes == len(BYTE_ORDER_MARK.encode())


def _restore_bom(is_stripped: Column) -> Column:
    return concat(when(is_stripped, BYTE_ORDER_MARK).otherwise(""), "line").alias(
        "line"
    )


def _pin_split_size(spark: SparkSession) -> None:
    """Pin the session's split size, which otherwise varies with the number of live executors."""
    if spark.conf.get(_MIN_PARTITIONS_SETTING, None) is None:
        spark.conf.set(_MIN_PARTITIONS_SETTING, spark.sparkContext.defaultParallelism)
