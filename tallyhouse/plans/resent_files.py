"""Detect duplicate files that were resent under another path and inflate every count.

Two files are duplicates if they contain the same lines with the same frequencies, in any order.
Malformed lines are included, and an unreadable line is treated as empty. The original is the
file that landed first, with ties broken by the smallest path.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    floor,
    get,
    lag,
    md5,
    posexplode,
    sort_array,
    struct,
    trim,
    unhex,
    xxhash64,
)

from tallyhouse.operators.aggregates import count_by_key
from tallyhouse.operators.lookup import BROADCAST_BYTES, lookup_skewed
from tallyhouse.operators.positions import with_position
from tallyhouse.operators.rows import union_inputs
from tallyhouse.sources.tables import read_lines
from tallyhouse.storage.scratch import materialize, temporary_tables

# The files containing a line are sorted in chunks of this many file numbers.
_STRETCH_FILES = 4096


def resent_files(
    lines: DataFrame,
    line_hash: Callable[[str], Column] = xxhash64,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return one row per resent file, with ``original_path`` and ``n_lines``.

    Files are grouped by an order-independent checksum, the sum of ``line_hash``. Each candidate
    is then compared line by line with only the first file of its group, avoiding an all-pairs
    comparison. Files that turn out to be checksum collisions are regrouped and compared again,
    so the result is exact for any hash function.
    """
    normalized_lines = lines.fillna("", ["line"])
    files = normalized_lines.groupBy("file_path").agg(
        count("*").alias("n_lines"),
        F.sum(line_hash("line").cast("decimal(38,0)")).alias("checksum"),
        F.min("landed_at").alias("first_landed"),
    )
    with temporary_tables() as store:
        unresolved, duplicates = store(files, "files"), []
        while not duplicates or not unresolved.isEmpty():
            candidates = store(_find_candidate_duplicates(unresolved), "suspects")
            lines_to_compare = select_lines_to_compare(
                candidates, normalized_lines, broadcast_bytes
            )
            unresolved = store(
                _find_mismatched_files(candidates, lines_to_compare), "files"
            )
            duplicates.append(candidates.join(unresolved, "file_path", "left_anti"))
        resent = union_inputs(*duplicates).select(
            "file_path", "original_path", "n_lines"
        )
        return materialize(resent, "resent-files")


def select_lines_to_compare(
    candidates: DataFrame, lines: DataFrame, broadcast_bytes: int
) -> DataFrame:
    """Return the lines of candidate duplicates and their originals, with ``original_path``.

    If there are too many candidates to broadcast, each file's lines are distributed across tasks.
    """
    exploded_path = explode(array("file_path", "original_path")).alias("file_path")
    original_lookup = candidates.select(exploded_path, "original_path")
    key, value = "file_path", "original_path"
    joined = lookup_skewed(
        lines, original_lookup, key, value, ["line_no"], broadcast_bytes
    )
    return joined.filter(col(value).isNotNull())


def overlapping_files(lines: DataFrame, min_share: float = 0.5) -> DataFrame:
    """Find files that largely duplicate an earlier one, such as a truncated redelivery.

    A file's candidate sources are the earliest and the most recent preceding file containing each
    of its lines. The file is returned with every such ``source_path`` whose overlap, ``n_shared``,
    is at least ``min_share`` of the file's ``n_distinct`` non-blank lines. Even a very common line
    yields at most two sources per file, not all pairs. Lines are compared by 128-bit digest.
    """
    landing_times = lines.groupBy("file_path").agg(
        F.min("landed_at").alias("first_landed")
    )
    with temporary_tables() as store:
        arrival_order = ["first_landed", "file_path"]
        files = with_position(landing_times, arrival_order, name="file").select(
            "file", "file_path"
        )
        digests = lines.filter(trim("line") != "").withColumn(
            "line", unhex(md5("line"))
        )
        numbered = lookup_skewed(
            digests, files, "file_path", "file", row_id=["line_no"]
        )
        file_lines = store(
            _with_first_and_previous_file(numbered.select("line", "file").distinct()),
            "lines",
        )

        pairs = store(_find_candidate_sources(file_lines, min_share), "sources")
        # Both sides are materialized, so adaptive execution can split a large file's skewed partition.
        candidate_lines = file_lines.join(pairs, "file").filter(
            expr("source BETWEEN first AND previous")
        )
        source_lines = file_lines.select("line", col("file").alias("source"))
        shared_counts = (
            candidate_lines.join(source_lines, ["line", "source"], "left_semi")
            .groupBy(*pairs.columns)
            .count()
        )

        overlaps = shared_counts.filter(col("count") >= min_share * col("n_distinct"))
        with_paths = overlaps.join(files, "file").join(
            files.toDF("source", "source_path"), "source"
        )
        columns = (
            "file_path",
            "source_path",
            col("count").alias("n_shared"),
            "n_distinct",
        )
        return materialize(with_paths.select(*columns), "overlapping-files")


def _with_first_and_previous_file(file_lines: DataFrame) -> DataFrame:
    """Add the ``first`` file containing each line and the ``previous`` one before the current file.

    To bound partition size, the window runs over one summary row per chunk of files.
    """
    grouped = file_lines.groupBy(
        "line", floor(col("file") / _STRETCH_FILES).alias("stretch")
    )
    chunks = grouped.agg(sort_array(collect_list("file")).alias("files"))
    chunk_window = Window.partitionBy("line").orderBy("stretch")
    boundaries = chunks.select(
        "line",
        "stretch",
        array_min("files").alias("least"),
        array_max("files").alias("last"),
    ).select(
        "line",
        "stretch",
        F.min("least").over(chunk_window).alias("first"),
        lag("last").over(chunk_window).alias("before"),
    )
    exploded_files = posexplode("files").alias("place", "file")
    previous = coalesce(get("files", col("place") - 1), "before").alias("previous")
    joined = chunks.join(boundaries, ["line", "stretch"])
    return joined.select("*", exploded_files).select("line", "file", "first", previous)


def _find_candidate_sources(file_lines: DataFrame, min_share: float) -> DataFrame:
    """Return the (``file``, ``source``) pairs that could reach ``min_share``, with ``n_distinct``.

    The overlap is bounded by the lines for which the source is ``first`` or ``previous``, plus
    the lines that appear in multiple earlier files.
    """
    file_stats = file_lines.groupBy("file").agg(
        count("*").alias("n_distinct"),
        count_if(col("first") < col("previous")).alias("n_unsure"),
    )
    source = explode(array_distinct(array("first", "previous"))).alias("source")
    line_sources = file_lines.filter(col("previous").isNotNull()).select("file", source)
    pairs = count_by_key(line_sources, "file", "source").join(file_stats, "file")
    candidates = pairs.filter(
        col("cnt") + col("n_unsure") >= min_share * col("n_distinct")
    )
    return candidates.select("file", "source", "n_distinct")


def _find_candidate_duplicates(files: DataFrame) -> DataFrame:
    """Return files matching an earlier file's line count and checksum, with the earliest's path."""
    fingerprinted = files.withColumn(
        "fingerprint", concat_ws(":", "n_lines", "checksum")
    )
    earliest_path = F.min(struct("first_landed", "file_path"))["file_path"]
    groups = fingerprinted.groupBy("fingerprint")
    originals = groups.agg(
        earliest_path.alias("original_path"), count("*").alias("n")
    ).filter("n > 1")
    matched = lookup_skewed(
        fingerprinted, originals, "fingerprint", "original_path", ["file_path"]
    )
    return matched.filter(col("file_path") != col("original_path"))


def _find_mismatched_files(
    candidates: DataFrame, lines_to_compare: DataFrame
) -> DataFrame:
    """Return the candidates whose line frequencies differ from those of their presumed original.

    Both files have the same line count, so an anti join in one direction is sufficient.
    """
    line_counts = count_by_key(lines_to_compare, "original_path", "file_path", "line")
    is_original = col("file_path") == col("original_path")
    differences = line_counts.filter(~is_original).join(
        line_counts.filter(is_original), ["original_path", "line", "cnt"], "left_anti"
    )
    mismatched_paths = differences.select("file_path").distinct()
    return candidates.join(mismatched_paths, "file_path").drop("original_path")


def query_resent_invoice_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoice files that fully duplicate an earlier delivery."""
    return resent_files(read_lines(spark, data_dir, "invoice_lines"))


def query_overlapping_invoice_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoice files that share at least half their distinct lines with an earlier file.

    Only the earliest and the most recent preceding file containing each line are considered.
    """
    return overlapping_files(read_lines(spark, data_dir, "invoice_lines"))


RESENT_FILES_SQL = """
WITH files AS (
    SELECT file_path, min(landed_at) AS landed_at, count(*) AS n_lines,
           list_sort(list(coalesce(line, ''))) AS content
    FROM invoice_lines GROUP BY file_path)
SELECT file_path,
       first_value(file_path) OVER (PARTITION BY content ORDER BY landed_at, file_path)
           AS original_path,
       n_lines
FROM files QUALIFY file_path <> original_path"""

OVERLAPPING_FILES_SQL = """
WITH holdings AS (
    SELECT DISTINCT file_path, line, min(landed_at) OVER (PARTITION BY file_path) AS first_landed
    FROM invoice_lines QUALIFY trim(line, ' ') <> ''),
holders AS (
    SELECT file_path, line, count(*) OVER (PARTITION BY file_path) AS n_distinct,
           [first_value(file_path) OVER arrival, lag(file_path) OVER arrival] AS sources
    FROM holdings WINDOW arrival AS (PARTITION BY line ORDER BY first_landed, file_path)),
pairs AS (SELECT DISTINCT file_path, unnest(sources) AS source_path FROM holders)
SELECT file_path, source_path, count(*) AS n_shared, n_distinct
FROM pairs JOIN holders USING (file_path)
JOIN (SELECT file_path AS source_path, line FROM holdings) USING (source_path, line)
WHERE source_path <> file_path
GROUP BY file_path, source_path, n_distinct HAVING 2 * n_shared >= n_distinct"""
