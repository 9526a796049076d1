"""Incrementally archive an inbox of text files to a line table, versioning reused file names.

Each run stages its new lines in a hidden folder and commits them with a single rename. The run's
file manifest is written first and takes effect only after that rename::

    table/run-0000000001/part-...parquet
    table/_state/deliveries/run=1/part-...parquet

Concurrent writers to the same table are not supported.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    conv,
    lit,
    sha2,
    struct,
    substring,
    when,
)

from tallyhouse.operators.lookup import lookup_skewed
from tallyhouse.sources.tables import LINE_SCHEMA
from tallyhouse.sources.text import Paths, as_list, scan_numbered_lines
from tallyhouse.storage.filesystem import list_names, make_folder, move
from tallyhouse.storage.overlap import require_disjoint_paths
from tallyhouse.storage.scratch import temporary_tables

_RUN_PREFIX = "run-"
_FILE_VERSION_SCHEMA = "source_path string, version int, digest string, run int"


def archive_text_files(spark: SparkSession, inputs: Paths, table: str) -> None:
    """Append all lines of each file that is new or has changed since it was last archived.

    Each such file becomes the next ``version`` of its ``source_path``, starting at 1. Later
    versions add ``#<version>`` to ``file_path`` to keep (path, line number) unique. Archived lines
    are immutable, and reruns and restarts are idempotent. Empty files are ignored.
    """
    require_disjoint_paths(spark, as_list(inputs), [table])
    manifest_dir = f"{table}/_state/deliveries"
    staging_dir = f"{table}/_state/incoming"
    make_folder(spark, manifest_dir)
    run_dirs = (
        name for name in list_names(spark, table) if name.startswith(_RUN_PREFIX)
    )
    run_id = 1 + max(
        (int(name.removeprefix(_RUN_PREFIX)) for name in run_dirs), default=0
    )
    archived = (
        spark.read.schema(_FILE_VERSION_SCHEMA)
        .parquet(manifest_dir)
        .filter(col("run") < run_id)
    )

    with temporary_tables() as store:
        lines = scan_numbered_lines(spark, inputs, store)
        lines = lines.withColumn("source_path", col("file_path"))
        changed_files = store(_find_changed_files(lines, archived), "deliveries")
        if changed_files.isEmpty():
            return
        changed_files.write.mode("overwrite").parquet(f"{manifest_dir}/run={run_id}")
        versioned = lookup_skewed(
            lines, changed_files, "source_path", "version", row_id=["line_no"]
        )
        suffix = when(col("version") > 1, col("version"))
        versioned = versioned.withColumn(
            "file_path", concat_ws("#", "source_path", suffix)
        )
        versioned.filter(col("version").isNotNull()).write.mode("overwrite").parquet(
            staging_dir
        )
    move(spark, staging_dir, f"{table}/{_RUN_PREFIX}{run_id:010d}")


def read_archive(spark: SparkSession, table: str) -> DataFrame:
    """Read the archived lines with the ``source_path`` and ``version`` of their source file."""
    schema = f"{LINE_SCHEMA}, source_path string, version int"
    return spark.read.schema(schema).parquet(table, recursiveFileLookup=True)


def _find_changed_files(lines: DataFrame, archived: DataFrame) -> DataFrame:
    """Find new or changed files using an additive digest that supports partial aggregation."""
    line_hash = sha2(concat_ws(":", "line_no", "line"), 256)
    hash_parts = (conv(substring(line_hash, start, 16), 16, 10) for start in (1, 17))
    digest = concat_ws(":", *(F.sum(part.cast("decimal(38,0)")) for part in hash_parts))
    files = lines.groupBy("source_path").agg(digest.alias("digest"))
    latest = archived.groupBy("source_path").agg(
        F.max(struct("version", "digest")).alias("last")
    )
    changed = files.join(latest, "source_path", "left").filter(
        "digest IS DISTINCT FROM last.digest"
    )
    next_version = coalesce(col("last.version") + 1, lit(1))
    return changed.select("source_path", next_version.alias("version"), "digest")
