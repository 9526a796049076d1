"""Writers for headerless, unquoted text files and Parquet tables.

Spark's CSV writer is not used because it quotes empty strings, escapes quotes and trims spaces.
Writers that replace existing output use Spark's overwrite mode, after checking that the output
path does not overlap their input.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    floor,
    lit,
    sort_array,
    struct,
)

from tallyhouse.functions.delimited import join_values, escape_leading_bom
from tallyhouse.operators.rows import format_row, with_column_once
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.storage.overlap import require_no_input_overlap

# Part numbers are padded to five digits, so beyond this limit files would not sort by name.
MAX_ORDERED_FILES = 100_000

LINES_PER_CHUNK = 4096


def write_tsv(
    df: DataFrame,
    path: str,
    order_by: Sequence[str | Column] = (),
    single_file: bool = False,
    columns: Sequence[str] | None = None,
) -> None:
    """Write ``columns`` (default: all) as tab-separated lines, failing if ``path`` exists.

    With ``order_by``, the output is globally sorted when part files are read in name order.
    ``single_file`` writes the same output to one file, using a single task.
    """
    _text_writer(df, order_by, single_file, columns).text(path)


def sink_overwrite(
    df: DataFrame,
    path: str,
    order_by: Sequence[str | Column] = (),
    single_file: bool = False,
    columns: Sequence[str] | None = None,
) -> None:
    """Like :func:`write_tsv`, but overwrite the folder, including files from interrupted runs."""
    require_no_input_overlap(df, path)
    _text_writer(df, order_by, single_file, columns).mode("overwrite").text(path)


def write_lossless_text(df: DataFrame, path: str, subfolder: str | None = None) -> None:
    """Overwrite ``path`` with unordered lines that round-trip exactly through a text reader.

    Readers strip a leading byte order mark (BOM), so unlike reports, these files escape it with
    an extra one. With ``subfolder``, files go in a partition folder whose name ends in that value.
    """
    require_no_input_overlap(df, path)
    # The generator forces BOM escaping to run in the write task, even for in-memory rows.
    rows = with_column_once(df, "line", join_values(df.columns))
    lines = rows.select(escape_leading_bom(col("line")))
    partition_cols = {} if subfolder is None else {"mark": lit(subfolder)}
    _overwrite_writer(lines.withColumns(partition_cols)).partitionBy(
        list(partition_cols)
    ).text(path)


def write_per_group(lines: DataFrame, path: str, group_cols: Sequence[str]) -> None:
    """Overwrite ``path`` with one folder per group, each with a single file sorted by ``pos``.

    ``pos`` is the row number within a group. The ``line`` values are sorted in parallel, in
    bounded chunks, so the task that writes a file only has to append presorted chunks.
    """
    require_no_input_overlap(lines, path)
    chunk_id = floor(col("pos") / LINES_PER_CHUNK).alias("chunk")
    chunk_text = array_join(
        sort_array(collect_list(struct("pos", "line")))["line"], "\n"
    )
    chunks = lines.groupBy(*group_cols, chunk_id).agg(chunk_text.alias("text"))
    sorted_df = (
        chunks.repartition(*group_cols)
        .sortWithinPartitions(*group_cols, "chunk")
        .drop("chunk")
    )
    _overwrite_writer(sorted_df).partitionBy(*group_cols).text(path)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with a Parquet table and read it back."""
    require_no_input_overlap(df, path)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_partitions(df: DataFrame, path: str, *columns: str) -> DataFrame:
    """Overwrite only the partitions present in ``df`` and return the full table.

    The result has the columns of ``df``, with the partition ``columns`` last.
    """
    require_no_input_overlap(df, path)
    writer = df.write.option("partitionOverwriteMode", "dynamic")
    writer.mode("overwrite").partitionBy(*columns).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _overwrite_writer(df: DataFrame) -> DataFrameWriter:
    return df.write.mode("overwrite").options(
        partitionOverwriteMode="static", maxRecordsPerFile=0
    )


def _text_writer(
    df: DataFrame,
    order_by: Sequence[str | Column],
    single_file: bool,
    columns: Sequence[str] | None,
) -> DataFrameWriter:
    lines = format_row(
        _partition_for_output(df, order_by, single_file), columns or df.columns
    )
    return lines.select("line").write.option("maxRecordsPerFile", 0)


def _partition_for_output(
    df: DataFrame, order_by: Sequence[str | Column], single_file: bool
) -> DataFrame:
    """Repartition and sort as requested; each partition becomes one output file."""
    if not order_by:
        return df.repartition(1) if single_file else df
    if single_file:
        return df.repartition(1).sortWithinPartitions(*order_by)
    if get_shuffle_partitions(df.sparkSession) > MAX_ORDERED_FILES:
        return df.repartitionByRange(MAX_ORDERED_FILES, *order_by).sortWithinPartitions(
            *order_by
        )
    return df.orderBy(*order_by)
