"""Helpers for running NumPy code in Spark tasks on size-bounded blocks of rows.

A block holds about ``BLOCK_BYTES`` of text, or a single longer text. Task memory usage therefore
depends on the longest document, not on the partition size.
"""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path
from typing import Any
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, coalesce, col, explode, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import tallyhouse
from tallyhouse.llm.common.arrays import bounded_slices
from tallyhouse.storage.filesystem import create_file
from tallyhouse.storage.scratch import create_scratch_folder

BLOCK_BYTES = 2 * 1024 * 1024

# Added to every row's size so that blocks of empty texts are also bounded.
_ROW_OVERHEAD_BYTES = 512

# Columns keyed by name; each is a list, a NumPy array or an Arrow array.
Columns = Mapping[str, Any] | pa.RecordBatch
Batches = Iterable[pa.RecordBatch]

_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def utf8(name: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(name).cast("binary"), lit(b""))


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def with_batch_columns(
    df: DataFrame, batch_fn: Callable[..., Columns], schema: str, *inputs: Column
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``batch_fn`` to each block of rows.

    ``batch_fn`` receives the first of ``inputs`` (``text`` by default) as a list of bytes, and the
    rest as Arrow arrays. All other columns stay in the JVM.
    """
    ship_package(df.sparkSession)
    result_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_type)

    @arrow_udf(result_type)
    def batch_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in _block_slices(batch.field(0)):
                texts, *extra_args = batch[row_slice].flatten()
                yield _to_record_batch(
                    batch_fn(to_bytes(texts), *extra_args), arrow_schema
                ).to_struct_array()

    udf_input = struct(
        *(column.alias(f"c{i}") for i, column in enumerate(inputs or [utf8()]))
    )
    result_col = temp_column_name()
    # Wrapping the UDF in explode makes Spark evaluate it once, even if its fields are used in
    # multiple filters and projections.
    result_df = df.withColumn(result_col, explode(array(batch_udf(udf_input))))
    return result_df.withColumns(
        {name: col(result_col)[name] for name in result_type.names}
    ).drop(result_col)


def map_batches(
    df: DataFrame, transform: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``transform`` to each partition's Arrow batches and return the resulting rows."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def transform_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in transform(batches):
            yield _to_record_batch(columns, arrow_schema)

    return df.mapInArrow(transform_partition, schema)


def split_batches(
    batches: Batches, binary_col: str, row_bytes: int = _ROW_OVERHEAD_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks, sizing each row as its ``binary_col`` length plus ``row_bytes``."""
    for batch in batches:
        for row_slice in _block_slices(batch[binary_col], row_bytes):
            yield batch[row_slice]


def coalesce_batches(
    batches: Batches, min_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Concatenate adjacent batches so that all but the last have at least ``min_bytes``."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(part.nbytes for part in buffer) >= min_bytes:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def align_batches_to_groups(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by ``key`` so that no group spans batches. Groups must be small."""
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (buffer and buffer[-1][key][-1].as_py() != keys[-1]):
            yield pa.concat_batches([*buffer, batch[:last_group_start]])
            buffer = []
        buffer.append(batch[last_group_start:])
    if buffer:
        yield pa.concat_batches(buffer)


def to_bytes(values: pa.Array) -> list[bytes]:
    """Convert a binary array to a list of bytes; several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def ship_package(spark: SparkSession) -> None:
    """Make this library importable in the session's Python workers, once per application."""
    if spark.sparkContext in _contexts_with_package:
        return
    package_path = Path(tallyhouse.__file__).parent
    # If it is not a directory, the package came from an archive that spark-submit already shipped.
    if package_path.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for source in package_path.rglob("*.py"):
                archive.write(source, source.relative_to(package_path.parent))
        zip_path = (
            f"{create_scratch_folder(spark, 'code')}/tallyhouse-{uuid.uuid4().hex}.zip"
        )
        create_file(spark, zip_path, buffer.getvalue())
        spark.sparkContext.addPyFile(zip_path)
    _contexts_with_package.add(spark.sparkContext)


def _block_slices(
    texts: pa.Array, row_bytes: int = _ROW_OVERHEAD_BYTES
) -> Iterator[slice]:
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return bounded_slices(sizes + row_bytes, BLOCK_BYTES)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [pa.array(columns[field.name], field.type) for field in schema]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
