"""The ``warc`` format for ``spark.read`` and ``DataFrame.write``.

Pass a schema to the reader to prune columns; content blocks are only decoded if it includes
``payload`` or ``http_headers``. Paths must be accessible from every executor through an Arrow file
system, such as ``hdfs://`` or ``s3://``. A corrupt archive fails the job rather than silently
dropping records.

Options: ``splitBytes`` and ``pushFilters`` (see :func:`read_warc`) for reading; ``compression``
(gzip or none) and ``splitPointBytes`` for writing.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, struct
from pyspark.sql.datasource import DataSource
from pyspark.sql.types import StructType

from tallyhouse.llm.common.tasks import ship_package
from tallyhouse.llm.warc.columns import DEFAULT_SCHEMA
from tallyhouse.llm.warc.reader import WarcReader
from tallyhouse.llm.warc.writer import WarcWriter

FORMAT = "warc"


class WarcDataSource(DataSource):
    """Data source with one row per WARC record. See ``columns`` for the column mapping."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return DEFAULT_SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options, schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError(
                "archives are never replaced; append, or write to a new folder"
            )
        return WarcWriter(self.options)


def register_warc(spark: SparkSession) -> None:
    """Register the ``warc`` data source with the session and enable predicate pushdown."""
    ship_package(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def read_warc(
    spark: SparkSession,
    path: str,
    schema: StructType | str = DEFAULT_SCHEMA,
    where: Column | str = "true",
) -> DataFrame:
    """Read the records matching ``where``, applying header predicates before reading blocks.

    Spark 4.1 keeps one set of pushed predicates per loaded Python data source, so one query's
    predicates would leak into the next. Pushdown is therefore off by default, and this function
    pushes only ``where``, which makes the result safe to filter and reuse. The partition size
    matches Spark's built-in file sources (``spark.sql.files.maxPartitionBytes``).
    """
    register_warc(spark)
    split_bytes = spark._jconf.filesMaxPartitionBytes()
    records = spark.read.load(
        path, FORMAT, schema, pushFilters=True, splitBytes=split_bytes
    )
    # The generator is an optimizer barrier: downstream filters cannot be pushed below it.
    return records.filter(where).select(inline(array(struct("*"))))
