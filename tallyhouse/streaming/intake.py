"""Streaming invoice ingestion: each line is written once, to the invoice or quarantine table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.plans.loads import invoice_table
from tallyhouse.sources.records import INVOICE_LAYOUT
from tallyhouse.sources.records_sql import INVOICE_FIELDS
from tallyhouse.sources.tables import read_line_table, read_lines
from tallyhouse.streaming.runner import replay, run_streams

_OUTPUTS = {"invoices": invoice_table, "quarantine": INVOICE_LAYOUT.rejected}


def take_in_invoices(lines: DataFrame, folder: str, every: str | None = None) -> None:
    """Append valid invoices to ``invoices`` and rejected lines, with a reason, to ``quarantine``.

    Both tables use Spark's file sink, whose metadata log hides files from uncommitted batches.
    """
    writers = {
        name: transform(lines)
        .writeStream.format("parquet")
        .option("path", f"{folder}/{name}")
        for name, transform in _OUTPUTS.items()
    }
    run_streams(lines.sparkSession, writers, folder, every)


def read_intake(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read ``invoices`` or ``quarantine`` with an explicit schema, as the table may be empty."""
    schema = _OUTPUTS[table_name](read_line_table(spark)).schema
    return spark.read.schema(schema).parquet(f"{folder}/{table_name}")


def query_stream_invoice_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all invoice lines and return each line's ingestion status from both output tables."""
    folder = replay(read_lines(spark, data_dir, "invoice_lines"), take_in_invoices)
    accepted = read_intake(spark, folder, "invoices").withColumn(
        "status", lit("accepted")
    )
    rejected = read_intake(spark, folder, "quarantine").withColumnRenamed(
        "reason", "status"
    )
    combined = accepted.unionByName(rejected, allowMissingColumns=True)
    return combined.select("file_path", "line_no", "status", "seller_code")


INTAKE_SQL = f"""
SELECT file_path, line_no,
       CASE WHEN len(f) = 0 THEN 'blank' WHEN len(f) < 6 THEN 'short' WHEN len(f) > 6 THEN 'long'
            ELSE 'accepted' END AS status,
       CASE WHEN len(f) = 6 THEN f[2] END AS seller_code
FROM {INVOICE_FIELDS}"""
