"""Load and prepare quality labels for model training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.sources.tables import has_table, read_table


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """Read the optional ``labels`` table, or return ``None`` if it does not exist."""
    return (
        read_table(spark, data_dir, "labels")
        if has_table(spark, data_dir, "labels")
        else None
    )


def resolve_quality_labels(labels: DataFrame) -> DataFrame:
    """Return one ``quality`` label of 0 or 1 per ``doc_id``.

    Other label values are ignored, and conflicting labels resolve to 0.
    """
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("quality").isin(0, 1))
    return valid_labels.groupBy("doc_id").agg(
        F.min("quality").cast("int").alias("quality")
    )
