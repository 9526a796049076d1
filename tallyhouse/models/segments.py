"""Cluster sellers by weekly activity pattern, so they can be ranked against similar sellers.

A seller's profile is the share of its invoices issued on each weekday. Profiles are clustered
with k-means, weighting all sellers equally regardless of volume.
"""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, lit

from tallyhouse.functions.periods import day_of
from tallyhouse.sources.records import filter_dated_invoices
from tallyhouse.sources.tables import read_invoices
from tallyhouse.storage.scratch import materialize

# K-means can converge to a poor local optimum, so try several seeds and keep the best model.
SEEDS = (1, 2, 3)


def build_weekday_profiles(invoices: DataFrame, min_invoices: int) -> DataFrame:
    """Return ``cnt`` and a Monday-to-Sunday ``profile`` for sellers with enough dated invoices."""
    cnt = count("*")
    shares = [count_if(col("weekday") == weekday) / cnt for weekday in range(7)]
    return (
        filter_dated_invoices(invoices)
        .withColumn("weekday", F.weekday(day_of("issued_at")))
        .groupBy("seller_code")
        .agg(cnt.alias("cnt"), array_to_vector(array(*shares)).alias("profile"))
        .filter(col("cnt") >= min_invoices)
    )


def cluster_sellers_by_activity(
    invoices: DataFrame, num_segments: int = 4, min_invoices: int = 20
) -> DataFrame:
    """Assign each profiled seller a 0-based ``segment``. Segment ids are arbitrary labels."""
    profiles = materialize(build_weekday_profiles(invoices, min_invoices), "profiles")
    if profiles.isEmpty():
        return profiles.select("seller_code", "cnt", lit(0).alias("segment"))
    return _fit_best_model(profiles, num_segments).transform(profiles).drop("profile")


def _fit_best_model(profiles: DataFrame, num_segments: int) -> KMeansModel:
    # Only the row solver handles fewer distinct profiles than clusters.
    k_means = KMeans(
        k=num_segments, featuresCol="profile", predictionCol="segment", solver="row"
    )
    models = [k_means.setSeed(seed).fit(profiles) for seed in SEEDS]
    return min(models, key=lambda model: model.summary.trainingCost)


def query_seller_activity_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sellers with at least 20 dated invoices into four weekly activity segments."""
    return cluster_sellers_by_activity(read_invoices(spark, data_dir))
