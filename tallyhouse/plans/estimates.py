"""Fast approximate queries with known error, using sketches and samples instead of exact rankings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    xxhash64,
)

from tallyhouse.functions.periods import day_of, month_label, month_of
from tallyhouse.operators.aggregates import count_by_key
from tallyhouse.operators.positions import with_position
from tallyhouse.operators.sketches import (
    CountMinSketch,
    find_heavy_hitters,
    deterministic_sample,
)
from tallyhouse.plans.category_reports import LARGEST_FIRST
from tallyhouse.sources.records import parse_books
from tallyhouse.sources.sinks import replace_partitions
from tallyhouse.sources.tables import read_invoices, read_lines, read_seller_units
from tallyhouse.storage.keyed_table import KeyedTable
from tallyhouse.storage.scratch import create_scratch_folder

SELLER_SKETCH = CountMinSketch(error=0.0001, confidence=0.999)

# 2**14 registers give a standard error of 0.8% in at most 16 KB.
HLL_LG_CONFIG_K = 14

SIZE_PERCENTILES = (25, 50, 75, 90, 99)

# The relative rank error of a percentile is about 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000


def find_heavy_hitter_sellers(
    invoices: DataFrame, min_share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find sellers with at least ``min_share`` of all invoices, without shuffling by seller."""
    heavy_hitters = find_heavy_hitters(invoices, "seller_code", min_share, error)
    return heavy_hitters.withColumnRenamed("total", "n_invoices")


def store_monthly_sketches(invoices: DataFrame, table_path: str) -> DataFrame:
    """Store a bounded-size Count-Min sketch of invoices per seller for each landing month.

    The input must contain complete months. Other months are preserved, and all are returned.
    """
    counts = count_by_key(
        invoices, month_of("landed_at").alias("landed_month"), "seller_code"
    )
    sketches = SELLER_SKETCH.summarize(counts, "seller_code", per=["landed_month"])
    return replace_partitions(sketches, table_path, "landed_month")


def estimate_seller_counts(sketches: DataFrame, sellers: DataFrame) -> DataFrame:
    """Estimate invoices per ``seller_code`` across the monthly sketches; never underestimates."""
    codes = sellers.filter(col("seller_code").isNotNull())
    estimates = SELLER_SKETCH.estimate(sketches, codes, "seller_code")
    return estimates.withColumn("n_invoices", SELLER_SKETCH.total(sketches))


def store_daily_sketches(invoices: DataFrame, folder: str) -> DataFrame:
    """Upsert the invoice count and a HyperLogLog sketch of sellers for each landing day.

    The input must contain complete days. Other days are preserved, and all are returned.
    """
    schema = "landed_day date, cnt bigint, sellers binary"
    table = KeyedTable(invoices.sparkSession, folder, schema, ["landed_day"])
    # Hash the seller code first, since the sketch ignores empty strings.
    seller_hll = hll_sketch_agg(xxhash64("seller_code"), HLL_LG_CONFIG_K)
    by_day = invoices.groupBy(day_of("landed_at").alias("landed_day"))
    table.upsert(by_day.agg(count("*").alias("cnt"), seller_hll.alias("sellers")))
    return table.read()


def estimate_active_sellers(sketches: DataFrame) -> DataFrame:
    """Count invoices and estimate distinct sellers per ``period``: day, month and ``all``."""
    periods = array(
        col("landed_day").cast("string"), month_label("landed_day"), lit("all")
    )
    exploded = sketches.withColumn("period", explode(periods))
    return exploded.groupBy("period").agg(
        F.sum("cnt").alias("cnt"),
        hll_sketch_estimate(hll_union_agg("sellers")).alias("est_sellers"),
    )


def seller_size_quantiles(
    invoices: DataFrame, percentiles: Sequence[int] = SIZE_PERCENTILES
) -> DataFrame:
    """Compute approximate percentiles of invoices per seller for each landing month."""
    counts = count_by_key(invoices, month_of("landed_at").alias("month"), "seller_code")
    fractions = [pct / 100 for pct in percentiles]
    monthly_stats = counts.groupBy("month").agg(
        count("*").alias("n_sellers"),
        lit(list(percentiles)).alias("pct"),
        percentile_approx("cnt", fractions, PERCENTILE_ACCURACY).alias("est_cnt"),
    )
    rows = monthly_stats.select(
        "month", "n_sellers", inline(arrays_zip("pct", "est_cnt"))
    )
    return rows.select(
        month_label("month").alias("landed_month"), "pct", "n_sellers", "est_cnt"
    )


def sampled_category_counts(
    lines: DataFrame, sampling_factor: int = 10, seed: int = 7
) -> DataFrame:
    """Estimate and rank category counts from a ``1 / sampling_factor`` sample of book lines.

    Sampling happens before splitting, so unsampled lines are never parsed.
    """
    sample = deterministic_sample(
        lines, ["file_path", "line_no"], 1 / sampling_factor, seed
    )
    counts = count_by_key(parse_books(sample), "category_id")
    estimates = counts.select(
        "category_id", (col("cnt") * sampling_factor).alias("est_cnt")
    )
    return with_position(estimates, LARGEST_FIRST.of("category_id", "est_cnt"))


def query_approx_heavy_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sellers with at least 0.5% of all invoices."""
    return find_heavy_hitter_sellers(read_invoices(spark, data_dir))


def query_approx_seller_count_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each registered seller's invoice count from stored monthly sketches."""
    table_path = create_scratch_folder(spark, "monthly-sketches")
    sketches = store_monthly_sketches(read_invoices(spark, data_dir), table_path)
    return estimate_seller_counts(sketches, read_seller_units(spark, data_dir))


def query_approx_active_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct sellers per day, per month and overall from stored daily sketches."""
    folder = create_scratch_folder(spark, "daily-sketches")
    return estimate_active_sellers(
        store_daily_sketches(read_invoices(spark, data_dir), folder)
    )


def query_approx_seller_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of invoices per seller for each month."""
    return seller_size_quantiles(read_invoices(spark, data_dir))


def query_sampled_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate category counts from a deterministic 10% sample of the book records."""
    return sampled_category_counts(read_lines(spark, data_dir, "book_lines"))
