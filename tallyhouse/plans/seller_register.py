"""Invoice counts joined with the seller register: names, regions and unmatched codes.

The register grows with the data and can contain duplicate codes with conflicting values, so each
code uses its maximum non-null name or region. Invoices are always aggregated before joining the
register, so the joins have one row per seller regardless of invoice volume.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, grouping, lit, when

from tallyhouse.functions.periods import month_label, month_of
from tallyhouse.operators.aggregates import count_by_key, deduplicate_by_key
from tallyhouse.operators.leaders import DEFAULT_K, top_k_with_position, top_k_per_group
from tallyhouse.operators.lookup import lookup_left_join
from tallyhouse.plans.seller_rankings import BUSIEST_FIRST
from tallyhouse.sources.records_sql import (
    INVOICES_CTE,
    SELLER_COUNTS_CTE,
    SELLER_UNITS_CTE,
)
from tallyhouse.sources.tables import read_invoices, read_seller_units


def top_sellers_named(
    invoices: DataFrame, units: DataFrame, k: int = DEFAULT_K
) -> DataFrame:
    """Return the top ``k`` sellers by invoice count, with their registered names."""
    counts = count_by_key(invoices, "seller_code")
    top_sellers = top_k_with_position(counts, "seller_code", k=k, order=BUSIEST_FIRST)
    with_names = lookup_left_join(
        top_sellers, units, "seller_code", "seller_name", small_left=True
    )
    return with_names.select("seller_code", "cnt", "seller_name", "pos")


def top_sellers_per_region(
    invoices: DataFrame, units: DataFrame, k: int = DEFAULT_K
) -> DataFrame:
    """Return each region's top ``k`` sellers by invoice count, with its total as ``region_cnt``.

    Sellers without a region, including unregistered ones, are grouped under the null region.
    """
    counts = count_by_key(invoices, "seller_code")
    sellers = lookup_left_join(counts, units, "seller_code", "region_name")
    top_sellers = top_k_per_group(
        sellers, ["region_name"], BUSIEST_FIRST.of("seller_code"), k
    )
    totals = sellers.groupBy(col("region_name").alias("region")).agg(
        F.sum("cnt").alias("region_cnt")
    )
    with_totals = top_sellers.join(totals, col("region_name").eqNullSafe(col("region")))
    return with_totals.select("seller_code", "region_name", "cnt", "pos", "region_cnt")


def seller_register_gaps(invoices: DataFrame, units: DataFrame) -> DataFrame:
    """Return unmatched seller codes: ``unregistered`` sellers and ``idle`` registered units."""
    units_with_code = units.filter(col("seller_code").isNotNull())
    names = deduplicate_by_key(units_with_code, "seller_code", "seller_name")
    registered = names.withColumn("registered", lit(True))
    joined = count_by_key(invoices, "seller_code").join(
        registered, "seller_code", "full"
    )
    gap = when(col("registered").isNull(), "unregistered").when(
        col("cnt").isNull(), "idle"
    )
    codes = joined.select("seller_code", gap.alias("gap"), "cnt", "seller_name")
    return codes.filter(col("gap").isNotNull()).fillna(0, ["cnt"])


def region_month_totals(invoices: DataFrame, units: DataFrame) -> DataFrame:
    """Count invoices and distinct sellers by region and landing month, with all subtotals.

    ``grain`` distinguishes subtotals from the null region and is one of ``region_month``,
    ``region``, ``month`` or ``all``.
    """
    counts = count_by_key(invoices, "seller_code", month_of("landed_at").alias("month"))
    with_region = lookup_left_join(counts, units, "seller_code", "region_name")
    # A seller has one region and one row per month. Counting only its first month gives the
    # distinct sellers across months without another shuffle of all codes.
    first_month = F.min("month").over(Window.partitionBy("seller_code"))
    flagged = with_region.withColumn("is_first", col("month") == first_month)
    by_region = grouping("region_name") == 0
    by_month = grouping("month") == 0
    grain = (
        when(by_region & by_month, "region_month")
        .when(by_region, "region")
        .when(by_month, "month")
        .otherwise("all")
    )
    totals = flagged.cube("region_name", "month").agg(
        grain.alias("grain"),
        F.sum("cnt").alias("cnt"),
        when(by_month, count("*")).otherwise(count_if("is_first")).alias("n_sellers"),
    )
    return totals.select(
        "grain",
        "region_name",
        month_label("month").alias("landed_month"),
        "cnt",
        "n_sellers",
    )


def query_top_sellers_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten sellers by invoice count, with their names."""
    return top_sellers_named(
        read_invoices(spark, data_dir), read_seller_units(spark, data_dir)
    )


def query_top_sellers_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's top ten sellers by invoice count, with the region's total."""
    invoices = read_invoices(spark, data_dir)
    units = read_seller_units(spark, data_dir)
    return top_sellers_per_region(invoices, units)


def query_seller_register_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unregistered sellers and registered units without invoices."""
    return seller_register_gaps(
        read_invoices(spark, data_dir), read_seller_units(spark, data_dir)
    )


def query_region_month_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invoices and active sellers by region and landing month, with subtotals."""
    return region_month_totals(
        read_invoices(spark, data_dir), read_seller_units(spark, data_dir)
    )


TOP_SELLERS_NAMED_SQL = f"""
WITH {SELLER_COUNTS_CTE}, {SELLER_UNITS_CTE}
SELECT seller_code, cnt, seller_name, row_number() OVER (ORDER BY cnt DESC, seller_code) AS pos
FROM sellers LEFT JOIN units USING (seller_code) QUALIFY pos <= 10"""

TOP_SELLERS_PER_REGION_SQL = f"""
WITH {SELLER_COUNTS_CTE}, {SELLER_UNITS_CTE}
SELECT seller_code, region_name, cnt,
       row_number() OVER (PARTITION BY region_name ORDER BY cnt DESC, seller_code) AS pos,
       (sum(cnt) OVER (PARTITION BY region_name))::BIGINT AS region_cnt
FROM sellers LEFT JOIN units USING (seller_code) QUALIFY pos <= 10"""

SELLER_REGISTER_GAPS_SQL = f"""
WITH {SELLER_COUNTS_CTE}, {SELLER_UNITS_CTE}
SELECT seller_code, 'unregistered' AS gap, cnt, NULL::VARCHAR AS seller_name
FROM sellers ANTI JOIN units USING (seller_code)
UNION ALL
SELECT seller_code, 'idle', 0, seller_name FROM units ANTI JOIN sellers USING (seller_code)"""

REGION_MONTH_TOTALS_SQL = f"""
WITH {INVOICES_CTE}, {SELLER_UNITS_CTE},
placed AS (
    SELECT seller_code, region_name, strftime(landed_at, '%Y-%m') AS landed_month
    FROM invoices LEFT JOIN units USING (seller_code))
SELECT ['region_month', 'region', 'month', 'all'][grouping(region_name, landed_month) + 1] AS grain,
       region_name, landed_month, count(*) AS cnt, count(DISTINCT seller_code) AS n_sellers
FROM placed GROUP BY CUBE (region_name, landed_month) HAVING count(*) > 0"""
