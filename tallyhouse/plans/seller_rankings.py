"""Additional seller rankings: lifetime, by amount, by month and compared with earlier reports.

Seller cardinality grows with the data, so full rankings use distributed row numbering instead
of a global window.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, coalesce, col, count, lag, lit, when

from tallyhouse.functions.periods import month_label, month_of
from tallyhouse.operators.aggregates import count_by_key, merge_counts, sum_of_counts
from tallyhouse.operators.leaders import DEFAULT_K, top_k_per_group
from tallyhouse.operators.ordering import CountOrder
from tallyhouse.operators.positions import with_position, with_running_total, with_rank
from tallyhouse.sources.records import filter_dated_invoices
from tallyhouse.sources.records_sql import (
    INVOICES_CTE,
    SELLER_COUNTS_CTE,
    STORED_COUNTS_CTE,
)
from tallyhouse.sources.tables import read_invoices, read_stored_counts

BUSIEST_FIRST = CountOrder.COUNT_DESC_KEY_ASC


def lifetime_seller_ranking(invoices: DataFrame, stored_counts: DataFrame) -> DataFrame:
    """Rank sellers by their current invoice count plus their counts in earlier reports."""
    current = count_by_key(invoices, "seller_code").withColumn(
        "current_cnt", col("cnt")
    )
    stored = stored_counts.select("seller_code", "cnt", col("cnt").alias("stored_cnt"))
    count_cols = ["current_cnt", "stored_cnt", "cnt"]
    combined = current.unionByName(stored, allowMissingColumns=True).fillna(
        0, count_cols
    )
    totals = combined.groupBy("seller_code").agg(
        *(sum_of_counts(name).alias(name) for name in count_cols)
    )
    return with_position(totals, BUSIEST_FIRST.of("seller_code"))


def seller_cumulative_share(invoices: DataFrame) -> DataFrame:
    """Rank sellers with running totals and cumulative shares to show invoice concentration."""
    counts = count_by_key(invoices, "seller_code")
    running_totals = with_running_total(counts, BUSIEST_FIRST.of("seller_code"), "cnt")
    share = col("running_cnt") / col("total_cnt")
    return running_totals.withColumn("running_share", share).drop("total_cnt")


def seller_rank_changes(invoices: DataFrame, stored_counts: DataFrame) -> DataFrame:
    """Compare each seller's current rank with its rank in earlier reports; ties share a rank.

    A seller present on only one side has nulls for the other.
    """
    current = count_by_key(invoices, "seller_code").withColumn("is_stored", lit(False))
    stored = merge_counts(stored_counts, "seller_code").withColumn(
        "is_stored", lit(True)
    )
    # Compute both rankings with a single sort.
    combined = current.unionByName(stored)
    numbered = with_position(
        combined, BUSIEST_FIRST.of("seller_code"), within=["is_stored"]
    )
    ranked = with_rank(numbered, ["is_stored", "cnt"])
    is_stored = col("is_stored")
    is_current = ~col("is_stored")
    sellers = ranked.groupBy("seller_code").agg(
        F.max(when(is_current, col("cnt"))).alias("cnt"),
        F.max(when(is_stored, col("cnt"))).alias("stored_cnt"),
        F.max(when(is_current, col("place"))).alias("place"),
        F.max(when(is_stored, col("place"))).alias("stored_place"),
    )
    return sellers.withColumn("places_gained", col("stored_place") - col("place"))


def seller_amount_ranking(invoices: DataFrame) -> DataFrame:
    """Rank sellers by the exact sum of their valid amounts, including credit notes."""
    totals = invoices.groupBy("seller_code").agg(
        count("*").alias("cnt"),
        (count("*") - count("amount")).alias("n_bad_amounts"),
        coalesce(F.sum("amount"), lit(0)).cast("decimal(28,2)").alias("total_amount"),
    )
    return with_position(totals, BUSIEST_FIRST.of("seller_code", "total_amount"))


def monthly_top_sellers(invoices: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Return each issue month's top ``k`` sellers by count, with their previous month's count."""
    counts = count_by_key(
        filter_dated_invoices(invoices),
        month_of("issued_at").alias("month"),
        "seller_code",
    )
    seller_window = Window.partitionBy("seller_code").orderBy("month")
    is_consecutive = add_months(lag("month").over(seller_window), 1) == col("month")
    previous_cnt = when(is_consecutive, lag("cnt").over(seller_window)).otherwise(0)
    with_previous = counts.withColumn("previous_cnt", previous_cnt)
    top_sellers = top_k_per_group(
        with_previous, ["month"], BUSIEST_FIRST.of("seller_code"), k
    )
    return top_sellers.select(
        month_label("month").alias("issue_month"),
        "seller_code",
        "cnt",
        "pos",
        "previous_cnt",
    )


def query_lifetime_seller_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sellers by lifetime invoice count."""
    invoices = read_invoices(spark, data_dir)
    stored = read_stored_counts(spark, data_dir)
    return lifetime_seller_ranking(invoices, stored)


def query_seller_cumulative_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full seller ranking with running totals and cumulative shares."""
    return seller_cumulative_share(read_invoices(spark, data_dir))


def query_seller_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rank changes since the stored reports, including new and missing sellers."""
    return seller_rank_changes(
        read_invoices(spark, data_dir), read_stored_counts(spark, data_dir)
    )


def query_seller_amount_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sellers by total invoiced amount."""
    return seller_amount_ranking(read_invoices(spark, data_dir))


def query_monthly_top_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten sellers by invoice count for each issue month."""
    return monthly_top_sellers(read_invoices(spark, data_dir))


_CURRENT_AND_STORED_CTE = f"""{SELLER_COUNTS_CTE}, {STORED_COUNTS_CTE},
earlier AS (SELECT seller_code, sum(cnt)::BIGINT AS stored_cnt FROM stored_counts GROUP BY 1)"""

LIFETIME_SELLER_RANKING_SQL = f"""
WITH {_CURRENT_AND_STORED_CTE},
totals AS (
    SELECT seller_code, coalesce(cnt, 0) AS current_cnt, coalesce(stored_cnt, 0) AS stored_cnt
    FROM sellers FULL JOIN earlier USING (seller_code))
SELECT *, current_cnt + stored_cnt AS cnt,
       row_number() OVER (ORDER BY current_cnt + stored_cnt DESC, seller_code) AS pos
FROM totals"""

SELLER_CUMULATIVE_SHARE_SQL = f"""
WITH {SELLER_COUNTS_CTE}
SELECT seller_code, cnt, row_number() OVER ranking AS pos,
       (sum(cnt) OVER ranking)::BIGINT AS running_cnt,
       sum(cnt) OVER ranking / sum(cnt) OVER () AS running_share
FROM sellers WINDOW ranking AS (ORDER BY cnt DESC, seller_code)"""

SELLER_RANK_CHANGES_SQL = f"""
WITH {_CURRENT_AND_STORED_CTE}
SELECT seller_code, cnt, stored_cnt, place, stored_place, stored_place - place AS places_gained
FROM (SELECT *, rank() OVER (ORDER BY cnt DESC) AS place FROM sellers)
FULL JOIN (SELECT *, rank() OVER (ORDER BY stored_cnt DESC) AS stored_place FROM earlier)
    USING (seller_code)"""

SELLER_AMOUNT_RANKING_SQL = f"""
WITH {INVOICES_CTE},
totals AS (
    SELECT seller_code, count(*) AS cnt, count(*) FILTER (amount IS NULL) AS n_bad_amounts,
           coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_amount
    FROM invoices GROUP BY seller_code)
SELECT *, row_number() OVER (ORDER BY total_amount DESC, seller_code) AS pos FROM totals"""

MONTHLY_TOP_SELLERS_SQL = f"""
WITH {INVOICES_CTE},
counts AS (
    SELECT date_trunc('month', issued_at) AS month, seller_code, count(*) AS cnt
    FROM invoices WHERE issued_at IS NOT NULL GROUP BY ALL)
SELECT strftime(this.month, '%Y-%m') AS issue_month, this.seller_code, this.cnt,
       row_number() OVER (PARTITION BY this.month ORDER BY this.cnt DESC, this.seller_code) AS pos,
       coalesce(earlier.cnt, 0) AS previous_cnt
FROM counts this LEFT JOIN counts earlier
    ON earlier.seller_code = this.seller_code AND earlier.month + INTERVAL 1 MONTH = this.month
QUALIFY pos <= 10"""
