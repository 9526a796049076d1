"""Invoice counts per company, rolled up through the seller registry's parent-child hierarchy.

A unit's parent is its maximum ``parent_code``. Parent chains can have any depth, end at an
unregistered code, or form cycles because of bad records. Only the registry is traversed;
invoices are aggregated per seller once.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit

from tallyhouse.operators.aggregates import count_by_key, deduplicate_by_key
from tallyhouse.operators.hierarchy import find_heads, subtree_totals
from tallyhouse.sources.records_sql import SELLER_COUNTS_CTE, SELLER_UNITS_CTE
from tallyhouse.sources.tables import read_invoices, read_seller_units


def head_office_counts(invoices: DataFrame, units: DataFrame) -> DataFrame:
    """Count invoices and sellers with invoices per head office.

    A seller without a parent is its own head office. If a parent chain enters a cycle, the head
    office is the minimum code in the cycle and is flagged with ``in_ring``.
    """
    counts = count_by_key(invoices, col("seller_code").alias("code"))
    sellers = counts.join(find_heads(_parent_edges(units)), "code", "left").fillna(
        False, ["in_ring"]
    )
    return sellers.groupBy(coalesce("head", "code").alias("head_code")).agg(
        F.sum("cnt").alias("cnt"),
        count("*").alias("n_sellers"),
        bool_or("in_ring").alias("in_ring"),
    )


def seller_subtree_counts(invoices: DataFrame, units: DataFrame) -> DataFrame:
    """Return each registered unit's own invoice count and its subtree's invoice and unit counts.

    A subtree is the unit and all its descendants. All units in a cycle share the same subtree.
    """
    counts = count_by_key(invoices, col("seller_code").alias("code"))
    registered = deduplicate_by_key(_parent_edges(units), "code", "parent").withColumn(
        "units", lit(1)
    )
    subtrees = subtree_totals(registered.join(counts, "code", "left"), ["cnt", "units"])
    return subtrees.filter(col("units") > 0).select(
        col("code").alias("seller_code"),
        col("cnt").alias("own_cnt"),
        col("total_cnt").alias("family_cnt"),
        col("total_units").alias("n_units"),
    )


def _parent_edges(units: DataFrame) -> DataFrame:
    return units.select(
        col("seller_code").alias("code"), col("parent_code").alias("parent")
    )


def query_head_office_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invoices per company, resolving each seller to its head office."""
    return head_office_counts(
        read_invoices(spark, data_dir), read_seller_units(spark, data_dir)
    )


def query_seller_subtree_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invoices for each registered unit and for its whole subtree."""
    return seller_subtree_counts(
        read_invoices(spark, data_dir), read_seller_units(spark, data_dir)
    )


# Transitive closure of the parent relation: all (unit, ancestor) pairs one or more hops apart.
_ANCESTORS_CTE = f"""{SELLER_UNITS_CTE},
above AS (
    SELECT seller_code AS code, parent_code AS ancestor FROM units WHERE parent_code IS NOT NULL
    UNION
    SELECT code, parent_code FROM above JOIN units ON ancestor = seller_code
    WHERE parent_code IS NOT NULL)"""

HEAD_OFFICE_COUNTS_SQL = f"""
WITH RECURSIVE {SELLER_COUNTS_CTE}, {_ANCESTORS_CTE},
rings AS (SELECT code FROM above WHERE code = ancestor),
heads AS (
    SELECT code AS seller_code, min(ancestor) AS head FROM above
    WHERE ancestor IN (FROM rings) OR ancestor NOT IN (SELECT code FROM above) GROUP BY code),
companies AS (
    SELECT coalesce(head, seller_code) AS head_code, sum(cnt)::BIGINT AS cnt, count(*) AS n_sellers
    FROM sellers LEFT JOIN heads USING (seller_code) GROUP BY 1)
SELECT *, head_code IN (FROM rings) AS in_ring FROM companies"""

SELLER_SUBTREE_COUNTS_SQL = f"""
WITH RECURSIVE {SELLER_COUNTS_CTE}, {_ANCESTORS_CTE},
families AS (FROM above UNION SELECT seller_code, seller_code FROM units)
SELECT ancestor AS seller_code, coalesce(sum(cnt) FILTER (code = ancestor), 0)::BIGINT AS own_cnt,
       coalesce(sum(cnt), 0)::BIGINT AS family_cnt, count(*) AS n_units
FROM families LEFT JOIN sellers ON code = sellers.seller_code
WHERE ancestor IN (SELECT seller_code FROM units) GROUP BY ancestor"""
