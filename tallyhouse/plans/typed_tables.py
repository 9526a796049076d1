"""Apply the seller ranking and top-ten name lookup to a key column of any typed table.

Keys are counted in their native type, which is cheaper, then ranked as strings to match the
text reports, so ``10`` sorts before ``9``. Null keys form one group and sort last among ties.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.operators.aggregates import count_by_key
from tallyhouse.operators.leaders import DEFAULT_K, top_k_with_position
from tallyhouse.operators.ordering import CountOrder
from tallyhouse.operators.positions import with_position
from tallyhouse.plans.category_reports import join_category_names
from tallyhouse.sources.tables import read_table


def rank_keys(facts: DataFrame, key: str) -> DataFrame:
    """Rank the values of ``key`` by row count, using the seller ranking's order and schema."""
    counts = _count_by_key_as_string(facts, key, "seller_code")
    ranked = with_position(counts, CountOrder.COUNT_DESC_KEY_ASC.of("seller_code"))
    return ranked.select("pos", "seller_code", "cnt")


def top_keys_with_names(
    facts: DataFrame,
    key: str,
    lookup: DataFrame,
    lookup_key: str,
    name_col: str,
    k: int = DEFAULT_K,
) -> DataFrame:
    """Return the ``k`` most frequent values of ``key`` as categories, with names from ``lookup``."""
    top_keys = top_k_with_position(
        _count_by_key_as_string(facts, key, "category_id"), "category_id", k=k
    )
    names = lookup.select(
        col(lookup_key).cast("string").alias("category_id"),
        col(name_col).alias("category_name"),
    )
    return join_category_names(top_keys, names).select(
        "pos", "category_id", "cnt", "category_name"
    )


def _count_by_key_as_string(facts: DataFrame, key: str, key_alias: str) -> DataFrame:
    return count_by_key(facts, key).select(
        col(key).cast("string").alias(key_alias), "cnt"
    )


def query_table_key_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank suppliers by order line count."""
    return rank_keys(read_table(spark, data_dir, "lineitem"), "l_suppkey")


def query_table_top_keys_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten parts by order line count, with their names."""
    items = read_table(spark, data_dir, "lineitem")
    parts = read_table(spark, data_dir, "part")
    return top_keys_with_names(items, "l_partkey", parts, "p_partkey", "p_name")


SUPPLIER_RANKING_SQL = """
SELECT row_number() OVER (ORDER BY cnt DESC, seller_code NULLS LAST) AS pos, seller_code, cnt
FROM (SELECT l_suppkey::VARCHAR AS seller_code, count(*) AS cnt FROM lineitem GROUP BY 1)"""

TOP_PARTS_NAMED_SQL = """
SELECT row_number() OVER (ORDER BY cnt DESC, category_id DESC NULLS LAST) AS pos, category_id, cnt,
       (SELECT max(p_name) FROM part WHERE p_partkey::VARCHAR = category_id) AS category_name
FROM (SELECT l_partkey::VARCHAR AS category_id, count(*) AS cnt FROM lineitem GROUP BY 1)
QUALIFY pos <= 10"""
