"""Tests for the physical plan properties required to scale to large inputs."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from tallyhouse.catalog import discover_queries
from tallyhouse.plans.category_reports import top_categories_named
from tallyhouse.plans.seller_reports import seller_ranking
from tallyhouse.session import session_settings
from tallyhouse.sources.tables import read_books, read_categories, read_invoices
from tests.helpers import executed_plan, collect_rows


def get_query_plan(spark, name, data_dir):
    return executed_plan(discover_queries()[name](spark, data_dir))


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield


def test_seller_ranking_prunes_columns_splits_once_and_aggregates_before_shuffle(
    spark, sample_dir
):
    plan = executed_plan(seller_ranking(read_invoices(spark, sample_dir)))
    assert "ReadSchema: struct<line:string>" in plan
    assert plan.count("split(") == 1
    assert plan.index("Exchange hashpartitioning") < plan.index("partial_count")
    assert "SinglePartition" not in plan and "Python" not in plan


def test_top_categories_named_avoids_full_sort(spark, sample_dir):
    report_df = top_categories_named(
        read_books(spark, sample_dir), read_categories(spark, sample_dir)
    )
    plan = executed_plan(report_df)
    assert "TakeOrderedAndProject(limit=10" in plan and "SortMergeJoin" not in plan


def test_large_seller_registry_is_filtered_by_broadcast_semi_join(spark, large_dir):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10KB"}):
        plan = get_query_plan(spark, "top_sellers_named", large_dir)
    assert re.search(r"BroadcastHashJoin .*LeftSemi", plan)


@pytest.mark.parametrize(
    "name",
    [
        "top_sellers_per_region",
        "monthly_top_sellers",
        "top_categories_per_section",
        "top_book_field_values",
    ],
)
def test_top_n_per_group_applies_window_group_limit_before_shuffle(
    spark, sample_dir, name
):
    assert re.search(
        r"WindowGroupLimit .*10, Partial", get_query_plan(spark, name, sample_dir)
    )


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("top_sellers_named", "invoice_lines"),
        ("top_sellers_per_region", "invoice_lines"),
        ("region_month_totals", "invoice_lines"),
        ("top_categories_with_ties", "book_lines"),
        ("table_top_keys_named", "lineitem"),
    ],
)
def test_reused_counts_scan_source_table_once(spark, sample_dir, name, table):
    assert (
        len(re.findall(rf"FileScan .*{table}", get_query_plan(spark, name, sample_dir)))
        == 1
    )


def test_heavy_hitter_query_avoids_shuffle_by_seller(spark, sample_dir):
    exchanges = re.findall(
        r"Exchange .*", get_query_plan(spark, "approx_heavy_sellers", sample_dir)
    )
    assert len(exchanges) == 2 and not any(
        "seller_code" in exchange for exchange in exchanges
    )


def test_stored_counts_are_sorted_within_partitions_without_shuffle(spark, sample_dir):
    sorted_df = discover_queries()["sort_within_partitions"](spark, sample_dir)
    actual = collect_rows(sorted_df.select(spark_partition_id(), "cnt", "seller_code"))
    assert actual == sorted(actual) and "Exchange" not in executed_plan(sorted_df)
