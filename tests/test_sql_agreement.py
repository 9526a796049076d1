"""Tests that each exact query matches its reference SQL in column names, types and rows."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse.catalog import discover_queries
from tallyhouse.plans import (
    catalog_audits,
    category_rankings,
    category_reports,
    companies,
    exports,
    incremental_counts,
    invoice_audits,
    line_views,
    loads,
    name_history,
    named_counts,
    quick_counts,
    resent_files,
    seller_rankings,
    seller_register,
    seller_reports,
    stored_reports,
    typed_tables,
    upserts,
)
from tallyhouse.streaming import categories, intake, sellers
from tests.helpers import assert_matches_sql, executed_plan

SQL_BY_QUERY = {
    catalog_audits.query_shifted_book_records: catalog_audits.SHIFTED_BOOK_RECORDS_SQL,
    catalog_audits.query_book_field_profile: catalog_audits.BOOK_FIELD_PROFILE_SQL,
    catalog_audits.query_category_list_audit: catalog_audits.CATEGORY_LIST_AUDIT_SQL,
    catalog_audits.query_category_coverage: catalog_audits.CATEGORY_COVERAGE_SQL,
    categories.query_stream_top_categories_named: categories.PUBLISHED_TOP_CATEGORIES_SQL,
    categories.query_stream_weekly_top_categories: categories.WEEKLY_TOP_CATEGORIES_SQL,
    categories.query_stream_current_category_counts: categories.CURRENT_CATEGORY_COUNTS_SQL,
    category_rankings.query_top_categories_with_ties: (
        category_rankings.TOP_CATEGORIES_WITH_TIES_SQL
    ),
    category_rankings.query_top_categories_per_section: (
        category_rankings.TOP_CATEGORIES_PER_SECTION_SQL
    ),
    category_rankings.query_category_tree_counts: category_rankings.CATEGORY_TREE_COUNTS_SQL,
    category_rankings.query_top_book_field_values: category_rankings.TOP_FIELD_VALUES_SQL,
    category_reports.query_top_categories: category_reports.TOP_CATEGORIES_SQL,
    category_reports.query_top_categories_named: category_reports.TOP_CATEGORIES_NAMED_SQL,
    category_reports.query_top_categories_by_id: category_reports.TOP_CATEGORIES_BY_ID_SQL,
    companies.query_head_office_counts: companies.HEAD_OFFICE_COUNTS_SQL,
    companies.query_seller_subtree_counts: companies.SELLER_SUBTREE_COUNTS_SQL,
    exports.query_export_invoices_by_seller: exports.INVOICES_BY_SELLER_SQL,
    exports.query_export_books_with_names: exports.BOOKS_WITH_NAMES_SQL,
    incremental_counts.query_incremental_seller_counts: incremental_counts.SELLER_TOTALS_SQL,
    incremental_counts.query_backfill_daily_seller_counts: incremental_counts.DAILY_COUNTS_SQL,
    intake.query_stream_invoice_intake: intake.INTAKE_SQL,
    invoice_audits.query_invoice_file_audit: invoice_audits.INVOICE_FILE_AUDIT_SQL,
    invoice_audits.query_seller_repeat_counts: invoice_audits.SELLER_REPEAT_COUNTS_SQL,
    invoice_audits.query_net_seller_totals: invoice_audits.NET_SELLER_TOTALS_SQL,
    invoice_audits.query_seller_code_variants: invoice_audits.SELLER_CODE_VARIANTS_SQL,
    invoice_audits.query_invoice_landing_delays: invoice_audits.LANDING_DELAYS_SQL,
    line_views.query_scan_lines: line_views.INVOICE_TEXT_SQL,
    line_views.query_scan_invoices: line_views.SCANNED_INVOICES_SQL,
    line_views.query_scan_books: line_views.SCANNED_BOOKS_SQL,
    line_views.query_scan_categories: line_views.SCANNED_EDITS_SQL,
    line_views.query_scan_counts: line_views.SCANNED_COUNTS_SQL,
    line_views.query_split_fields: line_views.INVOICE_FIELDS_SQL,
    line_views.query_filter_exact_fields: line_views.ACCEPTED_INVOICE_LINES_SQL,
    line_views.query_filter_min_fields: line_views.ACCEPTED_BOOK_LINES_SQL,
    line_views.query_project_fields: line_views.CATEGORY_NEIGHBOURS_SQL,
    line_views.query_parse_count: line_views.PARSED_COUNTS_SQL,
    line_views.query_format_row: line_views.REGISTER_LINES_SQL,
    line_views.query_tag_by_path: line_views.TAGGED_REPORTS_SQL,
    line_views.query_union_inputs: line_views.CATALOG_LINES_SQL,
    loads.query_load_invoices: loads.INVOICE_TABLE_SQL,
    loads.query_load_books: loads.BOOK_TABLE_SQL,
    loads.query_load_categories: loads.CATEGORY_LOOKUP_SQL,
    loads.query_load_stored_counts: loads.STORED_COUNT_TABLE_SQL,
    loads.query_tag_lines_by_path: loads.TAGGED_LINES_SQL,
    name_history.query_category_name_history: name_history.NAME_HISTORY_SQL,
    named_counts.query_name_stored_counts: named_counts.NAMED_COUNTS_SQL,
    quick_counts.query_sink_tsv: quick_counts.SELLER_DIRECTORY_SQL,
    quick_counts.query_count_by_key: quick_counts.BUYER_COUNTS_SQL,
    quick_counts.query_merge_counts: quick_counts.REPORT_TOTALS_SQL,
    quick_counts.query_one_value_per_key: quick_counts.SELLER_NAMES_SQL,
    quick_counts.query_lookup_left_join: quick_counts.NAMED_SELLER_COUNTS_SQL,
    quick_counts.query_sort_by_key: quick_counts.PUBLISHER_INDEX_SQL,
    quick_counts.query_sort_count_desc: quick_counts.AUTHOR_PLACES_SQL,
    quick_counts.query_sort_count_desc_key_asc: quick_counts.BUYER_RANKING_SQL,
    quick_counts.query_sort_count_desc_key_desc: quick_counts.CATEGORY_RANKING_SQL,
    quick_counts.query_sort_count_asc: quick_counts.SMALLEST_PUBLISHERS_FIRST_SQL,
    quick_counts.query_sort_within_partitions: quick_counts.STORED_COUNT_ROWS_SQL,
    quick_counts.query_top_k: quick_counts.TOP_BUYERS_SQL,
    resent_files.query_resent_invoice_files: resent_files.RESENT_FILES_SQL,
    resent_files.query_overlapping_invoice_files: resent_files.OVERLAPPING_FILES_SQL,
    seller_rankings.query_lifetime_seller_ranking: seller_rankings.LIFETIME_SELLER_RANKING_SQL,
    seller_rankings.query_seller_cumulative_share: seller_rankings.SELLER_CUMULATIVE_SHARE_SQL,
    seller_rankings.query_seller_rank_changes: seller_rankings.SELLER_RANK_CHANGES_SQL,
    seller_rankings.query_seller_amount_ranking: seller_rankings.SELLER_AMOUNT_RANKING_SQL,
    seller_rankings.query_monthly_top_sellers: seller_rankings.MONTHLY_TOP_SELLERS_SQL,
    seller_register.query_seller_register_gaps: seller_register.SELLER_REGISTER_GAPS_SQL,
    seller_register.query_top_sellers_named: seller_register.TOP_SELLERS_NAMED_SQL,
    seller_register.query_top_sellers_per_region: seller_register.TOP_SELLERS_PER_REGION_SQL,
    seller_register.query_region_month_totals: seller_register.REGION_MONTH_TOTALS_SQL,
    seller_reports.query_seller_counts: seller_reports.SELLER_COUNTS_SQL,
    seller_reports.query_sellers_by_count_desc: seller_reports.SELLERS_BY_COUNT_DESC_SQL,
    seller_reports.query_seller_ranking: seller_reports.SELLER_RANKING_SQL,
    seller_reports.query_sellers_by_count_asc: seller_reports.SELLERS_BY_COUNT_ASC_SQL,
    sellers.query_stream_seller_counts: sellers.SELLER_COUNTS_SQL,
    sellers.query_stream_daily_seller_counts: sellers.ON_TIME_COUNTS_SQL,
    sellers.query_stream_distinct_seller_counts: sellers.DISTINCT_COUNTS_SQL,
    stored_reports.query_merge_stored_counts: stored_reports.MERGED_COUNTS_SQL,
    stored_reports.query_sort_counts_per_file: stored_reports.SORTED_PER_FILE_SQL,
    stored_reports.query_count_file_audit: stored_reports.COUNT_FILE_AUDIT_SQL,
    typed_tables.query_table_key_ranking: typed_tables.SUPPLIER_RANKING_SQL,
    typed_tables.query_table_top_keys_named: typed_tables.TOP_PARTS_NAMED_SQL,
    upserts.query_upsert_category_names: upserts.CATEGORY_NAMES_SQL,
    upserts.query_upsert_book_catalog: upserts.BOOK_CATALOG_SQL,
}
APPROXIMATE_QUERIES = [
    query for query in discover_queries().values() if query not in SQL_BY_QUERY
]


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since queries on small tables are mostly idle."""

    def check_query(query, data_dir):
        result_df = query(spark, data_dir)
        assert_matches_sql(result_df, SQL_BY_QUERY[query], data_dir)
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|EvalPython", executed_plan(result_df)
        )

    selected_cases = [
        (item.callspec.params["query"], item.callspec.params["tables"])
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (query, fixture_name): pool.submit(
            check_query, query, request.getfixturevalue(fixture_name)
        )
        for query, fixture_name in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(comparisons, query, tables):
    comparisons[query, tables].result()


@pytest.mark.parametrize("query", APPROXIMATE_QUERIES)
def test_approximate_query_handles_edge_case_and_empty_tables(
    spark, query, awkward_dir, empty_dir
):
    edge_case_df = query(spark, awkward_dir)
    empty_df = query(spark, empty_dir)
    edge_case_df.collect()
    assert empty_df.collect() == []
    assert empty_df.dtypes == edge_case_df.dtypes
