"""Tests that approximate results stay within their stated error bounds."""

import math
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col, floor, greatest, lit, when

from tallyhouse.operators.aggregates import count_by_key
from tallyhouse.operators.sketches import CountMinSketch
from tallyhouse.plans import estimates
from tallyhouse.sources.records import parse_invoices
from tallyhouse.sources.records_sql import (
    CATEGORY_COUNTS_CTE,
    INVOICES_CTE,
    SELLER_COUNTS_CTE,
    SELLER_UNITS_CTE,
)
from tallyhouse.sources.tables import read_lines
from tests.helpers import (
    book,
    make_file_rows,
    make_df,
    invoice,
    make_lines_df,
    make_lines_df_from_text,
    collect_rows,
    sql_rows,
)


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def exact_seller_counts(data_dir):
    return dict(sql_rows(f"WITH {SELLER_COUNTS_CTE} FROM sellers", data_dir))


def assert_heavy_sellers(actual, exact, total):
    estimated = {seller: cnt for seller, cnt, _ in actual}
    assert len(estimated) == len(actual) and {n for *_, n in actual} == {total}
    assert {seller for seller, cnt in exact.items() if cnt >= 0.005 * total} <= set(
        estimated
    )
    for seller, cnt in estimated.items():
        assert exact[seller] >= 0.004 * total
        assert abs(cnt - exact[seller]) <= 0.001 * total


def test_heavy_hitter_sellers_are_within_error_bounds(spark, data_dir):
    exact = exact_seller_counts(data_dir)
    actual = collect_rows(estimates.query_approx_heavy_sellers(spark, data_dir))
    assert_heavy_sellers(actual, exact, sum(exact.values()))


@pytest.mark.parametrize("stride", [1, 7919], ids=["in runs", "scattered"])
def test_heavy_hitter_thresholds_hold_with_long_tail_of_sellers(spark, stride):
    total = 200_000
    position = col("id") * stride % total
    seller = (
        when(position < 40_000, floor(position / 1000))
        .when(position < 40_000 + 40 * 799, 40 + floor((position - 40_000) / 799))
        .otherwise(position)
    )
    invoices_df = spark.range(total).select(seller.cast("string").alias("seller_code"))
    exact = {str(n): 1000 if n < 40 else 799 for n in range(80)}
    assert_heavy_sellers(
        collect_rows(estimates.find_heavy_hitter_sellers(invoices_df)), exact, total
    )


def test_count_lookup_never_underestimates_and_rarely_exceeds_error_bound(
    spark, data_dir
):
    exact = exact_seller_counts(data_dir)
    total = sum(exact.values())
    actual = collect_rows(estimates.query_approx_seller_count_lookup(spark, data_dir))
    registered_sellers = sql_rows(
        f"WITH {SELLER_UNITS_CTE} SELECT seller_code, {total} FROM units", data_dir
    )
    assert sorted((code, n) for code, _, n in actual) == sorted(registered_sellers)
    errors = [cnt - exact.get(code, 0) for code, cnt, _ in actual]
    assert min(errors) >= 0
    assert sum(error <= math.ceil(0.0001 * total) for error in errors) >= 0.99 * len(
        errors
    )


def test_count_min_keeps_size_and_error_bound_at_high_cardinality(spark):
    sketch = CountMinSketch(error=0.01, confidence=0.99)
    counts_df = count_by_key(
        spark.range(60_000), greatest("id", lit(20_000)).alias("key")
    )
    sketch_df = sketch.summarize(counts_df, "key")
    assert sketch_df.count() == sketch.layers * sketch.slots == 5 * 272
    comparison_df = sketch.estimate(sketch_df, counts_df, "key").join(counts_df, "key")
    errors = [estimate - cnt for _, estimate, cnt in collect_rows(comparison_df)]
    assert min(errors) >= 0 and sum(error <= 600 for error in errors) >= 0.99 * len(
        errors
    )


def test_count_min_rejects_sketch_too_large_to_broadcast():
    with pytest.raises(ValueError, match="counters"):
        CountMinSketch(error=1e-9)


def test_active_seller_estimates_are_within_error_bounds(spark, data_dir):
    exact = sql_rows(
        f"""WITH {INVOICES_CTE}
        SELECT period, count(*), count(DISTINCT seller_code)
        FROM (SELECT seller_code, unnest([left(landed_at::VARCHAR, 10), left(landed_at::VARCHAR, 7),
                                          'all']) AS period FROM invoices)
        GROUP BY period ORDER BY period""",
        data_dir,
    )
    actual = sorted(
        collect_rows(estimates.query_approx_active_sellers(spark, data_dir))
    )
    assert [row[:2] for row in actual] == [row[:2] for row in exact]
    for (*_, estimate), (*_, exact_count) in zip(actual, exact):
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_sketch_writes_are_incremental_and_idempotent(spark, tmp_path):
    for month, sellers in (("01", "AAB"), ("02", "AC"), ("02", "AC")):
        lines_df = make_lines_df(
            spark, make_file_rows(month, f"2024-{month}-05", map(invoice, sellers))
        )
        monthly_df = estimates.store_monthly_sketches(
            parse_invoices(lines_df), f"{tmp_path}/months"
        )
        daily_df = estimates.store_daily_sketches(
            parse_invoices(lines_df), f"{tmp_path}/days"
        )
    counts_df = estimates.estimate_seller_counts(
        monthly_df, make_df(spark, seller_code="AZ")
    )
    assert sorted(collect_rows(counts_df)) == [("A", 3, 5), ("Z", 0, 5)]
    assert ("all", 5, 3) in collect_rows(estimates.estimate_active_sellers(daily_df))


def test_seller_size_quantiles_are_within_rank_error_bounds(spark, data_dir):
    sizes = dict(
        sql_rows(
            f"""WITH {INVOICES_CTE}
            SELECT month, list_sort(list(cnt))
            FROM (SELECT strftime(landed_at, '%Y-%m') AS month, count(*) AS cnt
                  FROM invoices GROUP BY month, seller_code)
            GROUP BY month""",
            data_dir,
        )
    )
    actual = sorted(
        collect_rows(estimates.query_approx_seller_size_quantiles(spark, data_dir))
    )
    assert [row[:2] for row in actual] == [
        (month, pct) for month in sorted(sizes) for pct in (25, 50, 75, 90, 99)
    ]
    assert actual == sorted(actual, key=lambda row: (row[0], row[3]))
    for month, pct, n, estimate in actual:
        assert n == len(sizes[month]) and estimate in sizes[month]
        assert bisect_left(sizes[month], estimate) <= (pct / 100 + 0.002) * n + 1
        assert bisect_right(sizes[month], estimate) >= (pct / 100 - 0.002) * n - 1


def test_sampled_counts_are_ranked_and_within_error_bounds(spark, data_dir):
    exact = dict(sql_rows(f"WITH {CATEGORY_COUNTS_CTE} FROM category_counts", data_dir))
    actual = collect_rows(estimates.query_sampled_category_counts(spark, data_dir))
    ranked = sorted(actual, key=lambda row: (row[1], row[0]), reverse=True)
    assert [pos for *_, pos in ranked] == list(range(1, len(actual) + 1))
    estimated = {category: cnt for category, cnt, _ in actual}
    assert set(estimated) <= set(exact)
    for category, cnt in exact.items():
        assert abs(estimated.get(category, 0) - cnt) <= 40 + 15 * math.sqrt(cnt)


def test_sampling_depends_on_seed_but_not_partitioning(spark, sample_dir):
    lines_df = read_lines(spark, sample_dir, "book_lines")
    baseline = set(collect_rows(estimates.sampled_category_counts(lines_df)))
    assert baseline == set(
        collect_rows(estimates.sampled_category_counts(lines_df.repartition(7)))
    )
    assert baseline != set(
        collect_rows(estimates.sampled_category_counts(lines_df, seed=8))
    )


def test_duplicate_lines_are_sampled_independently(spark):
    counts_df = estimates.sampled_category_counts(
        make_lines_df_from_text(spark, [book("c")] * 5000)
    )
    assert 4000 < counts_df.first().est_cnt < 6000
