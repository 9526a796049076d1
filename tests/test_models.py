"""Tests for model-based reports, covering quality on held-out data and edge cases."""

from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tallyhouse.models import forecast, sections, segments, unusual_days
from tallyhouse.sources.records import parse_books, parse_invoices
from tallyhouse.sources.records_sql import (
    BOOKS_CTE,
    INVOICES_CTE,
    WELL_FORMED_ID_PREDICATE,
)
from tallyhouse.sources.tables import get_last_landing_day, read_lines
from tests.helpers import (
    book,
    make_file_rows,
    invoice,
    make_lines_df,
    make_lines_df_from_text,
    collect_rows,
    sql_rows,
)

MONDAY = date(2024, 1, 1)


def make_daily_invoices(spark, counts_by_seller):
    """Build invoices from daily counts starting at MONDAY, each landing the day after issue."""
    lines = []
    for seller, counts in counts_by_seller.items():
        for offset, count in enumerate(counts):
            day = MONDAY + timedelta(offset)
            texts = [invoice(seller, issued=f"{day}T12:00:00")] * int(count)
            lines += make_file_rows(f"{seller}/{day}", str(day + timedelta(1)), texts)
    return parse_invoices(make_lines_df(spark, lines))


def test_section_classifier_meets_holdout_accuracy_threshold(spark, sample_dir):
    predictions = collect_rows(sections.query_predict_book_section(spark, sample_dir))
    expected_sql = f"""WITH {BOOKS_CTE}
        SELECT file_path, line_no, CASE WHEN {WELL_FORMED_ID_PREDICATE} THEN category_id[:2] END AS section
        FROM books WHERE section IS NULL OR book_id[-1] IN ('0', '5')"""
    assert Counter(row[:3] for row in predictions) == Counter(
        sql_rows(expected_sql, sample_dir)
    )
    assert (
        np.mean(
            [section == predicted for *_, section, predicted in predictions if section]
        )
        >= 0.7
    )


def test_holdout_books_are_excluded_from_training(spark):
    training = [book("41.00.00.00.00.00", "1", "Sea ships")] * 2
    training += [book("07.00.00.00.00.00", "2", "Garden roses")]
    holdout = [book("99.00.00.00.00.00", book_id, "ROSES!") for book_id in "05" * 5]
    unlabeled = [book("broken", "3", title) for title in ("roses", "", "unknown words")]
    books_df = parse_books(
        make_lines_df_from_text(spark, training + holdout + unlabeled)
    )
    predictions = collect_rows(sections.predict_sections(books_df).orderBy("line_no"))
    expected = [*[("99", "07")] * 10, (None, "07"), (None, "41"), (None, "41")]
    assert [row[2:] for row in predictions] == expected
    totals = sorted(collect_rows(sections.compute_section_totals(books_df)))
    assert totals == [("07", 1, 1, 0.0), ("41", 2, 2, None), ("99", 10, 0, None)]


@pytest.mark.parametrize(("titles", "expected"), [([], None), ([""], "41")])
def test_section_classifier_handles_empty_or_minimal_training_data(
    spark, titles, expected
):
    lines = [
        book("broken", "1", "x"),
        *(book("41.00.00.00.00.00", "1", title) for title in titles),
    ]
    predictions_df = sections.predict_sections(
        parse_books(make_lines_df_from_text(spark, lines))
    )
    assert collect_rows(predictions_df.select("predicted_section")) == [(expected,)]


def test_forecast_outperforms_previous_week_baseline(spark, large_dir):
    weekly_counts_sql = f"""WITH {INVOICES_CTE}
        SELECT seller_code, count(*) FILTER (age < 7), count(*) FILTER (age BETWEEN 7 AND 13)
        FROM (SELECT *, (SELECT max(landed_at)::DATE FROM invoice_lines) - landed_at::DATE AS age
              FROM invoices)
        GROUP BY seller_code HAVING max(age) >= 7"""
    rows = collect_rows(forecast.query_forecast_seller_counts(spark, large_dir))
    assert sorted(row[:3] for row in rows) == sorted(
        sql_rows(weekly_counts_sql, large_dir)
    )
    actual, previous, forecasts = np.array([row[1:] for row in rows]).T
    assert np.isfinite(forecasts).all() and forecasts.min() >= 0
    assert abs(forecasts - actual).sum() < abs(previous - actual).sum()


def test_forecast_has_no_data_leakage_from_target_week(spark, sample_dir):
    lines_df = read_lines(spark, sample_dir, "invoice_lines")
    week_end = get_last_landing_day(lines_df)
    in_target_week = col("landed_at").cast("date") > week_end - timedelta(7)
    altered_df = lines_df.withColumn(
        "line", when(in_target_week, invoice("new")).otherwise(col("line"))
    )

    def compute_forecasts(input_df):
        forecast_df = forecast.forecast_week(parse_invoices(input_df), week_end)
        return dict(collect_rows(forecast_df["seller_code", "forecast_cnt"]))

    assert compute_forecasts(lines_df) == compute_forecasts(altered_df)


def test_forecast_supports_future_week(spark):
    invoices_df = make_daily_invoices(spark, {"steady": [2] * 84, "closed": [3] * 7})
    forecast_df = forecast.forecast_week(invoices_df, MONDAY + timedelta(84 + 7))
    assert sorted(collect_rows(forecast_df)) == [
        ("closed", 0, 0, 0.0),
        ("steady", 0, 14, 14.0),
    ]


def test_new_seller_forecast_ignores_weeks_before_first_invoice(spark):
    rng = np.random.default_rng(1)
    counts = {f"S{n}": rng.poisson(1, 84) for n in range(30)} | {
        "new": [0] * 77 + [100] * 7
    }
    forecast_df = forecast.forecast_week(
        make_daily_invoices(spark, counts), MONDAY + timedelta(84 + 7)
    )
    assert forecast_df.filter(
        "seller_code = 'new'"
    ).first().forecast_cnt == pytest.approx(700, abs=1)


def test_forecast_uses_full_history(spark, monkeypatch):
    monkeypatch.setattr(forecast, "DECAYS", (1.0,))
    invoices_df = make_daily_invoices(spark, {"S": [401]})
    assert (
        forecast.forecast_week(invoices_df, MONDAY + timedelta(41 * 7))
        .first()
        .forecast_cnt
        == 10
    )


def test_segments_explain_at_least_half_of_seller_variance(spark, sample_dir):
    shares = ", ".join(
        f"count(*) FILTER (isodow(issued_at) = {n}) / count(*)" for n in range(1, 8)
    )
    expected = sql_rows(
        f"""WITH {INVOICES_CTE} SELECT seller_code, count(*), {shares} FROM invoices
        WHERE issued_at IS NOT NULL GROUP BY 1 HAVING count(*) >= 20 ORDER BY 1""",
        sample_dir,
    )
    actual = sorted(
        collect_rows(segments.query_seller_activity_segments(spark, sample_dir))
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    profiles = np.array([row[2:] for row in expected])
    labels = np.array([row[2] for row in actual])
    assert set(labels) == {0, 1, 2, 3}

    def sum_squared_deviations(points):
        return ((points - points.mean(axis=0)) ** 2).sum()

    assert (
        sum(sum_squared_deviations(profiles[labels == label]) for label in range(4))
        <= sum_squared_deviations(profiles) / 2
    )


def test_sellers_with_same_weekday_profile_share_segment_regardless_of_volume(spark):
    counts = {"small": [20, 0], "large": [200, 0], "other": [0, 20], "too-small": [19]}
    segments_df = segments.cluster_sellers_by_activity(
        make_daily_invoices(spark, counts)
    )
    segment_by_seller = dict(collect_rows(segments_df["seller_code", "segment"]))
    assert set(segment_by_seller) == {"small", "large", "other"}
    assert (
        segment_by_seller["small"]
        == segment_by_seller["large"]
        != segment_by_seller["other"]
    )


def test_flags_duplicated_and_missing_batches_but_not_seasonality_or_trend(spark):
    rng = np.random.default_rng(1)
    weekday_mask = np.tile([1, 1, 1, 1, 1, 0, 0], 12)
    counts = {
        "doubled": rng.poisson(70, 84),
        "partly-lost": rng.poisson(70, 84),
        "paused": rng.poisson(5 * weekday_mask),
        "closed": rng.poisson(9, 80),
        "growing": rng.poisson(np.linspace(5, 40, 84) * weekday_mask),
        "opened-late": [0] * 60 + list(rng.poisson(9, 24)),
        "one-day": [0] * 30 + [3],
        **{f"small-{n}": rng.poisson(0.3, 84) for n in range(40)},
    }
    counts["doubled"][30] *= 2
    counts["partly-lost"][50] //= 4
    counts["paused"][42:47] = 0
    anomalies = collect_rows(
        unusual_days.detect_seller_anomalies(make_daily_invoices(spark, counts))
    )
    assert {
        (seller, (day - MONDAY).days, n, kind) for seller, day, n, kind, *_ in anomalies
    } == {
        ("doubled", 30, 1, "burst"),
        ("partly-lost", 50, 1, "dip"),
        ("paused", 40, 9, "silence"),
        ("closed", 80, 3, "stop"),
    }


def test_late_invoices_count_on_issue_date_and_undated_invoices_are_flagged(spark):
    on_time_df = make_daily_invoices(spark, {"S": [40] * 10 + [0] + [40] * 130})
    issue_times = [f"{MONDAY + timedelta(10)}T12:00:00"] * 40 + ["2014-01-01T12:00:00"]
    issue_times += ["2042-01-01T12:00:00", "soon"] * 30
    landing_date = MONDAY + timedelta(130)
    late_rows = make_file_rows(
        "late",
        str(landing_date),
        [invoice("S", issued=issued_at) for issued_at in issue_times],
    )
    invoices_df = on_time_df.union(parse_invoices(make_lines_df(spark, late_rows)))
    anomalies_df = unusual_days.detect_seller_anomalies(invoices_df)
    assert collect_rows(anomalies_df) == [
        ("S", landing_date, 1, "undated", 60, None, None)
    ]


def test_flags_duplicated_and_missing_daily_batches_in_sample_data(spark, sample_dir):
    lines_df = read_lines(spark, sample_dir, "invoice_lines")
    landing_date = col("landed_at").cast("date").cast("string")
    corrupted_df = lines_df.filter(landing_date != "2024-01-18").union(
        lines_df.filter(landing_date == "2024-04-18")
    )
    anomalies_df = unusual_days.detect_seller_anomalies(parse_invoices(corrupted_df))
    days_and_kinds = {
        (str(day), kind) for day, kind in collect_rows(anomalies_df["day", "kind"])
    }
    assert ("2024-04-17", "burst") in days_and_kinds
    assert days_and_kinds & {("2024-01-17", "dip"), ("2024-01-17", "silence")}
    seller_day_count = (
        parse_invoices(lines_df).select("seller_code", landing_date).distinct().count()
    )
    assert anomalies_df.filter("kind <> 'undated'").count() < 0.01 * seller_day_count
