"""Forecast each seller's weekly invoice count.

A seller's rate is an exponentially weighted mean of all weeks since its first invoice, with each
week weighted ``decay`` times the following week. The decay is chosen by grid search: all candidates
are backtested in one pass over the last few observed weeks of every seller, and the one with the
lowest absolute error is used.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, datediff, floor, get, lit, when

from tallyhouse.functions.periods import day_of
from tallyhouse.operators.aggregates import count_by_key
from tallyhouse.sources.records import parse_invoices
from tallyhouse.sources.tables import get_last_landing_day, read_lines
from tallyhouse.storage.scratch import materialize

# A decay of 0 repeats the previous week (naive forecast); a decay of 1 is the unweighted mean.
DECAYS = (0.0, 0.2, 0.4, 0.5, 0.6, 0.7, 0.8, 1.0)
VALIDATION_WEEKS = 3


def forecast_week(invoices: DataFrame, week_end: date | None) -> DataFrame:
    """Return each seller's ``forecast_cnt`` for the seven landing days ending on ``week_end``.

    The model is fitted on earlier invoices only, so sellers without any are excluded.
    ``actual_cnt`` and ``previous_cnt`` are the counts for the target week and the week before,
    included to evaluate the forecast once the week is over.
    """
    history = materialize(_weekly_counts(invoices, week_end), "weeks")
    return history.select(
        "seller_code",
        _count(0).alias("actual_cnt"),
        _count(1).alias("previous_cnt"),
        _forecast_count(0, _select_best_decay(history))
        .cast("double")
        .alias("forecast_cnt"),
    )


def _weekly_counts(invoices: DataFrame, week_end: date | None) -> DataFrame:
    """Aggregate weekly counts per seller, numbering weeks backwards from the target week (0).

    ``counts`` holds the target and validation weeks, and ``earlier`` the weighted sum of all
    older weeks for each decay. Sums use decimals, so they do not depend on row order.
    """
    week, cnt = col("week"), col("cnt")
    week_index = floor(datediff(lit(week_end), day_of("landed_at")) / 7).alias("week")
    counts = (
        F.sum(when(week == i, cnt).otherwise(0)) for i in range(VALIDATION_WEEKS + 1)
    )
    age = week - VALIDATION_WEEKS - 1
    decayed = (when(age >= 0, cnt * F.pow(decay, age)).otherwise(0) for decay in DECAYS)
    return (
        count_by_key(invoices, "seller_code", week_index)
        .groupBy("seller_code")
        .agg(
            array(*counts).alias("counts"),
            array(*(F.sum(term.cast("decimal(28,12)")) for term in decayed)).alias(
                "earlier"
            ),
            F.max(week).alias("first_week"),
        )
        .filter(col("first_week") > 0)
    )


def _select_best_decay(history: DataFrame) -> float:
    """Return the decay with the lowest total absolute error over the validation weeks.

    Errors are integers, so the result does not depend on row order.
    """

    def absolute_error(week: int, decay: float) -> Column:
        has_history = col("first_week") > week
        return when(
            has_history, F.abs(_forecast_count(week, decay) - _count(week))
        ).otherwise(0)

    weeks = range(1, VALIDATION_WEEKS + 1)
    totals = [
        F.sum(sum(absolute_error(week, decay) for week in weeks)) for decay in DECAYS
    ]
    errors = [total or 0 for total in history.agg(*totals).first()]
    return DECAYS[errors.index(min(errors))]


def _forecast_count(week: int, decay: float) -> Column:
    weighted_sum = get("earlier", DECAYS.index(decay)).cast("double")
    for past_week in range(VALIDATION_WEEKS, week, -1):
        weighted_sum = weighted_sum * decay + _count(past_week)
    n_weeks = col("first_week") - week
    total_weight = n_weeks if decay == 1 else (1 - F.pow(decay, n_weeks)) / (1 - decay)
    # Exclude the first invoice: every seller has one, so it carries no information about the rate.
    rate = (weighted_sum - F.pow(decay, n_weeks - 1)) / total_weight
    # Approximate the Poisson median, since the median minimizes absolute error.
    return floor(rate + 1 / 3)


def _count(week: int) -> Column:
    return get("counts", week)


def query_forecast_seller_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the latest week from earlier weeks and return it alongside the actual counts."""
    lines = read_lines(spark, data_dir, "invoice_lines")
    return forecast_week(parse_invoices(lines), get_last_landing_day(lines))
