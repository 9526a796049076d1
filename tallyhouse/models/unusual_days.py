"""Detect anomalies in each seller's daily invoice counts.

A ``burst`` suggests a duplicate delivery and a ``dip`` an incomplete one. A ``silence`` is a
run of days without invoices, caused by lost deliveries or inactivity, and a ``stop`` is an
ongoing silence. Baselines are computed per seller and weekday, so weekly seasonality and
gradual growth are not flagged.

The anomaly score is the square root of the Poisson deviance, which is comparable to a z-score
regardless of seller volume. All windows run over one seller's daily counts, with at most one
row per calendar day. Rows are never generated for days without invoices.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    date_from_unix_date,
    floor,
    get,
    greatest,
    lead,
    lit,
    log,
    median,
    pmod,
    size,
    sort_array,
    sqrt,
    unix_date,
    when,
)

from tallyhouse.functions.periods import day_of
from tallyhouse.operators.rows import with_column_once
from tallyhouse.sources.tables import read_invoices
from tallyhouse.storage.scratch import materialize, temporary_table

MIN_SCORE = 4.5

# Real counts are overdispersed, so high-volume sellers must also deviate by this factor.
MIN_FACTOR = 1.5

# The baseline uses the same weekday this many weeks either side, if enough days have invoices.
BASELINE_WINDOW_WEEKS = 4
MIN_BASELINE_DAYS = 3


def detect_seller_anomalies(
    invoices: DataFrame, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return one row per seller, anomalous ``day`` and ``kind``, with its ``score``.

    A silence or stop is a single row spanning ``n_days`` from ``day``. ``cnt`` is the observed
    invoice count for the flagged days and ``usual_cnt`` is the expected count.

    Late-arriving invoices count toward their issue date. Invoices with no valid issue time, or
    issued after their landing date, are aggregated into one ``undated`` row per seller spanning
    their landing dates. Dips and gaps before a seller's first delivery are not flagged.
    """
    with temporary_table(_daily_counts(invoices), "seller-days") as counts:
        dated = _with_baseline_count(counts.filter("is_dated"))
        daily_counts = materialize(dated, "seller-days")
        undated = materialize(
            _summarize_undated(counts.filter(~col("is_dated"))), "undated"
        )
    gaps = _detect_activity_gaps(daily_counts.filter("was_delivering"), min_score)
    anomalies = _detect_spikes_and_dips(daily_counts, min_score).unionByName(gaps)
    day = date_from_unix_date("day").alias("day")
    return anomalies.unionByName(undated, allowMissingColumns=True).select(
        "seller_code", day, "n_days", "kind", "cnt", "usual_cnt", "score"
    )


def _daily_counts(invoices: DataFrame) -> DataFrame:
    """Count invoices per seller and issue day (landing day if undated), using epoch days."""
    landing_day = unix_date(day_of("landed_at"))
    with_issue_day = with_column_once(
        invoices, "issued", unix_date(day_of("issued_at"))
    )
    is_dated = coalesce(col("issued") <= landing_day, lit(False))
    day = when(is_dated, col("issued")).otherwise(landing_day)
    grouped = with_issue_day.groupBy(
        "seller_code", is_dated.alias("is_dated"), day.alias("day")
    )
    return grouped.agg(
        count("*").alias("cnt"), F.min(landing_day).alias("first_landed")
    )


def _summarize_undated(daily_counts: DataFrame) -> DataFrame:
    return daily_counts.groupBy("seller_code").agg(
        F.min("day").alias("day"),
        (F.max("day") - F.min("day") + 1).alias("n_days"),
        lit("undated").alias("kind"),
        F.sum("cnt").alias("cnt"),
    )


def _with_baseline_count(daily_counts: DataFrame) -> DataFrame:
    """Add ``usual_cnt``, the median of comparable active days, robust to spikes and gaps."""
    seller_window = Window.partitionBy("seller_code")
    window_days = 7 * BASELINE_WINDOW_WEEKS
    baseline_window = (
        Window.partitionBy("seller_code", "weekday")
        .orderBy("day")
        .rangeBetween(-window_days, window_days)
    )
    with_stats = daily_counts.withColumns(
        {
            "weekday": pmod("day", lit(7)),
            "overall": median("cnt").over(seller_window),
            # Files land nightly, so the first delivery covers the previous day.
            "was_delivering": col("day")
            >= F.min("first_landed").over(seller_window) - 1,
        }
    )
    with_peers = with_stats.withColumn(
        "peers", sort_array(collect_list("cnt").over(baseline_window))
    )
    num_peers = size("peers")
    lower, upper = (
        get("peers", (n / 2).cast("int")) for n in (num_peers - 1, num_peers)
    )
    baseline = when(num_peers >= MIN_BASELINE_DAYS, (lower + upper) / 2).otherwise(
        col("overall")
    )
    output_cols = ("seller_code", "day", "weekday", "was_delivering", "cnt")
    return with_peers.select(*output_cols, baseline.alias("usual_cnt"))


def _detect_spikes_and_dips(daily_counts: DataFrame, min_score: float) -> DataFrame:
    is_burst = col("cnt") > col("usual_cnt")
    kind = when(is_burst, "burst").otherwise("dip")
    anomalies = daily_counts.filter(
        _is_anomalous(min_score) & (is_burst | col("was_delivering"))
    )
    anomalies = anomalies.drop("weekday", "was_delivering")
    return anomalies.withColumns(
        {"kind": kind, "n_days": lit(1), "score": _anomaly_score()}
    )


def _detect_activity_gaps(daily_counts: DataFrame, min_score: float) -> DataFrame:
    """Return runs of days without invoices that are anomalous given the weekday baseline."""
    next_day = lead("day").over(Window.partitionBy("seller_code").orderBy("day"))
    with_next_day = _with_weekday_baseline(daily_counts, min_score).withColumn(
        "next_day", next_day
    )
    # The latest day in the dataset may be incomplete, so exclude it from gaps.
    latest_day = daily_counts.agg(F.max("day")).first()[0]
    gap_start = col("day") + 1
    gap_end = coalesce("next_day", lit(latest_day)) - 1
    expected = sum(
        get("usual_week", weekday)
        * _count_weekday_occurrences(weekday, gap_start, gap_end)
        for weekday in range(7)
    )
    gaps = with_next_day.filter(gap_start <= gap_end).select(
        "seller_code",
        gap_start.alias("day"),
        (gap_end - gap_start + 1).alias("n_days"),
        when(col("next_day").isNull(), "stop").otherwise("silence").alias("kind"),
        lit(0).alias("cnt"),
        expected.alias("usual_cnt"),
        sqrt(2 * expected).alias("score"),
    )
    return gaps.filter(col("score") >= min_score)


def _with_weekday_baseline(daily_counts: DataFrame, min_score: float) -> DataFrame:
    """Add the seller's mean count per weekday, replacing anomalous counts with their baseline."""
    seller_window = Window.partitionBy("seller_code")
    adjusted_count = when(_is_anomalous(min_score), col("usual_cnt")).otherwise(
        col("cnt")
    )
    first_day = F.min("day").over(seller_window)
    last_day = F.max("day").over(seller_window)

    def weekday_mean(weekday: int) -> Column:
        total = F.sum(when(col("weekday") == weekday, col("ordinary")).otherwise(0))
        # Use a minimum denominator: a few days of history do not establish a weekly pattern.
        num_weeks = greatest(
            _count_weekday_occurrences(weekday, first_day, last_day),
            lit(BASELINE_WINDOW_WEEKS),
        )
        return total.over(seller_window) / num_weeks

    weekday_means = array(*(weekday_mean(weekday) for weekday in range(7)))
    return daily_counts.withColumn("ordinary", adjusted_count).withColumn(
        "usual_week", weekday_means
    )


def _count_weekday_occurrences(
    weekday: int, first_day: Column, last_day: Column
) -> Column:
    """Count the occurrences of a weekday between two epoch days, inclusive."""
    return floor((last_day - weekday) / 7) - floor((first_day - 1 - weekday) / 7)


def _anomaly_score() -> Column:
    observed = col("cnt")
    expected = col("usual_cnt")
    return sqrt(F.abs(2 * (observed * log(observed / expected) - observed + expected)))


def _is_anomalous(min_score: float) -> Column:
    ratio = col("cnt") / col("usual_cnt")
    return ((ratio >= MIN_FACTOR) | (ratio <= 1 / MIN_FACTOR)) & (
        _anomaly_score() >= min_score
    )


def query_unusual_seller_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily invoice count anomalies for all sellers."""
    return detect_seller_anomalies(read_invoices(spark, data_dir))
