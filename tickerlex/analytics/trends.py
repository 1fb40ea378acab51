"""Trends in term usage over time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tickerlex.functions.times import format_month
from tickerlex.operators.counts import (
    count_records_by,
    count_terms_by,
    frequency_order,
    join_counts,
)
from tickerlex.operators.ranking import number_rows, running_totals, top_k
from tickerlex.operators.segmenter import explode_terms
from tickerlex.runtime.scratch import materialize, self_contained


def trending_terms(
    headlines: DataFrame, days: int = 7, min_records: int = 5, min_lift: int = 3
) -> DataFrame:
    """Return terms whose share of a day's records is at least `min_lift` times their baseline.

    The baseline is the term's share over the preceding `days` days, with add-one smoothing.
    """
    dated = headlines.filter("published_at IS NOT NULL")
    by_day = dated.selectExpr("unix_date(date(published_at)) AS day", "terms")
    record_counts, daily_totals = count_records_by(by_day, "day")
    baseline_totals = (
        daily_totals.selectExpr(
            f"explode(sequence(day + 1, day + {days:d})) AS day", "n_total"
        )
        .groupBy("day")
        .agg(F.sum("n_total").alias("n_total_before"))
    )
    totals = materialize(daily_totals.join(baseline_totals, "day", "left").fillna(0))
    # Each term has at most one row per day, so the number of days bounds the window partition size.
    lookback = (
        f"PARTITION BY term ORDER BY day RANGE BETWEEN {days} PRECEDING AND 1 PRECEDING"
    )
    return (
        record_counts.selectExpr(
            "*", f"coalesce(sum(n_records) OVER ({lookback}), 0) AS n_before"
        )
        .filter(f"n_records >= {min_records:d}")
        .join(totals, "day", "left")
        .selectExpr(
            "*",
            "cast(n_records AS decimal(18)) * (n_total_before + 1) AS observed",
            "cast(n_total AS decimal(18)) * (n_before + 1) AS expected",
        )
        .filter(f"observed >= {min_lift:d} * expected")
        .selectExpr(
            "date_from_unix_date(day) AS news_day",
            "term",
            "n_records",
            "n_before",
            "double(observed) / double(expected) AS lift",
        )
    )


def monthly_rank_changes(headlines: DataFrame, k: int = 100) -> DataFrame:
    """Return each month's `k` most frequent terms, with their previous month's rank and count."""
    dated = headlines.filter("published_at IS NOT NULL").selectExpr(
        "trunc(date(published_at), 'month') AS month", "terms"
    )
    counts = materialize(count_terms_by(explode_terms(dated), "month"))
    top_terms = top_k(counts, k, ["month"], frequency_order())
    previous_ranks = number_rows(counts, frequency_order(), ["month"]).selectExpr(
        "add_months(month, 1) AS month",
        "term",
        "rank_no AS previous_rank",
        "freq AS previous_freq",
    )
    return (
        top_terms.join(previous_ranks, ["month", "term"], "left")
        .withColumn("news_month", format_month("month"))
        .selectExpr(
            "news_month",
            "bigint(rank_no) AS rank_no",
            "term",
            "freq",
            "previous_rank",
            "coalesce(previous_freq, 0) AS previous_freq",
        )
    )


@self_contained
def vocabulary_growth(headlines: DataFrame) -> DataFrame:
    """Count terms, new terms and new postings per fetch day, with running totals of new ones."""
    by_day = headlines.selectExpr(
        "date(fetched_at) AS fetch_day", "stock_code", "terms"
    )
    occurrences = explode_terms(materialize(by_day))
    daily_counts = materialize(count_terms_by(occurrences, "fetch_day"))

    def get_first_seen(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg(
            F.min("fetch_day").alias("fetch_day"), expr("1L AS freq")
        )

    daily_stats = join_counts(
        ["fetch_day"],
        n_occurrences=daily_counts,
        n_terms=daily_counts.selectExpr("fetch_day", "1L AS freq"),
        n_new_terms=get_first_seen(daily_counts, "term"),
        n_new_postings=get_first_seen(occurrences, "term", "stock_code"),
    )
    return running_totals(
        daily_stats,
        ["fetch_day"],
        {"total_terms": "n_new_terms", "total_postings": "n_new_postings"},
    )
