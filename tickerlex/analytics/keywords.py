"""Term statistics and keyword extraction: overall, per stock and per sector."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if, expr

from tickerlex.operators.counts import (
    count_records_by,
    count_terms_by,
    frequency_order,
    compute_global_aggregate,
    with_group_totals,
)
from tickerlex.operators.ranking import top_k
from tickerlex.operators.records import with_news_month, with_sector
from tickerlex.operators.segmenter import explode_terms_with_first_flag, explode_terms
from tickerlex.runtime.partitioning import broadcast_if_small
from tickerlex.runtime.scratch import materialize, self_contained


@self_contained
def term_directory(headlines: DataFrame) -> DataFrame:
    """Return each term's frequency, record/stock/URL counts, publication range and top stock."""
    headlines = materialize(
        headlines.select("stock_code", "url", "published_at", "terms")
    )
    per_stock = (
        explode_terms_with_first_flag(headlines)
        .groupBy("term", "stock_code")
        .agg(
            count("*").alias("freq"),
            count_if("first_in_row").alias("n_records"),
            F.min("published_at").alias("first_at"),
            F.max("published_at").alias("last_at"),
        )
    )
    per_term = per_stock.groupBy("term").agg(
        F.sum("freq").alias("freq"),
        F.sum("n_records").alias("n_records"),
        count("*").alias("n_stocks"),
        expr("min(struct(-freq, stock_code)).stock_code AS top_stock"),
        F.max("freq").alias("top_freq"),
        F.min("first_at").alias("first_published_at"),
        F.max("last_at").alias("last_published_at"),
    )
    url_counts = (
        explode_terms(headlines)
        .groupBy("term")
        .agg(count_distinct("url").alias("n_urls"))
    )
    return per_term.join(url_counts, "term").select(
        "term",
        "freq",
        "n_records",
        "n_stocks",
        "n_urls",
        "top_stock",
        "top_freq",
        "first_published_at",
        "last_published_at",
    )


def compute_tf_idf(headlines: DataFrame) -> DataFrame:
    """Compute TF-IDF per stock and term as `score = freq * ln(all_stocks / n_stocks)`.

    `n_stocks` is the number of stocks with the term, and `term_id` is the term's 64-bit hash.
    """
    counts = materialize(count_terms_by(explode_terms(headlines)))
    doc_freqs = materialize(
        counts.groupBy("term")
        .agg(count("*").alias("n_stocks"))
        .withColumn(
            "all_stocks", compute_global_aggregate(counts, "count(DISTINCT stock_code)")
        )
    )
    return counts.join(doc_freqs, "term", "left").selectExpr(
        "stock_code",
        "term",
        "xxhash64(term) AS term_id",
        "freq",
        "n_stocks",
        "freq * ln(all_stocks / n_stocks) AS score",
    )


def stock_keywords(headlines: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` terms for each stock by TF-IDF score."""
    top_terms = top_k(
        compute_tf_idf(headlines),
        k,
        ["stock_code"],
        [F.round("score", 6).desc(), "term"],
    )
    return top_terms.select(
        "stock_code", "rank_no", "term", "freq", "n_stocks", "score"
    )


def sector_month_top_terms(
    headlines: DataFrame, listed_stocks: DataFrame, k: int = 10
) -> DataFrame:
    """Return the `k` most frequent terms per (sector, month), per sector, per month and overall."""
    enriched = with_sector(with_news_month(headlines), listed_stocks)
    # Roll up all four grains from the finest-grain counts to avoid replicating every occurrence.
    base_counts = (
        explode_terms(enriched)
        .groupBy("sector", "news_month", "term")
        .agg(count("*").alias("n"))
    )
    stacked_counts = base_counts.selectExpr(
        "term",
        "n",
        """stack(4,
            'sector_month', sector, news_month,
            'sector', sector, 'all',
            'month', 'all', news_month,
            'total', 'all', 'all'
        ) AS (grain, sector, news_month)""",
    )
    group_cols = ["grain", "sector", "news_month"]
    counts = materialize(
        stacked_counts.groupBy(*group_cols, "term").agg(F.sum("n").alias("freq"))
    )
    totals = counts.groupBy(*group_cols).agg(F.sum("freq").alias("group_freq"))
    return (
        top_k(counts, k, group_cols, frequency_order())
        .join(totals, group_cols)
        .selectExpr(
            *group_cols, "rank_no", "term", "freq", "freq / group_freq AS group_share"
        )
    )


def sector_distinctive_terms(
    headlines: DataFrame, listed_stocks: DataFrame, k: int = 20, min_records: int = 5
) -> DataFrame:
    """Return the `k` most over-represented terms in each sector's records, ranked by chi-square."""
    sectors = listed_stocks.filter("sector IS NOT NULL").select("stock_code", "sector")
    sector_headlines = headlines.join(broadcast_if_small(sectors), "stock_code")
    doc_freqs, sector_totals = count_records_by(sector_headlines, "sector")
    # Compute ad - bc of the 2x2 contingency table in decimal, as the products can overflow bigint.
    determinant = (
        "cast(n_records AS decimal(18)) * n_all - cast(n_total AS decimal(18)) * n_term"
    )
    margin_product = "double(n_term) * (n_all - n_term) * n_total * (n_all - n_total)"
    candidates = (
        with_group_totals(doc_freqs, ["term"], "sum(n_records) AS n_term")
        .join(sector_totals, "sector", "left")
        .withColumn("n_all", compute_global_aggregate(sector_totals, "sum(n_total)"))
        .filter(f"n_records >= {min_records:d} AND {determinant} > 0")
        .selectExpr(
            "*",
            f"n_all * pow(double({determinant}), 2) / ({margin_product}) AS chi_square",
        )
    )
    top_terms = top_k(
        candidates, k, ["sector"], [F.round("chi_square", 4).desc(), "term"]
    )
    return top_terms.select("sector", "rank_no", "term", "n_records", "chi_square")
