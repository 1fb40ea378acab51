"""Relevance ranking of stocks and articles for saved searches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr

from tickerlex.operators.counts import count_terms_by
from tickerlex.operators.ranking import top_k
from tickerlex.operators.segmenter import Segmenter, explode_terms
from tickerlex.runtime.partitioning import broadcast_if_small, estimate_num_partitions
from tickerlex.runtime.scratch import materialize

# Standard BM25 parameters: term frequency saturation and title length normalization.
BM25_K1 = 1.2
BM25_B = 0.75
# Estimated join fan-out, since common terms appear in many searches. Only used to size partitions.
_MATCHES_PER_WORD = 4


def extract_search_terms(searches: DataFrame, segmenter: Segmenter) -> DataFrame:
    """Return (`search_id`, `term`) for each distinct term in `search_text`, excluding stop words."""
    segmented = segmenter.terms(searches, "search_text")
    return materialize(
        segmented.selectExpr("search_id", "explode(array_distinct(terms)) AS term")
    )


def top_stocks(headlines: DataFrame, terms: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` stocks per search by number of matched `terms`, then total frequency."""
    terms = broadcast_if_small(terms)
    counts = count_terms_by(explode_terms(headlines).join(terms, "term", "left_semi"))
    matches = (
        counts.join(terms, "term")
        .groupBy("search_id", "stock_code")
        .agg(count("*").alias("n_matched"), F.sum("freq").alias("freq"))
    )
    ranked = top_k(
        matches, k, ["search_id"], [desc("n_matched"), desc("freq"), "stock_code"]
    )
    return ranked.select("search_id", "rank_no", "stock_code", "n_matched", "freq")


def top_articles(articles: DataFrame, terms: DataFrame, k: int = 10) -> DataFrame:
    """Return the `k` articles with the highest BM25 `score` for each search's `terms`."""
    terms = broadcast_if_small(terms)
    articles = materialize(articles.selectExpr("url", "terms", "size(terms) AS length"))
    # Partition by URL to count and score each article in one task, without shuffling its matches.
    num_partitions = estimate_num_partitions(articles, _MATCHES_PER_WORD)
    postings = materialize(
        explode_terms(articles.repartition(num_partitions, "url"))
        .join(terms, "term", "left_semi")
        .groupBy("term", "url", "length")
        .agg(count("*").alias("freq"))
    )
    doc_freqs = materialize(terms.join(postings.groupBy("term").count(), "term"))
    n_articles, mean_length = articles.selectExpr(
        "count(*)", "nvl(avg(length), 1)"
    ).first()
    idf = f"ln(1 + ({n_articles} - count + 0.5D) / (count + 0.5D))"
    length_norm = f"{BM25_K1}D * (1 - {BM25_B}D + {BM25_B}D * length / {mean_length}D)"
    scores = (
        postings.repartition(num_partitions, "url")
        .join(broadcast_if_small(doc_freqs), "term")
        .groupBy("search_id", "url")
        .agg(
            expr(
                f"sum({idf} * ({BM25_K1}D + 1) * freq / (freq + {length_norm})) AS score"
            )
        )
    )
    ranked = top_k(scores, k, ["search_id"], [F.round("score", 6).desc(), "url"])
    return ranked.select("search_id", "rank_no", "url", "score")
