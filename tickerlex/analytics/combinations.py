"""Term associations: co-occurrence, frequent n-grams, frequent itemsets and TextRank."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, count, expr, sort_array

from tickerlex.operators.counts import (
    count_terms,
    compute_global_aggregate,
    filter_by_min_frequency,
)
from tickerlex.operators.graphs import page_rank
from tickerlex.operators.itemsets import frequent_itemsets
from tickerlex.operators.pairs import frequent_pairs, item_totals, with_item_values
from tickerlex.operators.segmenter import Segmenter, explode_terms
from tickerlex.runtime.partitioning import broadcast_if_small
from tickerlex.runtime.scratch import materialize


def term_cooccurrence(headlines: DataFrame, min_records: int = 5) -> DataFrame:
    """Return term pairs that co-occur in at least `min_records` records, with their `lift`."""
    baskets = _deduplicate_baskets(
        headlines.selectExpr("sort_array(array_distinct(terms)) AS items")
    )
    totals = item_totals(baskets)
    return (
        with_item_values(
            frequent_pairs(baskets, min_records, totals=totals), totals, "n"
        )
        .withColumn("n_records", compute_global_aggregate(baskets, "sum(weight)"))
        .selectExpr(
            "item_a AS term_a",
            "item_b AS term_b",
            "n_shared AS n_both",
            "n_a",
            "n_b",
            "double(n_shared) * n_records / (double(n_a) * n_b) AS lift",
        )
    )


def frequent_phrases(
    records: DataFrame, segmenter: Segmenter, max_words: int = 4, min_freq: int = 10
) -> DataFrame:
    """Return frequent n-grams of 2 to `max_words` words. N-grams never span a stop word."""
    # Stop words and positions past the end of the title are null, making the whole n-gram null.
    word_exprs = [f"get(terms, start + {offset})" for offset in range(max_words)]
    ngram_exprs = [
        " || ' ' || ".join(word_exprs[:length]) for length in range(2, max_words + 1)
    ]
    counts = (
        segmenter.terms(records, "title", keep_gaps=True)
        .selectExpr("stock_code", "terms", "posexplode(terms) AS (start, term)")
        .selectExpr("stock_code", f"explode(array({', '.join(ngram_exprs)})) AS phrase")
        .filter("phrase IS NOT NULL")
        .groupBy("phrase")
        .agg(
            count("*").alias("freq"),
            expr("bigint(size(collect_set(stock_code))) n_stocks"),
        )
    )
    return filter_by_min_frequency(counts, min_freq).selectExpr(
        "phrase", "size(split(phrase, ' ')) AS n_words", "freq", "n_stocks"
    )


def frequent_term_sets(
    articles: DataFrame,
    max_terms: int = 4,
    min_articles: int = 5,
    support_divisor: int = 2000,
) -> DataFrame:
    """Return frequent itemsets of 2 to `max_terms` terms.

    Each must occur in at least `min_articles` articles and have support >= `1 / support_divisor`.
    """
    articles = materialize(
        articles.selectExpr(
            "monotonically_increasing_id() AS article", "array_distinct(terms) AS terms"
        )
    )
    n_articles = articles.count()
    min_count = max(min_articles, -(-n_articles // support_divisor))
    article_terms = explode_terms(articles)
    # At most `support_divisor` * mean title length terms remain, regardless of corpus size.
    frequent_terms = filter_by_min_frequency(
        count_terms(article_terms), min_count
    ).orderBy("freq", "term")
    items = materialize(
        frequent_terms.selectExpr("term", "monotonically_increasing_id() AS item")
    )
    baskets = _deduplicate_baskets(
        article_terms.join(broadcast_if_small(items), "term")
        .groupBy("article")
        .agg(sort_array(collect_list("item")).alias("items"))
    )
    return (
        frequent_itemsets(baskets, min_count, max_terms)
        .selectExpr("*", "explode(items) AS item")
        .join(items, "item", "left")
        .groupBy("items", "n_baskets")
        .agg(expr("array_join(sort_array(collect_list(term)), ' ') AS term_set"))
        .selectExpr(
            "term_set",
            "size(items) AS n_terms",
            "n_baskets AS n_articles",
            f"n_baskets / {n_articles} AS support",
        )
    )


def term_textrank(headlines: DataFrame, iterations: int = 20) -> DataFrame:
    """Run PageRank on the graph of adjacent terms (TextRank; Mihalcea and Tarau, EMNLP 2004)."""
    edges = (
        headlines.selectExpr("terms", "posexplode(terms) AS (index, term)")
        .selectExpr("term", "get(terms, index + 1) AS next")
        .filter("term <> next")
        .groupBy(expr("least(term, next) AS a"), expr("greatest(term, next) AS b"))
        .agg(count("*").alias("weight"))
    )
    return page_rank(edges, iterations).withColumnRenamed("node", "term")


def _deduplicate_baskets(baskets: DataFrame) -> DataFrame:
    """Materialize the distinct non-empty `items` arrays, with their row counts as `weight`."""
    return materialize(
        baskets.filter("size(items) > 0")
        .groupBy("items")
        .agg(count("*").alias("weight"))
    )
