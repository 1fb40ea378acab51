"""Dictionary and stop list coverage of the headlines, and candidate additions to both lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr

from tickerlex.functions.text import (
    extract_han_runs,
    is_han,
    is_han_character,
    split_by_script,
)
from tickerlex.operators.counts import (
    count_terms_by,
    compute_global_aggregate,
    join_counts,
    with_group_totals,
)
from tickerlex.operators.ranking import top_k
from tickerlex.operators.records import with_news_month, with_sector
from tickerlex.operators.segmenter import Segmenter, explode_terms
from tickerlex.runtime.partitioning import broadcast_if_small
from tickerlex.runtime.scratch import materialize


def dictionary_usage(
    records: DataFrame, dictionary: DataFrame, stopwords: DataFrame
) -> DataFrame:
    """Assign each dictionary entry a `status`: unusable, stopped, used, shadowed or absent.

    A shadowed entry appears in a title, but the segmenter always selects an overlapping entry.
    """
    segmented = Segmenter(dictionary).cut(
        records, extract_han_runs("title"), {"cut": "forward", "found": "all"}
    )
    matches = explode_terms(
        segmented.selectExpr("stack(2, cut, 1L, found, 0L) AS (terms, freq)")
    )
    usage = matches.groupBy("term").agg(F.sum("freq").alias("freq"))
    entry_counts = join_counts(
        ["term"],
        n_entries=dictionary.selectExpr("term", "1L AS freq"),
        n_stop_entries=stopwords.selectExpr("term", "1L AS freq"),
    )
    status = expr("""
        CASE
            WHEN NOT usable THEN 'unusable'
            WHEN n_stop_entries > 0 THEN 'stopped'
            WHEN freq > 0 THEN 'used'
            WHEN freq = 0 THEN 'shadowed'
            ELSE 'absent'
        END AS status
    """)
    return (
        entry_counts.filter("term IS NOT NULL AND n_entries > 0")
        .join(usage, "term", "left")
        .withColumn("usable", is_han("term"))
        .select("term", "n_entries", expr("coalesce(freq, 0) AS freq"), status)
    )


def dictionary_coverage(
    records: DataFrame,
    dictionary: DataFrame,
    stopwords: DataFrame,
    listed_stocks: DataFrame,
) -> DataFrame:
    """Compute the share of Han headline text covered by the word lists, by sector and month."""
    segmented = Segmenter(dictionary).cut(
        records, extract_han_runs("title"), {"terms": "forward"}
    )
    segmented = with_sector(with_news_month(segmented), listed_stocks)
    counts = (
        explode_terms(segmented)
        .groupBy("sector", "news_month", "term")
        .agg(count("*").alias("freq"))
    )
    stop_terms = stopwords.selectExpr("term", "true AS stopped").distinct()
    known_chars = _known_characters(dictionary, stopwords).selectExpr(
        "term", "true AS known"
    )
    return (
        counts.join(stop_terms, "term", "left")
        .join(known_chars, "term", "left")
        .groupBy("sector", "news_month")
        .agg(
            F.sum("freq").alias("n_tokens"),
            expr("sum(freq * length(term)) AS n_chars"),
            expr("sum(if(stopped, freq, 0)) AS n_stopped"),
            expr("sum(if(length(term) = 1 AND known IS NULL, freq, 0)) AS n_unknown"),
        )
        .selectExpr("*", "(n_chars - n_unknown) / n_chars AS coverage")
    )


def new_word_candidates(
    records: DataFrame, dictionary: DataFrame, stopwords: DataFrame, min_titles: int = 3
) -> DataFrame:
    """Find recurring spans of out-of-vocabulary (OOV) characters, which are likely missing words.

    `n_left` and `n_right` count the distinct characters adjacent to a span, with a title boundary
    counting as one. Real words tend to appear in many different contexts.
    """
    # Non-Han runs are kept whole, so the tokens cover the title and neighbours are adjacent in it.
    segmented = Segmenter(dictionary).cut(
        records, split_by_script("title"), {"tokens": "forward"}
    )
    oov_chars = (
        segmented.selectExpr(
            "line_id", "stock_code", "unhex(sha2(title, 256)) AS title_key", "tokens"
        )
        .selectExpr("*", "posexplode(tokens) AS (pos, term)")
        .filter(is_han_character("term"))
        .selectExpr(
            "* EXCEPT (tokens)",
            "coalesce(right(get(tokens, pos - 1), 1), '') AS before",
            "coalesce(left(get(tokens, pos + 1), 1), '') AS after",
        )
        .join(_known_characters(dictionary, stopwords), "term", "left_anti")
    )
    oov_spans = (
        oov_chars.selectExpr(
            "*",
            "pos - row_number() OVER (PARTITION BY line_id ORDER BY pos) AS stretch",
        )
        .groupBy("line_id", "stretch", "stock_code", "title_key")
        .agg(
            expr("sort_array(collect_list(struct(pos, term, before, after))) AS chars")
        )
        .filter("size(chars) >= 2")
    )
    return (
        oov_spans.groupBy(expr("array_join(chars.term, '') AS candidate"))
        .agg(
            count("*").alias("freq"),
            count_distinct("title_key").alias("n_titles"),
            count_distinct("stock_code").alias("n_stocks"),
            expr("count(DISTINCT chars[0].before) AS n_left"),
            expr("count(DISTINCT element_at(chars, -1).after) AS n_right"),
        )
        .filter(f"n_titles >= {min_titles:d}")
    )


def stop_word_candidates(
    headlines: DataFrame, k: int = 100, min_freq: int = 100
) -> DataFrame:
    """Return the `k` frequent terms that are least specific to any stock.

    `evenness` is the overlap between a term's distribution over stocks and that of all terms.
    """
    counts = materialize(count_terms_by(explode_terms(headlines)))
    stock_totals = materialize(
        counts.groupBy("stock_code").agg(F.sum("freq").alias("stock_freq"))
    )
    evenness = (
        with_group_totals(counts, ["term"], "sum(freq) AS term_freq")
        .filter(f"term_freq >= {min_freq:d}")
        .join(stock_totals, "stock_code", "left")
        .withColumn(
            "all_freq", compute_global_aggregate(stock_totals, "sum(stock_freq)")
        )
        .groupBy("term")
        .agg(
            F.sum("freq").alias("freq"),
            count("*").alias("n_stocks"),
            expr("sum(least(freq / term_freq, stock_freq / all_freq)) AS evenness"),
        )
    )
    ranked = top_k(evenness, k, [], [F.round("evenness", 9).desc(), "term"])
    return ranked.select("rank_no", *evenness.columns)


def _known_characters(dictionary: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Return the single Han characters in either list. Longer Han tokens are dictionary words."""
    entries = dictionary.select("term").union(stopwords.select("term"))
    return broadcast_if_small(entries.filter(is_han_character("term")).distinct())
