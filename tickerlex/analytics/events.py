"""Daily event detection from clusters of trending terms, and per-stock news signals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tickerlex.analytics.trends import trending_terms
from tickerlex.operators.graphs import connected_components
from tickerlex.operators.pairs import frequent_member_pairs, with_item_values
from tickerlex.operators.ranking import first_per_key
from tickerlex.operators.segmenter import Segmenter
from tickerlex.runtime.partitioning import broadcast_if_small
from tickerlex.runtime.scratch import materialize, self_contained


@self_contained
def news_events(
    headlines: DataFrame, min_titles: int = 3, one_in: int = 5
) -> DataFrame:
    """Cluster each day's trending terms into events, with stock coverage and the first headline.

    Two terms are connected if they co-occur in at least `min_titles` of the day's distinct titles
    and their title sets have a Jaccard similarity of at least `1 / one_in`. A record belongs to an
    event if it contains at least two of the event's terms.
    """
    dated_headlines = materialize(
        headlines.filter("published_at IS NOT NULL").selectExpr(
            "line_id",
            "stock_code",
            "published_at",
            "title",
            "array_distinct(terms) AS terms",
        )
    )
    # Each trending (day, term) pair gets its own item id, so the daily graphs are disjoint.
    items = materialize(
        trending_terms(dated_headlines).selectExpr(
            "news_day", "term", "monotonically_increasing_id() item"
        )
    )
    mentions = materialize(
        dated_headlines.selectExpr(
            "* EXCEPT (terms)", "date(published_at) news_day", "explode(terms) term"
        )
        .join(broadcast_if_small(items), ["news_day", "term"])
        .drop("term")
    )
    edges = _build_term_edges(mentions, min_titles, one_in)
    components = materialize(connected_components(edges).toDF("item", "event"))
    event_terms = (
        components.join(items, "item")
        .groupBy("event", "news_day")
        .agg(expr("array_join(sort_array(collect_list(term)), ' ') AS terms"))
    )
    coverage = _summarise_event_coverage(
        mentions.join(broadcast_if_small(components), "item")
    )
    return event_terms.join(coverage, "event").drop("event")


def daily_signals(
    records: DataFrame, segmenter: Segmenter, lookback_days: int = 28
) -> DataFrame:
    """Compute `attention` and `novelty` per stock and fetch day against the prior `lookback_days`.

    Records are deduplicated to the earliest fetch per stock and URL, avoiding look-ahead bias.
    """
    first_fetches = first_per_key(
        records, ["stock_code", "url"], ["fetched_at", "line_id"]
    )
    # Append a null sentinel to each record's terms so the same aggregation also counts records.
    counts = (
        segmenter.terms(first_fetches, "title")
        .selectExpr(
            "stock_code",
            "unix_date(date(fetched_at)) AS day",
            "explode(array_union(terms, array(string(NULL)))) AS term",
        )
        .groupBy("stock_code", "term", "day")
        .count()
    )
    # Each (stock, term) has at most one row per day, so the date range bounds the partition size.
    lookback_window = (
        f"ORDER BY day RANGE BETWEEN {lookback_days:d} PRECEDING AND 1 PRECEDING"
    )
    return (
        counts.selectExpr(
            "*",
            f"sum(count) OVER (PARTITION BY stock_code, term {lookback_window}) earlier",
        )
        .groupBy("stock_code", "day")
        .agg(
            expr("sum(count) FILTER (WHERE term IS NULL) AS n_items"),
            expr("nvl(sum(earlier) FILTER (WHERE term IS NULL), 0) AS n_before"),
            count("term").alias("n_terms"),
            expr("count(term) FILTER (WHERE earlier IS NULL) AS n_fresh"),
        )
        .selectExpr(
            "stock_code",
            "date_from_unix_date(day) AS fetch_day",
            "n_items",
            "n_before",
            f"{lookback_days} * n_items / (n_before + 1) AS attention",
            "n_terms",
            "n_fresh",
            "try_divide(n_fresh, n_terms) AS novelty",
        )
    )


def _build_term_edges(mentions: DataFrame, min_titles: int, one_in: int) -> DataFrame:
    title_items = materialize(
        mentions.selectExpr("news_day || title AS basket", "item").distinct()
    )
    totals = materialize(title_items.groupBy("item").agg(count("*").alias("n")))
    return (
        with_item_values(
            frequent_member_pairs(title_items, min_titles, 1 / one_in), totals, "n"
        )
        .filter(f"{one_in:d} * n_shared >= n_a + n_b - n_shared")
        .selectExpr("item_a AS a", "item_b AS b")
    )


def _summarise_event_coverage(mentions: DataFrame) -> DataFrame:
    """For each `event`, summarise the records that contain at least two of its terms."""
    records = mentions.groupBy(
        "event", "stock_code", "published_at", "line_id", "title"
    ).count()
    by_stock = (
        records.filter("count >= 2")
        .groupBy("event", "stock_code")
        .agg(
            count("*").alias("n"),
            expr("min(struct(published_at, line_id, title)) AS first"),
        )
    )
    return by_stock.groupBy("event").agg(
        F.sum("n").alias("n_records"),
        count("*").alias("n_stocks"),
        expr("min(struct(-n, stock_code)).stock_code AS top_stock"),
        expr("min(first).line_id AS first_line_id"),
        expr("min(first).title AS first_title"),
    )
