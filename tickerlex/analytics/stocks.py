"""Relationships between stocks, derived from their news coverage."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct

from tickerlex.analytics.keywords import compute_tf_idf
from tickerlex.operators.counts import with_group_totals
from tickerlex.operators.graphs import symmetrize_edges, connected_components
from tickerlex.operators.lexicon import find_substrings
from tickerlex.operators.pairs import frequent_member_pairs, with_item_values
from tickerlex.operators.vectors import nearest_neighbours, l2_normalize
from tickerlex.runtime.partitioning import broadcast_if_small
from tickerlex.runtime.scratch import materialize


def company_mentions(records: DataFrame, listed_stocks: DataFrame) -> DataFrame:
    """Count each stock's records and URLs whose titles contain another listed company's name."""
    company_names = listed_stocks.selectExpr(
        "company_name AS term", "stock_code AS mentioned_code"
    )
    return (
        find_substrings(records, "title", company_names, "names")
        .selectExpr("stock_code", "url", "explode(array_distinct(names)) AS term")
        .join(broadcast_if_small(company_names), "term")
        .filter("mentioned_code <> stock_code")
        .groupBy("stock_code", "mentioned_code")
        .agg(count("*").alias("n_records"), count_distinct("url").alias("n_urls"))
    )


def co_listed_stocks(records: DataFrame, min_shared: int = 2) -> DataFrame:
    """Return stock pairs that share at least `min_shared` URLs, with their Jaccard similarity."""
    return _compute_overlaps(*_build_listing_baskets(records), min_shared)


def stock_groups(
    records: DataFrame, min_shared: int = 2, inv_min_jaccard: int = 50
) -> DataFrame:
    """Group all stocks into connected components by URL overlap.

    An edge requires at least `min_shared` shared URLs and a Jaccard similarity of at least
    `1 / inv_min_jaccard`.
    """
    listings, url_counts = _build_listing_baskets(records)
    edges = materialize(
        _compute_overlaps(listings, url_counts, min_shared, 1 / inv_min_jaccard)
        .filter(f"{inv_min_jaccard:d} * n_shared >= n_either")
        .selectExpr("stock_a AS a", "stock_b AS b")
    )
    components = with_group_totals(
        connected_components(edges), ["component"], "count(*) AS size"
    )
    degrees = symmetrize_edges(edges).groupBy("node").agg(count("*").alias("degree"))
    return (
        url_counts.selectExpr("item AS node")
        .join(components, "node", "left")
        .join(degrees, "node", "left")
        .selectExpr(
            "node AS stock_code",
            "coalesce(component, node) AS group_code",
            "coalesce(size, 1) AS group_size",
            "coalesce(degree, 0) AS n_links",
        )
    )


def compute_listed_stock_tf_idf(
    headlines: DataFrame, listed_stocks: DataFrame
) -> DataFrame:
    """Return listed stocks' TF-IDF vectors as (`id`, `feature`, `weight`), keeping zero weights."""
    listed_codes = broadcast_if_small(listed_stocks.select("stock_code"))
    weights = compute_tf_idf(headlines.join(listed_codes, "stock_code", "left_semi"))
    return weights.selectExpr(
        "stock_code AS id", "term_id AS feature", "score AS weight"
    )


def similar_stocks(
    headlines: DataFrame, listed_stocks: DataFrame, k: int = 5
) -> DataFrame:
    """Return each listed stock's `k` nearest neighbours by TF-IDF cosine similarity."""
    peers = nearest_neighbours(
        l2_normalize(compute_listed_stock_tf_idf(headlines, listed_stocks)), k
    )
    return peers.withColumnsRenamed({"id": "stock_code", "peer": "peer_code"})


def _build_listing_baskets(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return distinct (URL, stock) pairs as (`basket`, `item`), and the URL count per stock."""
    listings = materialize(
        records.selectExpr("url AS basket", "stock_code AS item").distinct()
    )
    return listings, materialize(listings.groupBy("item").agg(count("*").alias("n")))


def _compute_overlaps(
    listings: DataFrame,
    url_counts: DataFrame,
    min_shared: int,
    min_overlap_ratio: float = 0,
) -> DataFrame:
    pairs = frequent_member_pairs(listings, min_shared, min_overlap_ratio)
    return with_item_values(pairs, url_counts, "n").selectExpr(
        "item_a AS stock_a",
        "item_b AS stock_b",
        "n_shared",
        "n_a + n_b - n_shared AS n_either",
        "n_shared / (n_a + n_b - n_shared) AS jaccard",
    )
