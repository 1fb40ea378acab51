"""Boolean and phrase matching of headlines against saved searches.

Each search is joined to the headlines on a single anchor term, and its remaining conditions are
applied as post-join filters. The longest term is the anchor because it tends to be most selective.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tickerlex.operators.segmenter import Segmenter
from tickerlex.runtime.partitioning import broadcast_if_small
from tickerlex.runtime.scratch import materialize


def prepare_searches(searches: DataFrame, segmenter: Segmenter) -> DataFrame:
    """Segment and materialize saved searches for reuse by `match_all_words`."""
    segmented = segmenter.terms(searches, "search_text", "wanted")
    segmented = segmenter.terms(segmented, "exclude_text", "excluded")
    columns = "search_id", "only_stock", "anchor", "wanted", "excluded"
    return broadcast_if_small(
        materialize(_with_anchor_term(segmented, "wanted").select(*columns))
    )


def match_all_words(headlines: DataFrame, prepared_searches: DataFrame) -> DataFrame:
    """Return one row per search and matching headline.

    A headline matches if it has all required terms, no excluded terms and passes the stock filter.
    """
    return (
        headlines.selectExpr("*", "explode(array_distinct(terms)) AS anchor")
        .join(prepared_searches, "anchor")
        .filter("only_stock IS NULL OR only_stock = stock_code")
        .filter(
            "size(array_except(wanted, terms)) = 0 AND NOT arrays_overlap(excluded, terms)"
        )
        .select("search_id", *headlines.columns)
    )


def match_phrases(
    records: DataFrame, searches: DataFrame, segmenter: Segmenter
) -> DataFrame:
    """Return (`search_id`, `line_id`, `n_hits`, `first_pos`) for exact phrase matches in titles.

    Stop words count as part of the phrase; punctuation between tokens is ignored.
    """
    phrases = materialize(
        _with_anchor_term(
            segmenter.tokens(searches, "search_text", "phrase"), "phrase"
        ).selectExpr(
            "search_id",
            "only_stock",
            "anchor",
            "phrase",
            "int(array_position(phrase, anchor)) - 1 AS lead",
        )
    )
    return (
        segmenter.tokens(records, "title")
        .selectExpr(
            "line_id", "stock_code", "tokens", "posexplode(tokens) AS (index, anchor)"
        )
        .join(broadcast_if_small(phrases), "anchor")
        .selectExpr("*", "index - lead + 1 AS pos")
        .filter("only_stock IS NULL OR only_stock = stock_code")
        .filter("pos >= 1 AND slice(tokens, greatest(pos, 1), size(phrase)) = phrase")
        .groupBy("search_id", "line_id")
        .agg(count("*").alias("n_hits"), F.min("pos").alias("first_pos"))
    )


def _with_anchor_term(searches: DataFrame, terms_col: str) -> DataFrame:
    longest_term = (
        f"array_max(transform({terms_col}, w -> struct(length(w), w AS word))).word"
    )
    return searches.filter(f"size({terms_col}) > 0").selectExpr(
        "*", "stock_code AS only_stock", f"{longest_term} AS anchor"
    )
