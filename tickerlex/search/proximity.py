"""Proximity search over the stored positional index, without reading or segmenting headlines."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, count_if, expr, greatest, lead

from tickerlex.operators.counts import count_terms, with_group_totals
from tickerlex.operators.ranking import first_per_key
from tickerlex.runtime.partitioning import broadcast_if_small
from tickerlex.runtime.scratch import materialize

_POSITION_SENTINEL = 2**31 - 1
_MAX_PUSHDOWN_TERMS = 10_000


def match_nearby(index: DataFrame, terms: DataFrame, max_between: int = 2) -> DataFrame:
    """Find headlines that contain all of a search's terms close together, in any order.

    `index` has (`term`, `line_id`, `pos`) rows and `terms` has distinct (`search_id`, `term`) rows.
    `n_between` is the number of other tokens in the shortest span that contains every term.
    """
    search_terms = materialize(
        with_group_totals(terms, ["search_id"], "count(*) AS n_terms")
    )
    hits = materialize(_lookup_positions(index, terms.select("term").distinct()))
    single_term_hits = hits.join(
        broadcast_if_small(search_terms.filter("n_terms = 1")), "term"
    )
    multi_term_spans = _compute_min_spans(
        _filter_by_rarest_term(hits, search_terms.filter("n_terms > 1"))
    )
    return (
        single_term_hits.selectExpr("search_id", "line_id", "0 AS n_between")
        .distinct()
        .union(multi_term_spans.filter(f"n_between <= {max_between:d}"))
    )


def _lookup_positions(index: DataFrame, terms: DataFrame) -> DataFrame:
    """Look up the positions of `terms`, using predicate pushdown to skip row groups for short lists."""
    index = index.select("term", "line_id", "pos")
    term_values = [row.term for row in terms.take(_MAX_PUSHDOWN_TERMS + 1)]
    if len(term_values) <= _MAX_PUSHDOWN_TERMS:
        return index.filter(col("term").isin(term_values))
    return index.join(broadcast_if_small(terms), "term", "left_semi")


def _filter_by_rarest_term(hits: DataFrame, search_terms: DataFrame) -> DataFrame:
    """Return each search's hits, restricted to headlines that contain its rarest term."""
    term_counts = search_terms.join(count_terms(hits), "term", "left")
    rarest_terms = first_per_key(
        term_counts, ["search_id"], [asc_nulls_first("freq"), "term"]
    )
    candidates = hits.join(broadcast_if_small(materialize(rarest_terms)), "term")
    return (
        candidates.select("search_id", "line_id")
        .distinct()
        .join(broadcast_if_small(search_terms), "search_id")
        .join(hits, ["line_id", "term"])
    )


def _compute_min_spans(hits: DataFrame) -> DataFrame:
    headline_window = Window.partitionBy("search_id", "line_id")
    term_window = Window.partitionBy("search_id", "line_id", "term").orderBy("pos")
    preceding_window = headline_window.orderBy("pos").rowsBetween(
        Window.unboundedPreceding, -1
    )
    hits = hits.repartition("search_id", "line_id").withColumns(
        {
            "first_pos": F.min("pos").over(term_window),
            "next_pos": lead("pos", default=_POSITION_SENTINEL).over(term_window),
        }
    )
    # A span starting at `pos` must extend to each term's first occurrence and, for every hit
    # before `pos`, to the next occurrence of that term.
    spans = hits.withColumns(
        {
            "n_found": count_if(col("pos") == col("first_pos")).over(headline_window),
            "end": greatest(
                F.max("first_pos").over(headline_window),
                F.max("next_pos").over(preceding_window),
            ),
        }
    )
    return (
        spans.filter(f"n_found = n_terms AND end < {_POSITION_SENTINEL}")
        .groupBy("search_id", "line_id")
        .agg(expr("int(min(end - pos + 1 - n_terms)) AS n_between"))
    )
