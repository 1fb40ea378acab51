"""Count-min sketches of the index (Cormode and Muthukrishnan, 2005), one per fetch month.

A sketch is a table of at most DEPTH x WIDTH counters. Each occurrence increments one counter per
row, and the estimate for a (term, stock) pair is the minimum of its counters. It never undercounts,
and overcounts by more than 1/100,000 of all occurrences for fewer than 0.1% of pairs.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, count, expr

from tickerlex.functions.times import format_month
from tickerlex.operators.counts import net_counts
from tickerlex.operators.ranking import number_rows
from tickerlex.operators.segmenter import Segmenter, explode_terms
from tickerlex.runtime.partitioning import shuffles_sized_for, repartition_for_explode
from tickerlex.runtime.scratch import materialize
from tickerlex.search.scoring import extract_search_terms
from tickerlex.sources.store import Store, Table

DEPTH = 3
WIDTH = 2**20

_STOCKS_PER_PAGE = 1000
# Segmented titles stored on their own have about four times as many terms per byte as full lines.
_EXPANSION_FACTOR = 4 * DEPTH

FREQUENCY_SKETCHES = Table(
    "frequency_sketches",
    "fetch_month string, counter int, freq bigint",
    merge=net_counts,
    partition_by="fetch_month",
)


def build_frequency_sketches(headlines: DataFrame) -> DataFrame:
    """Build FREQUENCY_SKETCHES rows from `headlines`, omitting zero-valued counters."""
    titles = headlines.select(
        format_month("fetched_at").alias("fetch_month"), "stock_code", "terms"
    )
    terms = explode_terms(
        repartition_for_explode(materialize(titles), growth=_EXPANSION_FACTOR)
    )
    return (
        _with_counters(terms)
        .groupBy("fetch_month", "counter")
        .agg(count("*").alias("freq"))
    )


def store_frequency_sketches(headlines: DataFrame, store: Store) -> None:
    """Overwrite FREQUENCY_SKETCHES without aggregating or sorting a large month in a single task."""
    sketches = build_frequency_sketches(headlines)
    with shuffles_sized_for(sketches, _EXPANSION_FACTOR):
        store.commit(replace={FREQUENCY_SKETCHES: sketches})


def estimate_frequencies(sketches: DataFrame, lookups: DataFrame) -> DataFrame:
    """Add `est_freq` over all months of `sketches` to distinct (`term`, `stock_code`) lookups."""
    probes = materialize(_with_counters(lookups))
    matched_counters = sketches.join(probes, "counter", "left_semi")
    with shuffles_sized_for(matched_counters, DEPTH):
        counter_totals = materialize(
            net_counts(matched_counters.select("counter", "freq"))
        )
        return materialize(
            probes.join(counter_totals, "counter", "left")
            .groupBy("term", "stock_code")
            .agg(expr("min(coalesce(freq, 0)) AS est_freq"))
        )


def build_lookup_pairs(searches: DataFrame, segmenter: Segmenter) -> DataFrame:
    """Return the Cartesian product of the distinct terms and stock codes in the saved searches.

    The full product is intended. Stock codes are paginated so no task holds either full list.
    """
    stocks = searches.filter("stock_code IS NOT NULL").select("stock_code").distinct()
    pages = materialize(
        number_rows(stocks, ["stock_code"])
        .groupBy(expr(f"rank_no div {_STOCKS_PER_PAGE} AS page"))
        .agg(collect_list("stock_code").alias("stock_codes"))
    )
    return (
        extract_search_terms(searches, segmenter)
        .select("term")
        .distinct()
        .selectExpr("term", f"explode(sequence(0L, {pages.count() - 1})) AS page")
        .join(pages, "page")
        .selectExpr("term", "explode(stock_codes) AS stock_code")
    )


def _with_counters(pairs: DataFrame) -> DataFrame:
    counter_exprs = (
        f"int({row * WIDTH} + pmod(xxhash64({row}, term, stock_code), {WIDTH}))"
        for row in range(DEPTH)
    )
    return pairs.selectExpr(
        "*", f"explode(array({', '.join(counter_exprs)})) AS counter"
    )
