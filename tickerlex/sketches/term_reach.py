"""Approximate distinct article counts from HyperLogLog sketches per term and month."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, hll_union_agg, lit

from tickerlex.functions.times import format_month
from tickerlex.operators.counts import DEFAULT_MIN_FREQUENCY, with_group_totals
from tickerlex.operators.segmenter import explode_terms
from tickerlex.sources.store import Table

# 2^13 registers: at most about 4 KB per sketch and a standard error near 1.2%.
LOG2_REGISTERS = 13


def _merge_sketches(sketches: DataFrame) -> DataFrame:
    return sketches.groupBy("term", "fetch_month").agg(
        F.sum("freq").alias("freq"), hll_union_agg("urls").alias("urls")
    )


REACH_SKETCHES = Table(
    "reach_sketches",
    "term string, fetch_month string, freq bigint, urls binary",
    merge=_merge_sketches,
    partition_by="fetch_month",
)


def build_reach_sketches(headlines: DataFrame) -> DataFrame:
    """Build REACH_SKETCHES rows from `headlines`."""
    terms = explode_terms(
        headlines.withColumn("fetch_month", format_month("fetched_at"))
    )
    return terms.groupBy("term", "fetch_month").agg(
        count("*").alias("freq"), expr(f"hll_sketch_agg(url, {LOG2_REGISTERS}) AS urls")
    )


def estimate_reach(
    sketches: DataFrame, min_freq: int = DEFAULT_MIN_FREQUENCY
) -> DataFrame:
    """Return `est_urls` per frequent term and month, plus an 'all' rollup of the merged sketches."""
    monthly = (
        with_group_totals(sketches, ["term"], "sum(freq) AS total")
        .filter(f"total >= {min_freq:d}")
        .drop("total")
    )
    overall = _merge_sketches(monthly.withColumn("fetch_month", lit("all")))
    return monthly.unionByName(overall).selectExpr(
        "term", "fetch_month", "freq", "hll_sketch_estimate(urls) AS est_urls"
    )
