"""Sessionize each stock's headlines into bursts, with at most an hour between publications."""

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, negative

from tickerlex.operators.counts import frequency_order, net_counts
from tickerlex.operators.ranking import first_per_key
from tickerlex.operators.segmenter import Segmenter, explode_terms
from tickerlex.plans.inverted_index import tokenize_headlines
from tickerlex.runtime.scratch import materialize
from tickerlex.sources.store import Store, Table
from tickerlex.streaming.job import StreamJob

MAX_GAP = "INTERVAL 60 MINUTES"

_BURST_KEYS = ["stock_code", "burst_start"]


def _week_index_sql(time_expr: str) -> str:
    return f"int(floor(unix_date(date({time_expr})) / 7))"


# A row is retracted by appending a copy with a negative count; the two cancel out on merge.
# A burst is stored in every week partition in which a new record could merge with it.
BURSTS = Table(
    "bursts",
    "stock_code string, burst_start timestamp_ntz, burst_end timestamp_ntz, n_records bigint,"
    " top_term string, sign bigint, week int",
    functools.partial(net_counts, count="sign"),
    partition_by="week",
    sort_by="burst_end",
)
BURST_TERMS = Table(
    "burst_terms",
    "stock_code string, burst_start timestamp_ntz, term string, freq bigint",
    net_counts,
    partition_by=_week_index_sql("burst_start"),
    sort_by="burst_start",
)


class BurstStream(StreamJob):
    """Retains every burst and its term counts, since a late record may extend or merge any of them.

    Each minute with new records starts as its own interval. It is merged with the stored bursts
    within `MAX_GAP`, which are then retracted. However late a record is, a batch reads only the
    week partitions that contain its own records or the starts of those bursts.
    """

    def __init__(self, store: Store, segmenter: Segmenter, min_records: int = 3):
        super().__init__(store)
        self.segmenter = segmenter
        self.min_records = min_records

    def changes(self, batch: DataFrame) -> dict[Table, DataFrame]:
        headlines = materialize(
            tokenize_headlines(batch, self.segmenter)
            .filter("published_at IS NOT NULL")
            .selectExpr(
                "stock_code", "published_at AS burst_start", "terms", "1L AS freq"
            )
        )
        intervals = materialize(_merge_intervals(self._new_and_nearby(headlines)))
        old_bursts = intervals.filter("NOT is_new")
        old_terms = self._terms_of(old_bursts)
        terms = materialize(_aggregate_burst_terms(intervals, headlines, old_terms))
        bursts = _aggregate_bursts(intervals, terms)
        retractions = old_bursts.selectExpr(*bursts.columns, "-1L AS sign")
        weeks_expr = f"sequence({_week_index_sql(f'burst_start - {MAX_GAP}')}, {_week_index_sql(f'burst_end + {MAX_GAP}')})"
        burst_deltas = bursts.selectExpr("*", "1L AS sign").union(retractions)
        return {
            BURSTS: burst_deltas.selectExpr("*", f"explode({weeks_expr}) AS week"),
            BURST_TERMS: terms.unionByName(
                old_terms.withColumn("freq", negative("freq"))
            ),
        }

    def result(self) -> DataFrame:
        predicate = f"week = {_week_index_sql('burst_start')} AND n_records >= {self.min_records:d}"
        return self.store.read(BURSTS, lambda df: df.filter(predicate)).drop(
            "sign", "week"
        )

    def _new_and_nearby(self, headlines: DataFrame) -> DataFrame:
        """Union the batch's per-minute intervals with the stored bursts they might merge with.

        Candidates lie within `MAX_GAP` of the batch's time range for a stock and week.
        """
        minute_counts = headlines.groupBy(*_BURST_KEYS).agg(
            count("*").alias("n_records")
        )
        time_ranges = headlines.groupBy(
            "stock_code", expr(_week_index_sql("burst_start")).alias("week")
        ).agg(
            expr(f"min(burst_start) - {MAX_GAP} AS since"),
            expr(f"max(burst_start) + {MAX_GAP} AS until"),
        )

        def filter_overlapping(bursts: DataFrame) -> DataFrame:
            # Bursts are more than an hour apart, so (stock_code, week) is never a hot join key.
            joined = bursts.join(time_ranges, ["stock_code", "week"])
            return joined.filter("burst_end >= since AND burst_start <= until")

        candidates = self.store.read(
            BURSTS, filter_overlapping, BURSTS.partitions_of(time_ranges)
        )
        candidates = candidates.selectExpr(
            "* EXCEPT (sign, week)", "false AS is_new"
        ).distinct()
        new_intervals = minute_counts.selectExpr(
            "*", "burst_start AS burst_end", "true AS is_new"
        )
        return new_intervals.unionByName(candidates, allowMissingColumns=True)

    def _terms_of(self, bursts: DataFrame) -> DataFrame:
        partitions = BURST_TERMS.partitions_of(bursts)
        return self.store.read(
            BURST_TERMS,
            lambda df: df.join(bursts, _BURST_KEYS, "left_semi"),
            partitions,
        )


def _merge_intervals(intervals: DataFrame) -> DataFrame:
    """Label each interval with its merged burst's start (`fused_start`); drop unchanged bursts.

    Records are pre-aggregated by minute, so even a hot stock's window partition is bounded by its
    time range rather than its record count.
    """
    window_prefix = "PARTITION BY stock_code ORDER BY burst_start, is_new ROWS BETWEEN UNBOUNDED PRECEDING"
    within_gap = f"burst_start <= max(burst_end) OVER ({window_prefix} AND 1 PRECEDING) + {MAX_GAP}"
    return (
        intervals.selectExpr("*", f"if({within_gap}, NULL, burst_start) AS opening")
        .selectExpr(
            "* EXCEPT (opening)",
            f"max(opening) OVER ({window_prefix} AND CURRENT ROW) AS fused_start",
        )
        .selectExpr(
            "*", "any(is_new) OVER (PARTITION BY stock_code, fused_start) AS changed"
        )
        .filter("changed")
        .drop("changed")
    )


def _aggregate_burst_terms(
    intervals: DataFrame, headlines: DataFrame, old_terms: DataFrame
) -> DataFrame:
    """Sum the new and stored term counts for each merged burst.

    Headlines are joined to their burst before exploding, so each term is shuffled only once.
    """
    # Use separate mappings because a new interval and a stored burst can share a start time.
    new_mapping, old_mapping = (
        intervals.filter(predicate).select(*_BURST_KEYS, "fused_start")
        for predicate in ("is_new", "NOT is_new")
    )
    new_terms = explode_terms(headlines.join(new_mapping, _BURST_KEYS))
    all_terms = new_terms.unionByName(old_terms.join(old_mapping, _BURST_KEYS))
    return net_counts(
        all_terms.selectExpr("stock_code", "fused_start AS burst_start", "term", "freq")
    )


def _aggregate_bursts(intervals: DataFrame, terms: DataFrame) -> DataFrame:
    top_terms = first_per_key(terms, _BURST_KEYS, frequency_order())
    return (
        intervals.groupBy("stock_code", col("fused_start").alias("burst_start"))
        .agg(
            F.max("burst_end").alias("burst_end"), F.sum("n_records").alias("n_records")
        )
        .join(
            top_terms.selectExpr(*_BURST_KEYS, "term AS top_term"), _BURST_KEYS, "left"
        )
    )
