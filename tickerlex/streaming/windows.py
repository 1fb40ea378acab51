"""Term counts over tumbling and sliding time windows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlex.functions.times import floor_hours
from tickerlex.operators.counts import count_terms_by, frequency_order, net_counts
from tickerlex.operators.ranking import top_k
from tickerlex.operators.segmenter import Segmenter, explode_terms
from tickerlex.plans.inverted_index import tokenize_headlines
from tickerlex.runtime.scratch import materialize
from tickerlex.sources.store import Store, Table
from tickerlex.streaming.job import StreamJob

LATE_AFTER_HOURS = 24

# Leaderboard windows span a whole number of slots and slide by one slot.
SLOT_HOURS = 6
WINDOW_HOURS = 24
LEADERBOARD_SIZE = 10


def _merge_hourly_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("hour_start", "term").agg(
        F.sum("freq").alias("freq"), F.sum("late_freq").alias("late_freq")
    )


def _rerank_terms(entries: DataFrame) -> DataFrame:
    """Recompute the top terms per window. Counts only increase, so a term's max is its latest."""
    latest_counts = entries.groupBy("window_start", "term").agg(
        F.max("freq").alias("freq")
    )
    return top_k(latest_counts, LEADERBOARD_SIZE, ["window_start"], frequency_order())


HOURLY_COUNTS = Table(
    "hourly_counts",
    "hour_start timestamp_ntz, term string, freq bigint, late_freq bigint",
    _merge_hourly_counts,
)
SLOT_COUNTS = Table(
    "slot_counts",
    "term string, slot_start timestamp_ntz, freq bigint",
    net_counts,
    sort_by="slot_start",
)
LEADERBOARD = Table(
    "board",
    "window_start timestamp_ntz, rank_no int, term string, freq bigint",
    _rerank_terms,
)


class HourlyCountStream(StreamJob):
    """Counts headline terms per publication hour.

    Headlines fetched more than a day after publication are counted separately in `late_freq`.
    """

    def __init__(self, store: Store, segmenter: Segmenter):
        super().__init__(store)
        self.segmenter = segmenter

    def changes(self, batch: DataFrame) -> dict[Table, DataFrame]:
        is_late = (
            f"bigint(fetched_at > published_at + INTERVAL {LATE_AFTER_HOURS} HOURS)"
        )
        headlines = (
            tokenize_headlines(batch, self.segmenter)
            .filter("published_at IS NOT NULL")
            .withColumn("hour_start", floor_hours("published_at", 1))
            .selectExpr(
                "hour_start",
                "terms",
                f"1 - {is_late} AS freq",
                f"{is_late} AS late_freq",
            )
        )
        return {HOURLY_COUNTS: explode_terms(headlines)}

    def result(self) -> DataFrame:
        return self.store.read(HOURLY_COUNTS)


class TopTermsStream(StreamJob):
    """Maintains the most frequent headline terms for each sliding window over fetch time.

    Terms are pre-aggregated by slot. A batch reranks only the windows that overlap its slot range.
    """

    def __init__(self, store: Store, segmenter: Segmenter):
        super().__init__(store)
        self.segmenter = segmenter

    def changes(self, batch: DataFrame) -> dict[Table, DataFrame]:
        bucketed = batch.withColumn("slot_start", floor_hours("fetched_at", SLOT_HOURS))
        terms = explode_terms(tokenize_headlines(bucketed, self.segmenter))
        new_counts = materialize(count_terms_by(terms, "slot_start"))
        slot_range = new_counts.selectExpr(
            "string(min(slot_start))", "string(max(slot_start))"
        ).first()
        if slot_range[0] is None:
            return {}
        min_slot, max_slot = (
            f"TIMESTAMP_NTZ '{timestamp}'" for timestamp in slot_range
        )
        overlap = f"INTERVAL {WINDOW_HOURS - SLOT_HOURS} HOURS"
        slot_predicate = (
            f"slot_start BETWEEN {min_slot} - {overlap} AND {max_slot} + {overlap}"
        )
        window_starts = (
            f"sequence(slot_start - {overlap}, slot_start, INTERVAL {SLOT_HOURS} HOURS)"
        )
        window_counts = net_counts(
            self.store.read(SLOT_COUNTS, lambda df: df.filter(slot_predicate))
            .unionByName(new_counts)
            .selectExpr(f"explode({window_starts}) AS window_start", "term", "freq")
            .filter(f"window_start BETWEEN {min_slot} - {overlap} AND {max_slot}")
        )
        top_terms = top_k(
            window_counts, LEADERBOARD_SIZE, ["window_start"], frequency_order()
        )
        return {SLOT_COUNTS: new_counts, LEADERBOARD: top_terms}

    def result(self) -> DataFrame:
        return self.store.read(LEADERBOARD)
