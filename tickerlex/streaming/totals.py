"""Streaming versions of the word count and the inverted index."""

import dataclasses

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlex.maintenance.revisions import (
    INDEX_ENTRIES,
    STOCK_COUNTS,
    original_versions,
    create_index_counter,
    revised_versions,
)
from tickerlex.operators.counts import DEFAULT_MIN_FREQUENCY, filter_by_min_frequency
from tickerlex.operators.postings import PAIR, collect_postings
from tickerlex.operators.segmenter import Segmenter, explode_terms
from tickerlex.plans.inverted_index import tokenize_headlines
from tickerlex.plans.word_count import extract_line_terms
from tickerlex.sources.store import Store, Table
from tickerlex.streaming.job import StreamJob


def _merge_word_counts(words: DataFrame) -> DataFrame:
    return words.groupBy("term").agg(
        F.sum("freq").alias("freq"), F.max("last_fetched_at").alias("last_fetched_at")
    )


RUNNING_WORD_COUNTS = Table(
    "running_word_counts",
    "term string, freq bigint, last_fetched_at timestamp_ntz",
    _merge_word_counts,
)
# No merge is needed: new lines only add entries, and duplicates are summed when building postings.
APPEND_ONLY_INDEX_ENTRIES = dataclasses.replace(INDEX_ENTRIES, merge=None)


class WordCountStream(StreamJob):
    """Counts every term in the incoming lines. The minimum total count `k` is applied on read."""

    def __init__(
        self, store: Store, segmenter: Segmenter, k: int = DEFAULT_MIN_FREQUENCY
    ):
        super().__init__(store)
        self.segmenter = segmenter
        self.k = k

    def changes(self, batch: DataFrame) -> dict[Table, DataFrame]:
        terms = extract_line_terms(batch, self.segmenter)
        increments = terms.selectExpr(
            "term", "1L AS freq", "fetched_at AS last_fetched_at"
        )
        return {RUNNING_WORD_COUNTS: increments}

    def result(self) -> DataFrame:
        return filter_by_min_frequency(self.store.read(RUNNING_WORD_COUNTS), self.k)


class IndexStream(StreamJob):
    """Maintains a flat inverted index of incoming headlines. Posting lists are built on read."""

    def __init__(self, store: Store, segmenter: Segmenter):
        super().__init__(store)
        self.segmenter = segmenter

    def changes(self, batch: DataFrame) -> dict[Table, DataFrame]:
        terms = explode_terms(tokenize_headlines(batch, self.segmenter))
        return {APPEND_ONLY_INDEX_ENTRIES: terms.selectExpr(*PAIR, "url", "1L AS freq")}

    def result(self) -> DataFrame:
        return collect_postings(self.store.read(APPEND_ONLY_INDEX_ENTRIES)).select(
            *PAIR, "freq", "urls"
        )


class RevisedCountsStream(StreamJob):
    """Maintains counts per term and stock over a stream built by `union_line_versions`."""

    def __init__(self, store: Store, segmenter: Segmenter):
        super().__init__(store)
        self._counts = create_index_counter(store, segmenter, STOCK_COUNTS)

    def changes(self, batch: DataFrame) -> dict[Table, DataFrame]:
        return self._counts.changes(batch)

    def result(self) -> DataFrame:
        return self._counts.read()


def union_line_versions(lines: DataFrame, revisions: DataFrame) -> DataFrame:
    """Union the independent line and revision streams. Either may be ahead of the other."""
    return original_versions(lines).unionByName(revised_versions(revisions))
