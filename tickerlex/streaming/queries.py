"""Replay a directory of tables through each streaming job and return the job's final result."""

from pyspark.sql import DataFrame, SparkSession
from tickerlex.plans.corpus import Corpus
from tickerlex.sources.store import create_scratch_store
from tickerlex.streaming.alerts import AlertStream
from tickerlex.streaming.bursts import BurstStream
from tickerlex.streaming.ingest import IngestStream
from tickerlex.streaming.job import StreamJob
from tickerlex.streaming.replay import ReplaySource, replay
from tickerlex.streaming.totals import (
    IndexStream,
    RevisedCountsStream,
    WordCountStream,
    union_line_versions,
)
from tickerlex.streaming.windows import HourlyCountStream, TopTermsStream


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the terms with a running count of at least 100, and when each was last fetched."""
    corpus = Corpus(spark, data_dir)
    return _replay_lines(
        corpus, WordCountStream(create_scratch_store(spark), corpus.segmenter)
    )


def stream_news_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record and the delivery count for each stock and URL."""
    return _replay_lines(
        Corpus(spark, data_dir), IngestStream(create_scratch_store(spark))
    )


def stream_hourly_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the on-time and late counts of each headline term per publication hour."""
    corpus = Corpus(spark, data_dir)
    return _replay_lines(
        corpus, HourlyCountStream(create_scratch_store(spark), corpus.segmenter)
    )


def stream_sliding_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 headline terms per 24-hour window, sliding every 6 hours."""
    corpus = Corpus(spark, data_dir)
    return _replay_lines(
        corpus, TopTermsStream(create_scratch_store(spark), corpus.segmenter)
    )


def stream_search_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest matching record for each saved search and article."""
    corpus = Corpus(spark, data_dir)
    job = AlertStream(
        create_scratch_store(spark), corpus.segmenter, corpus.table("saved_searches")
    )
    return _replay_lines(corpus, job)


def stream_stock_news_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock's bursts of three or more headlines, with their most frequent term."""
    corpus = Corpus(spark, data_dir)
    return _replay_lines(
        corpus, BurstStream(create_scratch_store(spark), corpus.segmenter)
    )


def stream_revised_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts per term and stock after processing all lines and revisions."""
    corpus = Corpus(spark, data_dir)
    lines = ReplaySource(corpus.table("news_lines"), "news_lines", "fetched_at")
    revisions = ReplaySource(
        corpus.table("line_revisions"), "line_revisions", "revised_at"
    )
    job = RevisedCountsStream(create_scratch_store(spark), corpus.segmenter)
    return replay(
        job, union_line_versions(lines.stream, revisions.stream), lines, revisions
    )


def _replay_lines(corpus: Corpus, job: StreamJob) -> DataFrame:
    lines = ReplaySource(corpus.table("news_lines"), "news_lines", "fetched_at")
    return replay(job, lines.stream, lines)
