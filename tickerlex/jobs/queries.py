"""Run each batch job on a directory of tables, using scratch storage, and return its output."""

from pyspark.sql import DataFrame, SparkSession

from tickerlex.functions.times import format_month
from tickerlex.jobs import publish
from tickerlex.operators.counts import DEFAULT_MIN_FREQUENCY, count_terms_by
from tickerlex.operators.records import Cleaning
from tickerlex.plans.corpus import Corpus
from tickerlex.plans.inverted_index import build_index_entries
from tickerlex.plans.word_count import Scope, extract_line_terms
from tickerlex.runtime.partitioning import ensure_min_partitions
from tickerlex.runtime.scratch import new_scratch_path
from tickerlex.sources.lines import read_numbered_lines
from tickerlex.sources.store import create_scratch_store


def parse_news_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the parsed news records, writing invalid lines to a quarantine table."""
    store = create_scratch_store(spark)
    publish.publish_records(Corpus(spark, data_dir).lines, store)
    return store.read(publish.RECORDS)


def headline_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the flat positional index of headline terms, excluding stop words."""
    corpus = Corpus(spark, data_dir)
    store = create_scratch_store(spark)
    publish.publish_term_positions(corpus.lines, corpus.segmenter, store)
    return store.read(publish.TERM_POSITIONS)


def paged_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the inverted index, with URL lists paginated at 100 URLs per page."""
    corpus = Corpus(spark, data_dir)
    store = create_scratch_store(spark)
    publish.publish_posting_pages(corpus.lines, corpus.segmenter, store)
    return store.read(publish.POSTING_PAGES)
