"""Core queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tickerlex.operators.counts import count_terms
from tickerlex.operators.segmenter import segment
from tickerlex.plans import inverted_index as index_plans
from tickerlex.plans import word_count as count_plans
from tickerlex.plans.corpus import Corpus
from tickerlex.runtime.partitioning import ensure_min_partitions
from tickerlex.sources.lines import split_files_into_lines
from tickerlex.sources.tables import read_table


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-stop words that occur at least 100 times in the news lines, most frequent first."""
    corpus = Corpus(spark, data_dir)
    return count_plans.word_count(corpus.lines, corpus.segmenter)


def read_news_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the raw files into numbered lines, tolerating mixed line endings and invalid bytes."""
    return split_files_into_lines(
        ensure_min_partitions(read_table(spark, data_dir, "news_files"), "file_id")
    )


def segment_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every title token with its position, including stop words."""
    corpus = Corpus(spark, data_dir)
    tokens = segment(corpus.records, "title", corpus.dictionary)
    return tokens.selectExpr("line_id", "pos", "term AS token")


def stock_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences, records and distinct URLs per term and stock."""
    return index_plans.stock_term_counts(Corpus(spark, data_dir).headlines)


def article_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count frequent headline words after deduplicating articles by URL."""
    return count_plans.article_word_count(Corpus(spark, data_dir).articles)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the terms and occurrences retained at each frequency threshold, to help choose one."""
    corpus = Corpus(spark, data_dir)
    terms = count_plans.extract_line_terms(corpus.lines, corpus.segmenter)
    return count_plans.threshold_sweep(count_terms(terms))


def document_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ranked word counts for the space-delimited documents."""
    documents = ensure_min_partitions(
        read_table(spark, data_dir, "documents"), "doc_id"
    )
    return count_plans.document_word_count(documents)
