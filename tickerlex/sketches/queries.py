"""Approximate queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tickerlex.operators.counts import count_terms_by
from tickerlex.operators.segmenter import explode_terms
from tickerlex.plans.corpus import Corpus
from tickerlex.plans.word_count import extract_line_terms
from tickerlex.sketches import posting_frequency, term_reach
from tickerlex.sketches.frequent_words import frequent_words
from tickerlex.sketches.posting_lengths import length_quantiles
from tickerlex.sketches.related_terms import related_terms
from tickerlex.sources.store import create_scratch_store


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which terms account for at least 0.1% of all term occurrences in the lines."""
    corpus = Corpus(spark, data_dir)
    return frequent_words(extract_line_terms(corpus.lines, corpus.segmenter))


def approx_posting_frequency_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the frequency of each search term for each searched stock from stored sketches."""
    corpus = Corpus(spark, data_dir)
    store = create_scratch_store(spark)
    table = posting_frequency.FREQUENCY_SKETCHES
    posting_frequency.store_frequency_sketches(corpus.headlines, store)
    lookups = posting_frequency.build_lookup_pairs(
        corpus.table("saved_searches"), corpus.segmenter
    )
    return posting_frequency.estimate_frequencies(store.read(table), lookups)


def approx_term_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct article count for each frequent term from stored monthly sketches."""
    corpus = Corpus(spark, data_dir)
    store = create_scratch_store(spark)
    store.commit(
        replace={
            term_reach.REACH_SKETCHES: term_reach.build_reach_sketches(corpus.headlines)
        }
    )
    return term_reach.estimate_reach(store.read(term_reach.REACH_SKETCHES))


def approx_posting_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of posting list length per sector."""
    corpus = Corpus(spark, data_dir)
    counts = count_terms_by(explode_terms(corpus.headlines))
    return length_quantiles(counts, corpus.table("listed_stocks"))


def approx_related_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which pairs of index terms share at least half of their articles."""
    return related_terms(Corpus(spark, data_dir).headlines)
