"""Saved-search queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tickerlex.jobs.publish import TERM_POSITIONS, publish_term_positions
from tickerlex.operators.counts import count_terms
from tickerlex.operators.segmenter import Segmenter, explode_terms
from tickerlex.plans.corpus import Corpus
from tickerlex.search import lookups, matching, proximity, scoring
from tickerlex.sources.store import create_scratch_store


def search_top_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten stocks per search, ranked by term matches in their headlines."""
    corpus = Corpus(spark, data_dir)
    terms = scoring.extract_search_terms(
        corpus.table("saved_searches"), corpus.segmenter
    )
    return scoring.top_stocks(corpus.headlines, terms)


def search_bm25(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten articles per search, ranked by BM25 score."""
    corpus = Corpus(spark, data_dir)
    terms = scoring.extract_search_terms(
        corpus.table("saved_searches"), corpus.segmenter
    )
    return scoring.top_articles(corpus.articles, terms)


def search_boolean(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each search, return headlines with all required terms and no excluded terms."""
    corpus = Corpus(spark, data_dir)
    searches = matching.prepare_searches(
        corpus.table("saved_searches"), corpus.segmenter
    )
    matches = matching.match_all_words(corpus.headlines, searches)
    return matches.select("search_id", "line_id", "stock_code", "url")


def search_phrase(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each search, return headlines that contain its tokens as an exact phrase."""
    corpus = Corpus(spark, data_dir)
    searches = corpus.table("saved_searches")
    return matching.match_phrases(
        corpus.records, searches, Segmenter(corpus.dictionary)
    )


def search_nearby(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each search, return headlines with all its terms and at most two intervening tokens.

    Publishes the positional index and then queries it. The search's stock code and excluded
    terms are ignored.
    """
    corpus = Corpus(spark, data_dir)
    store = create_scratch_store(spark)
    publish_term_positions(corpus.lines, corpus.segmenter, store)
    terms = scoring.extract_search_terms(
        corpus.table("saved_searches"), corpus.segmenter
    )
    return proximity.match_nearby(store.read(TERM_POSITIONS), terms)


def search_spelling_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely correction for each search term not found in any headline."""
    corpus = Corpus(spark, data_dir)
    counts = count_terms(explode_terms(corpus.headlines))
    return lookups.suggest_search_corrections(
        counts, corpus.table("saved_searches"), corpus.segmenter
    )


def prefix_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the autocomplete table: the top five completions for each headline term prefix."""
    return lookups.prefix_suggestions(
        count_terms(explode_terms(Corpus(spark, data_dir).headlines))
    )


def all_matches_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an index that also includes dictionary words nested inside compounds."""
    corpus = Corpus(spark, data_dir)
    return lookups.all_matches_index(corpus.records, corpus.segmenter)
