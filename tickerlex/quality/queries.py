"""Data quality queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tickerlex.operators.segmenter import Segmenter
from tickerlex.plans.corpus import Corpus
from tickerlex.quality import cuts, feeds, word_lists


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each feed's lines by layout or rejection reason."""
    return feeds.feed_quality_report(Corpus(spark, data_dir).lines)


def cleaning_damage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records that are lost, gained or altered by cleaning before splitting fields."""
    return feeds.audit_cleaning_damage(Corpus(spark, data_dir).lines)


def deleted_character_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the characters removed by cleaning, to distinguish garbled feeds from lost text."""
    return feeds.count_deleted_characters(Corpus(spark, data_dir).lines)


def count_index_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terms whose totals differ between the word count and the index."""
    corpus = Corpus(spark, data_dir)
    return feeds.reconcile_counts(corpus.lines, corpus.segmenter)


def dictionary_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which dictionary entries are used in headlines and why the others are not."""
    corpus = Corpus(spark, data_dir)
    return word_lists.dictionary_usage(
        corpus.records, corpus.dictionary, corpus.stopwords
    )


def dictionary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute word list coverage of headline text by sector and month."""
    corpus = Corpus(spark, data_dir)
    return word_lists.dictionary_coverage(
        corpus.records,
        corpus.dictionary,
        corpus.stopwords,
        corpus.table("listed_stocks"),
    )


def new_word_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate words to add to the dictionary."""
    corpus = Corpus(spark, data_dir)
    return word_lists.new_word_candidates(
        corpus.records, corpus.dictionary, corpus.stopwords
    )


def stop_word_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 candidates to add to the stop list."""
    return word_lists.stop_word_candidates(Corpus(spark, data_dir).headlines)


def segmentation_ambiguities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find headline text whose forward and backward segmentations differ."""
    corpus = Corpus(spark, data_dir)
    return cuts.find_ambiguous_runs(corpus.records, Segmenter(corpus.dictionary))


def word_count_fewest_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the frequent terms when each line is segmented into as few words as possible."""
    corpus = Corpus(spark, data_dir)
    return cuts.fewest_words_count(corpus.lines, corpus.segmenter)


def word_count_reestimated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count headline terms before and after three iterations of unsupervised re-segmentation."""
    corpus = Corpus(spark, data_dir)
    return cuts.reestimated_count(corpus.records, corpus.dictionary, corpus.stopwords)


def segmenter_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the three dictionary-based segmentation methods against the gold-standard titles."""
    corpus = Corpus(spark, data_dir)
    return cuts.segmenter_accuracy(corpus.hand_cut_titles, Segmenter(corpus.dictionary))
