"""Build a stored result from a directory of tables, apply pending changes and report the diff."""

from pyspark.sql import DataFrame, SparkSession

from tickerlex.maintenance import list_edits, revisions
from tickerlex.operators.counts import DEFAULT_MIN_FREQUENCY, join_counts
from tickerlex.plans.corpus import Corpus
from tickerlex.sources.store import create_scratch_store


def word_count_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored count of each frequent word before and after the line revisions."""
    corpus = Corpus(spark, data_dir)
    counter = revisions.create_word_counter(
        create_scratch_store(spark), corpus.segmenter
    )
    counter.build(corpus.lines)
    old_counts = counter.read()
    counter.revise(corpus.table("news_lines"), corpus.table("line_revisions"))
    joined_counts = join_counts(["term"], old_freq=old_counts, new_freq=counter.read())
    return joined_counts.filter(
        f"greatest(old_freq, new_freq) >= {DEFAULT_MIN_FREQUENCY}"
    )


def index_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored index postings that the line revisions insert, update or delete."""
    corpus = Corpus(spark, data_dir)
    index = revisions.create_index_counter(
        create_scratch_store(spark), corpus.segmenter
    )
    index.build(corpus.lines)
    deltas = index.revise(corpus.table("news_lines"), corpus.table("line_revisions"))
    return revisions.get_changed_postings(index.store, deltas)


def reindex_after_list_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored counts per term and stock that the word-list edits change."""
    corpus = Corpus(spark, data_dir)
    store = create_scratch_store(spark)
    list_edits.build_counts(store, corpus.records, corpus.dictionary, corpus.stopwords)
    return list_edits.apply_edits(
        store, corpus.records, corpus.table("word_list_edits")
    )
