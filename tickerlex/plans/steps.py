"""Each step of the word count and index pipelines as a standalone query, for inspecting a run."""

from pyspark.sql import DataFrame, SparkSession

from tickerlex.operators import counts, postings, records, segmenter
from tickerlex.plans.corpus import Corpus
from tickerlex.plans.inverted_index import build_index_entries
from tickerlex.plans.word_count import extract_line_terms, word_count
from tickerlex.runtime.scratch import new_scratch_path
from tickerlex.sources import lines, result_files


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the corpus lines to text files and read them back.

    Strips leading byte-order marks, since the reader only drops the one at the start of a file.
    """
    lines_df = lines.read_lines(spark, Corpus(spark, data_dir).export_lines())
    return records.drop_byte_order_marks(lines_df, "raw_line")


def keep_han(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Han text of each line, which is the segmenter input for the word count."""
    return records.keep_han(_load_lines(spark, data_dir), "line_text")


def normalize_delimiters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace every tab in each line with two spaces."""
    return records.normalize_delimiters(_load_lines(spark, data_dir), "line_text")


def strip_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove noise characters from each line, as the index does before splitting fields."""
    return records.strip_noise(normalize_delimiters(spark, data_dir), "line_text")


def split_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the field count and the '|'-joined fields of each cleaned line."""
    fields = records.split_fields(strip_noise(spark, data_dir), "line_text")
    return fields.selectExpr("line_id", "n_fields", "array_join(fields, '|') AS fields")


def keep_valid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter `split_fields` to rows with five or six fields."""
    return records.keep_valid_records(split_fields(spark, data_dir))


def project_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the stock code, title and URL from either layout, without validating the code."""
    fields = records.split_fields(strip_noise(spark, data_dir), "line_text")
    news = records.project_news(records.keep_valid_records(fields))
    return news.select("line_id", "stock_code", "title", "url")


def keep_valid_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter `project_news` to rows whose stock code is a valid index key."""
    return records.keep_valid_keys(project_news(spark, data_dir))


def segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each line's Han text into words, including stop words."""
    dictionary = Corpus(spark, data_dir).dictionary
    return segmenter.segment(keep_han(spark, data_dir), "line_text", dictionary)


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove stop words from the output of `segment`."""
    return segmenter.remove_stopwords(
        segment(spark, data_dir), Corpus(spark, data_dir).stopwords
    )


def count_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each term across all lines, excluding stop words."""
    corpus = Corpus(spark, data_dir)
    return counts.count_terms(extract_line_terms(corpus.lines, corpus.segmenter))


def min_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter `count_terms` to terms that occur at least 100 times."""
    return counts.filter_by_min_frequency(count_terms(spark, data_dir))


def sort_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all rows of `count_terms` by descending frequency."""
    return counts.sort_by_frequency(count_terms(spark, data_dir))


def count_terms_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each headline term per stock."""
    return counts.count_terms_by(
        segmenter.explode_terms(Corpus(spark, data_dir).headlines)
    )


def collect_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full URL list for each headline term and stock, unordered."""
    corpus = Corpus(spark, data_dir)
    entries = build_index_entries(corpus.lines, corpus.segmenter)
    return postings.join_urls(postings.collect_postings(entries))


def sort_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the rows of `count_terms_by` in index order."""
    return postings.sort_postings(count_terms_by(spark, data_dir))


def write_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the word counts to a scratch file and return its numbered lines."""
    corpus = Corpus(spark, data_dir)
    path = new_scratch_path(spark, "word-counts")
    result_files.write_word_counts(word_count(corpus.lines, corpus.segmenter), path)
    return lines.read_numbered_lines(spark, path)


def write_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the index to a scratch file and return its numbered lines."""
    corpus = Corpus(spark, data_dir)
    path = new_scratch_path(spark, "index")
    entries = build_index_entries(corpus.lines, corpus.segmenter)
    result_files.write_posting_pieces(
        postings.posting_pieces(entries), path, entries=entries
    )
    return lines.read_numbered_lines(spark, path)


def _load_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return Corpus(spark, data_dir).lines.selectExpr("line_id", "raw_line AS line_text")
