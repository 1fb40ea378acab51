"""Input table schemas, and I/O helpers for tables and word lists."""

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickerlex.functions.text import BYTE_ORDER_MARK
from tickerlex.sources.publishing import publish_text

# Spark config keys for the default word list paths, used when a job specifies none.
DICTIONARY_SETTING = "spark.tickerlex.dictionary"
STOP_WORDS_SETTING = "spark.tickerlex.stopWords"

SCHEMAS = {
    "news_lines": "line_id bigint, feed string, fetched_at timestamp_ntz, raw_line string",
    "news_files": "file_id bigint, file_name string, file_bytes binary",
    "line_revisions": (
        "revision_id bigint, line_id bigint, change_kind string, revised_at timestamp_ntz,"
        " raw_line string"
    ),
    "dict_terms": "term string",
    "stop_terms": "term string",
    "word_list_edits": (
        "edit_id bigint, list_name string, change_kind string, term string, edited_at timestamp_ntz"
    ),
    "listed_stocks": "stock_code string, company_name string, sector string",
    "saved_searches": (
        "search_id bigint, search_text string, exclude_text string, stock_code string"
    ),
    "headline_labels": "line_id bigint, topic string, tone string",
    "hand_cut_titles": "sample_id bigint, words array<string>",
    "saved_index_lines": "entry_id bigint, period string, raw_line string",
    "documents": "doc_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_word_list(spark: SparkSession, path: str | None) -> DataFrame:
    """Read a `term` column from a `.parquet` table or a text file with one word per line.

    Return an empty DataFrame if `path` is None.
    """
    if path is None:
        return spark.range(0).selectExpr("'' AS term")
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path).select("term")
    return spark.read.text(path).selectExpr("make_valid_utf8(value) AS term")


def write_word_list(words: DataFrame, path: str) -> None:
    """Write the `term` column for `read_word_list`, skipping terms with a line break or BOM."""
    valid_words = words.filter(~col("term").rlike(f"[\r\n{BYTE_ORDER_MARK}]"))
    publish_text(valid_words.select("term"), path)


def load_word_lists(
    spark: SparkSession,
    dictionary_path: str | None = None,
    stop_words_path: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Load the dictionary and stop words from the given paths, falling back to the Spark config.

    If a list has no path in either place, warn and return an empty DataFrame for it.
    """

    def load_list(path: str | None, config_key: str, warning_detail: str) -> DataFrame:
        path = path or spark.conf.get(config_key, None) or None
        if path is None:
            warnings.warn(
                f"No list is given and {config_key} is unset: {warning_detail}",
                stacklevel=3,
            )
        return read_word_list(spark, path)

    return (
        load_list(
            dictionary_path, DICTIONARY_SETTING, "every Han character counts as a word"
        ),
        load_list(stop_words_path, STOP_WORDS_SETTING, "no stop word is left out"),
    )
