"""Ranked word counts for news lines and space-delimited documents."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, explode

from tickerlex.functions.text import remove_non_han, extract_lowercase_words
from tickerlex.operators.counts import (
    DEFAULT_MIN_FREQUENCY,
    count_terms,
    frequency_order,
    compute_global_aggregate,
    filter_by_min_frequency,
    sort_by_frequency,
)
from tickerlex.operators.ranking import number_rows, running_totals
from tickerlex.operators.records import keep_valid_records, parse_fields
from tickerlex.operators.segmenter import (
    Segmenter,
    explode_terms_with_first_flag,
    explode_terms,
)
from tickerlex.runtime.scratch import materialize

Scope = Literal["line", "title"]

# The most common function words in the documents' languages.
DOCUMENT_STOP_WORDS = ("the", "and", "of", "de", "la", "der")


def extract_line_terms(
    lines: DataFrame, segmenter: Segmenter, scope: Scope = "line"
) -> DataFrame:
    """Return one `term` row per non-stop word in the Han text of `lines`, keeping input columns.

    `scope="line"` reads whole lines, including malformed ones. `scope="title"` reads only the
    titles of lines with a known layout.
    """
    if scope not in ("line", "title"):
        raise ValueError(f"scope must be 'line' or 'title', not {scope!r}")
    if scope == "title":
        valid_records = keep_valid_records(parse_fields(lines))
        return explode_terms(segmenter.terms(valid_records, remove_non_han("title")))
    return explode_terms(segmenter.terms(lines, remove_non_han("raw_line")))


def word_count(
    lines: DataFrame,
    segmenter: Segmenter,
    k: int = DEFAULT_MIN_FREQUENCY,
    scope: Scope = "line",
) -> DataFrame:
    """Return (`freq`, `term`) for terms that occur at least `k` times, most frequent first."""
    return sort_by_frequency(
        filter_by_min_frequency(
            count_terms(extract_line_terms(lines, segmenter, scope)), k
        )
    )


def article_word_count(
    articles: DataFrame, k: int = DEFAULT_MIN_FREQUENCY
) -> DataFrame:
    """Return (`term`, `freq`, `n_articles`), given one row of `terms` per article."""
    counts = (
        explode_terms_with_first_flag(articles)
        .groupBy("term")
        .agg(count("*").alias("freq"), count_if("first_in_row").alias("n_articles"))
    )
    return filter_by_min_frequency(counts, k)


def document_word_count(
    documents: DataFrame,
    k: int = DEFAULT_MIN_FREQUENCY,
    stop_words: Sequence[str] = DOCUMENT_STOP_WORDS,
) -> DataFrame:
    """Return (`rank_no`, `freq`, `term`) for the lowercased words in the `text` column."""
    words = documents.select(explode(extract_lowercase_words("text")).alias("term"))
    counts = count_terms(words.filter(~col("term").isin(*stop_words)))
    ranked = number_rows(filter_by_min_frequency(counts, k), frequency_order())
    return ranked.select("rank_no", "freq", "term")


def threshold_sweep(counts: DataFrame) -> DataFrame:
    """Count the terms and occurrences retained with each observed frequency `k` as the minimum."""
    histogram = materialize(
        counts.groupBy(col("freq").alias("k")).agg(
            count("*").alias("n_terms"), F.sum("freq").alias("n_occurrences")
        )
    )
    total = compute_global_aggregate(histogram, "sum(n_occurrences)")
    cumulative = running_totals(
        histogram,
        [desc("k")],
        {"terms_kept": "n_terms", "occurrences_kept": "n_occurrences"},
    )
    return cumulative.drop("n_occurrences").withColumn(
        "share_kept", col("occurrences_kept") / total
    )
