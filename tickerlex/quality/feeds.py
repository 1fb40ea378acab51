"""Audits of how raw lines are parsed and cleaned for the word count and the index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if, expr, struct, when

from tickerlex.functions.text import extract_noise_characters, tabs_to_delimiters
from tickerlex.operators.counts import count_terms, join_counts
from tickerlex.operators.records import Cleaning, is_valid_record, parse_fields
from tickerlex.operators.segmenter import (
    Segmenter,
    explode_terms_with_first_flag,
    explode_terms,
)
from tickerlex.plans.inverted_index import tokenize_headlines
from tickerlex.plans.word_count import extract_line_terms

_OUTCOME_EXPR = """
    CASE
        WHEN raw_line IS NULL THEN 'null_line'
        WHEN n_fields < 5 THEN 'too_few_fields'
        WHEN n_fields > 6 THEN 'too_many_fields'
        WHEN stock_code = '' THEN 'empty_code'
        WHEN contains(stock_code, ',') THEN 'comma_in_code'
        WHEN n_fields = 5 THEN 'five_fields'
        ELSE 'six_fields'
    END
"""

_DAMAGE_EXPR = """
    CASE
        WHEN cleaned IS NULL THEN 'lost'
        WHEN intact IS NULL THEN 'gained'
        WHEN cleaned.title <> intact.title THEN 'title'
        WHEN cleaned.stock_code <> intact.stock_code THEN 'code'
        ELSE 'url'
    END
"""


def feed_quality_report(lines: DataFrame) -> DataFrame:
    """Count each feed's lines by outcome: their layout, or the reason the index rejects them."""
    outcomes = (
        parse_fields(lines)
        .groupBy("feed", expr(f"{_OUTCOME_EXPR} AS outcome"))
        .agg(
            count("*").alias("n_lines"),
            count_distinct("raw_line").alias("n_distinct_lines"),
            F.min("line_id").alias("first_line_id"),
        )
    )
    # The window is cheap: each feed has at most seven rows after aggregation.
    return outcomes.selectExpr(
        "*", "n_lines / sum(n_lines) OVER (PARTITION BY feed) AS feed_share"
    )


def audit_cleaning_damage(lines: DataFrame) -> DataFrame:
    """Find lines that parse differently under whole-line and title-only cleaning."""
    parsed = _with_parsed_record(
        _with_parsed_record(lines, "line", "cleaned"), "title", "intact"
    )
    return parsed.filter("cleaned IS DISTINCT FROM intact").selectExpr(
        "line_id",
        f"{_DAMAGE_EXPR} AS damage",
        "cleaned.url AS cleaned_url",
        "intact.url AS intact_url",
    )


def count_deleted_characters(lines: DataFrame) -> DataFrame:
    """Count occurrences, lines and feeds for each code point removed by cleaning."""
    deleted = lines.select(
        "feed", extract_noise_characters(tabs_to_delimiters("raw_line")).alias("noise")
    )
    return (
        explode_terms_with_first_flag(deleted, "noise")
        .groupBy(F.ascii("term").alias("code_point"))
        .agg(
            count("*").alias("freq"),
            count_if("first_in_row").alias("n_lines"),
            count_distinct("feed").alias("n_feeds"),
        )
    )


def reconcile_counts(lines: DataFrame, segmenter: Segmenter) -> DataFrame:
    """Find frequency mismatches between the word count and the index, which clean differently."""
    counts = join_counts(
        ["term"],
        line_freq=count_terms(extract_line_terms(lines, segmenter)),
        index_freq=count_terms(explode_terms(tokenize_headlines(lines, segmenter))),
    )
    return counts.filter("line_freq <> index_freq").selectExpr(
        "*",
        "line_freq - index_freq AS gap",
        "CASE WHEN index_freq = 0 THEN 'count' WHEN line_freq = 0 THEN 'index' ELSE 'both' END"
        " AS found_in",
    )


def _with_parsed_record(
    lines: DataFrame, cleaning_mode: Cleaning, output_col: str
) -> DataFrame:
    record = when(is_valid_record(), struct("stock_code", "title", "url"))
    return parse_fields(lines, cleaning_mode).select(
        *lines.columns, record.alias(output_col)
    )
