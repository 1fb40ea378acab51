"""Term lookups for autocomplete, substring matching and spelling correction."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, count, count_if, desc, explode, expr, when

from tickerlex.functions.text import extract_han_runs, is_han, extract_word_runs
from tickerlex.operators.counts import frequency_order
from tickerlex.operators.ranking import first_per_key, top_k
from tickerlex.operators.segmenter import Segmenter, explode_terms_with_first_flag
from tickerlex.runtime.scratch import materialize

_MAX_TOKENS = 5


def prefix_suggestions(counts: DataFrame, k: int = 5) -> DataFrame:
    """Return the `k` most frequent completions for each prefix of each `term` in `counts`."""
    prefixes = counts.selectExpr(
        "*", "explode(sequence(1, length(term))) AS length"
    ).selectExpr("left(term, length) AS prefix", "term", "freq")
    ranked = top_k(prefixes, k, ["prefix"], frequency_order())
    return ranked.select("prefix", "rank_no", "term", "freq")


def suggest_search_corrections(
    counts: DataFrame, searches: DataFrame, segmenter: Segmenter
) -> DataFrame:
    """Return (`search_id`, `term`, `suggestion`, `freq`) for misspelled n-grams in `search_text`.

    A misspelled Han word is not in the dictionary, so it is segmented into fragments. Candidates
    therefore include each word, plus any n-gram (up to five tokens) or whole run that contains a
    single-character term. An n-gram is dropped if a longer one containing it has a suggestion.
    """
    runs = searches.select(
        "search_id", explode(extract_word_runs("search_text")).alias("run")
    )
    runs = segmenter.terms(
        segmenter.tokens(runs.distinct(), "run"), "run", keep_gaps=True
    )
    ngram_sizes = f"array_union(sequence(1, least(size(tokens), {_MAX_TOKENS})), array(size(tokens)))"
    ngrams = (
        runs.selectExpr("*", f"explode({ngram_sizes}) AS n")
        .selectExpr("*", "explode(sequence(1, size(tokens) - n + 1)) AS start")
        .filter("exists(slice(terms, start, n), term -> (n = 1) <> (length(term) = 1))")
        .selectExpr(
            "* EXCEPT (tokens, terms)",
            "array_join(slice(tokens, start, n), '') AS term",
        )
    )
    window_sql = "PARTITION BY search_id, run ORDER BY start, n DESC ROWS BETWEEN UNBOUNDED PRECEDING"
    return (
        spelling_suggestions(counts, ngrams)
        .selectExpr(
            "*", f"max(start + n) OVER ({window_sql} AND 1 PRECEDING) AS covered_until"
        )
        .filter("covered_until IS NULL OR covered_until < start + n")
        .select("search_id", "term", "suggestion", "freq")
        .distinct()
    )


def spelling_suggestions(counts: DataFrame, terms: DataFrame) -> DataFrame:
    """Suggest the most frequent term at edit distance 1 for each `term` missing from `counts`.

    The join key is a wildcard pattern in which '?' stands for one character. Only the most frequent
    term per pattern is kept before the join, which limits fan-out. Single-character terms are
    skipped, since any two are one edit apart. Han text has no spaces, so an extra leading or
    trailing character is treated as adjacent text rather than a typo.
    """
    counts = materialize(counts)
    unknown_terms = terms.filter("length(term) > 1").join(counts, "term", "left_anti")
    substitutions, insertions, deletions = (
        f"transform(sequence(1, {last_pos}), i -> overlay(term PLACING '{text}' FROM i FOR {width}))"
        for last_pos, text, width in [
            ("length(term)", "?", 1),
            ("length(term) + 1", "?", 0),
            ("length(term)", "", 1),
        ]
    )
    known_patterns = counts.selectExpr(
        "*", f"explode(array_append({substitutions}, term)) AS pattern"
    )
    top_per_pattern = first_per_key(known_patterns, ["pattern"], frequency_order())
    han_deletions = when(
        is_han("term"), expr(f"slice({deletions}, 2, length(term) - 2)")
    )
    patterns = concat(
        expr(substitutions), expr(insertions), han_deletions.otherwise(expr(deletions))
    )
    query_patterns = unknown_terms.withColumn("pattern", explode(patterns))
    candidates = query_patterns.join(
        top_per_pattern.withColumnRenamed("term", "suggestion"), "pattern"
    ).drop("pattern")
    suggestions = first_per_key(candidates, terms.columns, [desc("freq"), "suggestion"])
    return suggestions.select(*terms.columns, "suggestion", "freq")


def all_matches_index(records: DataFrame, segmenter: Segmenter) -> DataFrame:
    """Count all title terms per stock, including overlapping matches.

    Stop words and single-character terms are excluded.
    """
    segmented = segmenter.cut(
        records, extract_han_runs("title"), {"terms": "all"}, stop_words="drop"
    )
    return (
        explode_terms_with_first_flag(segmented)
        .filter("length(term) >= 2")
        .groupBy("term", "stock_code")
        .agg(count("*").alias("freq"), count_if("first_in_row").alias("n_records"))
    )
