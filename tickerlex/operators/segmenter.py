"""Dictionary-based word segmentation and stop word removal."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, expr, posexplode, sort_array

from tickerlex.functions.text import is_han, extract_word_runs
from tickerlex.operators.counts import join_counts
from tickerlex.operators.lattice import NOT_A_WORD
from tickerlex.operators.lexicon import MAX_BROADCAST_CHARS, Lexicon, Method, StopWords
from tickerlex.runtime.partitioning import broadcast_if_small

# Word costs are negative log probabilities in thousandths, so that sums are exact integers.
COST_SCALE = 1000


class Segmenter:
    """A word segmenter built once from a dictionary and stop list, reusable across DataFrames.

    A run of non-Han letters and digits is one token. A Han run is segmented into dictionary words
    and single characters by one of these methods:

    - `forward` uses maximum matching from the left, and `backward` from the right.
    - `cheapest` minimises the sum of the dictionary's non-negative `cost` column, using
      `single_cost` for out-of-vocabulary characters; ties go to the longest first word. Without
      that column every word costs 1, which minimises the number of words.
    - `all` lists every dictionary match in the text, including overlaps, instead of segmenting.

    Both inputs have a `term` column and match exactly. Only all-Han dictionary entries are used.
    """

    def __init__(
        self,
        dictionary: DataFrame,
        stopwords: DataFrame | None = None,
        *,
        single_cost: int = 1,
        max_broadcast_chars: int = MAX_BROADCAST_CHARS,
    ):
        cost_expr = "cost" if "cost" in dictionary.columns else "1 AS cost"
        entries = dictionary.filter(is_han("term")).selectExpr(
            "term", cost_expr, "false AS stop"
        )
        if stopwords is not None:
            entries = entries.union(
                stopwords.selectExpr("term", str(NOT_A_WORD), "true")
            )
        self._lexicon = Lexicon(entries, max_broadcast_chars)
        self._single_cost = single_cost

    def cut(
        self,
        df: DataFrame,
        runs: Column,
        outputs: Mapping[str, Method],
        stop_words: StopWords = "keep",
    ) -> DataFrame:
        """Segment an array of runs once per entry of `outputs`, which maps new columns to methods.

        Stop words are kept, dropped, or replaced with null to preserve token positions.
        """
        return self._lexicon.pick(df, runs, outputs, stop_words, self._single_cost)

    def tokens(
        self, df: DataFrame, text_col: Column | str, output_col: str = "tokens"
    ) -> DataFrame:
        """Add an array of tokens, including stop words, using forward maximum matching."""
        return self.cut(df, extract_word_runs(text_col), {output_col: "forward"})

    def terms(
        self,
        df: DataFrame,
        text_col: Column | str,
        output_col: str = "terms",
        keep_gaps: bool = False,
    ) -> DataFrame:
        """Add an array of tokens with stop words removed, or replaced with null if `keep_gaps`."""
        return self.cut(
            df,
            extract_word_runs(text_col),
            {output_col: "forward"},
            "blank" if keep_gaps else "drop",
        )


def build_likelihood_segmenter(dictionary: DataFrame, counts: DataFrame) -> Segmenter:
    """Build a unigram segmenter from (`term`, `freq`) counts.

    Its `cheapest` method gives the most likely segmentation. The vocabulary combines `counts` and
    `dictionary`. Add-one smoothing gives unseen words and characters a non-zero probability.
    """
    total = counts.selectExpr("coalesce(sum(freq), 0) + 1").first()[0]
    vocabulary = join_counts(
        ["term"], freq=counts, unseen=dictionary.selectExpr("term", "0L AS freq")
    )
    costs = vocabulary.selectExpr(
        "term", f"round({COST_SCALE} * ln({total} / (freq + 1))) AS cost"
    )
    return Segmenter(costs, single_cost=round(COST_SCALE * math.log(total)))


def segment(df: DataFrame, col: str, dictionary: DataFrame | None = None) -> DataFrame:
    """Replace a text column with one row per token, holding its 1-based `pos` and its `term`.

    Without a dictionary each Han character is a token.
    """
    if dictionary is None:
        dictionary = df.sparkSession.range(0).selectExpr("'' AS term")
    return explode_terms_with_positions(
        Segmenter(dictionary).tokens(df, col, "_tokens"), "_tokens"
    ).drop(col)


def remove_stopwords(tokens: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Drop the rows whose `term` is on the stop list."""
    stop_list = broadcast_if_small(stopwords.select("term"))
    return tokens.join(stop_list, "term", "left_anti").select(*tokens.columns)


def explode_terms_with_positions(df: DataFrame, terms_col: str = "terms") -> DataFrame:
    """Explode an array column into one row per non-null `term`, with its 1-based `pos`."""
    return (
        df.select("*", posexplode(terms_col).alias("pos", "term"))
        .drop(terms_col)
        .filter("term IS NOT NULL")
        .withColumn("pos", expr("pos + 1"))
    )


def explode_terms(df: DataFrame, terms_col: str = "terms") -> DataFrame:
    """Explode an array column into one `term` row per occurrence."""
    return df.withColumn("term", explode(terms_col)).drop(terms_col)


def explode_terms_with_first_flag(df: DataFrame, terms_col: str = "terms") -> DataFrame:
    """Like `explode_terms`, with `first_in_row` true once per distinct term in each input row.

    Counting the flagged rows gives document frequency without shuffling row IDs.
    """
    return (
        df.withColumn("_sorted", sort_array(terms_col))
        .selectExpr("*", "posexplode_outer(_sorted) AS (_index, term)")
        .filter("term IS NOT NULL")
        .withColumn(
            "first_in_row", expr("term IS DISTINCT FROM get(_sorted, _index - 1)")
        )
        .drop(terms_col, "_sorted", "_index")
    )
