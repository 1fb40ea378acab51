"""Alternative segmentation methods and comparisons with forward maximum matching."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    count,
    count_if,
    explode,
    expr,
    lit,
    regexp_count,
    when,
    zip_with,
)

from tickerlex.functions.text import remove_non_han, extract_han_runs, is_han
from tickerlex.operators.counts import (
    DEFAULT_MIN_FREQUENCY,
    filter_by_min_frequency,
    net_counts,
    join_counts,
)
from tickerlex.operators.lexicon import Method
from tickerlex.operators.segmenter import (
    Segmenter,
    build_likelihood_segmenter,
    explode_terms,
    remove_stopwords,
)
from tickerlex.runtime.partitioning import ensure_min_partitions
from tickerlex.runtime.scratch import materialize


def find_ambiguous_runs(records: DataFrame, segmenter: Segmenter) -> DataFrame:
    """Find Han runs in titles whose forward and backward segmentations differ."""
    runs = records.select(explode(extract_han_runs("title")).alias("han_run"))
    segmented = segmenter.cut(
        runs, array("han_run"), {"forward": "forward", "backward": "backward"}
    )
    return (
        segmented.filter("forward <> backward")
        .groupBy(
            "han_run",
            expr("array_join(forward, ' ') AS forward_cut"),
            expr("array_join(backward, ' ') AS backward_cut"),
        )
        .agg(count("*").alias("freq"))
    )


def fewest_words_count(
    lines: DataFrame, segmenter: Segmenter, k: int = DEFAULT_MIN_FREQUENCY
) -> DataFrame:
    """Count terms under fewest-words segmentation (`freq`) and forward matching (`greedy_freq`)."""
    methods = {"fewest": "cheapest", "greedy": "forward"}
    segmented = segmenter.cut(
        lines, extract_han_runs(remove_non_han("raw_line")), methods, stop_words="drop"
    )
    words = explode_terms(
        segmented.selectExpr("stack(2, fewest, false, greedy, true) AS (terms, greedy)")
    )
    counts = words.groupBy("term").agg(
        expr("count_if(NOT greedy) AS freq"), count_if("greedy").alias("greedy_freq")
    )
    return filter_by_min_frequency(counts, k)


def reestimated_count(
    records: DataFrame, dictionary: DataFrame, stopwords: DataFrame, iterations: int = 3
) -> DataFrame:
    """Count terms under forward matching (`first_freq`) and likelihood re-segmentation (`freq`).

    Each iteration segments the distinct Han runs using the previous iteration's counts.
    """
    runs = records.select(explode(extract_han_runs("title")).alias("run"))
    runs = ensure_min_partitions(
        materialize(runs.groupBy("run").agg(count("*").alias("freq"))), "run"
    )

    def segment_and_count(segmenter: Segmenter, method: Method) -> DataFrame:
        words = explode_terms(segmenter.cut(runs, array("run"), {"terms": method}))
        return materialize(net_counts(words.select("term", "freq")))

    initial_counts = current_counts = segment_and_count(
        Segmenter(dictionary), "forward"
    )
    for _ in range(iterations):
        current_counts = segment_and_count(
            build_likelihood_segmenter(dictionary, current_counts), "cheapest"
        )
    return remove_stopwords(
        join_counts(["term"], first_freq=initial_counts, freq=current_counts), stopwords
    )


def filter_valid_samples(samples: DataFrame) -> DataFrame:
    """Keep gold-standard samples whose `words` are all Han and add their text as `han_text`."""
    return (
        samples.filter("forall(words, word -> coalesce(word, '') <> '')")
        .withColumn("han_text", array_join("words", ""))
        .filter(is_han("han_text"))
    )


def score_segmentations(segmented: DataFrame, group_col: str) -> DataFrame:
    """Compute precision, recall and F1 of the `cut` array against `words`, grouped by `group_col`.

    A predicted word is correct if a gold-standard word has the same start and end offsets.
    """
    # Flag each character: 1 if both segmentations end a word there, 0 if neither does, else x.
    boundary_flags = zip_with(
        _word_end_flags("words"),
        _word_end_flags("cut"),
        lambda a, b: when(a == b, a).otherwise("x"),
    )
    n_correct = regexp_count(array_join(boundary_flags, ""), lit("(?<![0x])0*1"))
    totals = segmented.groupBy(group_col).agg(
        expr("sum(size(words)) AS n_true"),
        expr("sum(size(cut)) AS n_cut"),
        F.sum(n_correct).alias("n_right"),
    )
    return totals.selectExpr(
        "*",
        "n_right / n_cut AS word_precision",
        "n_right / n_true AS word_recall",
        "2 * n_right / (n_true + n_cut) AS f1",
    )


def segmenter_accuracy(samples: DataFrame, segmenter: Segmenter) -> DataFrame:
    """Score forward, backward and fewest-words segmentation against the gold-standard `words`."""
    methods = {"forward": "forward", "backward": "backward", "fewest": "cheapest"}
    segmented = segmenter.cut(filter_valid_samples(samples), array("han_text"), methods)
    return score_segmentations(
        segmented.unpivot("words", list(methods), "cut_method", "cut"), "cut_method"
    )


def _word_end_flags(words_col: str) -> Column:
    """Return one flag per character: '1' where a word ends, otherwise '0'."""
    return expr(
        f"split(array_join(transform({words_col}, w -> lpad('1', length(w), '0')), ''), '')"
    )
