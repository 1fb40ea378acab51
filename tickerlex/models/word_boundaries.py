"""A word segmenter trained on manually segmented titles.

It improves on forward maximum matching in three ways: it learns words missing from the dictionary,
it picks the most likely segmentation instead of the greedy one, and it merges adjacent characters
never seen as single-character words in training, since they usually form an out-of-vocabulary word.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tickerlex.functions.text import extract_han_runs
from tickerlex.operators.counts import count_terms, compute_global_aggregate
from tickerlex.operators.segmenter import build_likelihood_segmenter, explode_terms
from tickerlex.sources.store import Store, Table

SAMPLE_COUNTS = Table("sample_counts", "term string, freq bigint")
BASE_DICTIONARY = Table("base_dictionary", "term string")


def train_segmenter(samples: DataFrame, dictionary: DataFrame, model: Store) -> None:
    """Count the samples' Han `words` and save the counts and the dictionary to `model`."""
    counts = count_terms(explode_terms(samples, "words"))
    model.commit(replace={SAMPLE_COUNTS: counts, BASE_DICTIONARY: dictionary})


def segment_with_model(df: DataFrame, text_col: str, model: Store) -> DataFrame:
    """Segment the Han text in `text_col` with a saved model and add the words as `cut`."""
    counts = model.read(SAMPLE_COUNTS)
    segmenter = build_likelihood_segmenter(model.read(BASE_DICTIONARY), counts)
    # Collected as a single string, bounded by the 20,902 Han characters.
    single_char_words = compute_global_aggregate(
        counts.filter("length(term) = 1"), "array_join(collect_list(term), '')"
    )
    padded_words = "transform(cut, w -> if(length(w) > 1 OR contains(loners, w), ' ' || w || ' ', w))"
    return (
        segmenter.cut(df, extract_han_runs(text_col), {"cut": "cheapest"})
        .withColumn("loners", single_char_words)
        .withColumn(
            "cut", expr(f"array_remove(split(array_join({padded_words}, ''), ' '), '')")
        )
        .drop("loners")
    )
