"""Approximate heavy hitters: the most frequent terms in a corpus, without counting every term."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

# The frequent-items sketch has a maximum error of 3.5 / capacity of the total count. Tracking this
# many terms per reportable term keeps the error below 10% of the threshold.
_TRACKED_PER_REPORTED = 40
# Pre-aggregate partition sketches into this many groups so no single reducer merges them all.
_MERGE_GROUPS = 256


def frequent_words(tokens: DataFrame, inverse_support: int = 1000) -> DataFrame:
    """Return (`term`, `est_freq`, `n_total`) for the most frequent terms.

    Every term with a relative frequency of at least 1 / `inverse_support` is reported. Terms below
    80% of that threshold are never reported.
    """
    capacity = _TRACKED_PER_REPORTED * inverse_support
    sketch = (
        tokens.withColumn("group", expr(f"spark_partition_id() % {_MERGE_GROUPS}"))
        .groupBy("group")
        .agg(
            expr(f"approx_top_k_accumulate(term, {capacity}) AS sketch"),
            count("*").alias("n"),
        )
        # A global aggregate would also run on empty partitions, where combining sketches fails.
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {capacity}) AS sketch"),
            F.sum("n").alias("n_total"),
        )
    )
    top_terms = sketch.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {2 * inverse_support})) AS (term, est_freq)",
        "n_total",
    )
    return top_terms.filter(f"est_freq >= 0.9D * n_total / {inverse_support}")
