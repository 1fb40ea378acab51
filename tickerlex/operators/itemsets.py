"""Level-wise (Apriori-style) mining of frequent itemsets up to a maximum size.

Spark's FP-growth has no size limit, so one frequently repeated 40-word title would make it list a
trillion subsets. Here each level only extends the frequent itemsets of the previous level.
"""

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr

from tickerlex.operators.pairs import frequent_pairs
from tickerlex.runtime.partitioning import broadcast_if_small, ensure_min_partitions
from tickerlex.runtime.scratch import materialize


def frequent_itemsets(baskets: DataFrame, min_count: int, max_size: int) -> DataFrame:
    """Return (`items`, `n_baskets`) for itemsets of size 2 to `max_size` with support >= `min_count`.

    `baskets` should be cheap to scan and hold sorted, distinct `items` arrays, each counted
    `weight` times. Sorting the rarest items first is fastest, because each itemset then has few
    frequent extensions.
    """
    pairs = frequent_pairs(baskets, min_count).selectExpr(
        "array(item_a) AS prefix", "item_b AS item", "n_shared AS n_baskets"
    )
    levels = [materialize(pairs)]
    # One row per (basket, itemset); `tail` holds the basket's items that may extend the itemset.
    basket_items = ensure_min_partitions(baskets).selectExpr(
        "*", "explode(items) AS item"
    )
    candidates = basket_items.selectExpr(
        "array(item) AS prefix", "items AS tail", "weight"
    )
    for _ in range(3, max_size + 1):
        candidates = _extend_prefixes(candidates, levels[-1])
        counts = (
            candidates.selectExpr("*", "explode(tail) AS item")
            .groupBy("prefix", "item")
            .agg(F.sum("weight").alias("n_baskets"))
        )
        levels.append(materialize(counts.filter(f"n_baskets >= {min_count:d}")))
    return functools.reduce(DataFrame.unionByName, levels).selectExpr(
        "array_append(prefix, item) AS items", "n_baskets"
    )


def _extend_prefixes(candidates: DataFrame, frequent_sets: DataFrame) -> DataFrame:
    """Extend each prefix with each item of its tail that yields an itemset in `frequent_sets`."""
    extensions = materialize(
        frequent_sets.groupBy(col("prefix").alias("known")).agg(
            collect_list("item").alias("next")
        )
    )
    extensions = broadcast_if_small(extensions)
    extended = (
        _prune_tails(candidates, extensions, "prefix")
        .filter("size(tail) > 1")
        .selectExpr("*", "explode(tail) AS item")
        .selectExpr("array_append(prefix, item) AS prefix", "tail", "weight")
    )
    return _prune_tails(extended, extensions, "slice(prefix, 2, size(prefix))")


def _prune_tails(
    candidates: DataFrame, extensions: DataFrame, subset_expr: str
) -> DataFrame:
    """Keep the `tail` items that form a frequent itemset with the prefix subset `subset_expr`."""
    return candidates.join(extensions, expr(f"known = {subset_expr}")).selectExpr(
        "prefix", "array_intersect(tail, next) AS tail", "weight"
    )
