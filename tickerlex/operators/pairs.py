"""Exact co-occurrence counts for item pairs that meet a minimum support.

Words co-occur in headlines and stocks in articles. Basket sizes are heavily skewed: most hold a few
items, but a front page lists every stock and a concatenated title has thousands of words. No single
row or task handles all the pairs of such a basket:

- Items below the minimum support are pruned from the large baskets.
- The largest baskets (hubs) are counted by intersecting per-item bitmasks. An item generates no
  candidate pairs from its largest hubs while their cumulative weight is below its threshold, since
  a frequent pair must also co-occur elsewhere (prefix filtering, Chaudhuri et al., ICDE 2006).
- The rest of each large basket is split into bounded-size tiles distributed across the cluster.
"""

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    collect_list,
    count,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    sort_array,
)

from tickerlex.operators.counts import with_group_totals
from tickerlex.operators.ranking import top_k
from tickerlex.runtime.partitioning import (
    repartition_fixed,
    is_small,
    repartition_for_explode,
)
from tickerlex.runtime.scratch import materialize

TILE_SIZE = 128
# Each hub uses one bit of a bigint mask. Any remaining large baskets are tiled in full.
MAX_HUBS = 63
# Estimate based on a 12-item basket. Only used for partition sizing.
_PAIRS_PER_ITEM = 6


def item_totals(baskets: DataFrame) -> DataFrame:
    """Return materialized (`item`, `n`) rows: the total `weight` of each item's baskets."""
    members = baskets.selectExpr("explode(items) AS item", "weight")
    return materialize(members.groupBy("item").agg(F.sum("weight").alias("n")))


def frequent_pairs(
    baskets: DataFrame,
    min_support: int,
    tile_size: int = TILE_SIZE,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Return (`item_a`, `item_b`, `n_shared`) with `item_a < item_b` and `n_shared >= min_support`.

    `baskets` should be cheap to scan and must hold sorted, deduplicated `items` arrays, each
    counted `weight` times. Pass precomputed `item_totals` as `totals` to reuse them.
    """
    totals = item_totals(baskets) if totals is None else totals
    thresholds = _compute_item_thresholds(totals, min_support)
    repartitioned = repartition_for_explode(baskets, growth=_PAIRS_PER_ITEM)
    small_pairs = _generate_basket_pairs(
        repartitioned.filter(f"size(items) <= {tile_size:d}")
    )
    if is_small(thresholds):
        # Broadcast semi joins drop pairs with an infrequent item before aggregating or shuffling.
        for item_col in ("item_a", "item_b"):
            small_pairs = small_pairs.join(
                broadcast(thresholds), F.col(item_col) == F.col("item"), "left_semi"
            )
    large_members = (
        baskets.filter(f"size(items) > {tile_size:d}")
        .withColumn("basket", monotonically_increasing_id())
        .selectExpr("basket", "weight", "explode(items) AS item")
    )
    return _count_pairs(
        small_pairs, materialize(large_members), thresholds, min_support, tile_size
    )


def frequent_member_pairs(
    members: DataFrame,
    min_support: int,
    min_confidence: float = 0,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Compute `frequent_pairs` from distinct (`basket`, `item`) rows, for baskets of any size.

    `members` should be cheap to scan. Setting `min_confidence` allows more hub pruning, but pairs
    that co-occur in less than that fraction of either item's baskets may then be omitted.
    """
    members = members.withColumn("weight", lit(1).cast("bigint"))
    members_with_size = materialize(
        with_group_totals(members, ["basket"], "count(*) AS size").filter("size > 1")
    )
    small_baskets = (
        members_with_size.filter(f"size <= {tile_size:d}")
        .groupBy("basket", "weight")
        .agg(sort_array(collect_list("item")).alias("items"))
    )
    large_members = members_with_size.filter(f"size > {tile_size:d}").drop("size")
    thresholds = _compute_item_thresholds(
        members.groupBy("item").agg(count("*").alias("n")), min_support, min_confidence
    )
    return _count_pairs(
        _generate_basket_pairs(small_baskets),
        large_members,
        thresholds,
        min_support,
        tile_size,
    )


def with_item_values(pairs: DataFrame, items: DataFrame, col: str) -> DataFrame:
    """Join `col` from `items` (one row per `item`) onto `pairs` as `<col>_a` and `<col>_b`."""
    for side in "ab":
        values = items.selectExpr(f"item AS item_{side}", f"{col} AS {col}_{side}")
        pairs = pairs.join(values, f"item_{side}", "left")
    return pairs


def _compute_item_thresholds(
    totals: DataFrame, min_support: int, min_confidence: float = 0
) -> DataFrame:
    """Return each frequent item with `need`, the minimum co-occurrence weight for its pairs."""
    threshold_expr = (
        f"greatest({min_support}, ceil(round({min_confidence}D * n, 6))) AS need"
    )
    return totals.filter(f"n >= {min_support:d}").selectExpr("item", threshold_expr)


def _count_pairs(
    small_pairs: DataFrame,
    large_members: DataFrame,
    thresholds: DataFrame,
    min_support: int,
    tile_size: int,
) -> DataFrame:
    """Count frequent pairs from small-basket pairs and large-basket (`basket`, `item`) rows."""
    if large_members.isEmpty():
        counts = _sum_weights(small_pairs)
    else:
        members = materialize(large_members.join(thresholds, "item"))
        baskets = _compute_sizes_and_hub_bits(members)
        members = members.join(baskets, ["basket", "weight"], "left")
        tiled_pairs = _generate_tiled_pairs(_prune_hub_members(members), tile_size)
        counts = _add_shared_hub_counts(
            _sum_weights(small_pairs.union(tiled_pairs)), members, baskets
        )
    return counts.filter(f"n_shared >= {min_support:d}")


def _compute_sizes_and_hub_bits(members: DataFrame) -> DataFrame:
    """Compute each basket's `size` and assign each hub a `bit`. Larger hubs get lower bits."""
    sizes = members.groupBy("basket", "weight").agg(count("*").alias("size"))
    hubs = top_k(sizes, MAX_HUBS, [], [desc("size"), "basket"])
    hub_bits = hubs.selectExpr("basket", "shiftleft(1L, rank_no - 1) AS bit")
    return materialize(sizes.join(hub_bits, "basket", "left"))


def _prune_hub_members(members: DataFrame) -> DataFrame:
    """Prune each item from its largest hubs. Its other hubs generate zero-weight candidates."""
    hub_candidates = (
        members.filter("bit IS NOT NULL")
        .selectExpr("*", "sum(weight) OVER (PARTITION BY item ORDER BY bit) AS passed")
        .filter("passed >= need")
        .selectExpr("basket", "size", "item", "0L AS weight")
    )
    return hub_candidates.union(
        members.filter("bit IS NULL").select(*hub_candidates.columns)
    )


def _add_shared_hub_counts(
    counts: DataFrame, members: DataFrame, baskets: DataFrame
) -> DataFrame:
    masks = (
        members.filter("bit IS NOT NULL")
        .groupBy("item")
        .agg(bit_or("bit").alias("mask"))
    )
    bits_by_weight = defaultdict(int)
    for hub in baskets.filter("bit IS NOT NULL").select("weight", "bit").take(MAX_HUBS):
        bits_by_weight[hub.weight] |= hub.bit
    hub_count_exprs = (
        f"{weight}L * coalesce(bit_count(mask_a & mask_b & {bits}L), 0)"
        for weight, bits in bits_by_weight.items()
    )
    return with_item_values(counts, materialize(masks), "mask").selectExpr(
        "item_a", "item_b", " + ".join(["n_shared", *hub_count_exprs]) + " AS n_shared"
    )


def _generate_basket_pairs(baskets: DataFrame) -> DataFrame:
    exploded = baskets.selectExpr(
        "items", "weight", "posexplode(items) AS (index, item_a)"
    )
    return exploded.selectExpr(
        "item_a", "explode(slice(items, index + 2, size(items))) AS item_b", "weight"
    )


def _generate_tiled_pairs(members: DataFrame, tile_size: int) -> DataFrame:
    """Hash each basket's items into blocks, then explode one row per block pair into item pairs."""
    blocks = (
        members.selectExpr("*", f"int(ceil(size / {tile_size})) AS n_blocks")
        .groupBy(
            "basket", "weight", "n_blocks", expr("pmod(hash(item), n_blocks) AS block")
        )
        .agg(collect_list("item").alias("items"))
    )
    left = blocks.selectExpr(
        "*", "block AS low", "explode(sequence(block, n_blocks - 1)) AS high"
    )
    right = blocks.selectExpr(
        "*", "explode(sequence(0, block)) AS low", "block AS high"
    )
    tile_keys = ["basket", "weight", "low", "high"]
    return (
        repartition_fixed(left.selectExpr(*tile_keys, "items AS lefts"), *tile_keys)
        .join(
            repartition_fixed(
                right.selectExpr(*tile_keys, "items AS rights"), *tile_keys
            ).hint("merge"),
            tile_keys,
        )
        .selectExpr("*", "explode(lefts) AS a")
        .selectExpr("*", "explode(rights) AS b")
        .filter("low < high OR a < b")
        .selectExpr("least(a, b) AS item_a", "greatest(a, b) AS item_b", "weight")
    )


def _sum_weights(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("item_a", "item_b").agg(F.sum("weight").alias("n_shared"))
