"""Exact nearest neighbour search over sparse vectors stored as (`id`, `feature`, `weight`) rows."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr

from tickerlex.operators.counts import with_group_totals
from tickerlex.operators.ranking import number_rows, top_k
from tickerlex.runtime.partitioning import repartition_fixed
from tickerlex.runtime.scratch import materialize

BLOCK_SIZE = 512
ENTRIES_PER_SLICE = 500_000
# Cosine similarities are rounded to this many decimals for ranking, so the order is reproducible.
TIE_DECIMALS = 9

_DENSE_COLUMNS = 2048


def l2_normalize(vectors: DataFrame) -> DataFrame:
    """Scale each vector to unit length, dropping zero weights and therefore all-zero vectors."""
    vectors = materialize(
        vectors.select("id", "feature", "weight").filter("weight <> 0")
    )
    return with_group_totals(
        vectors, ["id"], "sqrt(sum(weight * weight)) AS norm"
    ).selectExpr("id", "feature", "weight / norm AS weight")


def nearest_neighbours(
    vectors: DataFrame,
    k: int,
    block_size: int = BLOCK_SIZE,
    entries_per_slice: int = ENTRIES_PER_SLICE,
) -> DataFrame:
    """Return (`id`, `rank_no`, `peer`, `cosine`) for each vector's `k` nearest neighbours.

    Only other vectors with positive cosine similarity qualify. Ties go to the lowest `peer`.

    `vectors` should be cheap to scan and must hold unit vectors with integer features. Almost all
    vectors share common features, so a self-join on feature would produce every pair many times.
    Instead, each task multiplies two blocks of vectors, one bounded feature slice at a time, and
    emits only the top `k` candidates per vector.
    """
    sizes = vectors.groupBy("id").agg(count("*").alias("n_entries"))
    vector_index = materialize(
        number_rows(sizes, ["id"]).selectExpr(
            "id",
            "n_entries",
            "rank_no - 1 AS row",
            f"(rank_no - 1) div {block_size:d} AS block",
        )
    )
    blocks = vector_index.groupBy("block").agg(F.sum("n_entries").alias("n"))
    n_blocks, max_block_entries = blocks.selectExpr(
        "count(*)", "coalesce(max(n), 1)"
    ).first()
    n_slices = math.ceil(max_block_entries / entries_per_slice)
    replicated_blocks = (
        vectors.join(vector_index, "id", "left")
        .groupBy("block", expr(f"pmod(hash(feature), {n_slices}) AS slice"))
        .agg(expr("collect_list(struct(row, feature, weight)) AS entries"))
        .selectExpr("*", f"explode(sequence(0L, {n_blocks - 1})) AS other")
        .selectExpr(
            "least(block, other) AS low",
            "greatest(block, other) AS high",
            "slice",
            "entries",
        )
    )
    candidates = (
        repartition_fixed(replicated_blocks, "low", "high")
        .groupBy("low", "high", "slice")
        .agg(expr("flatten(collect_list(entries)) AS entries"))
        .groupBy("low", "high")
        .applyInArrow(
            _make_tile_top_k_fn(k, block_size),
            "row long, peer_row long, cosine double, level double",
        )
    )
    return (
        top_k(candidates, k, ["row"], [desc("level"), "peer_row"])
        .join(vector_index, "row", "left")
        .join(
            vector_index.selectExpr("row AS peer_row", "id AS peer"), "peer_row", "left"
        )
        .select("id", "rank_no", "peer", "cosine")
    )


def _make_tile_top_k_fn(k: int, block_size: int) -> Callable:
    def compute_tile_top_k(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        low_block, high_block = (block.as_py() for block in key)
        cosines = np.zeros((block_size, block_size))
        for batch in batches:
            for entries in batch["entries"]:
                cosines += _dot_products(
                    entries.values, low_block, high_block, block_size
                )
        if low_block == high_block:
            np.fill_diagonal(cosines, 0)
        else:
            yield from _top_k_per_row(
                cosines.T, high_block * block_size, low_block * block_size, k
            )
        yield from _top_k_per_row(
            cosines, low_block * block_size, high_block * block_size, k
        )

    return compute_tile_top_k


def _dot_products(
    entries: pa.StructArray, low_block: int, high_block: int, block_size: int
) -> np.ndarray:
    """Multiply two blocks over their shared features, one dense chunk of columns at a time."""
    row, feature, weight = (column.to_numpy() for column in entries.flatten())
    block, offset = np.divmod(row, block_size)
    shared_features = np.intersect1d(
        feature[block == low_block], feature[block == high_block]
    )
    chunk, column = np.divmod(np.searchsorted(shared_features, feature), _DENSE_COLUMNS)
    chunk[~np.isin(feature, shared_features)] = -1
    products = np.zeros((block_size, block_size))
    for chunk_id in range(math.ceil(len(shared_features) / _DENSE_COLUMNS)):
        dense = np.zeros((2, block_size, min(len(shared_features), _DENSE_COLUMNS)))
        for matrix, block_id in zip(dense, (low_block, high_block)):
            indices = np.flatnonzero((chunk == chunk_id) & (block == block_id))
            matrix[offset[indices], column[indices]] = weight[indices]
        products += dense[0] @ dense[1].T
    return products


def _top_k_per_row(
    cosines: np.ndarray, row_offset: int, column_offset: int, k: int
) -> Iterator[pa.RecordBatch]:
    scores = np.ascontiguousarray(
        np.where(cosines > 0, cosines.round(TIE_DECIMALS), -1)
    )
    for _ in range(k):
        columns = scores.argmax(axis=1)
        rows = np.flatnonzero(scores[np.arange(len(scores)), columns] >= 0)
        top_indices = rows, columns[rows]
        yield pa.record_batch(
            {
                "row": row_offset + top_indices[0],
                "peer_row": column_offset + top_indices[1],
                "cosine": cosines[top_indices],
                "level": scores[top_indices],
            }
        )
        scores[top_indices] = -1
