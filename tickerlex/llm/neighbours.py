"""Approximate nearest neighbours by largest inner product.

Vectors are dealt by hash into shards of bounded size, and every shard grows its own forest over
all its rows. Queries visit the shards in blocks. The candidates from a forest are reranked exactly,
and the shards' lists are merged. Copies of one vector spread like any others, and recall depends
on the size of a shard, not on that of the corpus.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tickerlex.llm.projection_forest import ProjectionForest
from tickerlex.llm.top_k import HITS_SCHEMA, best, hits_batch, merge_hits
from tickerlex.runtime.partitioning import fan_out


@dataclass(frozen=True)
class ForestSettings:
    """`budget` is the number of leaf entries that a query takes from a shard's forest.

    The defaults reach a recall of 0.95 even on 64-dimensional vectors without any structure.
    Clustered embeddings allow much larger shards for the same budget; `measure_recall` tells.
    """

    n_trees: int = 64
    leaf_size: int = 64
    budget: int = 6000
    shard_size: int = 8192
    query_block_size: int = 16384
    seed: int = 0


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: ForestSettings = ForestSettings(),
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """(`query_id`, `rank`, `vec_id`, `score`): the `k` nearest vectors found for each query.

    The score is the inner product in double precision, and ties go to the smaller id. Rows with the
    query's own id or of another dimension are no candidates. Rows without an id, and vectors that
    are null, empty, zero or hold a null or non-finite value, take no part. Repeated rows are
    separate candidates; of queries with one id, the smallest vector is asked. Other columns are
    ignored, and an empty table gives no rows.
    """
    n_shards = max(math.ceil(vectors.count() / settings.shard_size), 1)
    n_blocks = max(math.ceil(queries.count() / settings.query_block_size), 1)
    vectors = _usable(vectors, vec_id, vector)
    queries = (
        _usable(queries, vec_id, vector)
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )

    def tiles(rows: DataFrame, shard: str, block: str):
        key = ["shard", "block", "dimension"]
        keyed = rows.withColumns(
            dict(zip(key, map(expr, [shard, block, "size(vector)"])))
        )
        return fan_out(keyed, *key).groupBy(*key)

    shards = tiles(
        vectors,
        f"pmod(xxhash64(id, vector), {n_shards})",
        f"explode(sequence(0L, {n_blocks - 1}))",
    )
    blocks = tiles(
        queries,
        f"explode(sequence(0L, {n_shards - 1}))",
        f"pmod(xxhash64(id), {n_blocks})",
    )
    hits = shards.cogroup(blocks).applyInArrow(
        lambda key, shard, block: _search(key[0].as_py(), shard, block, k, settings),
        HITS_SCHEMA,
    )
    return merge_hits(hits, n_shards, k).withColumnRenamed("id", "vec_id")


def measure_recall(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: ForestSettings = ForestSettings(),
    **columns: str,
) -> float:
    """The share of the true `k` nearest that `settings` find; 1 if there are none.

    The truth comes from a forest of a single leaf, which reranks every vector for every query.
    """
    exhaustive = replace(settings, n_trees=1, leaf_size=2**62)
    truth, found = (
        nearest_neighbours(vectors, queries, k, choice, **columns).select(
            "query_id", "vec_id"
        )
        for choice in (exhaustive, settings)
    )
    marked = truth.join(
        found.distinct().withColumn("is_found", lit(True)), truth.columns, "left"
    )
    return marked.selectExpr(
        "coalesce(try_divide(count(is_found), count(*)), 1)"
    ).first()[0]


def _usable(rows: DataFrame, vec_id: str, vector: str) -> DataFrame:
    return rows.select(
        col(vec_id).cast("long").alias("id"), col(vector).alias("vector")
    ).filter(
        "id IS NOT NULL AND exists(vector, x -> x <> 0) AND forall(vector, x -> x - x = 0)"
    )


def _search(
    number: int, shard: pa.Table, block: pa.Table, k: int, settings: ForestSettings
) -> pa.Table:
    if not len(shard) or not len(block):
        return pa.table({})
    shard = shard.sort_by("id")
    ids = shard["id"].to_numpy()
    vectors = _matrix(shard)
    query_ids = block["id"].to_numpy()
    queries = _matrix(block)
    forest = ProjectionForest(
        vectors, settings.n_trees, settings.leaf_size, settings.seed
    )
    # A row is in every tree once, so this many entries hold k rows besides the query's own.
    budget = max(settings.budget, (k + 1) * settings.n_trees)
    rough_vectors, hits = _rough(vectors), []
    for query_id, query, rows in zip(
        query_ids, queries, forest.candidates(queries, budget)
    ):
        rows = _contenders(rough_vectors, rows[ids[rows] != query_id], _rough(query), k)
        hits.append(best(ids[rows], np.einsum("ij,j->i", vectors[rows], query), k))
    return pa.table(hits_batch(query_ids, number, hits))


def _rough(values: np.ndarray) -> np.ndarray:
    """Single precision, scaled so that no value exceeds 1."""
    return (values / np.abs(values).max()).astype(np.float32)


def _contenders(
    vectors: np.ndarray, rows: np.ndarray, query: np.ndarray, k: int
) -> np.ndarray:
    """The `rows` that could be among the `k` best, allowing for the worst rounding of `_rough`."""
    if len(rows) <= k:
        return rows
    scores = vectors.take(rows, axis=0) @ query
    doubt = 2 * (len(query) + 2) * np.finfo(np.float32).eps * np.abs(query).sum()
    return rows[scores >= np.partition(scores, -k)[-k] - doubt]


def _matrix(rows: pa.Table) -> np.ndarray:
    values = rows["vector"].combine_chunks().flatten().to_numpy()
    return values.astype(np.float64).reshape(len(rows), -1)
