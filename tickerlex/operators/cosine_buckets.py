"""Approximate cosine nearest neighbours of dense vectors using locality-sensitive hashing (LSH).

A vector's signature records which side of each random hyperplane it lies on (Charikar, STOC 2002).
Sorting by signature tends to place similar vectors together. Each LSH table splits that order into
equal-sized buckets to avoid skew. Recall per table drops as the dataset grows, so tables are added
until the target recall is reached on a sample whose neighbours are found by brute force.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    count,
    desc,
    expr,
    posexplode,
    xxhash64,
)

from tickerlex.operators.ranking import number_rows, top_k
from tickerlex.operators.vectors import TIE_DECIMALS
from tickerlex.runtime.partitioning import repartition_fixed
from tickerlex.runtime.scratch import materialize, self_contained

_SIGNATURE_BITS = 32
_SAMPLE_SIZE = 2000
_STANDARD_ERRORS = 3


def find_approximate_neighbours(
    vectors: DataFrame,
    k: int,
    n_tables: int = 10,
    bucket_size: int = 1024,
    seed: int = 0,
    min_recall: float = 0.9,
) -> DataFrame:
    """Return each vector's approximate top `k` neighbours as (`id`, `rank_no`, `peer`, `cosine`).

    `vectors` holds distinct (`id`, `vector`) rows and should be cheap to scan. Vectors are compared
    within each bucket of each LSH table. Tables are added, `n_tables` at a time, until the sample
    recall is three standard errors above `min_recall`. Falls back to an all-pairs comparison once
    the tables have cost as much as that would. Similarities are exact, and ties are broken by the
    lowest `peer` found. A zero vector has similarity 0 with every vector.
    """
    n_vectors = max(vectors.count(), 1)
    n_buckets = math.ceil(n_vectors / bucket_size)

    @self_contained
    def search(
        vectors: DataFrame, iteration: int, previous: DataFrame | None
    ) -> DataFrame:
        assignments = _rank_by_signature(
            vectors, n_tables, seed + iteration
        ).selectExpr(
            "id", "table", f"(rank_no - 1) * {n_buckets} div {n_vectors} AS bucket"
        )
        candidates = _search_buckets(vectors, assignments, k, previous)
        return _select_top_k(
            (
                candidates
                if previous is None
                else candidates.unionByName(previous.drop("rank_no"))
            ),
            k,
        )

    neighbours = search(vectors, 0, None)
    if n_buckets == 1:
        return neighbours
    ground_truth = materialize(_sample_ground_truth(vectors, k, bucket_size))
    n_blocks, iteration = 2 * n_buckets, 1
    while _estimate_recall_lower_bound(neighbours, ground_truth) < min_recall:
        if iteration * n_tables >= n_blocks:
            return _select_top_k(
                _search_buckets(
                    vectors, _build_block_pairs(vectors, n_blocks), k, None
                ),
                k,
            )
        neighbours, iteration = search(vectors, iteration, neighbours), iteration + 1
    return neighbours


def _rank_by_signature(vectors: DataFrame, n_tables: int, seed: int) -> DataFrame:
    """Assign each `id` a `rank_no` within each LSH `table`, ordered by signature."""

    @arrow_udf("array<bigint>")
    def compute_signatures(values: pa.Array) -> pa.Array:
        matrix = _normalize_rows(values)
        shape = n_tables, matrix.shape[1], _SIGNATURE_BITS
        sign_bits = matrix @ np.random.default_rng(seed).normal(size=shape) > 0
        return pa.array((sign_bits @ 2 ** np.arange(_SIGNATURE_BITS)).T.tolist())

    signatures = vectors.select(
        "id", posexplode(compute_signatures("vector")).alias("table", "signature")
    )
    return number_rows(materialize(signatures), ["signature", "id"], within=["table"])


def _build_block_pairs(vectors: DataFrame, n_blocks: int) -> DataFrame:
    """Build a bucket for each pair of `n_blocks` equal-sized blocks, covering all vector pairs."""
    return (
        number_rows(vectors.select("id"), ["id"])
        .selectExpr("id", f"rank_no % {n_blocks} AS block")
        .selectExpr("*", f"explode(sequence(0L, {n_blocks - 1})) AS other")
        .filter("block <> other")
        .selectExpr(
            "id", "least(block, other) AS table", "greatest(block, other) AS bucket"
        )
    )


def _search_buckets(
    vectors: DataFrame, assignments: DataFrame, k: int, previous: DataFrame | None
) -> DataFrame:
    """Find each vector's `k` nearest neighbours in each of its buckets.

    Candidates less similar than the vector's k-th neighbour in `previous` are pruned.
    """

    def search_bucket(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("id")
        matrix = _normalize_rows(bucket["vector"].combine_chunks())
        cosines = matrix @ matrix.T
        np.fill_diagonal(cosines, -np.inf)
        thresholds = bucket["floor"].fill_null(np.finfo(float).min).to_numpy()
        rows = np.flatnonzero(cosines.max(axis=1).round(TIE_DECIMALS) >= thresholds)
        cosines = cosines[rows]
        ids = bucket["id"].take(rows)
        results = []
        cosines.round(TIE_DECIMALS, out=cosines)
        for _ in range(k):
            nearest_idx = np.arange(len(rows)), cosines.argmax(axis=1)
            columns = [ids, bucket["id"].take(nearest_idx[1]), cosines[nearest_idx]]
            meets_threshold = columns[2] >= thresholds[rows]
            results.append(
                pa.table(columns, ["id", "peer", "cosine"]).filter(meets_threshold)
            )
            cosines[nearest_idx] = -np.inf
        return pa.concat_tables(results).combine_chunks()

    id_type = vectors.schema["id"].dataType.simpleString()
    vectors = vectors.select("id", "vector")
    if previous is None:
        vectors = vectors.selectExpr("*", "double(NULL) AS floor")
    else:
        kth_cosines = previous.filter(f"rank_no = {k:d}").selectExpr(
            "id", "cosine AS floor"
        )
        vectors = vectors.join(kth_cosines, "id", "left")
    return (
        repartition_fixed(assignments.join(vectors, "id"), "table", "bucket")
        .groupBy("table", "bucket")
        .applyInArrow(search_bucket, f"id {id_type}, peer {id_type}, cosine double")
    )


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    deduplicated = (
        candidates.repartition("id")
        .groupBy("id", "peer")
        .agg(expr("max(cosine) cosine"))
    )
    neighbours = top_k(deduplicated, k, ["id"], [desc("cosine"), "peer"])
    return neighbours.select("id", "rank_no", "peer", "cosine")


def _sample_ground_truth(vectors: DataFrame, k: int, block_size: int) -> DataFrame:
    """Run a brute-force top-`k` search for a sample of the vectors.

    Returns (`id`, `n_true`, `lowest`): the number of true neighbours and their minimum similarity.
    """
    vectors = vectors.select("id", "vector")
    sample = vectors.orderBy(xxhash64("id"), "id").limit(_SAMPLE_SIZE).toArrow()
    ids = sample["id"].combine_chunks()
    matrix = _normalize_rows(sample["vector"].combine_chunks())

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_cosines = np.full((len(ids), k), -np.inf)
        for batch in batches:
            for start in range(0, len(batch), block_size):
                block = batch.slice(start, block_size)
                cosines = matrix @ _normalize_rows(block["vector"]).T
                self_idx = pc.index_in(ids, block["id"]).fill_null(-1).to_numpy()
                cosines[self_idx >= 0, self_idx[self_idx >= 0]] = -np.inf
                top_cosines = np.partition(np.hstack([top_cosines, cosines]), -k)[
                    :, -k:
                ]
        for cosines in top_cosines.T:
            yield pa.record_batch([ids, cosines], ["id", "cosine"]).filter(
                cosines > -np.inf
            )

    id_type = vectors.schema["id"].dataType.simpleString()
    candidates = vectors.mapInArrow(search_partition, f"id {id_type}, cosine double")
    return (
        top_k(candidates, k, ["id"], [desc("cosine")])
        .groupBy("id")
        .agg(count("*").alias("n_true"), F.min("cosine").alias("lowest"))
    )


def _estimate_recall_lower_bound(
    neighbours: DataFrame, ground_truth: DataFrame
) -> float:
    """Return sample recall minus its margin of error. Ties with a true neighbour count as hits."""
    recalls = (
        neighbours.join(broadcast(ground_truth), "id")
        .groupBy("id")
        .agg(
            expr(
                f"count_if(cosine >= lowest - 1e-{TIE_DECIMALS}) / max(n_true) AS recall"
            )
        )
    )
    bound_expr = f"avg(recall) - {_STANDARD_ERRORS} * sqrt(var_pop(recall) / count(*))"
    return (
        ground_truth.join(recalls, "id", "left")
        .fillna(0, "recall")
        .selectExpr(bound_expr)
        .first()[0]
    )


def _normalize_rows(vectors: pa.Array) -> np.ndarray:
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True).clip(
        min=np.finfo(float).tiny
    )
