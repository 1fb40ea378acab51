"""Leading singular vectors of a sparse matrix, by subspace iteration (Halko et al., 2011).

Row and column factors stay distributed. Only a rank-by-rank matrix is collected to the driver.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

from tickerlex.runtime.scratch import materialize


def compute_leading_factors(
    entries: DataFrame, rank: int, iterations: int = 6, seed: int = 0
) -> DataFrame:
    """Return an orthonormal basis of the matrix's leading column space as (`id`, `vector`) rows.

    `entries` must have at least one (`id`, `feature`, `weight`) row and should be cheap to scan.
    """
    init_expr = (
        f"transform(sequence(1, {rank:d}), n -> xxhash64(id, n, {seed:d}) / pow(2, 63))"
    )
    row_factors = (
        entries.select("id").distinct().selectExpr("id", f"{init_expr} AS vector")
    )
    for _ in range(iterations):
        col_factors = materialize(
            entries.join(row_factors, "id").groupBy("feature").agg(_weighted_sum(rank))
        )
        row_factors = materialize(
            entries.join(col_factors, "feature").groupBy("id").agg(_weighted_sum(rank))
        )
        row_factors = _orthonormalize(row_factors, rank)
    return row_factors


def _weighted_sum(rank: int) -> Column:
    sums = ", ".join(f"sum(weight * vector[{index}])" for index in range(rank))
    return expr(f"array({sums}) AS vector")


def _orthonormalize(factors: DataFrame, rank: int) -> DataFrame:
    """Orthonormalise the factor matrix's columns, zeroing directions that its rows do not span."""
    coordinates = factors.selectExpr("vector", "posexplode(vector) AS (index, weight)")
    gram = sorted(coordinates.groupBy("index").agg(_weighted_sum(rank)).collect())
    eigvals, eigvecs = np.linalg.eigh([row.vector for row in gram])
    whitening_matrix = eigvecs / np.sqrt(
        np.where(eigvals > 1e-12 * eigvals.max(), eigvals, np.inf)
    )

    @arrow_udf("array<double>")
    def whiten(vectors: pa.Array) -> pa.Array:
        return pa.array(
            (vectors.flatten().to_numpy().reshape(-1, rank) @ whitening_matrix).tolist()
        )

    return factors.withColumn("vector", whiten("vector"))
