"""Supervised sector classification and unsupervised clustering of stocks by headline terms."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, expr

from tickerlex.analytics.stocks import compute_listed_stock_tf_idf
from tickerlex.models.features import (
    SEED,
    repartition_deterministically,
    build_sparse_vectors,
)
from tickerlex.operators.counts import compute_global_aggregate
from tickerlex.operators.ranking import first_per_key, top_k
from tickerlex.operators.vectors import l2_normalize
from tickerlex.runtime.scratch import materialize

# K-means holds its centroids in memory, so terms are hashed into this many dimensions.
CLUSTERING_DIMENSIONS = 2**15


def predict_sectors(headlines: DataFrame, stocks: DataFrame) -> DataFrame:
    """Return the `stocks` that have at least one term, with a `predicted_sector` column.

    Trains only on the `known_sector` of rows whose `data_split` is 'train'. Predicts the sector
    with the nearest centroid, or the most common sector if the stock shares no term with any.
    """
    weights = compute_listed_stock_tf_idf(headlines, stocks)
    vectors = l2_normalize(weights)
    train_labels = stocks.filter("data_split = 'train'").selectExpr(
        "stock_code AS id", "known_sector AS sector"
    )
    sector_sums = (
        vectors.join(train_labels, "id")
        .groupBy("sector", "feature")
        .agg(F.sum("weight").alias("weight"))
    )
    centroids = l2_normalize(sector_sums.withColumnRenamed("sector", "id")).selectExpr(
        "id AS sector", "feature", "weight AS sector_weight"
    )
    similarities = (
        vectors.join(materialize(centroids), "feature")
        .groupBy("id", "sector")
        .agg(expr("round(sum(weight * sector_weight), 9) AS cosine"))
    )
    nearest_sectors = first_per_key(similarities, ["id"], [desc("cosine"), "sector"])

    ids_with_terms = materialize(weights.select("id").distinct())
    sector_sizes = train_labels.join(ids_with_terms, "id").groupBy("sector").count()
    fallback_sector = compute_global_aggregate(
        top_k(sector_sizes, 1, [], [desc("count"), "sector"]), "min(sector)"
    )
    predictions = ids_with_terms.join(nearest_sectors, "id", "left").select(
        col("id").alias("stock_code"),
        coalesce("sector", fallback_sector).alias("predicted_sector"),
    )
    return stocks.join(predictions, "stock_code")


def cluster_stocks(
    headlines: DataFrame, listed_stocks: DataFrame, k: int = 20
) -> DataFrame:
    """Cluster the stocks that have a non-zero vector using spherical k-means.

    Returns (`stock_code`, `n_terms`, `cluster_id`, `sq_distance`), where `sq_distance` is the
    squared distance to the cluster centroid, computed on the unhashed vectors.
    """
    weights = compute_listed_stock_tf_idf(headlines, listed_stocks)
    vectors = l2_normalize(weights)
    feature_index = expr(f"pmod(hash(feature), {CLUSTERING_DIMENSIONS}) AS feature")
    hashed = vectors.groupBy("id", feature_index).agg(F.sum("weight").alias("weight"))
    points = materialize(build_sparse_vectors(hashed, CLUSTERING_DIMENSIONS))
    if points.isEmpty():
        clusters = points.selectExpr("id", "0 AS cluster_id")
    else:
        k_means = KMeans(k=k, distanceMeasure="cosine", maxIter=10, seed=SEED)
        model = k_means.setPredictionCol("cluster_id").fit(
            repartition_deterministically(points)
        )
        clusters = materialize(model.transform(points).select("id", "cluster_id"))
    term_counts = weights.groupBy("id").agg(count("*").alias("n_terms"))
    return (
        _compute_centroid_distances(vectors, clusters)
        .join(term_counts, "id")
        .selectExpr("id AS stock_code", "n_terms", "cluster_id", "sq_distance")
    )


def _compute_centroid_distances(vectors: DataFrame, clusters: DataFrame) -> DataFrame:
    """Compute the squared distance from each unit vector x to its cluster centroid m.

    Uses |x - m|^2 = 1 - 2 x.m + |m|^2, which needs only the non-zero features of x.
    """
    members = vectors.join(clusters, "id", "left")
    cluster_sizes = clusters.groupBy("cluster_id").agg(count("*").alias("size"))
    centroids = materialize(
        members.groupBy("cluster_id", "feature")
        .agg(F.sum("weight").alias("total"))
        .join(materialize(cluster_sizes), "cluster_id", "left")
        .selectExpr("cluster_id", "feature", "total / size AS mean")
    )
    squared_norms = centroids.groupBy("cluster_id").agg(
        expr("sum(mean * mean) AS sq_norm")
    )
    return (
        members.join(centroids, ["cluster_id", "feature"], "left")
        .groupBy("id", "cluster_id")
        .agg(expr("sum(weight * mean) AS dot"))
        .join(squared_norms, "cluster_id", "left")
        .selectExpr(
            "id", "cluster_id", "greatest(1 - 2 * dot + sq_norm, 0) AS sq_distance"
        )
    )
