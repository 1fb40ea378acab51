"""Unsupervised topic modelling of headlines from the stock-term matrix.

A headline is too short to estimate a topic mixture, so terms are aggregated per stock. The matrix
is factorised, and topics are initialised by clustering the stocks' factors. A term's membership in
each topic is proportional to its weight there, and a stock's mixture is the weighted average of its
terms' memberships. The vocabulary stays distributed.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, expr

from tickerlex.analytics.keywords import compute_tf_idf
from tickerlex.models.features import SEED, repartition_deterministically
from tickerlex.operators.counts import with_group_totals
from tickerlex.operators.factorization import compute_leading_factors
from tickerlex.operators.ranking import top_k
from tickerlex.operators.vectors import l2_normalize
from tickerlex.runtime.scratch import materialize

THEME_MIX_SCHEMA = "stock_code string, theme_id int, share double, leading_terms string"


def compute_topic_mixtures(
    headlines: DataFrame, n_topics: int = 20, n_top_terms: int = 10
) -> DataFrame:
    """Return one row per topic in each stock's mixture. A stock's shares sum to 1.

    Uses the full vocabulary and omits stocks with no terms. `leading_terms` are the terms that are
    both heavily weighted in a topic and specific to it.
    """
    # The smoothing constant avoids a zero weight for terms that occur in every stock.
    weight_expr = "(1 + ln(freq)) * (score / freq + 0.01D) AS weight"
    weights = materialize(
        compute_tf_idf(headlines).selectExpr("stock_code", "term", weight_expr)
    )
    if weights.isEmpty():
        return headlines.sparkSession.createDataFrame([], THEME_MIX_SCHEMA)

    assigned = weights.join(_initialize_topics(weights, n_topics), "stock_code")
    strengths = materialize(
        assigned.groupBy("term", "theme_id").agg(expr("sum(weight) strength"))
    )
    memberships = with_group_totals(
        strengths, ["term"], "sum(strength) AS total"
    ).selectExpr("term", "theme_id", "strength", "strength / total AS membership")
    relevance_order = expr("round(strength * membership, 6)").desc()
    top_terms = top_k(memberships, n_top_terms, ["theme_id"], [relevance_order, "term"])
    sorted_terms = expr("sort_array(collect_list(struct(rank_no, term))).term")
    topic_labels = top_terms.groupBy("theme_id").agg(
        array_join(sorted_terms, " ").alias("leading_terms")
    )
    return (
        with_group_totals(weights, ["stock_code"], "sum(weight) AS total")
        .join(memberships, "term")
        .groupBy("stock_code", "theme_id")
        .agg(expr("sum(weight / total * membership) AS share"))
        .join(materialize(topic_labels), "theme_id")
        .select("stock_code", "theme_id", "share", "leading_terms")
    )


def _initialize_topics(weights: DataFrame, n_topics: int) -> DataFrame:
    """Return (`stock_code`, `theme_id`) by running k-means on the stocks' normalised factors."""
    # Normalise to unit length so that stocks count equally regardless of news volume.
    vectors = materialize(l2_normalize(weights.toDF("id", "feature", "weight")))
    factors = materialize(compute_leading_factors(vectors, n_topics, seed=SEED))
    raw = factors.select("id", array_to_vector("vector").alias("raw"))
    points = repartition_deterministically(
        Normalizer(inputCol="raw", outputCol="features").transform(raw)
    )
    model = KMeans(k=n_topics, predictionCol="theme_id", maxIter=10, seed=SEED).fit(
        points
    )
    return materialize(
        model.transform(points).selectExpr("id AS stock_code", "theme_id")
    )
