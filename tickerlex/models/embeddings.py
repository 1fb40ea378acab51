"""Word embeddings trained on headlines, with nearest-neighbour search.

The embeddings factorise a PMI-style word co-occurrence matrix (Levy and Goldberg, NIPS 2014).
Alternating least squares keeps them distributed, so the vocabulary does not have to be truncated
to fit the model in one process.
"""

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, greatest, least

from tickerlex.models.features import SEED
from tickerlex.operators.cosine_buckets import find_approximate_neighbours
from tickerlex.operators.ranking import number_rows
from tickerlex.runtime.partitioning import shuffles_sized_for
from tickerlex.runtime.scratch import materialize

VECTOR_SIZE = 32
WINDOW = 3
_PAIRS_PER_BLOCK = 2_000_000


def train_word_vectors(headlines: DataFrame) -> DataFrame:
    """Return (`id`, `vector`) for each word (`id`) that co-occurs with another in a title."""
    cooccurrences = (
        headlines.selectExpr("terms", "posexplode(terms) AS (index, a)")
        .selectExpr("a", f"explode(slice(terms, index + 2, {WINDOW})) AS b")
        .filter("a <> b")
        .groupBy(least("a", "b").alias("low"), greatest("a", "b").alias("high"))
        .count()
    )
    with shuffles_sized_for(headlines, growth=WINDOW):
        cooccurrences = materialize(cooccurrences)
    pairs = cooccurrences.selectExpr(
        "stack(2, low, high, high, low) AS (a, b)", "count"
    )
    totals = materialize(
        pairs.groupBy("a").agg(expr("sum(count) n_a"), expr("count(*) n"))
    )
    n_pairs, total_count = totals.selectExpr("nvl(sum(n), 0)", "sum(n_a)").first()
    if n_pairs == 0:
        return headlines.sparkSession.createDataFrame(
            [], "id string, vector array<float>"
        )
    vocabulary = materialize(
        number_rows(totals, ["a"]).selectExpr("a", "n_a", "int(rank_no) AS user")
    )
    association_sql = f"ln(1 + count) * ln(1 + count * {total_count}D / n_a / n_b)"
    ratings = (
        pairs.join(vocabulary, "a", "left")
        .join(vocabulary.toDF("b", "n_b", "item"), "b", "left")
        .selectExpr("user", "item", f"{association_sql} AS rating")
    )
    als = ALS(rank=VECTOR_SIZE, implicitPrefs=True, alpha=5.0, maxIter=5, seed=SEED)
    # Derive the block count from the data size, so the vectors do not depend on the cluster size.
    model = als.setNumBlocks(max(8, n_pairs // _PAIRS_PER_BLOCK)).fit(ratings)
    factors = model.userFactors.toDF("user", "vector")
    return materialize(factors.join(vocabulary, "user").selectExpr("a AS id", "vector"))


def find_word_neighbours(headlines: DataFrame, k: int = 5) -> DataFrame:
    """Return each word's `k` approximate neighbours as (`term`, `rank_no`, `neighbour`, `cosine`)."""
    neighbours = find_approximate_neighbours(
        train_word_vectors(headlines), k, seed=SEED
    )
    return neighbours.withColumnsRenamed({"id": "term", "peer": "neighbour"})
