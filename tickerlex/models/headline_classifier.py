"""Train headline classifiers, such as for topic or tone, on manually annotated lines."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    get,
    isnull,
    lit,
    map_from_arrays,
    when,
)

from tickerlex.runtime.scratch import materialize
from tickerlex.sources.store import Table

MAX_ITERATIONS = 25
# Feature hashing keeps the model size fixed regardless of the vocabulary size.
N_FEATURES = 2**15
# Avoid tiny tasks: in every iteration each task returns a gradient as large as the model.
MIN_EXAMPLES_PER_TASK = 100_000

DAILY_TONE = Table(
    "daily_tone", "stock_code string, news_day date, n_records bigint, mean_tone double"
)


def with_known_label(
    headlines: DataFrame, labels: DataFrame, label: str, test_start_date: str
) -> DataFrame:
    """Add `known`, the line's `label` if all annotators agree, and the row's `data_split`.

    Labelled lines fetched before `test_start_date` are 'train', and the rest are 'test'.
    """
    unanimous_labels = labels.groupBy("line_id").agg(
        expr(f"if(min({label}) = max({label}), min({label}), NULL) AS known")
    )
    split = (
        when(isnull("known"), "unlabelled")
        .when(col("fetched_at") < lit(test_start_date).cast("timestamp_ntz"), "train")
        .otherwise("test")
    )
    return headlines.join(unanimous_labels, "line_id", "left").withColumn(
        "data_split", split
    )


class HeadlineClassifier:
    """Logistic regression on binary bag-of-words features. Has no classes without training data."""

    def __init__(self, model: PipelineModel | None):
        self._model = model

    @classmethod
    def load(cls, path: str) -> HeadlineClassifier:
        return cls(PipelineModel.load(path))

    @classmethod
    def train(cls, labelled: DataFrame, path: str) -> HeadlineClassifier:
        """Fit on the 'train' rows from `with_known_label`, save the model to `path` and reload it."""
        examples = materialize(
            labelled.filter("data_split = 'train'").select("terms", "known")
        )
        n_examples = examples.count()
        if n_examples == 0:
            return cls(None)
        stages = [
            StringIndexer(inputCol="known", outputCol="label"),
            HashingTF(
                inputCol="terms",
                outputCol="features",
                numFeatures=N_FEATURES,
                binary=True,
            ),
            # This L2 penalty is a unit Gaussian prior on each weight, for any number of examples.
            LogisticRegression(
                family="multinomial",
                regParam=1 / n_examples,
                standardization=False,
                maxIter=MAX_ITERATIONS,
            ),
        ]
        n_tasks = max(n_examples // MIN_EXAMPLES_PER_TASK, 1)
        Pipeline(stages=stages).fit(examples.coalesce(n_tasks)).save(path)
        return cls.load(path)

    def predict(self, headlines: DataFrame) -> DataFrame:
        """Add `predicted`, the most likely class, and `chances`, a map from class to probability."""
        if self._model is None:
            return headlines.selectExpr(
                "*",
                "string(NULL) AS predicted",
                "cast(map() AS map<string, double>) AS chances",
            )
        indexer, vectorizer, regression = self._model.stages
        classes = lit(indexer.labels)
        return regression.transform(vectorizer.transform(headlines)).select(
            *headlines.columns,
            get(classes, col("prediction").cast("int")).alias("predicted"),
            map_from_arrays(classes, vector_to_array("probability")).alias("chances"),
        )


def score_tone(headlines: DataFrame, classifier: HeadlineClassifier) -> DataFrame:
    """Add `news_day` and `tone_score`, defined as P(positive) - P(negative)."""
    return classifier.predict(headlines).selectExpr(
        *headlines.columns,
        "date(published_at) AS news_day",
        "coalesce(chances['positive'], 0) - coalesce(chances['negative'], 0) AS tone_score",
    )


def aggregate_daily_tone(scores: DataFrame) -> DataFrame:
    """Return DAILY_TONE rows: the mean score per stock and day, excluding undated headlines."""
    return (
        scores.filter("news_day IS NOT NULL")
        .groupBy("stock_code", "news_day")
        .agg(count("*").alias("n_records"), avg("tone_score").alias("mean_tone"))
    )
