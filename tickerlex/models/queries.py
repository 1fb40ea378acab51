"""Train each model on a directory of tables and return its predictions. 'test' rows are held out."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tickerlex.models import embeddings, stock_profiles, themes, word_boundaries
from tickerlex.models.headline_classifier import (
    DAILY_TONE,
    HeadlineClassifier,
    aggregate_daily_tone,
    score_tone,
    with_known_label,
)
from tickerlex.plans.corpus import Corpus
from tickerlex.quality.cuts import filter_valid_samples
from tickerlex.runtime.scratch import materialize, new_scratch_path, self_contained
from tickerlex.sources.store import create_scratch_store

# Train/test splits: hold out the most recent lines, 20% of the samples and 20% of the stocks.
TEST_LINES_FROM = "2024-03-01"
SAMPLE_SPLIT = "if(sample_id % 5 = 0, 'test', 'train')"
STOCK_SPLIT = """
    CASE
        WHEN sector IS NULL THEN 'unlabelled'
        WHEN right(stock_code, 1) IN ('0', '5') THEN 'test'
        ELSE 'train'
    END
"""


@self_contained
def headline_topic_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the topic of each headline."""
    headlines, classifier = _train_on_label(Corpus(spark, data_dir), "topic")
    return classifier.predict(headlines).selectExpr(
        "line_id", "data_split", "known AS known_topic", "predicted AS predicted_topic"
    )


@self_contained
def headline_tone_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each headline's tone from -1 to 1. Also write the daily mean tone per stock."""
    headlines, classifier = _train_on_label(Corpus(spark, data_dir), "tone")
    scores = materialize(
        score_tone(headlines, classifier).selectExpr(
            "line_id",
            "stock_code",
            "news_day",
            "data_split",
            "known AS known_tone",
            "tone_score",
        )
    )
    create_scratch_store(spark).commit(
        replace={DAILY_TONE: aggregate_daily_tone(scores)}
    )
    return scores


def learned_segmenter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a segmenter and apply it to every valid manually segmented title."""
    corpus = Corpus(spark, data_dir)
    model = create_scratch_store(spark)
    samples = filter_valid_samples(corpus.hand_cut_titles)
    samples = samples.withColumn("data_split", expr(SAMPLE_SPLIT))
    word_boundaries.train_segmenter(
        samples.filter("data_split = 'train'"), corpus.dictionary, model
    )
    return word_boundaries.segment_with_model(
        samples.drop("words"), "han_text", model
    ).selectExpr(
        "sample_id", "data_split", "han_text", "array_join(cut, ' ') AS predicted_cut"
    )


def stock_sector_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the sector of each listed stock with news, including unlabelled stocks."""
    corpus = Corpus(spark, data_dir)
    stocks = corpus.table("listed_stocks").selectExpr(
        "stock_code", f"{STOCK_SPLIT} AS data_split", "sector AS known_sector"
    )
    return stock_profiles.predict_sectors(corpus.headlines, stocks)


def stock_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the listed stocks into 20 clusters using only their headline terms."""
    corpus = Corpus(spark, data_dir)
    return stock_profiles.cluster_stocks(
        corpus.headlines, corpus.table("listed_stocks")
    )


def headline_topic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 20 topics and return each stock's topic mixture, with the top terms of each topic."""
    return themes.compute_topic_mixtures(Corpus(spark, data_dir).headlines)


def term_embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each frequent term, for use as search synonyms."""
    return embeddings.find_word_neighbours(Corpus(spark, data_dir).headlines)


def _train_on_label(
    corpus: Corpus, label_col: str
) -> tuple[DataFrame, HeadlineClassifier]:
    headlines = corpus.headlines.select(
        "line_id", "fetched_at", "stock_code", "published_at", "terms"
    )
    labelled = materialize(
        with_known_label(
            headlines, corpus.table("headline_labels"), label_col, TEST_LINES_FROM
        )
    )
    model_path = new_scratch_path(corpus.spark, f"{label_col}-model")
    return labelled, HeadlineClassifier.train(labelled, model_path)
