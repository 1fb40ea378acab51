"""Report entry points that read from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tickerlex.analytics import combinations, events, keywords, stocks, trends
from tickerlex.plans.corpus import Corpus


def term_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for each indexed term."""
    return keywords.term_directory(Corpus(spark, data_dir).headlines)


def stock_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten terms for each stock by TF-IDF score."""
    return keywords.stock_keywords(Corpus(spark, data_dir).headlines)


def sector_month_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent terms by sector and month, with subtotals and a grand total."""
    corpus = Corpus(spark, data_dir)
    return keywords.sector_month_top_terms(
        corpus.headlines, corpus.table("listed_stocks")
    )


def sector_distinctive_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty most over-represented terms in each sector."""
    corpus = Corpus(spark, data_dir)
    return keywords.sector_distinctive_terms(
        corpus.headlines, corpus.table("listed_stocks")
    )


def trending_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return terms that are at least three times as frequent on a day as in the preceding week."""
    return trends.trending_terms(Corpus(spark, data_dir).headlines)


def news_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily clusters of co-occurring trending terms, their stocks and first headline."""
    return events.news_events(Corpus(spark, data_dir).headlines)


def stock_daily_news_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time daily attention and headline novelty per stock, for backtesting."""
    corpus = Corpus(spark, data_dir)
    return events.daily_signals(corpus.records, corpus.segmenter)


def monthly_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top 100 terms with their rank in the previous month."""
    return trends.monthly_rank_changes(Corpus(spark, data_dir).headlines)


def vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily growth of the index, for capacity planning."""
    return trends.vocabulary_growth(Corpus(spark, data_dir).headlines)


def term_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return term pairs that co-occur in at least five headlines."""
    return combinations.term_cooccurrence(Corpus(spark, data_dir).headlines)


def frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return n-grams of two to four words that occur at least ten times."""
    corpus = Corpus(spark, data_dir)
    return combinations.frequent_phrases(corpus.records, corpus.segmenter)


def frequent_term_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets of two to four terms in articles, to identify recurring topics."""
    return combinations.frequent_term_sets(Corpus(spark, data_dir).articles)


def term_textrank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the TextRank centrality of each headline term."""
    return combinations.term_textrank(Corpus(spark, data_dir).headlines)


def company_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the other companies mentioned in each stock's headlines."""
    corpus = Corpus(spark, data_dir)
    return stocks.company_mentions(corpus.records, corpus.table("listed_stocks"))


def co_listed_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of stocks that share at least two articles."""
    return stocks.co_listed_stocks(Corpus(spark, data_dir).records)


def stock_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of stocks linked by shared articles."""
    return stocks.stock_groups(Corpus(spark, data_dir).records)


def similar_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed stock's five nearest neighbours by headline term similarity."""
    corpus = Corpus(spark, data_dir)
    return stocks.similar_stocks(corpus.headlines, corpus.table("listed_stocks"))
