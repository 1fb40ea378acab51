"""Access to a directory of input tables, with the lazy views that most queries use."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tickerlex.operators.records import get_latest_articles, parse_news
from tickerlex.operators.segmenter import Segmenter
from tickerlex.plans.inverted_index import tokenize_headlines
from tickerlex.runtime.partitioning import (
    ensure_min_partitions,
    repartition_for_explode,
)
from tickerlex.runtime.scratch import new_scratch_path
from tickerlex.sources.lines import write_lines
from tickerlex.sources.tables import read_table


class Corpus:
    """The tables in `data_dir`, as described by `tickerlex.sources.tables.SCHEMAS`."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def dictionary(self) -> DataFrame:
        return self.table("dict_terms")

    @cached_property
    def stopwords(self) -> DataFrame:
        return self.table("stop_terms")

    @cached_property
    def segmenter(self) -> Segmenter:
        return Segmenter(self.dictionary, self.stopwords)

    @cached_property
    def lines(self) -> DataFrame:
        """The raw, unparsed news lines."""
        return ensure_min_partitions(self.table("news_lines"), "line_id")

    @cached_property
    def records(self) -> DataFrame:
        """The valid lines, parsed into `stock_code`, `published_at`, `title` and `url`."""
        return parse_news(self._portioned_lines)

    @cached_property
    def headlines(self) -> DataFrame:
        """The records with their title tokens in `terms`, excluding stop words."""
        return tokenize_headlines(self._portioned_lines, self.segmenter)

    @cached_property
    def articles(self) -> DataFrame:
        """Like `headlines`, deduplicated to the latest record per URL."""
        return self.segmenter.terms(get_latest_articles(self.records), "title")

    @cached_property
    def hand_cut_titles(self) -> DataFrame:
        return ensure_min_partitions(self.table("hand_cut_titles"), "sample_id")

    def export_lines(self, compression: str | None = None) -> str:
        """Write the lines as text files to a scratch directory and return its path."""
        path = new_scratch_path(self.spark, "lines")
        write_lines(self.lines, path, compression)
        return path

    @cached_property
    def _portioned_lines(self) -> DataFrame:
        """The lines, partitioned so that grouping terms by stock, URL or time fits in memory."""
        return repartition_for_explode(self.table("news_lines"), "line_id")
