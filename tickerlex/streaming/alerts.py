"""Alerts for saved searches."""

from pyspark.sql import DataFrame

from tickerlex.operators.ranking import first_per_key
from tickerlex.operators.segmenter import Segmenter
from tickerlex.plans.inverted_index import tokenize_headlines
from tickerlex.search.matching import match_all_words, prepare_searches
from tickerlex.sources.store import Store, Table
from tickerlex.streaming.job import StreamJob


def _keep_earliest(matches: DataFrame) -> DataFrame:
    return first_per_key(matches, ["search_id", "url"], ["fetched_at", "line_id"])


ALERTS = Table(
    "alerts",
    "search_id bigint, url string, line_id bigint, stock_code string, fetched_at timestamp_ntz",
    _keep_earliest,
)


class AlertStream(StreamJob):
    """Maintains one alert per saved search and article.

    Matches are deduplicated to the earliest fetched record, regardless of arrival order.
    """

    def __init__(self, store: Store, segmenter: Segmenter, searches: DataFrame):
        super().__init__(store)
        self.segmenter = segmenter
        self._searches = prepare_searches(searches, segmenter)

    def changes(self, batch: DataFrame) -> dict[Table, DataFrame]:
        return {
            ALERTS: match_all_words(
                tokenize_headlines(batch, self.segmenter), self._searches
            )
        }

    def result(self) -> DataFrame:
        return self.store.read(ALERTS)
