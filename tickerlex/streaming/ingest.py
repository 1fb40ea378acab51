"""Validate incoming lines and ingest them into the news table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tickerlex.jobs.publish import QUARANTINE
from tickerlex.operators.records import split_valid_and_invalid_lines
from tickerlex.sources.store import Table
from tickerlex.streaming.job import StreamJob


def _keep_latest(deliveries: DataFrame) -> DataFrame:
    merged = deliveries.groupBy("stock_code", "url").agg(
        expr("max(struct(fetched_at, line_id, title, published_at)) AS latest"),
        F.min("first_fetched_at").alias("first_fetched_at"),
        F.sum("n_deliveries").alias("n_deliveries"),
    )
    return merged.select(
        "stock_code", "url", "latest.*", "first_fetched_at", "n_deliveries"
    )


CURRENT_NEWS = Table(
    "current_news",
    "stock_code string, url string, fetched_at timestamp_ntz, line_id bigint, title string,"
    " published_at timestamp_ntz, first_fetched_at timestamp_ntz, n_deliveries bigint",
    _keep_latest,
)


class IngestStream(StreamJob):
    """Upserts the latest record per stock and URL, and appends invalid lines to QUARANTINE."""

    def changes(self, batch: DataFrame) -> dict[Table, DataFrame]:
        valid_records, invalid_lines = split_valid_and_invalid_lines(batch)
        deliveries = valid_records.selectExpr(
            "*", "fetched_at AS first_fetched_at", "1L AS n_deliveries"
        )
        return {CURRENT_NEWS: deliveries, QUARANTINE: invalid_lines}

    def result(self) -> DataFrame:
        return self.store.read(CURRENT_NEWS).drop("fetched_at")
