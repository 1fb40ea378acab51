"""Load batches incrementally into counts partitioned by publication month."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tickerlex.operators.records import with_news_month
from tickerlex.operators.segmenter import Segmenter, explode_terms
from tickerlex.plans.inverted_index import tokenize_headlines
from tickerlex.sources.store import Store, Table

_KEY = ["news_month", "term", "stock_code"]


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*_KEY).agg(
        F.sum("freq").alias("freq"), F.sum("n_batches").alias("n_batches")
    )


MONTHLY_COUNTS = Table(
    "monthly_counts",
    "news_month string, term string, stock_code string, freq bigint, n_batches bigint",
    merge=_sum_counts,
    partition_by="news_month",
)


def load_batch(
    store: Store, batch_name: str, lines: DataFrame, segmenter: Segmenter
) -> bool:
    """Merge a named batch into the partitions for its publication months.

    Other partitions are not rewritten. The batch name is committed with the counts, which makes the
    load idempotent: an interrupted load can be retried, and a completed one is skipped. Returns
    whether the batch was loaded.
    """
    finished_batches = store.notes.get("finished_batches", [])
    if batch_name in finished_batches:
        return False
    headlines = with_news_month(tokenize_headlines(lines, segmenter))
    counts = (
        explode_terms(headlines)
        .groupBy(*_KEY)
        .agg(count("*").alias("freq"), expr("1L AS n_batches"))
    )
    store.commit(
        add={MONTHLY_COUNTS: counts},
        notes={"finished_batches": [*finished_batches, batch_name]},
    )
    return True
