"""Base class and reader for streaming jobs that commit micro-batches to a store exactly once.

Arbitrarily late lines must still be counted, so no watermark could bound Spark's state store. State
is kept in the result tables instead, and each micro-batch merges in its pre-aggregated changes.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickerlex.runtime.scratch import scratch_scope
from tickerlex.sources.store import Store, Table
from tickerlex.sources.tables import SCHEMAS

MAX_BATCH_BYTES = 64 * 2**30


def read_stream(
    spark: SparkSession,
    path: str,
    table_name: str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream Parquet files recursively from `path`, using the schema of `table_name`."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    return reader.parquet(path, recursiveFileLookup=True)


class StreamJob(ABC):
    """A streaming job with a dedicated store, whose directory also holds the checkpoint."""

    def __init__(self, store: Store):
        self.store = store

    @abstractmethod
    def changes(self, batch: DataFrame) -> dict[Table, DataFrame]:
        """Return the rows that a micro-batch adds to each table."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the last committed batch."""

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start the query from its checkpoint, passing `trigger` to `DataStreamWriter.trigger`."""
        self.store.refresh()
        writer = stream.writeStream.option(
            "checkpointLocation", f"{self.store.path}/progress"
        )
        if trigger:
            writer = writer.trigger(**trigger)
        return writer.foreachBatch(self.apply_batch).start()

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream, availableNow=True).awaitTermination()

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Commit a batch idempotently, recording its ID so it is skipped if Spark replays it."""
        last_batch_id = self.store.notes.get("batch_id", -1)
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"{self.store.path} holds batch {last_batch_id} but the stream is at {batch_id}:"
                " its saved progress is missing or outdated"
            )
        if batch_id > last_batch_id:
            with scratch_scope(self.store.spark):
                self.store.commit(add=self.changes(batch), notes={"batch_id": batch_id})
