"""Replay stored tables through a streaming job for backfills or testing."""

from pyspark.sql import DataFrame

from tickerlex.runtime.filesystem import StoragePath
from tickerlex.runtime.partitioning import ensure_min_partitions
from tickerlex.runtime.scratch import COMPRESSION, new_scratch_path
from tickerlex.streaming.job import StreamJob, read_stream

NUM_DELIVERIES = 3


class ReplaySource:
    """A file source that replays an input table on `stream`, one batch of files per delivery.

    Rows are assigned to deliveries by equal-width bucketing of the timestamp `arrival_col`.
    """

    def __init__(
        self,
        df: DataFrame,
        table_name: str,
        arrival_col: str,
        num_deliveries: int = NUM_DELIVERIES,
    ):
        spark = df.sparkSession
        self._waiting = StoragePath(spark, new_scratch_path(spark, "deliveries"))
        self._inbox = StoragePath(spark, new_scratch_path(spark, "inbox"))
        epoch_expr = f"timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01', {arrival_col})"
        min_epoch, max_epoch = df.selectExpr(
            f"nvl(min({epoch_expr}), 0)", f"nvl(max({epoch_expr}), 0)"
        ).first()
        bucket_expr = f"width_bucket({epoch_expr}, {min_epoch}, {max_epoch + 1}, {num_deliveries:d})"
        bucketed = ensure_min_partitions(df, "line_id").selectExpr(
            "*", f"lpad({bucket_expr}, 9, '0') AS delivery"
        )
        bucketed.write.parquet(
            str(self._waiting), partitionBy="delivery", compression=COMPRESSION
        )
        self._inbox.make_folder()
        self.stream = read_stream(spark, str(self._inbox), table_name)

    def deliver(self) -> bool:
        """Move the next delivery to the stream's input directory. Return False if none remain."""
        pending_dirs = self._waiting.names()
        if pending_dirs:
            (self._waiting / pending_dirs[0]).move_to(self._inbox / pending_dirs[0])
        return bool(pending_dirs)


def replay(job: StreamJob, stream: DataFrame, *sources: ReplaySource) -> DataFrame:
    """Run `job` until `sources` are exhausted, restarting from its checkpoint for each delivery."""
    while sum(source.deliver() for source in sources):
        job.catch_up(stream)
    return job.result()
