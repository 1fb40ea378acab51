"""Intermediate results stored in the shared checkpoint directory, so they survive executor loss."""

import atexit
import contextlib
import functools
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tickerlex.runtime.filesystem import StoragePath

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Unlike the default codec, zstd also compresses the digits in URLs and the bytes of Han text.
COMPRESSION = "zstd"

_run_folders: dict[str, str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory from `spark.checkpoint.dir` or the SparkContext.

    It may be unset only in local mode, which falls back to a temporary directory deleted at exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="tickerlex-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in shared storage, cleaned up when the scope or application exits."""
    return f"{_get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextlib.contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit, so long-running jobs do not accumulate it."""
    scope_dir = StoragePath(spark, _get_scratch_dir(spark)).new_folder("scope")
    token = _scope_folder.set(str(scope_dir))
    try:
        yield
    finally:
        _scope_folder.reset(token)
        scope_dir.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once into a scratch table and return a scan of that table.

    This truncates the lineage and lets several branches reuse the result. It also replaces the
    planner's size estimate with a measured size, so Spark broadcasts the result only if it really
    is small and can otherwise split skewed partitions when joining with it.
    """
    return _write_and_reload(df, new_scratch_path(df.sparkSession, "table"))


def self_contained(compute: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to materialize its result and delete its intermediate scratch data.

    The function's first argument must be a SparkSession or a DataFrame.
    """

    @functools.wraps(compute)
    def wrapper(spark_or_df: SparkSession | DataFrame, *args, **kwargs) -> DataFrame:
        spark = (
            spark_or_df
            if isinstance(spark_or_df, SparkSession)
            else spark_or_df.sparkSession
        )
        path = new_scratch_path(spark, "table")
        with scratch_scope(spark):
            return _write_and_reload(compute(spark_or_df, *args, **kwargs), path)

    return wrapper


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path, compression=COMPRESSION)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _get_scratch_dir(spark: SparkSession) -> str:
    checkpoint_dir = get_checkpoint_dir(spark)
    if checkpoint_dir not in _run_folders:
        run_dir = StoragePath(spark, checkpoint_dir).new_folder("scratch")
        run_dir.remove_at_exit()
        _run_folders[checkpoint_dir] = str(run_dir)
    return _scope_folder.get() or _run_folders[checkpoint_dir]
