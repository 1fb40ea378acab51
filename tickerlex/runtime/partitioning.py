"""Helpers for broadcasting, repartitioning and sizing shuffles."""

import contextlib
import math
from collections.abc import Iterator
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tickerlex.runtime.filesystem import StoragePath

MAX_BROADCAST_BYTES = 32 * 2**20
# Compressed text takes about 30x its size in memory once exploded to one row per word.
TEXT_BYTES_PER_TASK = 16 * 2**20

_MAX_SAMPLED_FILES = 64
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def is_small(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Check whether a lookup table's uncompressed size is within `max_bytes`. Runs a Spark job."""
    size_bytes = df.selectExpr(
        "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    ).first()[0]
    return size_bytes <= max_bytes


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint to a lookup table if it passes `is_small`.

    Broadcasting avoids shuffling the other side of the join, regardless of key skew. Larger tables
    fall back to a shuffle join, where adaptive query execution splits skewed partitions.
    """
    return broadcast(df) if is_small(df, max_bytes) else df


def estimate_num_partitions(df: DataFrame, growth: int = 1) -> int:
    """Estimate the partitions needed to explode the input files of `df` to `growth` rows per word.

    Returns at least one per core. If there are many files, only an evenly spaced sample is measured.
    """
    spark = df.sparkSession
    files = sorted(df.inputFiles())
    sample = files[:: len(files) // _MAX_SAMPLED_FILES + 1]
    sample_bytes = sum(StoragePath(spark, unquote(file)).size() for file in sample)
    num_partitions = (
        growth * sample_bytes * len(files) / max(len(sample), 1) / TEXT_BYTES_PER_TASK
    )
    return max(spark.sparkContext.defaultParallelism, math.ceil(num_partitions))


def ensure_min_partitions(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan that has fewer partitions than there are cores, by `keys` if given.

    A large input already has enough partitions and is returned unchanged, without a shuffle.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() >= num_cores
        else df.repartition(num_cores, *keys)
    )


def repartition_for_explode(df: DataFrame, *keys: str, growth: int = 1) -> DataFrame:
    """Like `ensure_min_partitions`, but also repartition if partitions are too large to explode."""
    num_partitions = estimate_num_partitions(df, growth)
    return (
        df
        if df.rdd.getNumPartitions() >= num_partitions
        else df.repartition(num_partitions, *keys)
    )


def repartition_fixed(df: DataFrame, *keys: str) -> DataFrame:
    """Shuffle by `keys` into a fixed number of partitions, which Spark will not coalesce."""
    num_partitions = int(df.sparkSession.conf.get(_SHUFFLE_PARTITIONS))
    return df.repartition(num_partitions, *keys)


@contextlib.contextmanager
def shuffles_sized_for(df: DataFrame, growth: int = 1) -> Iterator[None]:
    """Size shuffles in the block with `estimate_num_partitions`, coalescing only tiny partitions.

    Unlike a `repartition` before a `groupBy`, this preserves the partial aggregation that mitigates
    key skew. The session config is restored when the block exits.
    """
    conf = df.sparkSession.conf
    overrides = {
        _SHUFFLE_PARTITIONS: max(
            int(conf.get(_SHUFFLE_PARTITIONS)), estimate_num_partitions(df, growth)
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": TEXT_BYTES_PER_TASK // 2,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": TEXT_BYTES_PER_TASK
        // 16,
    }
    previous = {key: conf.get(key, None) for key in overrides}
    try:
        for key, value in overrides.items():
            conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                conf.unset(key)
            else:
                conf.set(key, value)
