"""Ranking and running totals that avoid shuffling an entire group to a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, row_number, spark_partition_id, zeroifnull

from tickerlex.runtime.scratch import materialize

Order = Sequence[Column | str]


def top_k(df: DataFrame, k: int, within: Sequence[str], order_by: Order) -> DataFrame:
    """Return the top `k` rows per group (overall if `within` is empty) with a 1-based `rank_no`.

    For `k` up to 1,000, Spark also applies the row number filter map-side, so each map task
    shuffles at most `k` rows per group.
    """
    if not within:
        df = df.orderBy(*order_by).limit(k)
    rank = row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    return df.withColumn("rank_no", rank).filter(f"rank_no <= {k:d}")


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row according to `order_by`."""
    return top_k(df, 1, keys, order_by).drop("rank_no")


def running_totals(
    df: DataFrame,
    order_by: Order,
    sum_cols: Mapping[str, str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add inclusive cumulative sums; `sum_cols` maps each output column to the column it sums.

    Rows are range-partitioned, so a large group spans many tasks. Each partition adds an offset to
    its local sums: the total of the preceding partitions, computed from one row per partition and
    group. `order_by` must have no ties within a group.
    """
    partitioned = materialize(
        df.repartitionByRange(*within, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    partition_keys = [*within, "_slice"]
    offset_window = (
        Window.partitionBy(*within)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = partitioned.groupBy(*partition_keys).agg(
        *(
            F.sum(F.sum(col)).over(offset_window).alias(f"_{name}")
            for name, col in sum_cols.items()
        )
    )
    cumulative_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.join(offsets, partition_keys, "left").select(
        *df.columns,
        *(
            (zeroifnull(f"_{name}") + F.sum(col).over(cumulative_window)).alias(name)
            for name, col in sum_cols.items()
        ),
    )


def number_rows(
    df: DataFrame, order_by: Order, within: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based bigint row number, `rank_no`, either globally or per group."""
    with_ones = df.withColumn("_one", lit(1))
    return running_totals(with_ones, order_by, {"rank_no": "_one"}, within).drop("_one")
