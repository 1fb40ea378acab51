"""Feature preparation helpers for Spark MLlib."""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, from_json
from pyspark.sql.types import StructType

SEED = 7
_STOCK_PARTITIONS = 8


def build_sparse_vectors(entries: DataFrame, size: int) -> DataFrame:
    """Build (`id`, `features`) from distinct (`id`, `feature`, `weight`) rows, with feature < `size`."""
    grouped = entries.groupBy("id").agg(
        expr("sort_array(collect_list(struct(feature, weight))) AS entries")
    )
    # No built-in function creates a sparse vector, but from_json can parse one from its fields.
    fields = f"0 AS type, {size:d} AS size, entries.feature AS indices, entries.weight AS values"
    vector_json = expr(f"to_json(struct(struct({fields}) AS features))")
    parsed = from_json(vector_json, StructType().add("features", VectorUDT()))
    return grouped.select("id", parsed["features"].alias("features"))


def repartition_deterministically(points: DataFrame) -> DataFrame:
    """Partition and sort per-stock rows by `id`, as k-means initialisation depends on partitioning."""
    return points.repartition(_STOCK_PARTITIONS, "id").sortWithinPartitions("id")
