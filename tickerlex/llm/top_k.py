"""Merging the best hits that each shard found for a query into the best of all."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    flatten,
    lit,
    pmod,
    posexplode,
    sort_array,
    xxhash64,
)

from tickerlex.llm.spans import bounds_of

# With the score negated, ascending order is best first with ties to the smaller id.
HITS_SCHEMA = (
    "query_id bigint, shard bigint, hits array<struct<negated: double, id: bigint>>"
)

Hits = tuple[np.ndarray, np.ndarray]


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> Hits:
    """The ids and scores of the `k` highest scores in order, with ties to the smaller id."""
    if len(scores) > k:
        contenders = scores >= np.partition(scores, -k)[-k]
        ids, scores = ids[contenders], scores[contenders]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def hits_batch(
    query_ids: np.ndarray, shard: int, hits: Sequence[Hits]
) -> pa.RecordBatch:
    """One row of `HITS_SCHEMA` for each of at least one query."""
    ids, scores = map(np.concatenate, zip(*hits))
    entries = pa.StructArray.from_arrays([-scores, ids], ["negated", "id"])
    lists = pa.ListArray.from_arrays(
        bounds_of([len(found) for found, _ in hits]), entries
    )
    return pa.record_batch(
        {"query_id": query_ids, "shard": [shard] * len(hits), "hits": lists}
    )


def merge_hits(hits: DataFrame, n_shards: int, k: int, fan_in: int = 256) -> DataFrame:
    """(`query_id`, `rank`, `id`, `score`) from rows of `HITS_SCHEMA`.

    Lists merge in a tree, about `fan_in` at a time, so no group grows with the number of shards.
    """
    merged = F.slice(sort_array(flatten(collect_list("hits"))), 1, k).alias("hits")
    while n_shards > 1:
        n_shards = math.ceil(n_shards / fan_in)
        parent = pmod(xxhash64("shard"), lit(n_shards)).alias("shard")
        hits = hits.groupBy("query_id", parent).agg(merged)
    return hits.select("query_id", posexplode("hits")).selectExpr(
        "query_id", "pos + 1 AS rank", "col.id", "0 - col.negated AS score"
    )
