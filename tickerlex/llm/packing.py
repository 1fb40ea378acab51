"""Packing by power-of-two decomposition (Pouransari et al., "Dataset Decomposition", 2024).

Each document is split into chunks according to the binary decomposition of its length, and chunks
of equal length form a bucket. Every chunk is a complete sequence, so a batch drawn from one bucket
needs no padding and no sequence crosses a document boundary.
"""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    concat,
    desc,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from tickerlex.llm.bpe import ID_TYPE
from tickerlex.operators.ranking import running_totals
from tickerlex.runtime.partitioning import broadcast_if_small
from tickerlex.runtime.scratch import materialize


def decompose(
    encoded: DataFrame,
    max_length: int,
    end_id: int,
    doc_id: str = "doc_id",
    ids: str = "ids",
) -> DataFrame:
    """Append `end_id` to each row's ids and split them into power-of-two chunks, longest first.

    Returns (`doc_id`, `start`, `length`, `ids`, `doc_tokens`). Chunks hold at most `max_length`
    tokens, and every token is in exactly one chunk. Null or empty ids produce a single chunk
    containing `end_id`. Duplicate rows and rows with a null `doc_id` are split like any other.
    Other columns are ignored, and an empty input produces no chunks.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("max_length must be a power of two")
    bytes_per_id = ID_TYPE.itemsize
    end_token = lit(np.array(end_id, ID_TYPE).tobytes())
    shorter_lengths = ", ".join(
        f"{2**bit}L" for bit in reversed(range(max_length.bit_length() - 1))
    )
    lengths_expr = f"""concat(
        array_repeat({max_length}L, int(doc_tokens div {max_length})),
        filter(array({shorter_lengths}), length -> doc_tokens & length > 0))"""
    # A shorter chunk starts after the tokens covered by the higher bits of the document length.
    start_expr = (
        f"if(length = {max_length}, n * length, doc_tokens - doc_tokens % (2 * length))"
    )
    chunk_expr = f"""struct(
        {start_expr} AS start,
        length AS length,
        substring(tokens, int({bytes_per_id} * {start_expr} + 1), int({bytes_per_id} * length)) AS ids)"""
    return (
        encoded.select(
            col(doc_id).alias("doc_id"),
            concat(coalesce(ids, lit(b"")), end_token).alias("tokens"),
        )
        .selectExpr("*", f"length(tokens) div {bytes_per_id} AS doc_tokens")
        .selectExpr(
            "doc_id",
            f"inline(transform({lengths_expr}, (length, n) -> {chunk_expr}))",
            "doc_tokens",
        )
    )


def bucket_sequences(chunks: DataFrame, stripe_size: int = 4096) -> DataFrame:
    """Convert chunks from `decompose` to sequences by adding `sequence_id`, `offset` (0) and `bucket`.

    `bucket` is log2 of the length. Sequence ids are contiguous from 0, longest bucket first, in a
    pseudorandom order within each bucket that does not depend on partitioning. Duplicate chunks get
    distinct ids. Existing columns with those three names are replaced; all others are preserved.

    Chunks are hash-partitioned into stripes of about `stripe_size` rows and numbered per bucket and
    stripe, so window partitions do not grow with the corpus. Chunks are shuffled once.
    """
    sort_key = xxhash64("doc_id", "start").alias("order")
    keyed = materialize(chunks.select("length", sort_key, struct("*").alias("piece")))
    striped = keyed.withColumn(
        "stripe", pmod("order", lit(keyed.count() // stripe_size + 1))
    )
    counts = materialize(striped.groupBy("length", "stripe").count())
    cumulative_counts = running_totals(
        counts, [desc("length"), "stripe"], {"stop": "count"}
    )
    first_ids = materialize(
        cumulative_counts.selectExpr("length", "stripe", "stop - count AS first")
    )
    stripe_window = Window.partitionBy("length", "stripe").orderBy("order", "piece")
    passthrough_cols = chunks.drop("sequence_id", "offset", "bucket").columns
    return striped.join(broadcast_if_small(first_ids), ["length", "stripe"]).select(
        *(col("piece")[name].alias(name) for name in passthrough_cols),
        (col("first") + row_number().over(stripe_window) - 1).alias("sequence_id"),
        lit(0).cast("long").alias("offset"),
        bit_count(col("length") - 1).alias("bucket"),
    )


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write sequences to a new Parquet directory, partitioned by bucket for a data loader."""
    sequences.write.partitionBy("bucket").parquet(path)
