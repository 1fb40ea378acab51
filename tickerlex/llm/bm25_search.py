"""Exact top-k BM25 search over a sharded inverted index.

Each task indexes the documents that it reads, so neither texts nor postings are shuffled. Shards
are searched independently with block-max WAND, using the corpus-wide document count, mean length
and document frequencies. Scores are therefore comparable across shards and results merge exactly.
Each task reuses the k-th best scores from earlier shards as thresholds, so fewer pivots are scored.

Terms are lowercased runs of letters, marks and digits, stored as 64-bit hashes.
"""

import itertools
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, pmod, xxhash64

from tickerlex.llm.batches import SLICE_BYTES, sliced_udf, iter_slices, sanitize_text
from tickerlex.llm.block_max import (
    SHARD_SCHEMA,
    Shard,
    build_shard,
    compute_term_frequencies,
)
from tickerlex.llm.top_k import HITS_SCHEMA, build_hits_batch, merge_hits
from tickerlex.runtime.scratch import materialize, new_scratch_path

_QUERIES_PER_BATCH = 4096


def build_index(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shard_postings: int = 3_000_000,
) -> DataFrame:
    """Build an inverted index with one row per shard of about `shard_postings` postings.

    Every row with a non-null id is a document, including duplicates. Null and empty texts count as
    documents of length 0 and match nothing. Other columns are ignored. Shards store no corpus
    statistics, so the union of two indexes is a valid index of the combined corpus.
    """
    texts = docs.select(
        col(doc_id).cast("long").alias("id"), sanitize_text(text).alias("text")
    )
    return materialize(
        texts.filter("id IS NOT NULL").mapInArrow(
            partial(_build_shards, shard_postings), SHARD_SCHEMA
        )
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    query_id: str = "query_id",
    text: str = "text",
    k1: float = 1.2,
    b: float = 0.75,
    block_terms: int = 2_000_000,
) -> DataFrame:
    """Return the top `k` matches for each query as (`query_id`, `rank`, `doc_id`, `score`).

    A document matches if it shares a term with the query. Each distinct query term counts once,
    with the IDF weight ln(1 + (N - df + 0.5) / (df + 0.5)). Scores are rounded to eight decimals,
    and ties go to the smaller id. Rows with the same id form one query. Queries with a null id or
    no indexed terms produce no rows, as do empty inputs.

    Query terms are counted, then queries are broadcast in blocks of about `block_terms` terms
    (16 bytes per term). The index is scanned once per block, and all hits are appended to one table.
    """
    spark = index.sparkSession
    n_shards, n_docs, n_words = index.selectExpr(
        "count(*)",
        "coalesce(sum(size(lengths)), 0)",
        "coalesce(sum(aggregate(lengths, 0L, (total, n) -> total + n)), 0)",
    ).first()
    texts = queries.select(
        col(query_id).cast("long").alias("id"), sanitize_text(text).alias("text")
    )
    weighted_queries = materialize(
        _weight_query_terms(texts.filter("id IS NOT NULL"), index, n_docs)
    )
    results_path = new_scratch_path(spark, "hits")
    for block in _iter_query_blocks(weighted_queries, block_terms):
        broadcast_queries = spark.sparkContext.broadcast(block.toArrow())
        search_shards = partial(
            _search_shards, broadcast_queries, k, n_words / max(n_docs, 1), k1, b
        )
        hits = index.filter("size(terms) > 0").mapInArrow(search_shards, HITS_SCHEMA)
        try:
            merge_hits(hits, n_shards, k).write.parquet(results_path, mode="append")
        finally:
            broadcast_queries.destroy()
    return spark.read.parquet(results_path).withColumnRenamed("id", "doc_id")


def _iter_query_blocks(queries: DataFrame, block_terms: int) -> Iterator[DataFrame]:
    """Yield one or more query blocks, partitioned on disk so that each scans only its own files."""
    n_blocks = math.ceil(
        (queries.selectExpr("sum(size(terms))").first()[0] or 1) / block_terms
    )
    if n_blocks == 1:
        yield queries
        return
    with_block_ids = queries.withColumn("block", pmod(xxhash64("id"), lit(n_blocks)))
    path = new_scratch_path(queries.sparkSession, "queries")
    with_block_ids.repartition("block").write.parquet(path, partitionBy="block")
    partitioned = queries.sparkSession.read.schema(with_block_ids.schema).parquet(path)
    for block_id in range(n_blocks):
        yield partitioned.filter(col("block") == block_id).drop("block")


def _build_shards(
    max_postings: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield index shards, buffering 1.5 shards before each flush to avoid a tiny final shard."""
    chunks = []
    for batch in batches:
        for rows in iter_slices(batch["text"], min(SLICE_BYTES, max_postings)):
            chunks.append(
                (
                    batch["id"][rows].to_numpy(),
                    *compute_term_frequencies(batch["text"][rows]),
                )
            )
            if (
                sum(len(ids) + len(docs) for ids, docs, _, _ in chunks)
                >= 1.5 * max_postings
            ):
                n_to_flush = math.ceil(len(chunks) / 1.5)
                yield build_shard(chunks[:n_to_flush])
                del chunks[:n_to_flush]
    if chunks:
        yield build_shard(chunks)


def _weight_query_terms(queries: DataFrame, index: DataFrame, n_docs: int) -> DataFrame:
    """Return each query's indexed terms and their IDF weights as (`id`, `terms`)."""

    def extract_distinct_terms(texts: pa.Array) -> pa.Array:
        text_indices, terms, _ = compute_term_frequencies(texts)
        return pa.ListArray.from_arrays(
            np.searchsorted(text_indices, range(len(texts) + 1)), terms
        )

    doc_frequencies = materialize(
        index.selectExpr("inline(arrays_zip(terms, list_sizes)) AS (term, size)")
        .groupBy("term")
        .agg(F.sum("size").alias("df"))
    )
    idf_expr = f"ln(1 + ({n_docs} - df + 0.5D) / (df + 0.5D))"
    terms_udf = sliced_udf(extract_distinct_terms, "array<bigint>")
    return (
        queries.select("id", explode(terms_udf("text")).alias("term"))
        .join(doc_frequencies, "term")
        .groupBy("id")
        .agg(
            expr(
                f"sort_array(collect_set(struct(term, {idf_expr} AS weight))) AS terms"
            )
        )
    )


def _search_shards(
    queries: Broadcast,
    k: int,
    mean_length: float,
    k1: float,
    b: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    query_ids = queries.value["id"].to_numpy()
    entries = queries.value["terms"].combine_chunks()
    if not len(query_ids):
        return
    terms, weights = (field.to_numpy() for field in entries.values.flatten())
    encoded = pa.array(terms).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy()
    terms = encoded.indices.to_numpy().astype(np.intp)
    term_weights = np.zeros(len(vocabulary))
    term_weights[terms] = weights
    query_terms = np.split(terms, entries.offsets.to_numpy()[1:-1])
    top_scores = np.zeros((len(query_ids), k))
    for row in itertools.chain.from_iterable(
        batch.to_struct_array() for batch in batches
    ):
        shard = Shard(row, mean_length, k1, b)
        thresholds = top_scores[:, 0].tolist()
        results = shard.search(
            shard.find_lists(vocabulary), term_weights, query_terms, thresholds, k
        )
        for result_batch in itertools.batched(enumerate(results), _QUERIES_PER_BATCH):
            for query_idx, (_, scores) in result_batch:
                if len(scores):
                    top_scores[query_idx] = np.sort(
                        np.concatenate([top_scores[query_idx], scores])
                    )[-k:]
            query_indices, hits = zip(*result_batch)
            yield build_hits_batch(
                query_ids[list(query_indices)], row["doc_ids"][0].as_py(), hits
            )
