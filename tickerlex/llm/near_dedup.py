"""Near-duplicate detection with bottom-k MinHash sketches.

1. Sketch every text with one hash function, and deduplicate texts with identical shingle sets.
2. Build an inverted index from sketch values to documents. Two sketches that meet the estimated
   similarity threshold share at least m values, so each can be dropped from its m - 1 longest
   posting lists without losing a match (prefix filtering). This prevents boilerplate and common
   phrases from making unrelated documents candidates.
3. Choose the most representative document of each posting list as its hub, and merge lists with the
   same hub into a candidate group. This collapses the many lists of a near-duplicate cluster.
4. Compare each group in blocks of bounded size: generate candidate pairs from overlaps, filter them
   with the union sketch and verify them on the full sets. Each block emits only a spanning forest.
5. Compare members not connected to the hub within their own block against every other block; the
   rest are already connected. Group sizes are not capped, and no group is exploded into pair rows.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, expr

from tickerlex.llm.batches import sliced_udf, sanitize_text
from tickerlex.llm.shingles import SKETCH_SCHEMA, ShingleBlock, SimilaritySettings
from tickerlex.operators.graphs import connected_components
from tickerlex.runtime.partitioning import broadcast_if_small, repartition_fixed
from tickerlex.runtime.scratch import materialize

# Texts longer than this occupy multiple slots in a block.
_BYTES_PER_SLOT = 8192


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilaritySettings,
    doc_id: str = "doc_id",
    text: str = "text",
    block_size: int = 512,
) -> DataFrame:
    """Cluster near-duplicates and return (`doc_id`, `n_shingles`, `component_id`, `kept`) per row.

    Each connected component is identified by its smallest id, and that document is kept. Null texts
    and texts without words have no shingles and match nothing. Rows that share an id each produce an
    output row, but count as one document with the union of their matches. A row with a null id has
    no component and is kept. Other columns are ignored, and an empty input produces no rows.

    A task compares about `block_size` texts at a time; this does not affect the result.
    """
    texts = docs.select(
        col(doc_id).cast("long").alias("id"), sanitize_text(text).alias("text")
    )
    sketch_udf = sliced_udf(similarity.sketch, SKETCH_SCHEMA)
    sketches = materialize(
        texts.withColumn("s", sketch_udf("text")).selectExpr(
            "id", "octet_length(text) n_bytes", "s.*"
        )
    )

    canonicalized = _with_canonical_id(
        sketches.filter("id IS NOT NULL AND n_shingles > 0")
    )
    members = _build_candidate_groups(
        canonicalized.filter("id = first_copy"), similarity
    )
    verified_edges = _build_verified_edges(members, texts, similarity, block_size)
    edges = (
        verified_edges.union(canonicalized.select("id", "first_copy"))
        .toDF("a", "b")
        .filter("a <> b")
    )
    components = connected_components(edges).toDF("id", "component")
    return sketches.join(components, "id", "left").selectExpr(
        "id AS doc_id",
        "n_shingles",
        "coalesce(component, id) AS component_id",
        "component IS NULL OR component = id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilaritySettings,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the full rows kept by `find_near_duplicates`, deduplicated by non-null id and text."""
    duplicate_ids = materialize(
        find_near_duplicates(docs, similarity, doc_id, text)
        .groupBy("doc_id", "kept")
        .count()
        .filter("NOT kept OR count > 1")
    )

    def filter_docs(ids: DataFrame, how: str) -> DataFrame:
        return docs.join(
            broadcast_if_small(ids.select("doc_id").toDF(doc_id)), doc_id, how
        )

    deduplicated = filter_docs(
        duplicate_ids.filter("kept"), "left_semi"
    ).dropDuplicates([doc_id, text])
    return (
        filter_docs(duplicate_ids, "left_anti")
        .unionByName(deduplicated)
        .to(docs.schema)
    )


def _with_canonical_id(sketches: DataFrame) -> DataFrame:
    """Add `first_copy`, the smallest id among documents with the same shingle set."""
    canonical_ids = materialize(
        sketches.groupBy("fingerprint")
        .agg(F.min("id").alias("first_copy"), F.max("id").alias("last_copy"))
        .filter("first_copy < last_copy")
        .drop("last_copy")
    )
    return sketches.join(
        broadcast_if_small(canonical_ids), "fingerprint", "left"
    ).withColumn("first_copy", coalesce("first_copy", "id"))


def _build_candidate_groups(
    sketches: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return candidate group memberships as (`hub`, `id`, `places`).

    Any two documents that meet the estimated similarity threshold share a hub. `places` is the
    number of block slots that a document occupies.
    """

    def build_overlap_expr(size: int | str, ratio: Fraction) -> str:
        return f"int(ceil({size} * {ratio.numerator} / {ratio.denominator}))"

    # A set this small is only compared with sets that fit entirely in their sketches.
    min_overlap = f"""if(
        n_shingles <= {int(similarity.sketch_size * similarity.threshold)},
        {build_overlap_expr("n_shingles", similarity.threshold)},
        {build_overlap_expr(f"least(n_shingles, {similarity.sketch_size})", similarity.min_estimate)})"""
    postings = sketches.selectExpr(
        "id",
        f"{min_overlap} AS min_overlap",
        f"int(ceil(n_bytes / {_BYTES_PER_SLOT})) AS places",
        "explode(sketch) AS value",
    )
    posting_counts = materialize(postings.groupBy("value").count().filter("count > 1"))
    pruned_postings = materialize(
        postings.join(posting_counts, "value")
        .groupBy("id", "min_overlap", "places")
        .agg(
            expr(
                "sort_array(collect_set(struct(count, value)), false).value AS longest_first"
            ),
            F.sum("count").alias("typicality"),
        )
        .selectExpr(
            "id",
            "places",
            "typicality",
            "explode(slice(longest_first, min_overlap, size(longest_first))) AS value",
        )
    )
    hubs = materialize(
        pruned_postings.groupBy("value")
        .agg(expr("max(struct(typicality, id)).id AS hub"), count("*").alias("length"))
        .filter("length > 1")
    )
    return materialize(
        pruned_postings.join(hubs, "value")
        .groupBy("hub", "id")
        .agg(F.max("places").alias("places"))
    )


def _build_verified_edges(
    members: DataFrame,
    texts: DataFrame,
    similarity: SimilaritySettings,
    block_size: int,
) -> DataFrame:
    """Return (`id`, `root`) edges with the same connectivity as all matching pairs in the groups."""
    member_ids = broadcast_if_small(members.select("id"))
    texts = materialize(texts.join(member_ids, "id", "left_semi").distinct())

    def compare_blocks(assignments: DataFrame, *block_cols: str) -> DataFrame:
        with_texts = texts.join(broadcast_if_small(materialize(assignments)), "id")
        blocks = repartition_fixed(with_texts, "hub", *block_cols).groupBy(
            "hub", *block_cols
        )
        return blocks.applyInArrow(
            lambda rows: _build_spanning_forest(rows, similarity),
            "hub bigint, id bigint, root bigint",
        )

    members = _with_block_counts(members, block_size, "n_blocks")
    own_block = "pmod(xxhash64(id), n_blocks)"
    all_blocks = "sequence(0, n_blocks - 1)"
    assignments = members.selectExpr(
        "hub",
        "id",
        f"explode(if(id = hub, {all_blocks}, array({own_block}))) AS block",
        "true AS is_probe",
        "true AS is_target",
    )
    local_edges = materialize(compare_blocks(assignments, "block"))

    split_groups = members.filter("n_blocks > 1 AND id <> hub")
    unconnected = materialize(
        split_groups.join(local_edges.filter("root = hub"), ["hub", "id"], "left_anti")
    )
    unconnected = _with_block_counts(unconnected, block_size, "n_batches")
    probes = unconnected.selectExpr(
        "hub",
        "id",
        "pmod(xxhash64(id), n_batches) AS batch",
        f"explode(array_remove({all_blocks}, {own_block})) AS block",
        "true AS is_probe",
    )
    batch_counts = broadcast_if_small(
        materialize(unconnected.select("hub", "n_batches").distinct())
    )
    targets = split_groups.join(batch_counts, "hub").selectExpr(
        "hub", "id", "explode(sequence(0, n_batches - 1))", own_block, "false"
    )
    assignments = probes.union(targets).withColumn("is_target", ~col("is_probe"))
    return local_edges.union(compare_blocks(assignments, "batch", "block")).select(
        "id", "root"
    )


def _with_block_counts(
    members: DataFrame, block_size: int, output_col: str
) -> DataFrame:
    """Add `output_col`, the number of blocks needed for the members of each hub."""
    counts = members.groupBy("hub").agg(
        ceil(F.sum("places") / block_size).alias(output_col)
    )
    multi_block_hubs = broadcast_if_small(
        materialize(counts.filter(col(output_col) > 1))
    )
    return members.join(multi_block_hubs, "hub", "left").fillna({output_col: 1})


def _build_spanning_forest(rows: pa.Table, similarity: SimilaritySettings) -> pa.Table:
    """Build a spanning forest of one block's probe-target matches, with the hub as its tree's root."""
    rows = rows.take(pc.sort_indices(pc.not_equal(rows["id"], rows["hub"])))
    block = ShingleBlock(rows["text"].combine_chunks(), similarity)
    is_target = np.array(rows["is_target"])
    roots = np.arange(len(rows))
    for probe in np.flatnonzero(rows["is_probe"]):
        is_target[probe] = False
        is_candidate = is_target & (roots != roots[probe])
        if is_candidate.any():
            matched_roots = roots[np.append(block.linked(probe, is_candidate), probe)]
            roots[np.isin(roots, matched_roots)] = matched_roots.min()
    edges = rows.select(["hub", "id"]).append_column("root", rows["id"].take(roots))
    return edges.filter(roots != np.arange(len(rows)))
