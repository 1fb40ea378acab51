"""Queries that run each corpus operator with production settings on a directory of Parquet tables.

Vocabulary files are read from `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment
variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, regexp_extract

from tickerlex.llm import (
    bm25_search,
    bpe,
    line_dedup,
    near_dedup,
    packing,
    token_counts,
)
from tickerlex.llm.neighbours import find_nearest_neighbours
from tickerlex.llm.quality import QualityModel, fit_quality
from tickerlex.llm.shingles import SimilaritySettings
from tickerlex.llm.toxicity import ToxicityModel, fit_toxicity
from tickerlex.llm.url_filter import Rule, classify_urls
from tickerlex.runtime.partitioning import ensure_min_partitions
from tickerlex.runtime.scratch import materialize

CONTEXT_LENGTH = 4096
END_OF_DOCUMENT = 2
DECISION_THRESHOLD = 0.7
URL_RULES = [
    Rule("net", "/", "block"),
    Rule("example.net", "/en/", "allow"),
    Rule("example.com", "/de/", "block"),
    Rule("org", "/fr/", "allow"),
]

# Predicates for the documents held out of each classifier's training set for evaluation.
_TOXICITY_HELD_OUT = "crc32(string(doc_id)) % 3 = 1"
_QUALITY_HELD_OUT = "crc32(string(doc_id)) % 4 = 2"


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's training sequence and a checksum of its token ids."""
    return packing.bucket_sequences(
        build_training_chunks(read_documents(spark, data_dir)).drop("ids")
    )


def build_training_chunks(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into chunks of power-of-two length, each with an `ids_crc32` checksum."""
    tokenizer = bpe.BytePairTokenizer(
        _get_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    )
    chunks = packing.decompose(
        bpe.encode(docs, tokenizer), CONTEXT_LENGTH, END_OF_DOCUMENT
    )
    return chunks.selectExpr(
        "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens", "ids"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a near-duplicate group (Jaccard >= 0.85 on three-word shingles)."""
    settings = SimilaritySettings(shingle_words=3, threshold=0.85)
    return near_dedup.find_near_duplicates(read_documents(spark, data_dir), settings)


def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more sources, counting duplicate documents once."""
    cleaned = line_dedup.remove_boilerplate(read_documents(spark, data_dir))
    return cleaned.select("doc_id", "text", "n_lines", "n_removed")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top 20 neighbours by inner product for each `vec_id` divisible by 20."""
    vectors = _read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allow or block using `URL_RULES`, falling back to its path template.

    Pages are joined to labels using the last number in the URL path as the `doc_id`. A page is
    bad if that document is low quality or toxic, and unlabelled if there is no match.
    """
    labels = materialize(
        _read_table(spark, data_dir, "labels")
        .groupBy("doc_id")
        .agg(expr("any(quality = 0 OR toxic = 1) AS is_bad"))
    )
    last_number = regexp_extract("url", r"^[^/]*//[^/?#]*/[^?#]*(?<![0-9])([0-9]+)", 1)
    pages = _read_table(spark, data_dir, "pages").select(
        "page_id", "url", last_number.try_cast("long").alias("doc_id")
    )
    return classify_urls(pages.join(labels, "doc_id", "left"), URL_RULES)


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and SentencePiece tokens per document and flag those over the context length."""
    model_path = _get_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    counts = token_counts.count_tokens(read_documents(spark, data_dir), model_path)
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_LENGTH)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by its probability of being toxic."""
    score = train_toxicity_model(spark, data_dir).score()
    return _predict_labels(read_documents(spark, data_dir), score, _TOXICITY_HELD_OUT)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    labels = _read_training_labels(spark, data_dir, "toxic", _TOXICITY_HELD_OUT)
    return fit_toxicity(_read_table(spark, data_dir, "documents"), labels)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return SHA-256 digests of each document's byte-level BPE token ids and decoded text."""
    tokenizer = bpe.BytePairTokenizer(
        _get_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    )
    return bpe.round_trip(read_documents(spark, data_dir), tokenizer).selectExpr(
        "doc_id",
        f"length(ids) div {bpe.ID_TYPE.itemsize} AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 BM25 matches for the full text of each document with an id divisible by 50."""
    docs = read_documents(spark, data_dir)
    index = bm25_search.build_index(docs)
    return bm25_search.search(
        index, docs.filter("doc_id % 50 = 0"), k=10, query_id="doc_id"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by its expected fraction of good text."""
    score = train_quality_model(spark, data_dir).score()
    return _predict_labels(read_documents(spark, data_dir), score, _QUALITY_HELD_OUT)


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    labels = _read_training_labels(spark, data_dir, "quality", _QUALITY_HELD_OUT)
    return fit_quality(_read_table(spark, data_dir, "documents"), labels)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(_read_table(spark, data_dir, "documents"), "doc_id")


def _read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def _get_tokenizer_path(filename: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, held_out_expr: str
) -> DataFrame:
    labels = _read_table(spark, data_dir, "labels").filter(f"NOT ({held_out_expr})")
    return labels.select("doc_id", col(label_col).alias("label"))


def _predict_labels(docs: DataFrame, score: Column, held_out_expr: str) -> DataFrame:
    scored = docs.select(
        "doc_id", expr(held_out_expr).alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= DECISION_THRESHOLD).cast("int")
    )
