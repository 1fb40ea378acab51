"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the input table directory, and processes
the full output of the previous stage. All stages except the last preserve their input columns,
regardless of name. Empty input produces empty output, and rows are never dropped because of a
null in a column other than `text`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from tickerlex.llm import queries
from tickerlex.llm.line_dedup import remove_boilerplate
from tickerlex.llm.near_dedup import drop_near_duplicates
from tickerlex.llm.packing import bucket_sequences
from tickerlex.llm.shingles import SimilaritySettings
from tickerlex.runtime.scratch import self_contained


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier and drop the documents it flags. Keep null and empty texts."""
    return docs.filter(
        queries.train_toxicity_model(spark, sf_dir).score() < queries.DECISION_THRESHOLD
    )


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier and keep the documents that pass. Drop null and blank texts."""
    return docs.filter(
        queries.train_quality_model(spark, sf_dir).score() >= queries.DECISION_THRESHOLD
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by ten or more sources and recompute `n_chars` for modified documents.

    Duplicate texts count as one source, so they keep their content for `drop_copies` to
    deduplicate. Documents containing only boilerplate are dropped. Null, blank and duplicate rows
    are preserved.
    """
    nested_df = docs.select(
        "doc_id", "source", "text", struct("*").dropFields("text").alias("others")
    )
    is_unchanged = col("n_removed") == 0
    columns = {name: col("others")[name] for name in docs.columns} | {
        "text": col("text")
    }
    if "n_chars" in columns:
        columns["n_chars"] = when(is_unchanged, columns["n_chars"]).otherwise(
            length("text")
        )
    return (
        remove_boilerplate(nested_df)
        .filter(is_unchanged | col("text").rlike(r"\S"))
        .select(*(column.alias(name) for name, column in columns.items()))
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster documents at 80% five-word shingle similarity and keep the lowest id per cluster.

    Duplicate rows are returned once. Texts with no words are never near-duplicates and are kept.
    """
    return drop_near_duplicates(
        docs, SimilaritySettings(shingle_words=5, threshold=0.8)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack token ids into training sequences. A null or empty text yields only an EOS token."""
    return bucket_sequences(queries.build_training_chunks(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", drop_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet on shared storage."""
    docs = queries.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = self_contained(stage)(spark, docs, sf_dir)
    return docs
