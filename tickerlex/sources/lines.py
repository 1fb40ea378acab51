"""Read and write text files as DataFrames with one row per line."""

from collections.abc import Sequence

import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    make_valid_utf8,
    posexplode,
    regexp_extract_all,
    regexp_replace,
)

from tickerlex.functions.text import BYTE_ORDER_MARK
from tickerlex.runtime.partitioning import broadcast_if_small

REPLACEMENT_CHARACTER = "\ufffd"


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read UTF-8 text files as one `raw_line` per row, recursing into directories.

    Lines end at LF, CRLF or CR. Hidden files are skipped and invalid bytes become U+FFFD.
    """
    lines = spark.read.text(
        paths if isinstance(paths, str) else [*paths], recursiveFileLookup=True
    )
    return lines.selectExpr("make_valid_utf8(value) AS raw_line")


def write_lines(lines: DataFrame, path: str, compression: str | None = None) -> None:
    """Write non-null `raw_line` values to a new directory of text files, optionally compressed."""
    lines.filter("raw_line IS NOT NULL").select("raw_line").write.text(
        path, compression
    )


def split_files_into_lines(files: DataFrame) -> DataFrame:
    """Split (`file_name`, `file_bytes`) rows into numbered lines.

    Follows the same rules as `read_lines`, except that consecutive invalid bytes become a single
    U+FFFD. Preserves all columns except `file_bytes`, and adds `line_no` and `line_text`.
    """
    text = make_valid_utf8(col("file_bytes").cast("string"))
    text = regexp_replace(text, rf"\A{BYTE_ORDER_MARK}", "")
    text = regexp_replace(text, f"{REPLACEMENT_CHARACTER}+", REPLACEMENT_CHARACTER)
    text = regexp_replace(text, r"\r\n?", "\n")
    lines = regexp_extract_all(text, lit(r"(?!\z)([^\n]*)\n?"), 1)
    passthrough_cols = [name for name in files.columns if name != "file_bytes"]
    return (
        files.filter("left(file_name, 1) NOT IN ('_', '.')")
        .select(*passthrough_cols, posexplode(lines).alias("index", "line_text"))
        .select(*passthrough_cols, expr("index + 1L AS line_no"), "line_text")
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or directory in parallel as (`line_no`, `line_text`), numbered in file name order.

    Line counts per split are computed eagerly, but the files are rescanned each time the result is
    evaluated, so they must not change while it is in use.
    """
    split_keys = ["file_name", "file_block_start"]
    lines = (
        _with_fixed_splits(spark)
        .read.text(path)
        .selectExpr(
            "value AS line_text",
            *(f"_metadata.{name}" for name in split_keys),
            "monotonically_increasing_id() AS id",
        )
    )
    splits = lines.groupBy(*split_keys).agg(
        count("*").alias("n_lines"), F.max("id").alias("last_id")
    )
    # Safe to collect: one row per split is no more than the driver holds to schedule the scan.
    splits = splits.toArrow().sort_by([(name, "ascending") for name in split_keys])
    splits = splits.append_column("last_line", pc.cumulative_sum(splits["n_lines"]))
    return (
        broadcast_if_small(spark.createDataFrame(splits))
        .join(lines, split_keys)
        .selectExpr("last_line - (last_id - id) AS line_no", "line_text")
    )


def _with_fixed_splits(spark: SparkSession) -> SparkSession:
    """Clone the session so file splits stay stable if executors or configuration change later."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    min_partitions_key = "spark.sql.files.minPartitionNum"
    session.conf.set(
        min_partitions_key,
        spark.conf.get(min_partitions_key, None)
        or spark.sparkContext.defaultParallelism,
    )
    return session
