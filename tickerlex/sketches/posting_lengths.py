"""Approximate length quantiles of the index's posting lists (URL lists)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from tickerlex.operators.records import with_sector

# The rank error of an estimate is at most 1 / ACCURACY of the sector's posting count.
ACCURACY = 10_000


def length_quantiles(
    counts: DataFrame,
    listed_stocks: DataFrame,
    permilles: Sequence[int] = (500, 900, 990, 999),
) -> DataFrame:
    """Estimate per-sector quantiles of `freq` from (`term`, `stock_code`) counts."""
    fractions = ", ".join(f"{permille:d} / 1000" for permille in permilles)
    sector_stats = (
        with_sector(counts, listed_stocks)
        .groupBy("sector")
        .agg(
            count("*").alias("n_postings"),
            F.max("freq").alias("max_length"),
            expr(f"percentile_approx(freq, array({fractions}), {ACCURACY}) AS lengths"),
        )
    )
    return (
        sector_stats.withColumn("permilles", lit(list(permilles)))
        .selectExpr(
            "*", "inline(arrays_zip(permilles, lengths)) AS (permille, est_length)"
        )
        .select("sector", "permille", "n_postings", "max_length", "est_length")
    )
