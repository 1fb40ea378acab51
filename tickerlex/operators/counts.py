"""Term counts. Map-side partial aggregation keeps shuffles small even for very frequent terms."""

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, desc, expr, lit

from tickerlex.runtime.scratch import materialize

DEFAULT_MIN_FREQUENCY = 100


def count_terms(tokens: DataFrame) -> DataFrame:
    """Count the occurrences of each term, returning (`term`, `freq`)."""
    return tokens.groupBy("term").agg(F.count("*").alias("freq"))


def count_terms_by(tokens: DataFrame, key: str = "stock_code") -> DataFrame:
    """Count the occurrences of each term per value of `key`, returning (`term`, key, `freq`)."""
    return tokens.groupBy("term", key).agg(F.count("*").alias("freq"))


def count_records_by(headlines: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Compute the document frequencies of `terms` and the row count per `key`, in one pass.

    Returns (key, `term`, `n_records`) for the rows containing each term and (key, `n_total`) for
    all rows.
    """
    # Add a null sentinel to each row's terms so that the same aggregation also counts the rows.
    terms = headlines.selectExpr(
        key, "explode(array_union(terms, array(string(NULL)))) AS term"
    )
    counts = materialize(
        terms.groupBy(key, "term").agg(F.count("*").alias("n_records"))
    )
    totals = counts.filter("term IS NULL").selectExpr(key, "n_records AS n_total")
    return counts.filter("term IS NOT NULL"), materialize(totals)


def filter_by_min_frequency(
    counts: DataFrame, min_freq: int = DEFAULT_MIN_FREQUENCY
) -> DataFrame:
    """Keep terms that occur at least `min_freq` times. Apply to totals, never to partial counts."""
    return counts.filter(f"freq >= {min_freq:d}")


def frequency_order() -> list[Column]:
    """Return the sort order for terms: descending frequency, with ties broken by code point."""
    return [desc("freq"), asc("term")]


def sort_by_frequency(counts: DataFrame) -> DataFrame:
    """Return (`freq`, `term`) in `frequency_order`, using a range-partitioned sort."""
    return counts.select("freq", "term").orderBy(*frequency_order())


def net_counts(changes: DataFrame, count: str = "freq") -> DataFrame:
    """Sum the signed `count` column, grouping by all other columns, and drop zero totals."""
    keys = [name for name in changes.columns if name != count]
    totals = changes.groupBy(*keys).agg(expr(f"sum({count}) AS {count}"))
    return totals.filter(f"{count} <> 0").select(*changes.columns)


def with_group_totals(
    df: DataFrame, keys: Sequence[str], *aggregates: str
) -> DataFrame:
    """Add per-group SQL aggregates to each row. `df` is read twice, so it should be cheap to scan.

    Unlike a window, a join with the materialised totals lets Spark split skewed keys across tasks.
    """
    totals = materialize(df.groupBy(*keys).agg(*map(expr, aggregates)))
    return df.join(totals, list(keys), "left")


def compute_global_aggregate(df: DataFrame, aggregate: str) -> Column:
    """Eagerly compute a SQL aggregate over all of `df` and return it as a literal column."""
    total = df.selectExpr(f"{aggregate} AS total")
    # Collect as a string so that wall-clock timestamps avoid time zone conversion in Python.
    return lit(total.selectExpr("string(total)").first()[0]).cast(
        total.schema[0].dataType
    )


def join_counts(keys: Sequence[str], **counts: DataFrame) -> DataFrame:
    """Combine counts on `keys`, with each input's `freq` in a column named after its argument.

    Keys missing from an input get 0 in that column.
    """
    tagged_counts = [
        df.selectExpr(*keys, "freq", f"{n} AS side")
        for n, df in enumerate(counts.values())
    ]
    unioned = functools.reduce(DataFrame.unionByName, tagged_counts)
    return unioned.groupBy(*keys).agg(
        *(
            expr(f"sum(if(side = {side}, freq, 0)) AS {name}")
            for side, name in enumerate(counts)
        )
    )
