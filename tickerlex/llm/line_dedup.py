"""Line-level deduplication that removes boilerplate shared by many distinct sites.

A line that one site repeats on a million pages may be that site's content. A line that appears on
many sites is typically a cookie notice, a licence or a share button. Lines are compared by 64-bit
hash after trimming spaces, tabs and carriage returns. Blank lines are never boilerplate.

Syndicated articles are content too. Texts that consist mostly of frequent lines, verbatim or
edited, are therefore treated as copies and together add only one to a line's site count.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    left,
    length,
    lit,
    nvl2,
    posexplode,
    right,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tickerlex.runtime.partitioning import broadcast_if_small
from tickerlex.runtime.scratch import materialize

_STANDARD_ERRORS = 6
# Lines that share a prefix or suffix of this length are treated as variants of each other.
_AFFIX_CHARS = 32
_TEXT_KEY = ["id_hash", "text_hash"]


def find_frequent_lines(
    docs: DataFrame,
    min_sites: int,
    site: str = "source",
    text: str = "text",
    precision: int = 12,
) -> DataFrame:
    """Return (`line_hash`, `n_sites`, `is_exact`) for lines found on at least `min_sites` sites.

    Distinct sites per line are estimated with a HyperLogLog sketch of 2**`precision` registers.
    Sketches are aggregated map-side, so even the most frequent line shuffles one small row per task.
    Lines whose estimate is within six standard errors of `min_sites` are recounted exactly. Null
    sites are not counted.
    """
    return _find_frequent_hashes(_hash_lines(docs, site, text), min_sites, precision)


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = 10,
    site: str = "source",
    text: str = "text",
    doc_id: str = "doc_id",
    precision: int = 12,
) -> DataFrame:
    """Remove all boilerplate lines from `text`, and add `n_lines` and `n_removed`.

    Boilerplate lines are those from `find_frequent_lines` that still reach `min_sites` when copied
    texts count as one site. A syndicated article therefore keeps its body and loses only the lines
    that are also frequent in other texts.

    Lines are split on line feeds. Each input row produces one output row, including duplicates and
    rows with a null id or site, and an empty input stays empty. A null text stays null and has no
    lines; an empty text has one blank line. Other columns are preserved, except that existing
    `n_lines` and `n_removed` columns are replaced.

    Only hashes and line numbers are aggregated. Texts are scanned twice and shuffled at most once,
    or not at all when the removals table is small enough to broadcast.
    """
    # The id spreads duplicate texts across partitions; the text distinguishes rows that share an id.
    key_cols = [xxhash64(doc_id).alias("id_hash"), xxhash64(text).alias("text_hash")]
    lines = _hash_lines(docs, site, text, *key_cols)
    frequent = materialize(_filter_frequent_lines(lines, min_sites, precision))
    flagged = frequent.join(
        broadcast_if_small(_find_copied_texts(lines, frequent)), _TEXT_KEY, "left"
    )
    flagged = flagged.withColumn(
        "site", expr("if(is_copy AND site IS NOT NULL, 0, site)")
    )
    removals = materialize(
        _filter_frequent_lines(flagged, min_sites, precision)
        .groupBy(*_TEXT_KEY)
        .agg(collect_set("position").alias("removed"))
    )
    joined = docs.select(*key_cols, struct("*").alias("doc")).join(
        broadcast_if_small(removals), _TEXT_KEY, "left"
    )
    columns = {
        name: col("doc")[name] for name in docs.drop("n_lines", "n_removed").columns
    }
    all_lines = split(columns[text], "\n")
    content_lines = _remove_positions(all_lines, col("removed"))
    columns[text] = nvl2("removed", array_join(content_lines, "\n"), columns[text])
    columns["n_lines"] = coalesce(array_size(all_lines), lit(0))
    columns["n_removed"] = coalesce(array_size("removed"), lit(0))
    return joined.select(*(column.alias(name) for name, column in columns.items()))


def _remove_positions(values: Column, positions: Column) -> Column:
    """Remove the elements at `positions`, in linear time however often Spark inlines `values`."""

    def select_remaining(array: Column) -> Column:
        remaining_positions = array_except(sequence(lit(0), size(array) - 1), positions)
        return transform(remaining_positions, lambda position: array[position])

    return transform(F.array(values), select_remaining)[0]


def _hash_lines(
    docs: DataFrame, site: str, text: str, *extra_cols: Column
) -> DataFrame:
    """Return `position`, `size`, `line_hash` and hashed `site`, `head`, `tail` per non-blank line."""
    site_hash = when(col(site).isNotNull(), xxhash64(site))
    return materialize(
        docs.select(*extra_cols, site_hash.alias("site"), col(text).alias("text"))
        .select("*", posexplode(split("text", "\n")).alias("position", "line"))
        .withColumn("line", btrim("line", lit(" \t\r")))
        .filter("line <> ''")
        .withColumn("line_hash", xxhash64("line"))
        .withColumn("size", length("line"))
        .withColumn("head", xxhash64(left("line", lit(_AFFIX_CHARS))))
        .withColumn("tail", xxhash64(right("line", lit(_AFFIX_CHARS))))
        .drop("text", "line")
    )


def _find_copied_texts(lines: DataFrame, frequent: DataFrame) -> DataFrame:
    """Find texts that consist mostly, by character count, of variants of `frequent` lines.

    A frequent line counts once per text, so a button repeated under every paragraph does not mark
    the text as a copy. All other lines count once per occurrence.
    """
    for affix in ("head", "tail"):
        affix_hashes = materialize(
            frequent.select(affix, lit(True).alias(f"same_{affix}")).distinct()
        )
        lines = lines.join(broadcast_if_small(affix_hashes), affix, "left")
    return materialize(
        lines.selectExpr(
            *_TEXT_KEY,
            "if(same_head OR same_tail, line_hash, position) AS counted",
            "if(same_head OR same_tail, size, -size) AS lead",
        )
        .distinct()
        .groupBy(*_TEXT_KEY)
        .agg(expr("sum(lead) > 0 AS is_copy"))
        .filter("is_copy")
    )


def _filter_frequent_lines(
    lines: DataFrame, min_sites: int, precision: int
) -> DataFrame:
    hashes = materialize(
        _find_frequent_hashes(lines, min_sites, precision).select("line_hash")
    )
    return lines.join(broadcast_if_small(hashes), "line_hash", "left_semi")


def _find_frequent_hashes(
    lines: DataFrame, min_sites: int, precision: int
) -> DataFrame:
    error_margin = math.ceil(
        min_sites * _STANDARD_ERRORS * 1.04 / math.sqrt(2**precision)
    )
    estimates = materialize(
        lines.groupBy("line_hash")
        .agg(hll_sketch_estimate(hll_sketch_agg("site", precision)).alias("n_sites"))
        .filter(col("n_sites") >= min_sites - error_margin)
    )
    is_confident = col("n_sites") >= min_sites + error_margin
    borderline_hashes = broadcast_if_small(
        estimates.filter(~is_confident).select("line_hash")
    )
    exact_counts = (
        lines.join(borderline_hashes, "line_hash", "left_semi")
        .groupBy("line_hash")
        .agg(count_distinct("site").alias("n_sites"), lit(True).alias("is_exact"))
        .filter(col("n_sites") >= min_sites)
    )
    return (
        estimates.filter(is_confident)
        .withColumn("is_exact", lit(False))
        .unionByName(exact_counts)
    )
