"""Incrementally maintain stored counts as source lines are inserted, updated and deleted.

A line version is (`line_id`, `revised_at`, `revision_id`, `raw_line`). The original has null
revision columns and is superseded by any revision. A deleted line is a tombstone with null text,
so it contributes no terms.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, negative

from tickerlex.operators.counts import net_counts
from tickerlex.operators.postings import PAIR, collect_postings, join_urls
from tickerlex.operators.ranking import first_per_key
from tickerlex.operators.segmenter import Segmenter, explode_terms
from tickerlex.plans.inverted_index import tokenize_headlines
from tickerlex.plans.word_count import extract_line_terms
from tickerlex.runtime.partitioning import broadcast_if_small
from tickerlex.runtime.scratch import materialize
from tickerlex.sources.store import Store, Table, Transform


def original_versions(lines: DataFrame) -> DataFrame:
    """Convert the originally fetched lines to versions with null revision columns."""
    return lines.selectExpr(
        "line_id",
        "cast(NULL AS timestamp_ntz) AS revised_at",
        "bigint(NULL) AS revision_id",
        "raw_line",
    )


def revised_versions(revisions: DataFrame) -> DataFrame:
    """Convert 'put' and 'delete' revisions to versions. Other change kinds are ignored."""
    return revisions.filter("change_kind IN ('put', 'delete')").selectExpr(
        "line_id",
        "revised_at",
        "revision_id",
        "if(change_kind = 'put', raw_line, NULL) AS raw_line",
    )


def latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each line, breaking ties by highest `revision_id`."""
    return first_per_key(
        versions, ["line_id"], [desc("revised_at"), desc("revision_id")]
    )


# Line ids are assigned in load order, so a batch spans only a few ranges of a million ids.
APPLIED_VERSIONS = Table(
    "applied_versions",
    "line_id bigint, revised_at timestamp_ntz, revision_id bigint, raw_line string",
    latest_versions,
    partition_by="pmod(shiftright(line_id, 20), 4096)",
    sort_by="line_id",
)
WORD_COUNTS = Table("word_counts", "term string, freq bigint", net_counts)
STOCK_COUNTS = Table(
    "stock_counts", "term string, stock_code string, freq bigint", net_counts
)
INDEX_ENTRIES = Table(
    "index_entries",
    "term string, stock_code string, url string, freq bigint",
    net_counts,
)


@dataclass(frozen=True)
class IncrementalCounter:
    """Maintains counts of the tokens that `tokenize` extracts from lines, in a dedicated store.

    Only changed lines are tokenized: the old counts are subtracted and the new ones added. Applied
    versions are committed with the counts, so a duplicate or stale revision is a no-op.
    """

    store: Store
    table: Table
    tokenize: Transform

    def read(self) -> DataFrame:
        return self.store.read(self.table)

    def build(self, lines: DataFrame) -> None:
        """Rebuild the counts from `lines`, discarding any previously applied revisions."""
        counts = self._count(lines.selectExpr("raw_line", "1L AS freq"))
        empty_versions = original_versions(lines).limit(0)
        self.store.commit(
            replace={self.table: counts, APPLIED_VERSIONS: empty_versions}
        )

    def revise(self, lines: DataFrame, revisions: DataFrame) -> DataFrame:
        """Apply `revisions` to the counts built from `lines` and return the signed deltas."""
        changes = self.changes(revised_versions(revisions), original_versions(lines))
        changes[self.table] = materialize(changes[self.table])
        self.store.commit(add=changes)
        return changes[self.table]

    def changes(
        self, versions: DataFrame, base_versions: DataFrame | None = None
    ) -> dict[Table, DataFrame]:
        """Return the rows to add per table for `versions`, given the `base_versions` from `build`."""
        # Materialize only the ids up front, so the text is shuffled once for both ranking and joining.
        incoming = latest_versions(versions)
        line_ids = materialize(versions.select("line_id").distinct())
        affected_partitions = APPLIED_VERSIONS.partitions_of(line_ids)
        line_ids = broadcast_if_small(line_ids)

        def filter_affected_lines(df: DataFrame) -> DataFrame:
            return df.join(line_ids, "line_id", "left_semi")

        current = self.store.read(
            APPLIED_VERSIONS, filter_affected_lines, affected_partitions
        )
        if base_versions is not None:
            current = latest_versions(
                current.unionByName(filter_affected_lines(base_versions))
            )
        current = current.selectExpr(
            "line_id",
            "struct(revised_at, revision_id) AS old_version",
            "raw_line AS old_line",
        )
        newer_versions = materialize(
            incoming.join(current, "line_id", "left").filter(
                "old_version IS NULL OR struct(revised_at, revision_id) > old_version"
            )
        )
        signed_lines = newer_versions.selectExpr(
            "stack(2, raw_line, 1L, old_line, -1L) AS (raw_line, freq)"
        )
        return {
            self.table: self._count(signed_lines),
            APPLIED_VERSIONS: newer_versions.select(*incoming.columns),
        }

    def _count(self, signed_lines: DataFrame) -> DataFrame:
        tokens = self.tokenize(signed_lines.filter("raw_line IS NOT NULL"))
        return net_counts(tokens.select(*self.table.columns))


def create_word_counter(store: Store, segmenter: Segmenter) -> IncrementalCounter:
    """Create a counter for the words in the full text of each line."""
    return IncrementalCounter(
        store, WORD_COUNTS, lambda lines: extract_line_terms(lines, segmenter)
    )


def create_index_counter(
    store: Store, segmenter: Segmenter, table: Table = INDEX_ENTRIES
) -> IncrementalCounter:
    """Create a counter for the flat headline index, or just its counts if given STOCK_COUNTS."""
    return IncrementalCounter(
        store, table, lambda lines: explode_terms(tokenize_headlines(lines, segmenter))
    )


def get_changed_postings(store: Store, deltas: DataFrame) -> DataFrame:
    """Return the postings inserted, updated or deleted by `deltas`, just applied to INDEX_ENTRIES."""
    # Different URL lists can concatenate to the same string only if they have the same length
    # and a URL contains a space.
    pair_deltas = materialize(
        deltas.groupBy(*PAIR).agg(
            F.sum("freq").alias("growth"),
            expr("sum(freq) = 0 AND any(contains(url, ' ')) AS may_read_the_same"),
        )
    )
    affected_pairs = broadcast_if_small(pair_deltas)
    entries = materialize(
        store.read(INDEX_ENTRIES, lambda df: df.join(affected_pairs, PAIR, "left_semi"))
    )
    reverted_entries = entries.unionByName(deltas.withColumn("freq", negative("freq")))
    old_entries = net_counts(
        reverted_entries.join(
            affected_pairs.filter("may_read_the_same"), PAIR, "left_semi"
        )
    )
    old_url_lists = join_urls(collect_postings(old_entries)).selectExpr(
        *PAIR, "urls AS old_urls"
    )
    return (
        pair_deltas.join(join_urls(collect_postings(entries)), PAIR, "left")
        .join(old_url_lists, PAIR, "left")
        .filter("old_urls IS NULL OR old_urls <> urls")
        .selectExpr(
            "*", "nvl(freq, 0) - growth AS old_freq", "nvl(freq, 0) AS new_freq"
        )
        .selectExpr(
            *PAIR,
            "CASE WHEN old_freq = 0 THEN 'insert' WHEN new_freq = 0 THEN 'delete' ELSE 'update' END"
            " AS change_kind",
            "old_freq",
            "new_freq",
            "urls",
        )
    )
