"""Apply dictionary and stopword edits and incrementally update the stored counts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from tickerlex.maintenance.revisions import STOCK_COUNTS
from tickerlex.operators.counts import count_terms_by, net_counts
from tickerlex.operators.lexicon import find_substrings
from tickerlex.operators.postings import PAIR
from tickerlex.operators.ranking import first_per_key
from tickerlex.operators.segmenter import Segmenter, explode_terms
from tickerlex.runtime.scratch import materialize
from tickerlex.sources.store import Store, Table

# Each table name matches the `list_name` of the edits that apply to it.
DICTIONARY = Table("dictionary", "term string")
STOPWORDS = Table("stop", "term string")


def build_counts(
    store: Store, records: DataFrame, dictionary: DataFrame, stopwords: DataFrame
) -> None:
    """Store the counts per term and stock together with the word lists that produced them."""
    headlines = Segmenter(dictionary, stopwords).terms(records, "title")
    counts = count_terms_by(explode_terms(headlines))
    store.commit(
        replace={STOCK_COUNTS: counts, DICTIONARY: dictionary, STOPWORDS: stopwords}
    )


def get_latest_edits(edits: DataFrame) -> DataFrame:
    """Return the latest valid edit for each list entry."""
    valid_edits = edits.filter(
        "term IS NOT NULL AND list_name IN ('dictionary', 'stop')"
        " AND change_kind IN ('add', 'remove')"
    )
    return first_per_key(
        valid_edits, ["list_name", "term"], [desc("edited_at"), desc("edit_id")]
    )


def apply_edits(store: Store, records: DataFrame, edits: DataFrame) -> DataFrame:
    """Edit the stored lists and update the counts of `records` in one commit.

    An edit can only affect titles that contain the edited term, so only those are re-tokenized.
    Returns (`term`, `stock_code`, `old_freq`, `new_freq`) for the counts that changed.
    """
    edits = materialize(get_latest_edits(edits))
    old_lists = {table: store.read(table) for table in (DICTIONARY, STOPWORDS)}
    new_lists = {
        table: _apply_list_edits(terms, edits, table.name)
        for table, terms in old_lists.items()
    }

    titles = find_substrings(
        records.select("stock_code", "title"), "title", edits, "edited"
    )
    affected_titles = materialize(titles.filter("size(edited) > 0").drop("edited"))

    def extract_signed_terms(
        word_lists: dict[Table, DataFrame], sign: int
    ) -> DataFrame:
        headlines = Segmenter(word_lists[DICTIONARY], word_lists[STOPWORDS]).terms(
            affected_titles, "title"
        )
        return explode_terms(headlines).selectExpr(*PAIR, f"{sign}L AS freq")

    deltas = materialize(
        net_counts(
            extract_signed_terms(new_lists, 1).union(
                extract_signed_terms(old_lists, -1)
            )
        )
    )

    old_counts = store.read(STOCK_COUNTS, lambda df: df.join(deltas, PAIR, "left_semi"))
    store.commit(replace=new_lists, add={STOCK_COUNTS: deltas})
    return (
        deltas.join(old_counts.withColumnRenamed("freq", "old_freq"), PAIR, "left")
        .fillna(0, ["old_freq"])
        .selectExpr(*PAIR, "old_freq", "old_freq + freq AS new_freq")
    )


def _apply_list_edits(terms: DataFrame, edits: DataFrame, list_name: str) -> DataFrame:
    list_edits = edits.filter(col("list_name") == list_name)
    added_terms = list_edits.filter("change_kind = 'add'").select("term")
    return terms.join(list_edits, "term", "left_anti").union(added_terms)
