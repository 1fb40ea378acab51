"""Match a lexicon of any size against text."""

from collections.abc import Mapping
from typing import Literal, NamedTuple, get_args

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bool_or,
    collect_set,
    expr,
    monotonically_increasing_id,
    when,
)

from tickerlex.operators import lattice
from tickerlex.runtime.partitioning import broadcast_if_small
from tickerlex.runtime.scratch import materialize

Method = Literal["forward", "backward", "cheapest", "all"]
StopWords = Literal["keep", "drop", "blank"]

# A character takes at most 13 bytes in the trie, so the broadcast stays under 70 MB.
MAX_BROADCAST_CHARS = 5_000_000

# Matching uses about 50 times the text's size in memory, so larger batches are split.
_MAX_BATCH_BYTES = 2**20


class Lexicon:
    """A dictionary of (`term`, `cost`, `stop`) entries to match against runs of text.

    If the terms total at most `max_broadcast_chars` characters, they are broadcast as a trie and
    text is matched without a shuffle. A larger lexicon stays distributed and is joined with the
    text's substrings. Both strategies return the same words.
    """

    def __init__(
        self, entries: DataFrame, max_broadcast_chars: int = MAX_BROADCAST_CHARS
    ):
        entries = entries.filter("term <> ''").selectExpr(
            "term", "int(cost) AS cost", "stop"
        )
        n_chars = entries.selectExpr("coalesce(sum(length(term)), 0)").first()[0]
        self.is_broadcast = n_chars <= max_broadcast_chars
        self._trie = self._table = None
        if self.is_broadcast:
            trie = lattice.build_trie(entries.toArrow())
            self._trie = entries.sparkSession.sparkContext.broadcast(trie)
        else:
            self._table = _EntryTable(entries)

    def pick(
        self,
        df: DataFrame,
        runs: Column,
        outputs: Mapping[str, Method],
        stop_words: StopWords = "keep",
        single_char_cost: int = 1,
    ) -> DataFrame:
        """Add an array column per entry of `outputs`, with the words its method selects from `runs`.

        `runs` is an array of non-empty strings, and words never cross a run boundary. A null input
        produces an empty array.
        """
        if unknown := set(outputs.values()) - set(get_args(Method)):
            raise ValueError(f"unknown methods: {sorted(unknown)}")
        if stop_words not in get_args(StopWords):
            raise ValueError(f"stop_words must be one of {get_args(StopWords)}")
        selector = _WordSelector(
            dict(outputs), stop_words, single_char_cost, self._trie
        )
        if self.is_broadcast:
            source, udf_args = df, [runs]
        else:
            source = self._table.join_matches(df, runs)
            udf_args = ["_runs", "_matches"]

        def select_words(*columns: pa.Array) -> pa.Array:
            return selector.pick(*columns)

        schema = ", ".join(f"`{name}` array<string>" for name in outputs)
        # Mark the UDF nondeterministic so Catalyst does not duplicate it in inferred filters.
        udf = arrow_udf(select_words, f"struct<{schema}>").asNondeterministic()
        passthrough_cols = [name for name in df.columns if name not in outputs]
        return source.withColumn("_words", udf(*udf_args)).select(
            *passthrough_cols, "_words.*"
        )


def find_substrings(
    df: DataFrame, text_col: str, terms: DataFrame, output_col: str
) -> DataFrame:
    """Add `output_col` with all occurrences of `terms` in `text_col`, including overlaps."""
    lexicon = Lexicon(terms.selectExpr("term", "0 AS cost", "false AS stop"))
    return lexicon.pick(
        df, when(F.length(text_col) > 0, array(text_col)), {output_col: "all"}
    )


class _EntryTable:
    """Join-based matching for lexicons too large to broadcast."""

    def __init__(self, entries: DataFrame):
        cost = F.max("cost").alias("cost")
        stop = bool_or("stop").alias("stop")
        self._entries = materialize(entries.groupBy("term").agg(cost, stop))
        lengths = self._entries.groupBy(expr("left(term, 1) AS initial")).agg(
            collect_set(F.length("term")).alias("lengths")
        )
        self._lengths = broadcast_if_small(materialize(lengths))
        self._longest = self._lengths.selectExpr(
            "nvl(max(array_max(lengths)), 1)"
        ).first()[0]

    def join_matches(self, df: DataFrame, runs: Column) -> DataFrame:
        """Add `_runs` and `_matches`, the entries found in each row's concatenated runs.

        Each position generates one candidate substring per distinct length of the entries that
        start with its character. A row's match list grows only with the length of its own text.
        """
        rows = materialize(
            df.withColumns({"_runs": runs, "_row": monotonically_increasing_id()})
        )
        matches = (
            rows.selectExpr("_row", "split(array_join(_runs, ''), '') AS chars")
            .selectExpr("*", "posexplode(chars) AS (start, initial)")
            .selectExpr(
                "*",
                f"array_join(slice(chars, start + 1, {self._longest}), '') AS ahead",
            )
            .join(self._lengths, "initial")
            .selectExpr("_row", "start", "ahead", "explode(lengths) AS length")
            .filter("length <= length(ahead)")
            .selectExpr("_row", "start", "length", "left(ahead, length) AS term")
            .join(self._entries, "term")
            .groupBy("_row")
            .agg(expr("collect_list(struct(start, length, cost, stop)) AS _matches"))
        )
        return rows.join(matches, "_row", "left")


class _WordSelector(NamedTuple):
    """Converts a batch of run arrays into word arrays on an executor."""

    outputs: dict[str, Method]
    stop_words: StopWords
    single_cost: int
    trie: Broadcast | None

    def pick(self, rows: pa.Array, joined_matches: pa.Array | None = None) -> pa.Array:
        """Select each row's words using the broadcast trie, or `joined_matches` if there is none."""
        if len(rows) > 1 and rows.nbytes > _MAX_BATCH_BYTES:
            inputs = [rows] if joined_matches is None else [rows, joined_matches]
            middle = len(rows) // 2
            first_half = self.pick(*(column[:middle] for column in inputs))
            second_half = self.pick(*(column[middle:] for column in inputs))
            return pa.concat_arrays([first_half, second_half])
        runs = lattice.Runs(rows.flatten())
        row_starts = runs.bounds[np.append(0, np.cumsum(_sizes(rows)))]
        if self.trie is None:
            matches = _align_matches_to_batch(joined_matches, runs, row_starts)
        else:
            matches = lattice.find_matches(self.trie.value, runs)
        columns = []
        for method in self.outputs.values():
            start, words = self._words(runs, matches, method)
            offsets = np.searchsorted(start, row_starts).astype(np.int32)
            columns.append(pa.ListArray.from_arrays(offsets, words))
        return pa.StructArray.from_arrays(columns, list(self.outputs))

    def _words(
        self, runs: lattice.Runs, matches: lattice.Matches, method: Method
    ) -> tuple[np.ndarray, pa.Array]:
        start, length = lattice.select_words(runs, matches, method, self.single_cost)
        words = runs.substrings(start, length)
        if self.stop_words == "keep":
            return start, words
        stop_mask = lattice.is_stop_word(matches, start, length)
        if self.stop_words == "blank":
            return start, pc.if_else(stop_mask, None, words)
        return start[~stop_mask], words.filter(~stop_mask)


def _align_matches_to_batch(
    joined_matches: pa.Array, runs: lattice.Runs, row_starts: np.ndarray
) -> lattice.Matches:
    """Convert matches from row offsets to batch offsets and drop those crossing a run boundary."""
    start, length, cost, stop = (
        column.to_numpy(zero_copy_only=False)
        for column in joined_matches.flatten().flatten()
    )
    start = start + np.repeat(row_starts[:-1], _sizes(joined_matches))
    within_run = length <= runs.room[start]
    return lattice.Matches(
        start[within_run], length[within_run], cost[within_run], stop[within_run]
    )


def _sizes(lists: pa.Array) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()
