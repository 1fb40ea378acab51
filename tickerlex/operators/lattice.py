"""Executor-side word segmentation of a single Arrow batch of text.

Each word starts where the previous one ends, which Spark expressions can only evaluate one
interpreted step at a time. Instead, a batch's text runs are concatenated into one array of code
points and processed together with vectorised NumPy operations.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tickerlex.functions.text import HAN

NOT_A_WORD = -1
_CODE_POINT_BITS = 21

# One level per word length: the (parent node, character) edges, and each node's cost and stop flag.
Trie = list[tuple[pd.Index, np.ndarray, np.ndarray]]


class Matches(NamedTuple):
    """All occurrences of lexicon entries. Entries that are only stop words have cost NOT_A_WORD."""

    start: np.ndarray
    length: np.ndarray
    cost: np.ndarray
    stop: np.ndarray


class Runs:
    """Text runs concatenated into a single array of code points.

    Run `i` is `chars[bounds[i]:bounds[i + 1]]`, and `room[p]` counts the characters from position
    `p` to the end of its run.
    """

    def __init__(self, strings: pa.Array):
        string_list = pa.ListArray.from_arrays(
            [0, len(strings)], strings.cast(pa.string())
        )
        self._utf8 = np.frombuffer(
            pc.binary_join(string_list, "")[0].as_buffer(), np.uint8
        )
        self._byte_at = np.append(
            np.flatnonzero(self._utf8 >> 6 != 0b10), len(self._utf8)
        )
        lengths = pc.utf8_length(strings).to_numpy()
        self.chars = np.frombuffer(
            self._utf8.tobytes().decode().encode("utf-32-le"), "<i4"
        )
        self.bounds = np.append(0, np.cumsum(lengths))
        self.room = np.repeat(self.bounds[1:], lengths) - np.arange(len(self.chars))

    def substrings(self, start: np.ndarray, length: np.ndarray) -> pa.Array:
        byte_starts = self._byte_at[start]
        sizes = self._byte_at[start + length] - byte_starts
        offsets = np.append(0, np.cumsum(sizes))
        data = self._utf8[
            np.repeat(byte_starts - offsets[:-1], sizes) + np.arange(offsets[-1])
        ]
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        return pa.Array.from_buffers(pa.large_string(), len(start), buffers).cast(
            pa.string()
        )


def build_trie(entries: pa.Table) -> Trie:
    """Build a character trie from non-empty (`term`, `cost`, `stop`) entries, allowing duplicates."""
    terms = Runs(entries["term"].combine_chunks())
    cost = entries["cost"].to_numpy()
    stop = entries["stop"].to_numpy()
    lengths = np.diff(terms.bounds)
    entry_idx = np.arange(len(lengths))
    node = np.zeros(len(lengths), np.int64)
    trie = []
    while len(entry_idx):
        char = terms.chars[terms.bounds[entry_idx] + len(trie)]
        node, edges = pd.factorize(node << _CODE_POINT_BITS | char)
        is_terminal = lengths[entry_idx] == len(trie) + 1
        node_cost = np.full(len(edges), NOT_A_WORD, cost.dtype)
        node_stop = np.zeros(len(edges), bool)
        np.maximum.at(node_cost, node[is_terminal], cost[entry_idx[is_terminal]])
        node_stop[node[is_terminal & stop[entry_idx]]] = True
        trie.append((pd.Index(edges), node_cost, node_stop))
        entry_idx = entry_idx[~is_terminal]
        node = node[~is_terminal]
    return trie


def find_matches(trie: Trie, runs: Runs) -> Matches:
    """Find all matches by traversing the trie from every position, one character per level."""
    start = np.arange(len(runs.chars))
    node = np.zeros(len(runs.chars), np.int64)
    matches = [(start[:0], start[:0], start[:0], np.zeros(0, bool))]
    for length, (edges, cost, stop) in enumerate(trie, 1):
        node = edges.get_indexer(
            node << _CODE_POINT_BITS | runs.chars[start + length - 1]
        )
        active = np.flatnonzero(node >= 0)
        start, node = start[active], node[active]
        hits = np.flatnonzero((cost[node] != NOT_A_WORD) | stop[node])
        matches.append(
            (
                start[hits],
                np.full(len(hits), length),
                cost[node[hits]],
                stop[node[hits]],
            )
        )
        extendable = np.flatnonzero(runs.room[start] > length)
        start, node = start[extendable], node[extendable]
    return Matches(*map(np.concatenate, zip(*matches)))


def select_words(
    runs: Runs, matches: Matches, method: str, single_char_cost: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offsets (ascending) and lengths of the words selected by `method`."""
    start, length, cost = (column[matches.cost != NOT_A_WORD] for column in matches[:3])
    if method == "all":
        order = np.argsort(start, kind="stable")
        return start[order], length[order]

    run_starts = runs.bounds[:-1]
    non_han_starts = run_starts[
        (runs.chars[run_starts] < ord(HAN[0])) | (runs.chars[run_starts] > ord(HAN[-1]))
    ]
    start = np.append(start, non_han_starts)
    length = np.append(length, runs.room[non_han_starts])
    if method == "forward":
        boundaries = _select_longest_matches(runs.bounds, start, length)
    elif method == "backward":
        end = runs.bounds[-1]
        boundaries = (
            end
            - _select_longest_matches(
                end - runs.bounds[::-1], end - start - length, length
            )[::-1]
        )
    else:
        cost = np.append(cost, np.zeros_like(non_han_starts))
        is_optimal = _on_min_cost_path(runs, start, length, cost, single_char_cost)
        boundaries = _select_longest_matches(
            runs.bounds, start[is_optimal], length[is_optimal]
        )
    return boundaries[:-1], np.diff(boundaries)


def is_stop_word(matches: Matches, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Return a mask of the words whose span equals that of a stop word match."""
    stop_spans = matches.start[matches.stop] << 32 | matches.length[matches.stop]
    return pd.Index(start << 32 | length).isin(stop_spans)


def _select_longest_matches(
    bounds: np.ndarray, start: np.ndarray, length: np.ndarray
) -> np.ndarray:
    """Find word boundaries by forward maximum matching, falling back to single characters."""
    step = np.ones(bounds[-1], np.int64)
    np.maximum.at(step, start, length)
    is_boundary = np.zeros(bounds[-1] + 1, bool)
    is_boundary[bounds] = True
    position = bounds[:-1]
    while len(position):
        position = position + step[position]
        position = position[~is_boundary[position]]
        is_boundary[position] = True
    return np.flatnonzero(is_boundary)


def _on_min_cost_path(
    runs: Runs,
    start: np.ndarray,
    length: np.ndarray,
    cost: np.ndarray,
    single_char_cost: int,
) -> np.ndarray:
    """Return a mask of the words that start a minimum-cost segmentation of the rest of their run.

    Uses dynamic programming, working backwards from the end of each run.
    """
    n_chars, n_words = len(runs.chars), len(start)
    unmatched = np.delete(np.arange(n_chars), start[length == 1])
    start = np.append(start, unmatched)
    length = np.append(length, np.ones_like(unmatched))
    cost = np.append(cost, np.full(len(unmatched), single_char_cost))
    remaining = runs.room[start]
    next_start = np.where(length == remaining, n_chars, start + length)
    min_cost = np.append(np.full(n_chars, np.iinfo(np.int64).max), 0)
    order = np.argsort(remaining)
    for layer in np.split(order, np.flatnonzero(np.diff(remaining[order])) + 1):
        np.minimum.at(min_cost, start[layer], cost[layer] + min_cost[next_start[layer]])
    return (cost + min_cost[next_start] == min_cost[start])[:n_words]
