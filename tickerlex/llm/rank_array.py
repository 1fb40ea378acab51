"""Vectorized BPE merging over contiguous arrays of symbols and adjacent-pair merge ranks."""

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd

from tickerlex.llm.spans import sizes_to_offsets

MAX_SHORT_WORD_LENGTH = 256
_NO_MERGE = np.uint32(2**32 - 1)


class MergeTable:
    """BPE merge rules as (left id, right id, merged id) rows, ranked by row index."""

    def __init__(self, rules: np.ndarray):
        self._pairs = pd.Index(rules[:, 0].astype(np.int64) << 32 | rules[:, 1])
        self._merged = rules[:, 2].astype(np.uint32)

    def merge(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge each word's symbols until no rule applies and return (token ids, word offsets)."""
        tokens = np.full(len(symbols), _NO_MERGE)
        sizes = np.zeros(len(offsets) - 1, np.int64)
        for word_indices, ids in self._merge_short_words(symbols, offsets):
            tokens[offsets[word_indices, None] + np.arange(ids.shape[1])] = ids
            sizes[word_indices] = ids.shape[1]
        for word_idx in np.flatnonzero(np.diff(offsets) > MAX_SHORT_WORD_LENGTH):
            ids = self._merge_long_word(
                symbols[offsets[word_idx] : offsets[word_idx + 1]]
            )
            tokens[offsets[word_idx] : offsets[word_idx] + len(ids)] = ids
            sizes[word_idx] = len(ids)
        return tokens[tokens != _NO_MERGE], sizes_to_offsets(sizes)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        return (
            self._pairs.get_indexer(pairs.ravel())
            .astype(np.uint32)
            .reshape(pairs.shape)
        )

    def _merge_short_words(
        self, flat_symbols: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (word indices, token id matrix) for each batch of fully merged words.

        Each word is one row of `symbols` and `ranks`, where rank i belongs to the pair (i, i + 1).
        Each iteration merges the lowest-ranked pair in every row and recomputes the two adjacent
        ranks. All rows shrink by one, and shorter words are added when `width` reaches their length.
        """
        sizes = np.diff(offsets)
        max_width = sizes[sizes <= MAX_SHORT_WORD_LENGTH].max(initial=0)
        word_indices = np.empty(0, np.int64)
        symbols = ranks = np.empty((0, max_width), np.uint32)
        for width in range(max_width, 0, -1):
            new_indices = np.flatnonzero(sizes == width)
            new_symbols = flat_symbols[offsets[new_indices, None] + np.arange(width)]
            new_ranks = np.full_like(new_symbols, _NO_MERGE)
            new_ranks[:, :-1] = self._ranks(new_symbols[:, :-1], new_symbols[:, 1:])
            word_indices = np.concatenate([word_indices, new_indices])
            symbols = np.vstack([symbols, new_symbols])
            ranks = np.vstack([ranks, new_ranks])

            merge_pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(merge_pos)), merge_pos]
            can_merge = min_ranks != _NO_MERGE
            yield word_indices[~can_merge], symbols[~can_merge]

            keep_mask = can_merge[:, None] & (np.arange(width) != merge_pos[:, None])
            word_indices = word_indices[can_merge]
            merge_pos = merge_pos[can_merge]
            symbols = symbols[keep_mask].reshape(len(word_indices), width - 1)
            ranks = ranks[keep_mask].reshape(len(word_indices), width - 1)
            symbols[np.arange(len(merge_pos)), merge_pos] = self._merged[
                min_ranks[can_merge]
            ]
            for pair_pos in (merge_pos - 1, merge_pos):
                rows = np.flatnonzero((pair_pos >= 0) & (pair_pos < width - 2))
                flat_idx = rows * (width - 1) + pair_pos[rows]
                ranks.put(
                    flat_idx,
                    self._ranks(symbols.take(flat_idx), symbols.take(flat_idx + 1)),
                )

    def _merge_long_word(self, word: np.ndarray) -> list[int]:
        """Merge in the same order as `_merge_short_words`, using a heap to avoid quadratic scans."""
        symbols = word.tolist()
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(symbols) + 1))
        no_merge = int(_NO_MERGE)
        ranks = [*self._ranks(word[:-1], word[1:]).tolist(), no_merge]
        heap = sorted((rank, pos) for pos, rank in enumerate(ranks) if rank != no_merge)
        while heap:
            rank, pos = heapq.heappop(heap)
            if ranks[pos] != rank:
                continue
            removed_pos = next_pos[pos]
            symbols[pos], symbols[removed_pos] = int(self._merged[rank]), None
            next_pos[pos], prev_pos[next_pos[removed_pos]] = next_pos[removed_pos], pos
            ranks[pos] = ranks[removed_pos] = no_merge
            for left in (prev_pos[pos], pos):
                if left >= 0 and next_pos[left] < len(symbols):
                    pair = symbols[left] << 32 | symbols[next_pos[left]]
                    ranks[left] = (
                        self._pairs.get_loc(pair) if pair in self._pairs else no_merge
                    )
                    if ranks[left] != no_merge:
                        heapq.heappush(heap, (ranks[left], left))
        return [symbol for symbol in symbols if symbol is not None]
