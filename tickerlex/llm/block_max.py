"""One shard of an inverted index, and its exact top-k search by block-max WAND.

The pruning rule is that of Ding and Suel (SIGIR 2011). A document is a pivot only if the block
maxima of the query's lists at its position add up to the k-th best score so far, and only pivots
are looked up and scored. Rather than moving one cursor at a time, the sums are formed for all
positions in one array operation, and the pivots are then visited from the highest sum. Long lists
are cut into blocks at the same documents. In the others each posting is a block of its own. Queries
share most lists of medium length, so those maxima are summed for many queries in one product.
"""

import itertools
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa

from tickerlex.llm.spans import (
    bounds_of,
    count_pairs,
    find_terms,
    hash_spans,
    owners,
    to_binary,
)
from tickerlex.llm.top_k import Hits, best

SHARD_SCHEMA = (
    "doc_ids array<bigint>, lengths array<bigint>, terms array<bigint>, list_sizes array<int>,"
    " docs binary, freqs binary"
)
# Scores are rounded so that the order of summation, which differs by shard, cannot break ties.
SCORE_DECIMALS = 8

_BLOCK_DOCS = 16
_LONG_LIST_SHARE = 1 / 3
_SHORT_LIST_SHARE = 1 / 16
_PIVOTS_PER_STEP = 64
_QUERIES_PER_PRODUCT = 128


def term_frequencies(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text number, 64-bit term hash, frequency) for the distinct terms of each text, by text."""
    data, starts, ends, bounds = find_terms(texts)
    terms = pa.array(hash_spans(data, starts, ends).view(np.int64)).dictionary_encode()
    text, term, freq = count_pairs(owners(bounds), terms.indices.to_numpy())
    return (
        text.astype(np.int32),
        terms.dictionary.to_numpy()[term],
        freq.astype(np.int32),
    )


def build_shard(chunks: Sequence[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """One row of `SHARD_SCHEMA` from chunks of document ids with their `term_frequencies`.

    Documents are renumbered from the longest, as neighbours of like length keep block maxima tight.
    """
    doc_ids, docs, terms, freqs = map(np.concatenate, zip(*chunks))
    n_docs, n_postings = zip(*((len(chunk[0]), len(chunk[1])) for chunk in chunks))
    docs += np.repeat(bounds_of(n_docs)[:-1].astype(docs.dtype), n_postings)
    lengths = np.bincount(docs, freqs, len(doc_ids)).astype(np.int64)
    by_length = np.argsort(-lengths, kind="stable")
    docs = np.argsort(by_length).astype(np.min_scalar_type(len(doc_ids)))[docs]
    freqs = freqs.astype(np.min_scalar_type(freqs.max(initial=0)))
    order = np.argsort(terms)
    terms, list_sizes = np.unique(terms, return_counts=True)
    lists = {
        "doc_ids": doc_ids[by_length],
        "lengths": lengths[by_length],
        "terms": terms,
        "list_sizes": list_sizes.astype(np.int32),
    }
    return pa.record_batch(
        {
            name: pa.ListArray.from_arrays([0, len(values)], values)
            for name, values in lists.items()
        }
        | {"docs": [docs[order].tobytes()], "freqs": [freqs[order].tobytes()]}
    )


class Shard:
    """A stored shard with at least one term, weighted for the corpus's mean document length."""

    def __init__(
        self, row: Mapping[str, pa.Scalar], mean_length: float, k1: float, b: float
    ):
        self._doc_ids, lengths, self._terms, self._sizes = (
            row[name].values.to_numpy()
            for name in ("doc_ids", "lengths", "terms", "list_sizes")
        )
        self._starts = bounds_of(self._sizes)
        self._docs, freqs = (
            np.frombuffer(buffer, f"u{buffer.size // self._starts[-1]}")
            for buffer in (row["docs"].as_buffer(), row["freqs"].as_buffer())
        )
        self._k1 = k1
        self._damping = np.pad(
            k1 * (1 - b + b * lengths / mean_length), (0, _BLOCK_DOCS)
        )
        self._impacts = freqs / (freqs + self._damping[self._docs]) * (k1 + 1)

        is_long = self._sizes >= max(_BLOCK_DOCS, _LONG_LIST_SHARE * len(lengths))
        is_short = self._sizes < max(_BLOCK_DOCS, _SHORT_LIST_SHARE * len(lengths))
        self._long = np.flatnonzero(is_long)
        self._medium = np.flatnonzero(~is_long & ~is_short)
        n_blocks = -(-len(lengths) // _BLOCK_DOCS)
        self._width = n_blocks * _BLOCK_DOCS

        # All but the short lists are unpacked, so that skipping to a pivot is a single lookup.
        unpacked = np.concatenate([self._long, self._medium])
        self._column = np.full(len(self._terms), -1, np.int32)
        self._column[unpacked] = np.arange(len(unpacked))
        self._freqs = np.zeros((self._width, len(unpacked)), freqs.dtype)
        self._block_maxima = np.zeros((len(self._long), n_blocks))
        for column, span in enumerate(self._spans(unpacked)):
            self._freqs[:, column][self._docs[span]] = freqs[span]
        for maxima, span in zip(self._block_maxima, self._spans(self._long)):
            np.maximum.at(maxima, self._docs[span] // _BLOCK_DOCS, self._impacts[span])
        self.n_scored = 0

    def find_lists(self, terms: np.ndarray) -> np.ndarray:
        """The number of each term's list, or -1."""
        lists = np.searchsorted(self._terms, terms) % len(self._terms)
        return np.where(self._terms[lists] == terms, lists, -1)

    def top_k(self, lists: np.ndarray, weights: np.ndarray, k: int) -> Hits:
        """The `k` best documents for the query that gives `weights` to the `lists`."""
        return next(self.search(lists, weights, [np.arange(len(lists))], [0.0], k))

    def search(
        self,
        lists: np.ndarray,
        weights: np.ndarray,
        queries: Iterable[np.ndarray],
        floors: Iterable[float],
        k: int,
    ) -> Iterator[Hits]:
        """The `k` best documents for each query, given as positions in `lists` and `weights`.

        Documents that score below a query's floor are left out.
        """
        weight_of = np.zeros(len(self._terms))
        weight_of[lists[lists >= 0]] = weights[lists >= 0]
        gains = np.repeat(weight_of, self._sizes)
        gains *= self._impacts
        column_of = np.where(lists >= 0, self._column[lists], -2)
        short_docs, short_gains = np.empty((2, len(lists)), object)
        short = np.flatnonzero(column_of == -1)
        for cut, values in ((short_docs, self._docs), (short_gains, gains)):
            cut[short] = (
                to_binary(values, self._starts).take(lists[short]).to_numpy(False)
            )
        ceilings = self._ceilings(gains)

        n_long = len(self._long)
        long_gains = self._block_maxima * weight_of[self._long, None]
        from_medium = np.empty((_QUERIES_PER_PRODUCT, self._width), np.float32)
        for batch in itertools.batched(zip(queries, floors), _QUERIES_PER_PRODUCT):
            # The last two columns take the terms that are not unpacked.
            asks = np.zeros((len(batch), self._freqs.shape[1] + 2), np.float32)
            for row, (query, _) in zip(asks, batch):
                row[column_of[query]] = 1
            np.matmul(asks[:, n_long:-2], ceilings, out=from_medium[: len(batch)])
            from_long = asks[:, :n_long] @ long_gains
            for (query, floor), medium, long in zip(batch, from_medium, from_long):
                columns = column_of[query]
                short = query[columns == -1]
                unpacked = query[columns >= 0]
                from_short = np.bincount(
                    np.frombuffer(
                        b"".join(short_docs[short].tolist()), self._docs.dtype
                    ),
                    np.frombuffer(b"".join(short_gains[short].tolist())),
                    self._width,
                )
                bounds = long.repeat(_BLOCK_DOCS)
                bounds += from_short
                bounds += medium
                yield self._score_pivots(
                    bounds, from_short, column_of[unpacked], weights[unpacked], floor, k
                )

    def _score_pivots(
        self,
        bounds: np.ndarray,
        from_short: np.ndarray,
        columns: np.ndarray,
        weights: np.ndarray,
        floor: float,
        k: int,
    ) -> Hits:
        ids, scores = np.empty(0, np.int64), np.empty(0)
        threshold = max(floor - 10.0**-SCORE_DECIMALS, 0)
        step = 2 * k
        waiting = np.flatnonzero(bounds > threshold)
        while len(waiting):
            # The most promising documents go first, to raise the threshold early.
            if len(waiting) > step:
                waiting = waiting[np.argpartition(bounds[waiting], -step)]
            waiting, pivots = waiting[:-step], waiting[-step:]
            freqs = self._freqs[pivots].take(columns, axis=1).astype(float)
            freqs /= np.maximum(freqs + self._damping[pivots, None], 1)
            exact = from_short[pivots] + freqs @ weights * (self._k1 + 1)
            self.n_scored += len(pivots)
            if (good := exact > threshold).any():
                ids, scores = best(
                    np.concatenate([ids, self._doc_ids[pivots[good]]]),
                    np.concatenate([scores, exact[good].round(SCORE_DECIMALS)]),
                    k,
                )
                if len(scores) == k:
                    threshold = max(scores[-1] - 10.0**-SCORE_DECIMALS, threshold)
                    waiting = waiting[bounds[waiting] > threshold]
            step = max(_PIVOTS_PER_STEP, 2 * step)
        return ids, scores

    def _ceilings(self, gains: np.ndarray) -> np.ndarray:
        """The medium lists' gains by document, raised by more than summing them can round away."""
        margin = 1 + (len(self._medium) + 2) * float(np.finfo(np.float32).eps)
        ceilings = np.zeros((len(self._medium), self._width), np.float32)
        for row, span in zip(ceilings, self._spans(self._medium)):
            row[self._docs[span]] = gains[span] * margin
        return ceilings

    def _spans(self, lists: np.ndarray) -> list[slice]:
        return list(
            map(slice, self._starts[lists].tolist(), self._starts[lists + 1].tolist())
        )
