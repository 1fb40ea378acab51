"""Shingling, bottom-k sketches and near-duplicate matching within a size-bounded block of texts."""

import hashlib
import itertools
import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickerlex.llm.spans import (
    sizes_to_offsets,
    flatten,
    hash_spans,
    mix64,
    offsets_to_group_ids,
    concat_ranges,
    find_runs,
)

SKETCH_SCHEMA = "n_shingles bigint, fingerprint binary, sketch array<bigint>"
_ODD_MULTIPLIER = np.uint64(0xD1342543DE82EF95)


class SimilaritySettings:
    """Settings for near-duplicate matching and sketch-based candidate filtering.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text's shingle set holds a 64-bit
    hash of every `shingle_words` consecutive words, or of all its words if there are fewer. Two
    texts match if the Jaccard similarity of their sets is at least `threshold`.

    A sketch holds the `sketch_size` smallest hashes of a set. The smallest hashes across two
    sketches are a random sample of the sets' union, and the fraction present in both estimates
    the similarity. `min_estimate` is chosen so that a true match falls below it with probability
    at most `false_negative_rate`.
    """

    def __init__(
        self,
        shingle_words: int = 5,
        threshold: float = 0.8,
        sketch_size: int = 64,
        false_negative_rate: float = 1e-6,
    ):
        if shingle_words < 1 or sketch_size < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "sizes must be positive, and the threshold above 0 and at most 1"
            )
        self.shingle_words = shingle_words
        self.sketch_size = sketch_size
        self.threshold = Fraction(threshold).limit_denominator(10**6)
        binomial_pmf = (
            math.comb(sketch_size, hits)
            * threshold**hits
            * (1 - threshold) ** (sketch_size - hits)
            for hits in range(sketch_size)
        )
        min_hits = sum(
            cdf <= false_negative_rate for cdf in itertools.accumulate(binomial_pmf)
        )
        self.min_estimate = min(self.threshold, Fraction(max(min_hits, 1), sketch_size))

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, deduplicated shingle hashes and the per-text offsets."""
        data, offsets = flatten(pc.ascii_lower(texts))
        starts, ends = find_runs(
            (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r"))), offsets
        )
        n_words = np.diff(np.searchsorted(starts, offsets))
        # Zero-pad each text so that a short text still produces one full shingle.
        padding = self.shingle_words - 1
        padded_offsets = sizes_to_offsets(n_words + padding)
        word_hashes = np.zeros(padded_offsets[-1] + padding, np.uint64)
        word_hashes[concat_ranges(padded_offsets[:-1], n_words)] = hash_spans(
            data, starts, ends
        )
        hashes = np.zeros(padded_offsets[-1], np.uint64)
        for step in range(self.shingle_words):
            hashes = hashes * _ODD_MULTIPLIER + word_hashes[step : step + len(hashes)]

        counts = np.maximum(n_words - padding, n_words > 0)
        hashes = mix64(hashes[concat_ranges(padded_offsets[:-1], counts)]).view(
            np.int64
        )
        offsets = sizes_to_offsets(counts)
        for start, end in itertools.pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_new = np.ones(len(hashes) + 1, bool)
        is_new[1:-1] = hashes[1:] != hashes[:-1]
        is_new[offsets] = True
        distinct_idx = np.flatnonzero(is_new[:-1])
        return hashes[distinct_idx], np.searchsorted(distinct_idx, offsets)

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return a `SKETCH_SCHEMA` struct per text. Identical sets share a 128-bit fingerprint."""
        hashes, offsets = self.shingle_sets(texts)
        sketch_sizes = np.minimum(np.diff(offsets), self.sketch_size)
        shingle_sets = np.split(hashes, offsets[1:-1])
        columns = [
            np.diff(offsets),
            [
                hashlib.blake2b(shingles, digest_size=16).digest()
                for shingles in shingle_sets
            ],
            pa.ListArray.from_arrays(
                sizes_to_offsets(sketch_sizes),
                hashes[concat_ranges(offsets[:-1], sketch_sizes)],
            ),
        ]
        return pa.StructArray.from_arrays(
            columns, ["n_shingles", "fingerprint", "sketch"]
        )


class ShingleBlock:
    """Shingle sets for a block of non-empty texts, with an inverted index over their sketches."""

    def __init__(self, texts: pa.Array, settings: SimilaritySettings):
        self._similarity = settings
        hashes, self._bounds = settings.shingle_sets(texts)
        unique_hashes, self._sets = np.unique(hashes, return_inverse=True)
        self._sizes = np.diff(self._bounds)
        self._retained = np.minimum(self._sizes, settings.sketch_size)
        entries = self._sets[concat_ranges(self._bounds[:-1], self._retained)]
        self._sketches = np.full((len(texts), settings.sketch_size), len(unique_hashes))
        self._sketches[np.arange(settings.sketch_size) < self._retained[:, None]] = (
            entries
        )
        self._lists = offsets_to_group_ids(sizes_to_offsets(self._retained))[
            np.argsort(entries)
        ]
        self._list_sizes = np.bincount(entries)
        self._list_starts = sizes_to_offsets(self._list_sizes)
        self._place_in_probe = np.full(len(unique_hashes) + 1, -1, np.int32)

    def linked(self, probe: int, eligible: np.ndarray) -> np.ndarray:
        """Return the indices of `eligible` texts that are near duplicates of the text at `probe`."""
        probe_shingles = self._sets[self._bounds[probe] : self._bounds[probe + 1]]
        self._place_in_probe[probe_shingles] = np.arange(len(probe_shingles))
        candidates = self._overlapping(probe, eligible)
        candidates = self._verified(probe, self._estimated_close(probe, candidates))
        self._place_in_probe[probe_shingles] = -1
        return candidates

    def _overlapping(self, probe: int, eligible: np.ndarray) -> np.ndarray:
        sketch = self._sketches[probe, : self._retained[probe]]
        postings = self._lists[
            concat_ranges(self._list_starts[sketch], self._list_sizes[sketch])
        ]
        overlaps = np.bincount(postings, minlength=len(eligible))
        max_sizes = np.maximum(self._retained, len(sketch))
        return np.flatnonzero(
            eligible
            & _meets_threshold(overlaps, max_sizes, self._similarity.min_estimate)
        )

    def _estimated_close(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        k = self._similarity.sketch_size
        probe_ranks = self._place_in_probe[self._sketches[candidates]]
        is_shared = (probe_ranks >= 0) & (probe_ranks < k)
        union_ranks = probe_ranks + np.arange(k) - (is_shared.cumsum(axis=1) - 1)
        hits = (is_shared & (union_ranks < k)).sum(axis=1)
        union_sizes = (
            self._retained[probe] + self._retained[candidates] - is_shared.sum(axis=1)
        )
        return candidates[
            _meets_threshold(
                hits, np.minimum(union_sizes, k), self._similarity.min_estimate
            )
        ]

    def _verified(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        sizes = self._sizes[candidates]
        is_shared = (
            self._place_in_probe[
                self._sets[concat_ranges(self._bounds[candidates], sizes)]
            ]
            >= 0
        )
        intersection_sizes = np.add.reduceat(
            is_shared, sizes_to_offsets(sizes)[:-1], dtype=np.int64
        )
        union_sizes = self._sizes[probe] + sizes - intersection_sizes
        return candidates[
            _meets_threshold(
                intersection_sizes, union_sizes, self._similarity.threshold
            )
        ]


def _meets_threshold(
    counts: np.ndarray, totals: np.ndarray, threshold: Fraction
) -> np.ndarray:
    return counts * threshold.denominator >= totals * threshold.numerator
