"""Toxicity scoring with a factorization machine over hashed terms (Rendle, ICDM 2010).

Each term has a linear weight and a low-dimensional factor vector. The logit is the bias plus the
sum of the weights plus the inner product of the factors of each pair of terms in the text. The
model can thus learn that a word is harmless alone but an insult next to the name of a group, which
a linear model cannot express.

Terms are the distinct lower-cased words of the whole text and their byte prefixes, which let an
unseen inflection share features with its stem. A frequently repeated term adds a second term, to
distinguish sustained abuse from a passing mention in a long text. Scoring is a single pass without
a shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tickerlex.llm.batches import sliced_udf, sanitize_text
from tickerlex.llm.spans import (
    sizes_to_offsets,
    count_pairs,
    find_terms,
    hash_spans,
    offsets_to_group_ids,
    concat_ranges,
    to_binary,
)
from tickerlex.llm.training import SampleLimits, draw_labelled_sample, minimize, sigmoid

_STEM_BYTES = (4, 6)
# A repeated term is recurrent if the text has at most this many words per occurrence.
_WORDS_PER_RECURRENCE = 400
_N_HASH_BUCKETS = 2**15
_BATCH_TEXTS = 256
_STANDARD_ERRORS = 1.7
_WEIGHT_PENALTY = 0.01
_FACTOR_PENALTY = 1.0
# Term dropout during training makes each toxic term predictive without co-occurring terms.
_DROPOUT = 0.3


@dataclass
class ToxicityModel:
    """A factorization machine with one weight and one column of `factors` per feature.

    The first features correspond to the 32-bit hashes in the vocabulary, `terms`. Any remaining
    features are hash buckets shared by out-of-vocabulary terms.
    """

    terms: pd.Index
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def score(self, text: str = "text") -> Column:
        """Return the probability that each text is toxic.

        Null and empty texts get the model's base rate. Scores are deterministic and depend only on
        the `text` column.
        """
        return sliced_udf(self._probabilities, "double")(sanitize_text(text))

    def slots(self, hashes: np.ndarray) -> np.ndarray:
        """Map term hashes to feature ids. Without hash buckets, unseen terms map to -1."""
        feature_ids = self.terms.get_indexer(hashes)
        if n_buckets := len(self.weights) - len(self.terms):
            is_oov = feature_ids < 0
            feature_ids[is_oov] = len(self.terms) + hashes[is_oov] % n_buckets
        return feature_ids

    def log_odds(
        self,
        text_ids: np.ndarray,
        feature_ids: np.ndarray,
        n_texts: int,
        term_counts: np.ndarray | None = None,
    ) -> tuple[np.ndarray, ...]:
        """Compute per-text (log-odds, factor sums, interaction scale) from (text, feature) id pairs.

        The sum of pairwise interactions is (square of the sum - sum of squares) / 2. It is divided
        by the number of terms, since two words of a long text are less likely to be related. With
        dropout, pass the pre-dropout `term_counts` so that training and scoring scale the same way.
        """
        factor_sums = np.array(
            [
                np.bincount(text_ids, factor[feature_ids], n_texts)
                for factor in self.factors
            ]
        )
        sum_squares = np.bincount(
            text_ids, np.square(self.factors).sum(axis=0)[feature_ids], n_texts
        )
        scale = 1 / (
            np.bincount(text_ids, minlength=n_texts)
            if term_counts is None
            else term_counts
        ).clip(min=1)
        interactions = scale * (np.square(factor_sums).sum(axis=0) - sum_squares) / 2
        return (
            self.bias
            + np.bincount(text_ids, self.weights[feature_ids], n_texts)
            + interactions,
            factor_sums,
            scale,
        )

    def _probabilities(self, texts: pa.Array) -> pa.Array:
        text_ids, hashes = _hash_terms(texts)
        feature_ids = self.slots(hashes)
        log_odds, _, _ = self.log_odds(
            text_ids[feature_ids >= 0], feature_ids[feature_ids >= 0], len(texts)
        )
        return pa.array(sigmoid(log_odds))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_limits: SampleLimits = SampleLimits(),
    n_factors: int = 4,
    max_terms: int = 2**15,
    steps: int = 400,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model to a sample of `docs` (`doc_id`, `text`) with `labels` (`doc_id`, `label`).

    Label 1 is toxic. Null labels and ids are ignored, and duplicate or conflicting labels are
    averaged. With no labels, every text scores 0.5. Up to `max_terms` terms get a dedicated feature:
    the most discriminative first, then the most frequent. The rest share hash buckets, which also
    have weights and factors, so no term in the sample is dropped.
    """

    def featurize(texts: pa.Array) -> pa.Array:
        text_ids, hashes = _hash_terms(texts)
        return to_binary(hashes, np.searchsorted(text_ids, range(len(texts) + 1)))

    hashes, offsets, targets = draw_labelled_sample(
        docs, labels, featurize, np.uint32, sample_limits
    )
    vocabulary, feature_scores = _select_terms(hashes, offsets, targets, max_terms)
    rng = np.random.default_rng(seed)
    factors = rng.normal(0, 0.1, (n_factors, len(feature_scores)))
    model = ToxicityModel(
        vocabulary, np.zeros(1), np.zeros(len(feature_scores)), factors
    )
    # Learn each weight as a multiple of its feature score, so uninformative terms stay near zero.
    multipliers = np.zeros(len(feature_scores))

    def compute_gradients() -> list[np.ndarray]:
        batch = rng.permutation(len(targets))[:_BATCH_TEXTS]
        term_counts = np.diff(offsets)[batch]
        feature_ids = model.slots(hashes[concat_ranges(offsets[batch], term_counts)])
        keep_mask = (feature_ids >= 0) & (rng.random(len(feature_ids)) >= _DROPOUT)
        text_ids, feature_ids = (
            offsets_to_group_ids(sizes_to_offsets(term_counts))[keep_mask],
            feature_ids[keep_mask],
        )
        model.weights = feature_scores * multipliers
        log_odds, factor_sums, scale = model.log_odds(
            text_ids, feature_ids, len(batch), term_counts
        )
        error = (sigmoid(log_odds) - targets[batch]) * len(targets) / len(batch)

        def sum_by_feature(values: np.ndarray) -> np.ndarray:
            return np.bincount(feature_ids, values[text_ids], len(feature_scores))

        weighted_sums = np.reshape(
            [sum_by_feature(error * scale * total) for total in factor_sums],
            factors.shape,
        )
        return [
            error.sum(),
            feature_scores * sum_by_feature(error)
            + _WEIGHT_PENALTY * (np.sign(multipliers) + multipliers),
            weighted_sums + factors * (_FACTOR_PENALTY - sum_by_feature(error * scale)),
        ]

    if len(targets):
        minimize(
            [model.bias, multipliers, factors],
            compute_gradients,
            steps,
            rates=[0.2, 0.1, 0.1],
        )
    model.weights = feature_scores * multipliers
    return model


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return (text ids, hashes) for each text's distinct words and stems, ordered by text.

    A recurrent term's hash is followed by hash + 1, which acts as a separate term.
    """
    data, starts, ends, offsets = find_terms(texts)
    text_ids = offsets_to_group_ids(offsets)
    parts = [(text_ids, hash_spans(data, starts, ends))]
    for stem_length in _STEM_BYTES:
        has_suffix = ends - starts > stem_length
        parts.append(
            (
                text_ids[has_suffix],
                hash_spans(data, starts[has_suffix], starts[has_suffix] + stem_length),
            )
        )
    text_ids, hashes = map(np.concatenate, zip(*parts))
    text_ids, hashes, counts = count_pairs(text_ids, hashes.astype(np.uint32))
    is_recurrent = (counts > 1) & (
        counts * _WORDS_PER_RECURRENCE >= np.diff(offsets)[text_ids]
    )
    return np.repeat(text_ids, 1 + is_recurrent), concat_ranges(
        hashes, 1 + is_recurrent
    ).astype(np.uint32)


def _select_terms(
    hashes: np.ndarray, offsets: np.ndarray, targets: np.ndarray, max_terms: int
) -> tuple[pd.Index, np.ndarray]:
    """Return the selected vocabulary and the scores of all features, with hash buckets last."""
    terms, totals = np.unique(hashes, return_counts=True)
    toxic_hashes = np.sort(hashes[np.repeat(targets >= 0.5, np.diff(offsets))])
    positives = np.bincount(np.searchsorted(terms, toxic_hashes), minlength=len(terms))
    base_rate = (np.sum(targets >= 0.5) + 1) / (len(targets) + 2)
    scores = _shrink_log_odds(positives, totals, base_rate)
    vocab_ids, oov_ids = np.split(np.lexsort((-totals, -scores)), [max_terms])
    scores = scores[vocab_ids]
    if len(oov_ids):
        bucket_ids = terms[oov_ids] % _N_HASH_BUCKETS
        bucket_counts = (
            np.bincount(bucket_ids, counts[oov_ids], _N_HASH_BUCKETS)
            for counts in (positives, totals)
        )
        scores = np.concatenate([scores, _shrink_log_odds(*bucket_counts, base_rate)])
    return pd.Index(terms[vocab_ids]), scores


def _shrink_log_odds(
    positives: np.ndarray, totals: np.ndarray, base_rate: float
) -> np.ndarray:
    """Soft-threshold each absolute log-odds ratio by `_STANDARD_ERRORS` standard errors."""
    positives, negatives = positives + base_rate, totals - positives + 1 - base_rate
    log_odds_ratio = np.log(positives / negatives * (1 - base_rate) / base_rate)
    return (
        np.abs(log_odds_ratio)
        - _STANDARD_ERRORS * np.sqrt(1 / positives + 1 / negatives)
    ).clip(min=0)
