"""Document quality scoring with a linear-chain conditional random field (CRF) over lines.

Each line is labelled good or bad. Its unary score depends on its own features and those of the
adjacent lines, and a learned coupling weight rewards adjacent lines with the same label. The
forward-backward algorithm gives each line's probability of being good. A document's score is the
length-weighted mean of these probabilities, i.e. the expected fraction of good text. Scoring takes
a single pass with no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tickerlex.llm.batches import sliced_udf, sanitize_text
from tickerlex.llm.line_features import N_FEATURES, extract_line_features
from tickerlex.llm.spans import (
    sizes_to_offsets,
    offsets_to_group_ids,
    concat_ranges,
    to_binary,
)
from tickerlex.llm.training import SampleLimits, draw_labelled_sample, minimize, sigmoid

_BATCH_RUNS = 256
_MAX_RUN_LINES = 8
_SPLICED_SHARE = 0.5
_L2_PENALTY = 0.02


@dataclass
class QualityModel:
    """Line-level CRF. `weights` has one row each for the previous, current and next line."""

    weights: np.ndarray
    coupling: np.ndarray

    def score(self, text_col: str = "text") -> Column:
        """Return a quality score between 0 and 1 for each document.

        Null, empty and blank texts have no good lines and score 0. The score is deterministic
        and depends only on `text_col`.
        """

        def score_documents(texts: pa.Array) -> pa.Array:
            features, lengths, offsets = extract_line_features(texts)
            p_good, _ = self.marginals(features, offsets)
            text_idx = offsets_to_group_ids(offsets)
            total_lengths = np.bincount(text_idx, lengths, len(texts)).clip(min=1)
            return pa.array(
                np.bincount(text_idx, p_good * lengths, len(texts)) / total_lengths
            )

        return sliced_udf(score_documents, "double")(sanitize_text(text_col))

    def line_scores(self, text_col: str = "text") -> Column:
        """Return an array per document with the probability that each non-blank line is good."""

        def score_lines(texts: pa.Array) -> pa.Array:
            features, _, offsets = extract_line_features(texts)
            return pa.ListArray.from_arrays(
                offsets, self.marginals(features, offsets)[0]
            )

        return sliced_udf(score_lines, "array<double>")(sanitize_text(text_col))

    def marginals(
        self, features: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Score the lines and run `forward_backward` on the chains delimited by `offsets`."""
        to_next, unary_scores, to_previous = np.einsum(
            "nf,lf->nl", self.weights, features
        )
        left_idx = _has_next(offsets)
        unary_scores[left_idx + 1] += to_next[left_idx]
        unary_scores[left_idx] += to_previous[left_idx + 1]
        return forward_backward(unary_scores, self.coupling.item(), offsets)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    sample_limits: SampleLimits = SampleLimits(),
    steps: int = 500,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on a sample of `docs` (`doc_id`, `text`) with `labels` (`doc_id`, `label`).

    Label 1 means good. Null labels and ids are ignored, and duplicate or conflicting labels are
    averaged. If there are no labels, every non-blank text scores 0.5.

    Lines inherit their document's label, so whole documents contain no label transitions. The
    likelihood is therefore maximised on chains spliced from runs of lines of random documents.
    """

    def featurize(texts: pa.Array) -> pa.Array:
        features, _, offsets = extract_line_features(texts)
        return to_binary(features.ravel(), offsets * N_FEATURES)

    features, offsets, doc_labels = draw_labelled_sample(
        docs, labels, featurize, np.float32, sample_limits
    )
    features, offsets = features.reshape(-1, N_FEATURES), offsets // N_FEATURES
    n_lines = np.diff(offsets)
    model = QualityModel(np.zeros((3, N_FEATURES)), np.zeros(1))
    rng = np.random.default_rng(seed)

    def compute_gradients() -> list[np.ndarray]:
        doc_idx = rng.choice(np.flatnonzero(n_lines), _BATCH_RUNS)
        sizes = n_lines[doc_idx].clip(max=_MAX_RUN_LINES)
        line_idx = concat_ranges(
            offsets[doc_idx] + rng.integers(n_lines[doc_idx] - sizes + 1), sizes
        )
        is_boundary = np.concatenate(
            [[True], rng.random(_BATCH_RUNS - 1) > _SPLICED_SHARE, [True]]
        )
        chain_offsets = sizes_to_offsets(sizes)[is_boundary]
        targets = np.repeat(doc_labels[doc_idx], sizes)
        inputs = features[line_idx]
        left_idx = _has_next(chain_offsets)
        p_good, p_agree = model.marginals(inputs, chain_offsets)
        error = p_good - targets
        target_agree = 1 - np.abs(np.diff(targets))[left_idx]
        weight_grads = (
            error[left_idx + 1] @ inputs[left_idx],
            error @ inputs,
            error[left_idx] @ inputs[left_idx + 1],
        )
        return [
            np.array(weight_grads) + _L2_PENALTY * model.weights,
            np.sum(p_agree - target_agree) + _L2_PENALTY * model.coupling,
        ]

    if n_lines.any():
        minimize(
            [model.weights, model.coupling], compute_gradients, steps, rates=[0.2, 0.1]
        )
    return model


def forward_backward(
    unary_scores: np.ndarray, coupling: float, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return P(good) for each line and P(same label) for each adjacent pair in a chain.

    A label sequence scores the sum of `unary_scores` over its good lines, plus `coupling` for
    each adjacent pair with the same label.
    """
    chain_ids = offsets_to_group_ids(offsets)
    positions = np.arange(len(chain_ids))
    forward = unary_scores + _compute_forward_messages(
        unary_scores, coupling, positions - offsets[chain_ids]
    )
    n_after = offsets[chain_ids + 1] - 1 - positions
    backward = (
        unary_scores
        + _compute_forward_messages(unary_scores[::-1], coupling, n_after[::-1])[::-1]
    )
    left_idx = _has_next(offsets)
    left = forward[left_idx]
    right = backward[left_idx + 1]
    agreement_logits = (
        coupling + np.logaddexp(left + right, 0) - np.logaddexp(left, right)
    )
    return sigmoid(forward + backward - unary_scores), sigmoid(agreement_logits)


def _compute_forward_messages(
    unary_scores: np.ndarray, coupling: float, n_before: np.ndarray
) -> np.ndarray:
    """Return the log-odds that each line is good, given only its `n_before` preceding lines.

    The recursion is computed as a parallel prefix product of 2x2 matrices. Each step doubles the
    range that every product covers, so a chain of a million lines takes 20 steps.
    """
    transition = sigmoid(coupling * np.array([[1, -1], [-1, 1]]))
    products = sigmoid(np.outer(unary_scores, [-1, 1]))[:, :, None] * transition
    stride = 1
    while len(line_idx := np.flatnonzero(n_before >= stride)):
        combined = np.einsum(
            "lij,ljk->lik", products[line_idx - stride], products[line_idx]
        )
        products[line_idx] = combined / combined.sum(axis=(1, 2), keepdims=True)
        stride *= 2
    p_bad, p_good = np.roll(products.sum(axis=1), 1, axis=0).T
    return np.where(n_before > 0, np.log(p_good / p_bad), 0)


def _has_next(offsets: np.ndarray) -> np.ndarray:
    """Return the indices of lines that are not last in their chain."""
    return np.flatnonzero(np.diff(offsets_to_group_ids(offsets)) == 0)
