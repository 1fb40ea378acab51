import itertools
import zlib

import numpy as np
import pytest
from tickerlex.llm import queries
from tickerlex.llm.quality import forward_backward


@pytest.mark.parametrize("coupling", [-0.7, 0.0, 2.5])
def test_forward_backward_matches_enumeration(coupling):
    logits = np.random.default_rng(0).normal(0, 2, 11)
    offsets = np.array([0, 1, 1, 7, 11])
    marginals, agreement_probs = [], []
    for chain in filter(len, np.split(logits, offsets[1:-1])):
        labellings = np.array(list(itertools.product([0, 1], repeat=len(chain))))
        agreements = labellings[:, 1:] == labellings[:, :-1]
        weights = np.exp(labellings @ chain + coupling * agreements.sum(axis=1))
        marginals += list(weights @ labellings / weights.sum())
        agreement_probs += list(weights @ agreements / weights.sum())
    result = forward_backward(logits, coupling, offsets)
    assert result[0] == pytest.approx(marginals) and result[1] == pytest.approx(
        agreement_probs
    )


def test_forward_backward_is_stable_on_long_chain_with_extreme_logits():
    logits = np.tile([900.0, -900.0], 500_000)
    marginals, _ = forward_backward(logits, 5.0, np.array([0, len(logits)]))
    assert np.array_equal(marginals.round(9), logits > 0)
