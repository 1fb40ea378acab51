import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tickerlex.operators import lattice
from tickerlex.operators.segmenter import remove_stopwords, segment

METHODS = ["forward", "backward", "cheapest", "all"]
SINGLE_CHAR_COST = 3


def _enumerate_segmentations(run, costs):
    if not run:
        yield []
    for size in range(1, len(run) + 1):
        if size == 1 or run[:size] in costs:
            yield from (
                [run[:size], *rest]
                for rest in _enumerate_segmentations(run[size:], costs)
            )


def brute_force_segment(run, costs, method):
    """Segment a character run by exhaustive search, following the definition of `method`."""
    if method == "all":
        substrings = (
            run[i:j] for i in range(len(run)) for j in range(i + 1, len(run) + 1)
        )
        return [word for word in substrings if word in costs]
    if run.isascii():
        return [run]
    ranking_keys = {
        "forward": lambda words: [len(word) for word in words],
        "backward": lambda words: [len(word) for word in reversed(words)],
        "cheapest": lambda words: [
            -sum(costs.get(w, SINGLE_CHAR_COST) for w in words),
            *map(len, words),
        ],
    }
    return max(_enumerate_segmentations(run, costs), key=ranking_keys[method])


@settings(deadline=None, max_examples=300, database=None)
@given(
    costs=st.dictionaries(
        st.text("一丁龥", min_size=1, max_size=4), st.integers(0, 5), max_size=12
    ),
    runs=st.lists(
        st.text("一丁龥", min_size=1, max_size=9) | st.sampled_from(["a", "b52"]),
        max_size=5,
    ),
    method=st.sampled_from(METHODS),
)
def test_lattice_matches_brute_force(costs, runs, method):
    entries = pa.table(
        {
            "term": pa.array(costs.keys(), pa.string()),
            "cost": pa.array(costs.values(), pa.int32()),
            "stop": pa.array([False] * len(costs), pa.bool_()),
        }
    )
    text = lattice.Runs(pa.array(runs, pa.string()))
    matches = lattice.find_matches(lattice.build_trie(entries), text)
    words = text.substrings(
        *lattice.select_words(text, matches, method, SINGLE_CHAR_COST)
    )
    assert words.to_pylist() == [
        word for run in runs for word in brute_force_segment(run, costs, method)
    ]
