import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tickerlex.llm import queries
from tickerlex.llm.block_max import Shard, build_shard, compute_term_frequencies
from tickerlex.llm.bm25_search import build_index, search


def terms(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def brute_force_search(rows, query_rows, k: int) -> list[tuple]:
    docs = [
        (doc_id, Counter(terms(text))) for doc_id, text in rows if doc_id is not None
    ]
    doc_freqs = Counter(term for _, counts in docs for term in counts)
    idf = {
        term: math.log(1 + (len(docs) - n + 0.5) / (n + 0.5))
        for term, n in doc_freqs.items()
    }
    mean_length = sum(counts.total() for _, counts in docs) / len(docs)
    result = []
    for query_id, text in sorted(query_rows):
        query_terms, scored = set(terms(text)), []
        for doc_id, counts in docs:
            length_norm = 1.2 * (0.25 + 0.75 * counts.total() / mean_length)
            term_scores = [
                idf[t] * counts[t] * 2.2 / (counts[t] + length_norm)
                for t in query_terms & set(counts)
            ]
            scored += (
                [(-round(math.fsum(term_scores), 8), doc_id)] if term_scores else []
            )
        top_hits = enumerate(sorted(scored)[:k], 1)
        result += [
            (query_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in top_hits
        ]
    return result


def assert_same_hits(result, expected) -> None:
    actual = sorted(map(tuple, result.collect()))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], abs=2e-8
    )


def generate_zipf_texts(count: int, max_words: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    vocabulary, weights = zip(*((f"w{n}", 1 / n) for n in range(1, 500)))
    lengths = [rng.randint(1, max_words) for _ in range(count)]
    return [" ".join(rng.choices(vocabulary, weights, k=length)) for length in lengths]


def test_top_k_prunes_most_matching_documents():
    postings = compute_term_frequencies(pa.array(generate_zipf_texts(5000, 60, seed=3)))
    shard = Shard(
        build_shard([(np.arange(5000), *postings)]).to_struct_array()[0], 30, 1.2, 0.75
    )
    _, query_terms, _ = compute_term_frequencies(pa.array(["w1 w2 w3 w200 w300"]))
    ids, _ = shard.top_k(
        shard.find_lists(query_terms), np.array([0.1, 0.3, 0.5, 4.0, 4.0]), 10
    )
    assert len(ids) == 10 and shard.n_scored < 100


def test_thresholds_from_earlier_shards_reduce_scoring_without_losing_hits():
    postings = compute_term_frequencies(pa.array(generate_zipf_texts(5000, 60, seed=3)))
    shard = Shard(
        build_shard([(np.arange(5000), *postings)]).to_struct_array()[0], 30, 1.2, 0.75
    )
    query_ids, query_terms, _ = compute_term_frequencies(
        pa.array(generate_zipf_texts(200, 60, seed=4))
    )
    vocabulary, term_indices = np.unique(query_terms, return_inverse=True)
    batch = [term_indices[query_ids == query_id] for query_id in range(200)]
    search_args = shard.find_lists(vocabulary), np.ones(len(vocabulary)), batch
    baseline = list(shard.search(*search_args, [0.0] * 200, 10))
    baseline_n_scored, shard.n_scored = shard.n_scored, 0
    thresholded = list(
        shard.search(*search_args, [scores[1] for _, scores in baseline], 10)
    )
    for (ids, scores), (actual_ids, _) in zip(baseline, thresholded, strict=True):
        assert actual_ids.tolist() == ids[scores >= scores[1]].tolist()
    assert shard.n_scored < baseline_n_scored
