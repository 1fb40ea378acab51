import hashlib
import json
import sys

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tickerlex.llm import bpe, queries

FRAGMENTS = [
    *"'''   \n\tsStrevmld1٣!é\u0301\u00a0\u2003İΣ高",
    *("'ll", "'re", "<|endoftext|>"),
]


def pack_ids(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


def encode_with_reference(reference: Tokenizer, text: str | None) -> list[int]:
    return reference.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def both(request, tokenizer_dir):
    path = str(tokenizer_dir / request.param)
    return bpe.BytePairTokenizer(path), Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def byte_level(tokenizer_dir):
    path = str(tokenizer_dir / "byte_bpe_50k.json")
    return bpe.BytePairTokenizer(path), Tokenizer.from_file(path)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_encode_matches_reference_for_arbitrary_batches(both, texts):
    tokenizer, reference = both
    expected = [pack_ids(encode_with_reference(reference, text)) for text in texts]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == expected


def test_encode_matches_reference_across_unicode_planes(both):
    tokenizer, reference = both
    code_points = [*range(0x3400), *range(0xE000, sys.maxunicode, 97)]
    texts = [f"a{chr(code_point)} {chr(code_point)}1" for code_point in code_points]
    expected = [pack_ids(encode_with_reference(reference, text)) for text in texts]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == expected


def test_rejects_unsupported_tokenizer(tokenizer_dir, tmp_path):
    spec = json.loads((tokenizer_dir / "byte_bpe_50k.json").read_text())
    (tmp_path / "other.json").write_text(
        json.dumps(spec | {"normalizer": {"type": "NFKC"}})
    )
    with pytest.raises(ValueError, match="not a supported"):
        bpe.BytePairTokenizer(str(tmp_path / "other.json"))
