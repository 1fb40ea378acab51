import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def corpus_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def corpus(corpus_dir) -> dict[int, str]:
    """Return the texts of the sf0.01 `documents` table, keyed by document id."""
    table = pq.read_table(f"{corpus_dir}/documents.parquet").to_pydict()
    return dict(zip(table["doc_id"], table["text"]))
