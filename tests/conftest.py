import os
from pathlib import Path

import pytest

from tests import samples
from tickerlex.sources.store import Store


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root, tmp_path_factory) -> str:
    """Return a directory of the sf0.01 tables with the edge-case rows from `samples` appended."""
    return samples.write_tables(
        tmp_path_factory.mktemp("tables"), samples.EDGE_CASE_ROWS, data_root / "sf0.01"
    )


@pytest.fixture
def tables(data_root, tmp_path_factory):
    """Return a factory that writes tables with only the given rows and the sample word lists."""

    def write(**rows_by_table) -> str:
        word_lists = {
            "dict_terms": zip(samples.DICTIONARY),
            "stop_terms": zip(samples.STOP_WORDS),
        }
        output_dir = tmp_path_factory.mktemp("tables")
        return samples.write_tables(
            output_dir,
            word_lists | rows_by_table,
            data_root / "sf0.001",
            keep_base=False,
        )

    return write


@pytest.fixture
def stop_next_commit(monkeypatch):
    """Make the next commit raise InterruptedError just before or after writing its manifest."""
    write_manifest = Store._write_manifest

    def inject_failure(after: bool = False) -> None:
        def interrupt_commit(self, manifest):
            monkeypatch.setattr(Store, "_write_manifest", write_manifest)
            if after:
                write_manifest(self, manifest)
            raise InterruptedError

        monkeypatch.setattr(Store, "_write_manifest", interrupt_commit)

    return inject_failure
