from pathlib import Path
from types import SimpleNamespace

import pytest
from tickerlex.operators.counts import net_counts
from tickerlex.runtime import scratch
from tickerlex.sources.store import Table

COUNTS = Table("counts", "term string, freq bigint", net_counts)
LOG = Table("log", "term string, freq bigint")
BY_TERM = Table("by_term", "term string, freq bigint", net_counts, partition_by="term")


def test_checkpoint_dir_defaults_to_temp_dir_in_local_mode(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    checkpoint_dir = scratch.get_checkpoint_dir(
        SimpleNamespace(conf={}, sparkContext=context)
    )
    assert Path(checkpoint_dir).parent == tmp_path


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
