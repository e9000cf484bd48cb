"""Where jobs put their intermediate tables."""

from types import SimpleNamespace

import pytest

from tarmac.session import checkpoint_root


def _session(master, checkpoint_dir=None):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None)
    conf = SimpleNamespace(get=lambda key, default=None: checkpoint_dir if key == "spark.checkpoint.dir" else default)
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_configured_folder_is_used_as_given():
    assert checkpoint_root(_session("yarn", "hdfs://shared/checkpoints/")) == "hdfs://shared/checkpoints"


def test_cluster_session_without_a_shared_folder_is_refused():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(_session("yarn"))


def test_local_session_without_a_folder_gets_a_fresh_one():
    first = checkpoint_root(_session("local[2]"))
    second = checkpoint_root(_session("local[2]"))
    assert first != second


def test_real_session_uses_its_setting(spark):
    assert checkpoint_root(spark) == spark.conf.get("spark.checkpoint.dir").rstrip("/")
