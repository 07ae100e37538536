"""Where jobs keep their intermediate and published output."""

from __future__ import annotations

import pytest

from quayside.session import new_work_dir, shared_root


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master, checkpoint_dir=None):
        self.master, self.checkpoint_dir = master, checkpoint_dir

    def getCheckpointDir(self):
        return self.checkpoint_dir

    def setCheckpointDir(self, path):
        self.checkpoint_dir = path


class _Session:
    """A stand-in exposing only what the folder logic reads."""

    def __init__(self, master, conf=None, checkpoint_dir=None):
        self.conf = _Conf(conf or {})
        self.sparkContext = _Context(master, checkpoint_dir)


def test_cluster_session_uses_the_configured_shared_folder():
    spark = _Session("yarn", {"spark.checkpoint.dir": "hdfs://lake/checkpoints/"})
    assert shared_root(spark) == "hdfs://lake/checkpoints"
    assert new_work_dir(spark, "daily").startswith("hdfs://lake/checkpoints/quayside-work/daily-")


def test_cluster_session_without_a_shared_folder_is_refused():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(_Session("k8s://cluster"))


def test_local_session_gets_a_private_folder_and_keeps_it():
    spark = _Session("local[2]")
    root = shared_root(spark)
    assert spark.sparkContext.getCheckpointDir().startswith(root)
    assert shared_root(spark) == spark.sparkContext.getCheckpointDir().rstrip("/")
