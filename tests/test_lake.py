"""Lake helpers: shared scratch folder rules and lake layout."""

import pytest

from quantlake.sources.lake import Lake, new_run_lake, scratch_root


class _Context:
    def __init__(self, master, checkpoint=None):
        self.master = master
        self._checkpoint = checkpoint

    def getCheckpointDir(self):
        return self._checkpoint

    def setCheckpointDir(self, path):
        self._checkpoint = path


class _Conf:
    def get(self, key, default=None):
        return default


class _Session:
    def __init__(self, master, checkpoint=None):
        self.sparkContext = _Context(master, checkpoint)
        self.conf = _Conf()


def test_cluster_without_shared_folder_is_refused():
    with pytest.raises(RuntimeError):
        scratch_root(_Session("spark://cluster:7077"))


def test_configured_folder_is_used():
    assert scratch_root(_Session("yarn", "hdfs:///shared/ck")) == "hdfs:///shared/ck"


def test_run_lakes_are_fresh_folders_under_the_session_folder(spark):
    a, b = new_run_lake(spark, "x"), new_run_lake(spark, "x")
    assert a.root != b.root and a.root.startswith(scratch_root(spark).rstrip("/"))
    lake = Lake("s3a://bucket/market/")
    assert lake.bars == "s3a://bucket/market/curated/bars_5m"
    assert lake.raw_trades == "s3a://bucket/market/raw/trades"
