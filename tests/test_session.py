from types import SimpleNamespace

import pytest

from eventide.session import shared_root


def session(master, folder):
    return SimpleNamespace(conf=SimpleNamespace(get=lambda name, default=None: folder),
                           sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None))


def test_cluster_needs_a_shared_folder():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_root(session("spark://host:7077", None))


def test_cluster_folder_keeps_its_scheme():
    assert shared_root(session("yarn", "file:///mnt/shared/")) == "file:///mnt/shared"
    assert shared_root(session("local[2]", "file:/mnt/shared")) == "/mnt/shared"
