"""Where jobs keep intermediate files: the checkpoint folder rules."""

from __future__ import annotations

import os

import pytest

from ordersmith.session import checkpoint_root


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master, folder=None):
        self.master, self.folder = master, folder

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = folder


class _Session:
    def __init__(self, context, conf=None):
        self._context, self.conf = context, _Conf(conf or {})

    @property
    def sparkContext(self):
        if self._context is None:
            raise RuntimeError("no local context")
        return self._context


def test_cluster_without_setting_is_refused():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(_Session(_Context("yarn")))


def test_local_mode_without_setting_gets_a_fresh_folder():
    session = _Session(_Context("local[4]"))
    root = checkpoint_root(session)
    assert os.path.isdir(root) and session.sparkContext.getCheckpointDir() == root


def test_setting_is_used_as_given():
    session = _Session(_Context("yarn"), {"spark.checkpoint.dir": "hdfs:///shared/ckpt/"})
    assert checkpoint_root(session) == "hdfs:///shared/ckpt"
    assert session.sparkContext.getCheckpointDir() == "hdfs:///shared/ckpt/"


def test_session_without_context_uses_the_setting():
    assert checkpoint_root(_Session(None, {"spark.checkpoint.dir": "s3://b/ckpt"})) == "s3://b/ckpt"
    with pytest.raises(RuntimeError):
        checkpoint_root(_Session(None))
