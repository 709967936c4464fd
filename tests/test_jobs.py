"""Table-writing jobs: reruns change nothing, merges equal whole-table
cleaning, evolved tables stay readable with the old schema."""

import os

import pytest
from encore.session import checkpoint_root
from encore.sources.store import read_table, table_path
from tests.conftest import data_folder


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_a_missing_column_is_refused(spark, tmp_path):
    read_table(spark, data_folder("sf0.001"), "invoice").drop("total").write.parquet(table_path(str(tmp_path), "invoice"))
    with pytest.raises(ValueError, match="total"):
        read_table(spark, str(tmp_path), "invoice")


def test_checkpoint_folder(monkeypatch):
    class Context:
        def __init__(self, master, folder=None):
            self.master, self.folder = master, folder

        def getCheckpointDir(self):
            return self.folder

        def setCheckpointDir(self, folder):
            self.folder = folder

    class Session:
        def __init__(self, context, conf=None):
            self.sparkContext, self.settings, self.conf = context, conf or {}, self

        def get(self, key, default=None):
            return self.settings.get(key, default)

        def set(self, key, value):
            self.settings[key] = value

    assert checkpoint_root(Session(Context("spark://host", "/shared/own"))) == "/shared/own"
    assert checkpoint_root(Session(Context("yarn"), {"spark.checkpoint.dir": "/shared/set"})) == "/shared/set"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(Session(Context("local-cluster[2,1,1024]")))
    assert checkpoint_root(Session(Context("local[4]")))
