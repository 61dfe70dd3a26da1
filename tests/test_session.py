"""Where jobs put their output: the shared folder named by the session."""

from __future__ import annotations

from searchlens.session import new_output_path, shared_dir


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, folder=None):
        self.folder = folder

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = folder


class _Session:
    """A stand-in for a SparkSession: only the settings the helpers read."""

    def __init__(self, conf, context_dir=None):
        self.conf = _Conf(conf)
        self.sparkContext = _Context(context_dir)


def test_uses_the_checkpoint_setting():
    session = _Session({"spark.checkpoint.dir": "hdfs://nn/shared/ck/"})
    assert shared_dir(session) == "hdfs://nn/shared/ck"
    assert session.sparkContext.getCheckpointDir() == "hdfs://nn/shared/ck/"


def test_falls_back_to_the_warehouse_folder():
    session = _Session({"spark.sql.warehouse.dir": "s3a://bucket/warehouse"})
    assert shared_dir(session) == "s3a://bucket/warehouse/searchlens-work"
    assert session.sparkContext.getCheckpointDir() == "s3a://bucket/warehouse/searchlens-work"


def test_output_paths_are_fresh():
    session = _Session({"spark.checkpoint.dir": "/shared"})
    first, second = new_output_path(session, "job"), new_output_path(session, "job")
    assert first != second and first.startswith("/shared/searchlens/job/")
