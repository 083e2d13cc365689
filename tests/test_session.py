"""Where jobs write: the shared folder from the session, never a local one on a cluster."""

import pytest

from reelvox.session import job_dir, shared_dir, source_key


class _SparkConf:
    """Like SparkConf.get: a missing key gives the default."""

    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _RuntimeConf:
    """Like spark.conf.get without a default: a missing key is an error."""

    def __init__(self, values):
        self.values = values

    def get(self, key):
        return self.values[key]


class _Context:
    def __init__(self, master, conf):
        self.master = master
        self.applicationId = f"app-{master}-{sorted(conf.items())}"
        self._conf = _SparkConf(conf)
        self.checkpoint = None

    def getConf(self):
        return self._conf

    def getCheckpointDir(self):
        return self.checkpoint

    def setCheckpointDir(self, path):
        self.checkpoint = path


class _Session:
    """A stand-in exposing only what the folder lookup reads."""

    def __init__(self, master, conf):
        self.sparkContext = _Context(master, conf)
        self.conf = _RuntimeConf({})


def test_cluster_uses_the_configured_folder():
    spark = _Session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/ck/"})
    assert shared_dir(spark) == "hdfs:///shared/ck"
    assert job_dir(spark, "jobs", "x").startswith("hdfs:///shared/ck/reelvox/jobs/x")


def test_cluster_without_a_folder_is_an_error():
    with pytest.raises(RuntimeError):
        shared_dir(_Session("yarn", {}))


def test_local_session_gets_one_folder_for_its_lifetime():
    spark = _Session("local[2]", {})
    first = shared_dir(spark)
    assert shared_dir(spark) == first
    assert spark.sparkContext.getCheckpointDir() == first


def test_source_keys_differ_per_input_folder():
    assert source_key("/data/a/sf1") != source_key("/data/b/sf1")
    assert source_key("/data/a/sf1").startswith("sf1-")
