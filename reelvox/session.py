"""Session construction and shared working folders.

Jobs that write files (reports, ingest tables, stream checkpoints, fitted models)
write below one shared folder: the one the cluster names in ``spark.checkpoint.dir``.
On a cluster that folder must live on shared storage, so it is read from the
session.  Only a local session without such a setting (a laptop or a test run)
gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "reelvox", extra: dict | None = None) -> SparkSession:
    """A session with adaptive execution on, UTC time and the web UI off."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _configured_dir(spark: SparkSession) -> str | None:
    conf_dir = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if conf_dir:
        return conf_dir
    try:
        conf_dir = spark.conf.get(CHECKPOINT_CONF)
    except Exception:
        conf_dir = None
    if conf_dir:
        return conf_dir
    return spark.sparkContext.getCheckpointDir()


# The folder chosen for a local session without a configured one, per application.
_LOCAL_DIRS: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for job output, from ``spark.checkpoint.dir``.

    A local session without the setting gets a new folder under the system
    temporary directory, which is then also used as its checkpoint folder.
    A cluster session without the setting is an error: executors on other
    hosts could not see a machine-local folder.
    """
    app = spark.sparkContext.applicationId
    if app in _LOCAL_DIRS:
        return _LOCAL_DIRS[app]
    base = _configured_dir(spark)
    if base:
        return base.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder on shared storage")
    base = tempfile.mkdtemp(prefix="reelvox-")
    spark.sparkContext.setCheckpointDir(base)
    _LOCAL_DIRS[app] = base
    return base


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A stable folder for one job's output below the shared folder.

    Reruns use the same folder, so jobs that overwrite their output give the
    same files on every run.
    """
    return os.path.join(shared_dir(spark), "reelvox", *parts)


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unused folder below the shared folder (for one run's scratch output)."""
    return job_dir(spark, *parts, uuid.uuid4().hex)


def source_key(tables_dir: str) -> str:
    """A short, stable folder name for one input folder, so outputs of different inputs never mix."""
    import hashlib

    name = os.path.basename(os.path.normpath(tables_dir)) or "root"
    digest = hashlib.sha1(os.path.abspath(tables_dir).encode("utf-8")).hexdigest()[:10]
    return f"{name}-{digest}"


def shuffle_partitions(spark: SparkSession) -> int:
    """How many partitions a shuffle has; the default parallelism where the setting is not a number."""
    try:
        return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    except (TypeError, ValueError):
        return spark.sparkContext.defaultParallelism
