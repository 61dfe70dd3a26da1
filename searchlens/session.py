"""Session helpers: a configured SparkSession and the shared work folder.

Jobs that write tables, checkpoints or streaming state put them under the
folder the cluster names in ``spark.checkpoint.dir``.  That folder must be on
shared storage (HDFS, S3, ...) so that a lost executor or a restarted driver
still finds the files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "searchlens",
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    Adaptive execution re-plans joins and coalesces shuffle partitions at run
    time; skew-join splitting handles hot keys such as robot accounts.  The
    session time zone is pinned to UTC so that date functions on zone-less
    timestamps never shift.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        # Iterative jobs checkpoint every round; remove rounds nothing refers to any more.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Streaming state (distinct users per URL, open sessions, hourly
        # counts) can outgrow executor memory; RocksDB keeps it on local
        # disk and checkpoints it incrementally.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        # Merge a user's rows into sessions inside each input partition before
        # the shuffle, so a robot account's rows do not all travel to one task.
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if checkpoint_dir:
        conf["spark.checkpoint.dir"] = checkpoint_dir
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not _context_checkpoint_dir(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def _context_checkpoint_dir(spark: SparkSession) -> str | None:
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for job output and checkpoints.

    It is ``spark.checkpoint.dir`` when set (the usual cluster setting);
    otherwise a ``searchlens-work`` folder inside the session's warehouse
    folder, which clusters also keep on shared storage.  The Spark context's
    checkpoint folder is pointed at it when it has none, so
    ``DataFrame.checkpoint`` works.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or _context_checkpoint_dir(spark)
    if not folder:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        folder = f"{warehouse.rstrip('/')}/searchlens-work"
    if not _context_checkpoint_dir(spark):
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_output_path(spark: SparkSession, name: str) -> str:
    """A fresh, never-used location under the shared folder for one job run."""
    return f"{shared_dir(spark)}/searchlens/{name}/{uuid.uuid4().hex}"
