"""Session helpers: the shared storage folder and session settings the jobs rely on."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

_LOCAL_FALLBACK: dict[str, str] = {}


def build_session(app_name: str = "hourcast", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    AQE stays on so shuffle partition counts and skewed joins are re-planned at run time;
    the session time zone is irrelevant to results because every time is ``timestamp_ntz``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs store their tables, models and streaming checkpoints below it so that a lost
    executor or a restarted driver finds them again. On a local master with no setting
    (tests), a private temporary folder is created and registered once per process.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    if "dir" not in _LOCAL_FALLBACK:
        _LOCAL_FALLBACK["dir"] = tempfile.mkdtemp(prefix="hourcast-")
        sc.setCheckpointDir(_LOCAL_FALLBACK["dir"])
    return _LOCAL_FALLBACK["dir"]


def store_dir(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Folder for artifacts derived from the tables in ``data_dir`` (panel, features, models)."""
    key = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:12]
    return "/".join([shared_dir(spark), "hourcast", key, *parts])


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``Dataset.checkpoint`` and MLlib tree checkpoints have a target."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(spark) + "/rdd")
    return sc.getCheckpointDir()
