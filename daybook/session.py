"""Session settings and the shared working folder of a run."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession

# Settings every session of this library should carry: adaptive execution (partition
# coalescing and skew-join splitting), UTC session time, a disabled web UI and a
# disk-backed streaming state store.
RECOMMENDED_CONF = {
    "spark.scheduler.mode": "FAIR",  # reports that run side by side share the cores evenly
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Streaming state (receipt ids seen, running store totals) lives in RocksDB on local
    # disk rather than on the JVM heap, so deduplication state can grow past memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "daybook",
                  extra: dict | None = None) -> SparkSession:
    """A local session with the recommended settings, for development and tests."""
    b = SparkSession.builder.master(f"local[{cores}]").appName(app)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for materialised tables and streaming checkpoints.

    This is the session's `spark.checkpoint.dir`, the folder the cluster names for
    reliable checkpoints. A local session may leave it out and then uses its warehouse
    folder; on a cluster that folder could be the driver's own, so the setting is required.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the whole cluster shares")
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_daybook"
        sc.setCheckpointDir(root + "/checkpoints")
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared root for one run of a job; never reused."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_root(spark)}/daybook/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


_made: set[str] = set()


def made_folder(path: str) -> str:
    """Note that this process is about to make a new folder, so that it may remove it later."""
    _made.add(path)
    return path


def remove_made_folder(spark: SparkSession, path: str) -> bool:
    """Remove a folder if this process made it; any other stays, and the answer is False."""
    if path not in _made:
        return False
    fs, p = _hadoop_path(spark, path)
    fs.delete(p, True)
    _made.discard(path)
    return True


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system the session can reach."""
    fs, p = _hadoop_path(spark, path)
    return fs.exists(p)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_path(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isFile()
