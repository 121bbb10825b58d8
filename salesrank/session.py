"""Session settings and the shared folder the jobs write to.

Jobs that write files (reports, landed text, typed tables, stream checkpoints) put them
under the folder the cluster names in ``spark.checkpoint.dir``, which every executor can
reach. Only when no such folder is set (a local run or a test) is one created here.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings for a job session; on a cluster, size shuffle partitions to the data
# (about 128-256 MB of shuffle data per partition) and let AQE coalesce and split.
SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Stream de-duplication keeps one key per landed line; RocksDB keeps that state on
    # local disk with checkpointed changelogs instead of executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "salesrank", **conf: str) -> SparkSession:
    """Create or get a session with the job defaults; extra settings override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder of this session: the checkpoint directory.

    Read from the running context first, then from ``spark.checkpoint.dir``; when
    neither is set, a local session gets a private folder, registered as its checkpoint
    folder. On a cluster the setting is required: other machines can't read such a folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local[") and sc.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="salesrank-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing path under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/salesrank/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Filesystem path of a ``file:`` URI, for helpers that list local folders."""
    return path[len("file:"):] if path.startswith("file:") else path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the filesystem it names (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def cut_lineage(df):
    """Reliable checkpoint of a DataFrame into the shared folder (survives lost executors)."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def read_or_empty(spark: SparkSession, path: str, schema: str):
    """A Parquet table written earlier, or no rows if nothing was written yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def ensure_absent(spark: SparkSession, path: str) -> None:
    """Refuse to write into an existing destination."""
    if path_exists(spark, path):
        raise FileExistsError(f"destination already exists: {path}")


__all__ = ["build_session", "shared_dir", "fresh_dir", "path_exists", "ensure_absent", "local_path", "cut_lineage", "read_or_empty"]
