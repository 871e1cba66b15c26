"""Session set-up and the shared work folder.

Jobs that write files and read them back, streaming checkpoints and lineage
cuts all need a folder that every executor can reach. On a cluster that is the
folder named by ``spark.checkpoint.dir``; without it a cluster job fails with a
clear error. Only a session on a single machine falls back to a folder under
its warehouse directory.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "eventide",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    All event times are epoch milliseconds in UTC, so the session time zone is
    fixed to UTC; adaptive execution is on so that shuffle partition counts and
    skewed joins are re-planned at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _strip_file_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    Uses ``spark.checkpoint.dir``, which a cluster has to set. On a single machine
    without it, a ``_eventide`` folder below the warehouse directory is registered
    as the checkpoint directory, so ``DataFrame.checkpoint()`` works too.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not _one_machine(spark):
        if not root:
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        return root.rstrip("/")
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = _strip_file_scheme(warehouse).rstrip("/") + "/_eventide"
        spark.sparkContext.setCheckpointDir(root)
    return _strip_file_scheme(root).rstrip("/")


def _one_machine(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below :func:`shared_root`, unique to this run; on a cluster the first write creates it."""
    path = f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    if _one_machine(spark) and "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def list_folders(spark: SparkSession, path: str, prefix: str = "") -> list[str]:
    """Names of the sub-folders of ``path`` starting with ``prefix`` (any Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hadoop_path)
                  if st.isDirectory() and st.getPath().getName().startswith(prefix))


def has_file(spark: SparkSession, path: str, name: str) -> bool:
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path, name)
    return bool(target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    A reliable checkpoint survives the loss of the executors that computed it,
    unlike a cache or a local checkpoint.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
