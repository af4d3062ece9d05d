"""Session settings and the shared work folder used to cut lineage and stage writes."""

from __future__ import annotations

import tempfile
import threading
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
#: While this is true, Spark deletes a query's shuffle files as soon as the query ends.
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BROADCAST_KEY = "spark.sql.autoBroadcastJoinThreshold"
SMALL_TABLE = "1MB"


def build_session(app_name: str = "shelfwise", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session configured for these jobs: UTC clock, AQE on, no web UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged tables.

    It is the cluster's ``spark.checkpoint.dir``. Only a local session without that
    setting gets a fresh private folder, which is then registered as the setting.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get(CHECKPOINT_KEY, None) or spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; point it at a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="shelfwise-")
    spark.conf.set(CHECKPOINT_KEY, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder name under the work root for one run of a job."""
    root = work_root(spark)
    return f"{root}/{label}-{uuid.uuid4().hex[:12]}"


_scopes = threading.local()


@contextmanager
def _setting(spark: SparkSession, key: str, value: str):
    """``key`` has another value inside the block."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def small_broadcasts(spark: SparkSession):
    """Inside the block, Spark itself chooses to broadcast only tables of at most :data:`SMALL_TABLE`.

    Every broadcast passes through the driver and is held by every executor, and a long job has
    dozens of joins. Use it around jobs that join many tables which grow with the shop.
    """
    return _setting(spark, BROADCAST_KEY, SMALL_TABLE)


def stage(df, label: str):
    """Write ``df`` under the shared work root and read it back, cutting its lineage.

    Staged data lives in the cluster's checkpoint folder, so it survives the loss of any
    executor, and Parquet statistics let adaptive execution size later joins. The shuffle
    files behind it are not needed any more and are deleted at once. Inside
    :func:`staging_scope` the folder is removed when the scope ends.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    with _setting(spark, SHUFFLE_CLEANUP_KEY, "true"):
        df.write.parquet(path)
    for scope in getattr(_scopes, "stack", [])[-1:]:
        scope.append(path)
    return spark.read.parquet(path)


def file_system(spark: SparkSession, path: str) -> tuple:
    """The file system that holds ``path``, and ``path`` as it takes it."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def _delete(spark, path: str) -> None:
    fs, path = file_system(spark, path)
    fs.delete(path, True)


@contextmanager
def staging_scope(spark):
    """Remove every folder that :func:`stage` writes inside the block when it ends.

    Use it around work whose results are written elsewhere before the block ends.
    """
    stack = getattr(_scopes, "stack", None)
    if stack is None:
        stack = _scopes.stack = []
    paths: list[str] = []
    stack.append(paths)
    try:
        yield paths
    finally:
        stack.pop()
        for path in paths:
            _delete(spark, path)


def drop_staged(df) -> None:
    """Delete the folder behind a DataFrame returned by :func:`stage` in this run.

    Only a plain read of one staged folder qualifies; anything else is left alone.
    """
    paths = df.inputFiles()
    folders = {p.rsplit("/", 1)[0] for p in paths}
    if len(folders) != 1:
        return
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(paths[0]).getParent()
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(folder, True)
