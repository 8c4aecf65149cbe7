"""Spark session settings and shared storage locations."""

from __future__ import annotations

import atexit
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution (runtime
# coalescing, skew-join splitting, broadcast only below the size threshold).
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Lineage cuts are reliable checkpoints; compress what they write.
    "spark.checkpoint.compress": "true",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "zonewarden") -> SparkSession:
    """Create or reuse a session with :data:`BASE_CONF` applied."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in BASE_CONF.items():
        b = b.config(k, v)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = b.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        v = spark.conf.get(key, None)
    except Exception:
        v = None
    if v:
        return v
    try:
        return spark.sparkContext.getConf().get(key, None)
    except Exception:
        return None


# The folder of local sessions that have no ``spark.checkpoint.dir``, once one is needed.
_local_root: str | None = None


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, snapshots and stream progress.

    Read from ``spark.checkpoint.dir``.  Only local-mode sessions without that
    setting get a fresh temporary folder, the same one until the process ends.
    """
    global _local_root
    root = _conf(spark, "spark.checkpoint.dir")
    if root:
        return root.rstrip("/")
    master = _conf(spark, "spark.master") or ""
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    if _local_root is None:
        _local_root = tempfile.mkdtemp(prefix="zonewarden-")
    return _local_root


def join_path(*parts: str) -> str:
    """Join path parts, keeping URI schemes such as ``s3a://`` intact."""
    head, *rest = parts
    return "/".join([head.rstrip("/")] + [p.strip("/") for p in rest])


def is_local_path(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def ensure_dir(path: str) -> None:
    if is_local_path(path):
        os.makedirs(path.replace("file://", ""), exist_ok=True)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write under :func:`checkpoint_root`."""
    root = checkpoint_root(spark)
    try:
        sc = spark.sparkContext
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(join_path(root, "lineage"))
    except Exception:
        pass
    return root


# Spark removes the shuffle files of a query at its end if this is set, not only once its plan is garbage-collected.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Folders of intermediate results that this process wrote, for removal when it ends.
_written: list[tuple[SparkSession, str]] = []


def _remove_written() -> None:
    """Remove the intermediate results of sessions that still run when the process ends."""
    for spark, path in _written:
        try:
            target = spark._jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)
        except Exception:  # the session has ended, or its storage is gone
            break
    _written.clear()


atexit.register(_remove_written)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and return it read back.

    Used where a multi-step plan reuses one intermediate result several times: the result is computed once, its
    lineage is cut (so plan analysis stays small and a lost executor reads the table again instead of the sources),
    and later steps read only the columns they use.  The files go when the process ends.  What was shuffled for the result
    goes at once, so that a plan of many steps needs disk for one step at a time.
    """
    spark = df.sparkSession
    path = join_path(checkpoint_root(spark), "tables", uuid.uuid4().hex)
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)
    _written.append((spark, path))
    return spark.read.schema(df.schema).parquet(path)
