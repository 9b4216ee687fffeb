"""Where jobs keep checkpoints, sink folders and cut lineage.

Everything lives under the folder the cluster names in
``spark.checkpoint.dir``, which must be shared storage on a real cluster.
Only a local-mode session without that setting gets a private temporary
folder, as in tests.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder for this session's checkpoints and sink tables."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="clickwatch-")
        spark.sparkContext.setCheckpointDir(root)
        return root
    raise RuntimeError("set spark.checkpoint.dir to a shared folder before running clickwatch jobs")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path under the work root (not yet created)."""
    return f"{work_root(spark)}/clickwatch/{purpose}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{work_root(spark)}/clickwatch/rdd-checkpoints")


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller created itself earlier in this run."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Queries started inside delete their shuffle files as soon as they end.

    Otherwise those files stay until the driver happens to collect its garbage,
    so a job of many steps holds the shuffles of all of them on disk at once.
    """
    clean_up = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(clean_up, "false")
    spark.conf.set(clean_up, "true")
    try:
        yield
    finally:
        spark.conf.set(clean_up, before)
