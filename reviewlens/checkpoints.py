"""Where jobs keep materialised intermediate data.

Jobs cut long lineage with reliable checkpoints and write their outputs under the
cluster's shared checkpoint folder, named by ``spark.checkpoint.dir``.  Data kept
there survives the loss of any executor, unlike a local checkpoint.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    On a cluster it must be configured (``spark.checkpoint.dir``).  Only a session
    running in local mode, where every task shares one machine, gets a new private
    folder when none is set.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    try:
        context = spark.sparkContext
    except Exception:
        context = None  # a remote session has no local SparkContext
    if context is not None and context.getCheckpointDir():
        return context.getCheckpointDir()
    if not root and spark.conf.get("spark.master", "").startswith("local"):
        root = tempfile.mkdtemp(prefix="reviewlens-checkpoints-")
    if not root:
        raise RuntimeError(
            "No checkpoint folder: set spark.checkpoint.dir to a folder shared by the cluster "
            "before running this job"
        )
    if context is not None:
        context.setCheckpointDir(root)
        return context.getCheckpointDir()
    spark.conf.set("spark.checkpoint.dir", root)
    return root


# Folders that this process has named for its own outputs.
_own_folders: set[str] = set()


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path for one run's outputs under the checkpoint folder."""
    path = os.path.join(checkpoint_root(spark), "reviewlens", f"{name}-{uuid.uuid4().hex}")
    _own_folders.add(path)
    return path


def remove_work(spark: SparkSession, path: str) -> None:
    """Delete an intermediate table that nothing reads any more.

    ``path`` must lie in a folder that :func:`work_dir` named in this process.
    """
    if not any(path == own or path.startswith(own + "/") for own in _own_folders):
        raise ValueError(f"not an intermediate table of this run: {path}")
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
