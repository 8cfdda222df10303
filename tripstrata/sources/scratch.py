"""Scratch directories accessible to all executors."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession

from tripstrata.sources.storage import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, or else the context's checkpoint folder.

    A session on one machine that names neither gets a temporary folder, which is removed when the process
    ends. On a cluster that would scatter data over the executors' disks, so there the setting is required.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="tripstrata-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


class ScratchFolder(Folder):
    """A unique directory under the scratch root, deleted on exit when used as a context manager."""

    def __init__(self, spark: SparkSession, prefix: str):
        super().__init__(spark, new_scratch_path(spark, prefix))

    def __enter__(self) -> ScratchFolder:
        return self

    def __exit__(self, *_: object) -> None:
        self.discard()

    def discard(self) -> None:
        """Delete the directory. Call this only after all reads from it have finished."""
        self._fs.delete(self._hadoop_path(self.path), True)
