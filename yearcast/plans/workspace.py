"""Where jobs write intermediate and output data.

Jobs that write (saved models, written tables, stream checkpoints) place their output in
the shared folder that the cluster names in `spark.checkpoint.dir`, never in a folder
local to one machine, so every executor and a restarted driver see the same files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for this session.

    Raises when none is configured: output on a machine-local folder would not survive
    the loss of that machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the checkpoint root for one run of `purpose`."""
    return f"{checkpoint_root(spark)}/yearcast/{purpose}-{uuid.uuid4().hex}"


def removed(spark: SparkSession, path: str) -> None:
    """Delete a file or folder that this run made itself; one that is gone already is fine."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """A folder as from `fresh_folder` that is deleted at the end of the block."""
    folder = fresh_folder(spark, purpose)
    try:
        yield folder
    finally:
        removed(spark, folder)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point RDD checkpointing (used by iterative MLlib learners) at the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{checkpoint_root(spark)}/yearcast/rdd")
