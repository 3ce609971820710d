"""Where jobs keep intermediate tables: the cluster's shared checkpoint folder.

Jobs that cut lineage (iterative graph rounds, staged store rewrites, streaming
state) write under ``spark.checkpoint.dir``. On a cluster that folder must be
configured and shared; only a local-mode session without one gets a private
temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up for ``DataFrame.checkpoint()``."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder for this job")
        root = tempfile.mkdtemp(prefix="adtide-checkpoint-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def write_scratch(df, name: str) -> str:
    """Writes ``df`` as a Parquet table in a new folder under the checkpoint folder; returns the path."""
    path = scratch_path(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return path


def materialize(df, name: str):
    """Writes ``df`` as a Parquet table under the checkpoint folder and reads it back.

    Cuts lineage like ``DataFrame.checkpoint()`` but computes the data once:
    an eager checkpoint runs the plan for its count and again for the write.
    """
    return df.sparkSession.read.parquet(write_scratch(df, name))


def remove_scratch(spark: SparkSession, path: str) -> None:
    """Deletes a folder this run created with :func:`write_scratch` once nothing reads it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
