"""Session-level helpers shared by the jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Event times carry no zone and are read as UTC; parsing and calendar
    features follow the session zone, so jobs pin it."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Reliable checkpoints, stream checkpoints and scratch tables all live under
    it, so lost executors never lose state. The setting is read from the
    session. Only a local-mode session without one (a laptop or a test) gets a
    fresh temporary folder; on a cluster the setting is required."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="trafficpulse-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of ``name``."""
    return f"{checkpoint_root(spark)}/trafficpulse/{name}/{uuid.uuid4().hex}"
