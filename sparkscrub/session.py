"""Session helpers: the shared checkpoint folder and fresh output folders under it."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by ``spark.checkpoint.dir``.

    The setting is applied to the SparkContext if it is not applied yet, so
    ``DataFrame.checkpoint`` writes to the shared folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not conf:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder every executor can reach")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir() or conf


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder for one job's output, beside the checkpoints."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/sparkscrub-{name}-{uuid.uuid4().hex[:12]}"
