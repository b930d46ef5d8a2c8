"""Where jobs keep the tables and checkpoints they write.

Jobs run on a cluster write to the shared folder the cluster names in
``spark.checkpoint.dir``; each run takes a fresh sub-folder so runs never
collide.  The setting is read from the session, never guessed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a shared folder for tables and checkpoints"
        )
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/larder-runs/{job}-{uuid.uuid4().hex[:12]}"
