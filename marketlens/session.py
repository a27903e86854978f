"""Where jobs keep files that every executor must see."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Root folder for working files shared by the whole cluster.

    The cluster names it in ``spark.checkpoint.dir``; that setting is always preferred.  Only
    when it is unset and Spark runs in local mode (tests, a laptop) is a fresh temporary folder
    taken and registered as the checkpoint folder.  On a cluster without the setting this
    raises, because a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="marketlens-")
    sc.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return local


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared root; never reused."""
    return f"{shared_dir(spark)}/marketlens/{job}-{uuid.uuid4().hex[:12]}"
