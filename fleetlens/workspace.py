"""Where jobs write their tables, checkpoints and streaming state.

Jobs write under the shared folder the session names: the
``spark.fleetlens.outputDir`` setting, else ``spark.checkpoint.dir``, else
the directory given to ``SparkContext.setCheckpointDir``. Written tables
and checkpoints there survive the loss of any executor. Only a session in
local mode (one machine) without any of these gets a fresh temporary
folder; on a cluster a missing setting is an error. Tables that a job keeps
have one folder per source and are replaced by the next run; checkpoints and
intermediate results get a fresh folder each run.
"""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid

from pyspark.sql import SparkSession

OUTPUT_CONF = "spark.fleetlens.outputDir"


def storage_root(spark: SparkSession) -> str:
    """The shared folder for written tables."""
    for key in (OUTPUT_CONF, "spark.checkpoint.dir"):
        value = spark.conf.get(key, None)
        if value:
            return value.rstrip("/")
    sc = spark.sparkContext
    checkpoint = sc.getCheckpointDir()
    if checkpoint:
        return checkpoint.rstrip("/")
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="fleetlens-")
        spark.conf.set(OUTPUT_CONF, folder)
        return folder
    raise ValueError(
        "No shared output folder: set spark.checkpoint.dir (or spark.fleetlens.outputDir) "
        "to a folder every executor can reach."
    )


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable, under the shared folder when none is set."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{storage_root(spark)}/checkpoints")


def table_dir(spark: SparkSession, name: str, source: str) -> str:
    """The lasting folder of table ``name`` made from the data at ``source``: each run replaces the last one's rows."""
    return f"{storage_root(spark)}/fleetlens/tables/{name}/{hashlib.sha256(source.encode()).hexdigest()[:16]}"


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{storage_root(spark)}/fleetlens/{job}/{stamp}-{uuid.uuid4().hex[:8]}"
