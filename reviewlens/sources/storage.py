"""Where jobs write their reports and intermediate tables.

Jobs never overwrite or delete: each run writes into a fresh folder named after
the job, a timestamp and a random suffix, below a shared root. The root is, in
order, the ``spark.reviewlens.output.dir`` setting, the cluster's checkpoint folder
(``spark.checkpoint.dir``), or, for a local-mode session only, a new folder
under the system temporary directory that also becomes the checkpoint folder.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_KEY = "spark.reviewlens.output.dir"


def _checkpoint_dir(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; a local session without one gets a fresh one."""
    current = _checkpoint_dir(spark)
    if current:
        return current
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="reviewlens-checkpoint-"))
    return spark.sparkContext.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Shared root below which each job run gets its own folder."""
    configured = spark.conf.get(OUTPUT_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    # The session's own checkpoint folder has a new name each time; later sessions look for saved models here.
    shared = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or ensure_checkpoint_dir(spark)
    return shared.rstrip("/") + "/reviewlens-output"


def run_dir(spark: SparkSession, job: str, base: str | None = None) -> str:
    """A new, unused folder for one run of ``job``."""
    root = (base or output_root(spark)).rstrip("/")
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{root}/{job}/{stamp}-{uuid.uuid4().hex[:10]}"
