"""Helpers shared by the jobs: materialising results and naming output folders."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from reviewlens.sources.storage import ensure_checkpoint_dir, run_dir
from reviewlens.sources.tables import Tables


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` into the session's checkpoint folder and return the saved copy.

    Jobs that both write a report and return their result use this, so the
    computation runs once and later readers start from the saved rows.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def file_label(text: str) -> str:
    """A file-name-safe form of a label such as a city or category."""
    return re.sub(r"[^0-9A-Za-z._-]+", "_", text).strip("_") or "empty"


def open_job(spark: SparkSession, data_dir: str, job: str) -> tuple[Tables, str]:
    """The input tables of ``data_dir`` and a fresh output folder for this run of ``job``."""
    return Tables(spark, data_dir), run_dir(spark, job)
