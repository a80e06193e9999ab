"""Tables that are kept up to date by replacing them as a whole.

Each version is a new folder. It counts only once its main data is completely written, which is
when Spark adds its success marker, so a job that stops halfway leaves the version before in place.
Nothing is overwritten or deleted. One job at a time may write to a table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def complete_versions(spark: SparkSession, table: str, part: str) -> list[str]:
    """The folders of the table's versions whose ``part`` is completely written, oldest first."""
    jvm = spark._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{table}/v*/{part}/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    return sorted((str(f.getPath().getParent().getParent().toString()) for f in found), key=lambda p: p.rsplit("/", 1)[-1])


def new_version(table: str, before: list[str]) -> str:
    """An unused folder for the version that follows ``before``."""
    number = int(before[-1].rsplit("/", 1)[-1][1:9]) + 1 if before else 0
    return f"{table}/v{number:08d}-{uuid.uuid4().hex[:10]}"
