"""Helpers shared by the training-data operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.sources.storage import ensure_checkpoint_dir

#: A word is a run of anything but the six ASCII white-space characters.
NOT_WORD = r"[\x20\x09-\x0D]+"


def saved(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet into the shared checkpoint folder and read it back.

    Later steps start from the files, so they neither repeat the work nor depend
    on executors that may be gone. The planner knows the size of the files.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/saved-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def words(text: Column) -> Column:
    """The words of ``text`` in order; none for null or blank text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), NOT_WORD), "")
