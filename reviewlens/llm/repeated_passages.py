"""Removes passages that an earlier document already has.

Texts are split into lines and these into sentences. Units are compared by a digest of
their normalised text. The first occurrence of each in the corpus, by document id and
place, stays. Others go if they lie in a run of at least 20 repeated words, so a short
sentence that two authors happen to share is left alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.common import saved

#: Words that a run of repeated units needs to be removed, and words that a unit needs to be compared.
#: Shorter units share the lot of their neighbours.
RUN_WORDS, UNIT_WORDS = 20, 5
#: A unit: up to the end of a sentence or line, with the white space behind it.
UNIT = re.compile(r"[^\n.!?]*(?:[.!?]+(?!\s)[^\n.!?]*)*[.!?]*\s*")
SIGNS = re.compile(r"[\W_]+")
DIGIT = re.compile(r"\d")


def spans(text: str | None) -> list[tuple[int, int]]:
    """Start and end of each unit; together they cover the text."""
    return [m.span() for m in UNIT.finditer(text or "") if m.end() > m.start()]


def digests(text: str | None) -> list[tuple[int, bytes]]:
    """Number and digest of each unit that is long enough, compared without case, signs and white space, digits alike."""
    found = []
    for at, (start, end) in enumerate(spans(text)):
        unit = text[start:end]
        if len(unit.split()) >= UNIT_WORDS:
            found.append((at, xxhash.xxh3_128_digest(DIGIT.sub("0", SIGNS.sub("", unit.lower())).encode())))
    return found


def repeated_runs(text: str, repeated: set[int]) -> list[tuple[int, int]]:
    """Start and end of the runs of units whose numbers are in ``repeated``, short units between them included."""
    runs, start, end, n = [], None, 0, 0
    for at, (a, b) in enumerate(spans(text)):
        n_words = len(text[a:b].split())
        if at in repeated:
            start, end, n = (a if start is None else start), b, n + n_words
        elif n_words >= UNIT_WORDS:
            if n >= RUN_WORDS:
                runs.append((start, end))
            start, n = None, 0
    return runs + [(start, end)] * (n >= RUN_WORDS)


def _digests(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in batches:
        yield pd.Series([[{"at": at, "digest": d} for at, d in digests(text)] for text in batch], dtype=object)


def _without(texts: pd.Series, repeated: pd.Series) -> pd.DataFrame:
    rows = []
    for text, numbers in zip(texts, repeated):
        runs = [] if numbers is None or text is None else repeated_runs(text, set(numbers))
        kept, last = [], 0
        for start, end in runs:
            kept.append(text[last:start])
            last = end
        rows.append((text if not runs else "".join([*kept, text[last:]]), [{"start": a, "end": b} for a, b in runs]))
    return pd.DataFrame(rows, columns=["text", "removed"])


def remove_repeated(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut from ``text`` and ``removed``, their offsets in the original text.

    Offsets count code points. Every row is returned, null text as null; a full copy is
    left with an empty text. Rows with equal ids count as one document. A null id comes
    before all others, and such rows are not changed.
    """
    each = F.pandas_udf(_digests, "array<struct<at:int,digest:binary>>")
    without = F.pandas_udf(_without, "text string, removed array<struct<start:int,end:int>>")
    units = saved(docs.select("doc_id", F.explode(each("text")).alias("u")).select("doc_id", "u.*"))
    first = units.groupBy("digest").agg(F.min(F.struct("doc_id", "at")).alias("first"), F.count("*").alias("n")).filter("n > 1")
    later = units.join(first, "digest").filter(~F.struct("doc_id", "at").eqNullSafe(F.col("first")))
    later = saved(later.groupBy("doc_id").agg(F.collect_set("at").alias("repeated")))
    rows = docs.select(F.struct(*docs.columns).alias("doc"), "doc_id").join(later, "doc_id", "left")
    cut = rows.select("doc", without("doc.text", "repeated").alias("cut"))
    own = [F.col("cut.text" if c == "text" else f"doc.`{c}`").alias(c) for c in docs.columns if c != "removed"]
    return cut.select(*own, "cut.removed")


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages that earlier ones have."""
    return remove_repeated(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
