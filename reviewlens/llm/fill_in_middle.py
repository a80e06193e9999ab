"""Turns texts into fill-in-the-middle examples.

A text is cut at two random places between words. Its three parts are written with the
middle last, so that a model learns to fill a gap from what stands on both sides.

To find a cut, texts are split into chunks at places that a rolling hash of the content
sets, so a passage that many documents share gives the same chunks in each. A chunk is
summed up once per worker: its characters, its words, and how it begins and ends.
Adding up these summaries tells in which chunk a cut lies, and only that one is read again.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKER = "<[PSM]>"
#: Shortest and longest chunk in bytes; the hash ends one after 512 on average.
LEAST, MOST = 64, 4096
HASH_BITS = 9
#: A random number for each byte. The hash adds up those of the last 16 bytes, each shifted by its distance.
OF_BYTE = np.random.default_rng(0).integers(0, 2**32, 256, np.uint32)
#: Bytes of chunks whose summaries a worker remembers before it starts afresh.
REMEMBERED = 32_000_000


def chunks(data: bytes) -> Iterator[bytes]:
    """Splits UTF-8 text where its content says so, never inside a character."""
    b = np.frombuffer(data, np.uint8)
    h = OF_BYTE[b]
    for width in (1, 2, 4, 8):
        h[width:] = h[width:] + (h[:-width] << np.uint32(2 * width))
    ends = np.flatnonzero((h[:-1] >> np.uint32(32 - HASH_BITS) == 0) & (b[1:] & 0xC0 != 0x80)) + 1
    ends, start = ends.tolist(), 0
    while start < len(data):
        i = bisect_left(ends, start + LEAST)
        end = min(ends[i] if i < len(ends) else len(data), start + MOST)
        while end < len(data) and data[end] & 0xC0 == 0x80:
            end -= 1
        yield data[start:end]
        start = end


def word_bytes(chunk: bytes) -> np.ndarray:
    """Which bytes belong to words: all but ASCII white space."""
    b = np.frombuffer(chunk, np.uint8)
    return (b != 0x20) & ((b < 0x09) | (b > 0x0D))


class Summaries(dict):
    """By chunk: its characters, the words that end before its last byte, and whether it begins and ends in a word."""

    size = 0

    def __missing__(self, chunk: bytes) -> tuple[int, int, bool, bool]:
        if self.size > REMEMBERED:
            self.clear()
            self.size = 0
        word = word_bytes(chunk)
        characters = int(np.count_nonzero(np.frombuffer(chunk, np.uint8) & 0xC0 != 0x80))
        self[chunk] = found = (characters, int(np.count_nonzero(word[:-1] & ~word[1:])), bool(word[0]), bool(word[-1]))
        self.size += len(chunk)
        return found


class Units:
    """The units of a text: words, each with the white space before it, and white space at the end."""

    def __init__(self, data: bytes, known: Summaries) -> None:
        self.chunks = list(chunks(data))
        found = [known[c] for c in self.chunks]
        # A word that fills a chunk to its end is over if the next one begins with white space.
        self.over = [False, *(a[3] and not b[2] for a, b in zip(found, found[1:]))]
        self.ended = list(accumulate(s[1] + over for s, over in zip(found, self.over)))
        self.characters = [0, *accumulate(s[0] for s in found)]
        self.n = self.ended[-1] + 1 if found else 0

    def end(self, unit: int) -> int:
        """How many characters the first ``unit`` units have."""
        if unit in (0, self.n):
            return self.characters[-1] if unit else 0
        i = bisect_left(self.ended, unit)
        inside = unit - (self.ended[i - 1] if i else 0) - self.over[i]
        if not inside:
            return self.characters[i]
        word = word_bytes(self.chunks[i])
        at = int(np.flatnonzero(word[:-1] & ~word[1:])[inside - 1]) + 1
        return self.characters[i] + int(np.count_nonzero(np.frombuffer(self.chunks[i], np.uint8)[:at] & 0xC0 != 0x80))


def cuts(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    """A text's units, and the characters before each of the two cuts that two random numbers choose."""
    known = Summaries()
    for batch in batches:
        rows = []
        for data, x, y in zip(*batch):
            units = Units(data, known)
            rows.append((units.n, *(units.end(i) for i in sorted((x % (units.n + 1), y % (units.n + 1))))))
        yield pd.DataFrame(rows, columns=["n", "first", "second"])


def draws(doc_id: Column, seed: int) -> list[Column]:
    """Four random numbers below 2**32 that depend on the id and the seed only."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def rearranged(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first: int = 80) -> DataFrame:
    """``docs`` with an example made from each ``text`` in column ``example`` and how it was made.

    ``form`` is ``plain`` (the text as it is), ``psm`` (prefix, suffix, middle) or ``spm``
    (suffix, prefix, middle). ``percent`` of the documents are rearranged, and
    ``suffix_first`` percent of these as ``spm``. ``n`` counts the text's units;
    ``prefix_chars`` and ``middle_chars`` are null for plain texts. Null text counts as
    empty. Empty texts, and those that hold one of the markers, stay plain. Equal ids
    get equal draws, and so does a missing id. Columns of these names are replaced.
    """
    first, second, any_form, order = draws(F.col("doc_id"), seed)
    text = F.coalesce("text", F.lit(""))
    found = docs.withColumn("_cut", F.pandas_udf(cuts, "n long, first long, second long")(text.cast("binary"), first, second))
    plain = (text == "") | text.rlike(MARKER) | (any_form % 100 >= percent)
    form = F.when(plain, "plain").when(order % 100 < suffix_first, "spm").otherwise("psm")
    a, b = F.col("_cut.first").cast("int"), F.col("_cut.second").cast("int")
    prefix = F.concat(F.lit(PREFIX), F.left(text, a))
    suffix = F.concat(F.lit(SUFFIX), F.substr(text, b + 1))
    middle = F.concat(F.lit(MIDDLE), F.substr(text, a + 1, b - a))
    example = F.when(form == "plain", text).when(form == "psm", F.concat(prefix, suffix, middle)).otherwise(F.concat(suffix, prefix, middle))
    return found.withColumns(
        {
            "n": F.col("_cut.n"),
            "form": form,
            "prefix_chars": F.when(~plain, F.col("_cut.first")),
            "middle_chars": F.when(~plain, F.col("_cut.second") - F.col("_cut.first")),
            "example": example,
        }
    ).drop("_cut")


def restored(form: Column, example: Column) -> Column:
    """The text that ``example`` was made from."""
    parts = F.split(example, MARKER, -1)
    ahead = F.when(form == "psm", F.get(parts, F.lit(1))).otherwise(F.get(parts, F.lit(2)))
    behind = F.when(form == "psm", F.get(parts, F.lit(2))).otherwise(F.get(parts, F.lit(1)))
    return F.when(form == "plain", example).otherwise(F.concat(ahead, F.get(parts, F.lit(3)), behind))


def example_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document was rearranged, with digests of the example and of the text restored from it."""
    made = rearranged(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    digests = [F.sha2("example", 256).alias("output_sha256"), F.sha2(restored(F.col("form"), F.col("example")), 256).alias("restored_sha256")]
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)
