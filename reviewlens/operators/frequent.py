"""The most frequent phrases of a large text, counted exactly without a row for every rare one.

Nearly every longer phrase of a text occurs once or twice, so a table of all of them is about as large as the
text times their length. Here phrases first share counters, of which each task has a fixed number. What shares a
counter is at most as frequent as it says, so phrases below the last place of a list are ruled out
by their counter, and only the others are counted one by one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.text import tokens
from reviewlens.sources.storage import ensure_checkpoint_dir

SIDES = ("good", "bad")
#: Counters of one length and side: one for so many characters of text, a power of 2 within these limits.
CHARACTERS, LEAST_BITS, MOST_BITS = 16, 14, 22
#: Counters that are added up in one place.
PIECE = 2**LEAST_BITS
#: Counters looked into at first, for each place of a list.
FIRST = 16


def placed_phrases(batch: pa.RecordBatch, lengths: Sequence[int], bits: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each place in ``lengths``: where its phrases begin among the batch's words, and the counter of each."""
    words = batch.column("words").flatten().dictionary_encode()
    text = pc.list_parent_indices(batch.column("words")).to_numpy()
    side = pc.equal(batch.column("polarity"), SIDES[1]).to_numpy(zero_copy_only=False).astype(np.int64)[text]
    hashes = pd.util.hash_array(words.dictionary.to_numpy(zero_copy_only=False), categorize=False)[words.indices.to_numpy()]
    rolled = np.zeros(len(text), np.uint64)
    for length in range(1, min(max(lengths), len(text)) + 1):
        last = slice(length - 1, None)
        rolled = (rolled[: len(text) - length + 1] ^ hashes[last]) * np.uint64(0x9E3779B97F4A7C15)
        rolled ^= rolled >> np.uint64(32)
        if length in lengths:
            starts = np.flatnonzero(text[: len(rolled)] == text[last])
            counters = (rolled[starts] * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(64 - bits)).astype(np.int64)
            yield lengths.index(length), starts, counters + (side[starts] << bits)


def shared_counters(words: DataFrame, lengths: Sequence[int], bits: int) -> DataFrame:
    """``(piece, sums)``: the counters of all phrases, ``PIECE`` to a row, as 64-bit integers."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((len(lengths), 2 << bits), np.uint32)
        for batch in batches:
            for at, _, counters in placed_phrases(batch, lengths, bits):
                np.add.at(table[at], counters, np.uint32(1))
        for i, piece in enumerate(table.reshape(-1, PIECE)):
            if most := piece.max():
                kind = np.min_scalar_type(most)
                yield pa.RecordBatch.from_pydict({"piece": [i], "width": [kind.itemsize], "counts": [piece.astype(kind).tobytes()]})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        sums = np.zeros(PIECE, np.int64)
        for width, counts in zip(rows["width"], rows["counts"], strict=True):
            sums += np.frombuffer(counts, f"u{width}")
        return pd.DataFrame({"piece": rows["piece"].iloc[:1], "sums": [sums.tobytes()]})

    return words.mapInArrow(count, "piece long, width long, counts binary").groupBy("piece").applyInPandas(add, "piece long, sums binary")


def phrases_from(words: DataFrame, sums: DataFrame, lengths: Sequence[int], bits: int, least: dict[int, int]) -> DataFrame:
    """``(length, polarity, gram, n)`` of the phrases whose counters reach ``least``, which is given by length and side."""
    pieces = 2**bits // PIECE

    def mark(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in frames:
            marks = [np.packbits(np.frombuffer(s, np.int64) >= least[p // pieces]).tobytes() for p, s in zip(rows["piece"], rows["sums"], strict=True)]
            yield pd.DataFrame({"piece": rows["piece"], "marks": marks})

    marked = np.zeros((len(lengths) * 2 * pieces, PIECE // 8), np.uint8)
    for piece, marks in sums.mapInPandas(mark, "piece long, marks binary").collect():  # one bit for each counter
        marked[piece] = np.frombuffer(marks, np.uint8)
    shared = words.sparkSession.sparkContext.broadcast(marked.reshape(len(lengths), -1))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            every, text = batch.column("words").flatten(), pc.list_parent_indices(batch.column("words"))
            for at, starts, counters in placed_phrases(batch, lengths, bits):
                starts = starts[(shared.value[at][counters >> 3] >> (7 - (counters & 7)) & 1).astype(bool)]
                parts = [every.take(pa.array(starts + i)) for i in range(lengths[at])]
                grams = pc.binary_join_element_wise(*parts, " ") if len(parts) > 1 else parts[0]
                found = pa.table({"polarity": batch.column("polarity").take(text.take(pa.array(starts))), "gram": grams})
                found = found.group_by(["polarity", "gram"]).aggregate([([], "count_all")])
                found = found.select(["polarity", "gram", "count_all"]).rename_columns(["polarity", "gram", "n"])
                yield from found.add_column(0, "length", pa.array(np.full(len(found), lengths[at], np.int32))).to_batches()

    found = words.mapInArrow(count, "length int, polarity string, gram string, n long")
    return found.groupBy("length", "polarity", "gram").agg(F.sum("n").alias("n"))


def frequent_phrases(texts: DataFrame, lengths: Sequence[int], k: int, mode: str = "words") -> DataFrame:
    """``(length, polarity, gram, n)``: all phrases that are among the ``k`` most frequent of a length and side, and some others.

    ``texts`` has ``polarity`` and ``text`` and is read several times, so save it first. The first
    count looks into the largest counters. If a smaller one could still hold a phrase as frequent as the ``k``-th found, a second
    count takes in all that could.
    """
    ensure_checkpoint_dir(texts.sparkSession)
    lengths = list(lengths)
    size = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    bits = min(max((size // CHARACTERS).bit_length(), LEAST_BITS), MOST_BITS)
    words = texts.select("polarity", tokens("text", mode).alias("words"))
    sums = shared_counters(words, lengths, bits).checkpoint(eager=True)

    def sizes(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in frames:
            for piece, s in zip(rows["piece"], rows["sums"], strict=True):
                n, counters = np.unique(np.frombuffer(s, np.int64), return_counts=True)
                yield pd.DataFrame({"part": piece // (2**bits // PIECE), "n": n, "counters": counters})

    falling = Window.partitionBy("part").orderBy(F.desc("n"))
    spread = sums.mapInPandas(sizes, "part int, n long, counters long").where("n > 0").groupBy("part", "n").agg(F.sum("counters").alias("counters"))
    reached = spread.withColumn("reached", F.sum("counters").over(falling)).where(F.col("reached") >= FIRST * k)
    least = dict.fromkeys(range(2 * len(lengths)), 1) | dict(reached.groupBy("part").agg(F.max("n")).collect())
    counts = phrases_from(words, sums, lengths, bits, least).checkpoint(eager=True)

    place = F.row_number().over(Window.partitionBy("length", "polarity").orderBy(F.desc("n")))
    last = {(r.length, r.polarity): r.n for r in counts.withColumn("place", place).where(F.col("place") == k).collect()}
    enough = {2 * i + j: last.get((length, side), 1) for i, length in enumerate(lengths) for j, side in enumerate(SIDES)}
    if all(least[part] <= enough[part] for part in least):
        return counts
    return phrases_from(words, sums, lengths, bits, {part: min(least[part], enough[part]) for part in least}).checkpoint(eager=True)
