"""Counts the tokens of texts without producing them.

Byte-pair merging starts from single bytes and joins the neighbouring pair of lowest
rank, again and again. Each merge makes one token less, so a word has as many tokens as
it has bytes, less the merges. The pairs wait in a heap and the symbols form a linked list,
so even a word as long as a book takes little more than linear time.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from string import ascii_letters, punctuation

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.bpe import read_tokenizer

#: Words that a worker remembers before it starts afresh, and the longest of them in bytes.
REMEMBERED, LONGEST = 400_000, 64
STOPS = punctuation.replace("'", "")


def tokens_after_merging(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """How many symbols are left when no two neighbours can be merged."""
    n = end = len(symbols)
    rank = ranks.get
    waiting = [(r, i, pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if (r := rank(pair)) is not None]
    heapify(waiting)
    left, right = [*range(-1, n - 1)], [*range(1, n + 1)]
    while waiting:
        _, i, pair = heappop(waiting)
        j = right[i]
        if j == end or (symbols[i], symbols[j]) != pair:
            continue  # one of the two has been merged since
        symbols[i], symbols[j] = merged, _ = symbols[i] + symbols[j], ""
        n -= 1
        before, after = left[i], right[j]
        right[i] = after
        if after < end:
            left[after] = i
            pair = merged, symbols[after]
            if (r := rank(pair)) is not None:
                heappush(waiting, (r, i, pair))
        if before >= 0:
            pair = symbols[before], merged
            if (r := rank(pair)) is not None:
                heappush(waiting, (r, before, pair))
    return n


class WordCounts(dict):
    """Tokens by word (UTF-8 between white space), counted when first asked for.

    The tokenizer's own rules prepare a word: special tokens in it count as one each, the
    rest is normalised and split. None of these rules looks past white space.
    """

    def __init__(self, tokenizer_json: str) -> None:
        from tokenizers import Tokenizer

        super().__init__()
        spec, tokenizer = json.loads(tokenizer_json), Tokenizer.from_str(tokenizer_json)
        model = spec["model"]
        self.normalizer, self.splitter = tokenizer.normalizer, tokenizer.pre_tokenizer
        self.ranks = {tuple(m.split(" ") if isinstance(m, str) else m): i for i, m in enumerate(model["merges"])}
        self.ending = model.get("end_of_word_suffix") or ""
        special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        # Most words are ASCII letters, maybe with stops behind. If the rules only lower their case and cut the stops off, there is a short way.
        self.plain = self.pieces(ascii_letters + STOPS) == [ascii_letters.lower(), STOPS] and not any(map(str.isalpha, special))

    def pieces(self, text: str) -> list[str]:
        """The parts of ``text`` within which symbols are merged."""
        return [piece for piece, _ in self.splitter.pre_tokenize_str(self.normalizer.normalize_str(text))] if text else []

    def merged(self, piece: str) -> int:
        return tokens_after_merging([*piece[:-1], piece[-1] + self.ending], self.ranks)

    def count(self, word: bytes) -> int:
        letters = word.rstrip(STOPS.encode())
        if self.plain and letters.isalpha():  # of bytes: only ASCII letters
            small = letters.lower()
            return self.merged(small.decode()) if small == word else self[small] + (self[word[len(letters) :]] if letters != word else 0)
        text = word.decode("utf-8", "replace")
        parts = self.special.split(text)
        return len(parts) - 1 + sum(self.merged(piece) for part in parts for piece in self.pieces(part))

    def __missing__(self, word: bytes) -> int:
        n = self.count(word)
        if len(word) <= LONGEST:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = n
        return n


@lru_cache(maxsize=1)
def word_counts(tokenizer_json: str) -> WordCounts:
    """The counts for a tokenizer; a worker keeps those of the last one from task to task."""
    return WordCounts(tokenizer_json)


def with_token_counts(docs: DataFrame, tokenizer_json: str, text: str = "text", count: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of column ``text`` in column ``count``, which is replaced if there is one.

    The tokenizer joins pairs within words, starts from bytes and drops white space. No tokens
    are added at the ends. Null and empty text have none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = word_counts(shared.value)
        for batch in batches:
            yield pd.Series([sum(map(known.__getitem__, data.split())) for data in batch], dtype="int64")

    return docs.withColumn(count, F.pandas_udf(counts, "long")(F.coalesce(text, F.lit("")).cast("binary")))


def default_tokenizer(path: str | None = None) -> str:
    """The tokenizer file at ``path``, or the lower-case one in the folder that TOKENIZER_DIR names."""
    return read_tokenizer(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def document_lengths(spark: SparkSession, data_dir: str, limit: int = 2048, tokenizer_path: str | None = None) -> DataFrame:
    """Every document's length in bytes and tokens, and whether it is over the limit of tokens."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    counted = with_token_counts(docs, default_tokenizer(tokenizer_path))
    n_bytes = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    return counted.select("doc_id", n_bytes.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
