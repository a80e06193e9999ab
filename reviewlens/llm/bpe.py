"""Byte-level BPE encoding and decoding by forced boundaries.

Two neighbouring bytes that no vocabulary token contains side by side can never
end up in one token, so a text can be cut between them before any merging. The
fragments are short and repeat a lot: each distinct one is merged once per
worker, and the ids of a text are the concatenation of its fragments' ids.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Fragments that a worker remembers before it starts afresh, and the longest of them in bytes.
REMEMBERED, LONGEST = 150_000, 64
#: Size of the results that are returned together, in bytes or characters.
PORTION = 4_000_000


def byte_of_letter() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    Visible Latin-1 characters stand for themselves; the other bytes, in order,
    are written as the characters from U+0100 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(256)) - set(visible))
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


def token_bytes(tokenizer_json: str) -> dict[int, bytes]:
    """The bytes of every token id, added tokens included."""
    spec, letters = json.loads(tokenizer_json), byte_of_letter()
    table = {i: bytes(letters[c] for c in t) for t, i in spec["model"]["vocab"].items() if all(c in letters for c in t)}
    return table | {t["id"]: t["content"].encode() for t in spec["added_tokens"]}


class Boundaries:
    """Finds the certain cuts of UTF-8 text for one vocabulary.

    A cut also has to leave the splitting into words unchanged. That looks past
    white space and starts a contraction at an apostrophe, so there is no cut after
    white space nor before an apostrophe, and none inside a character.
    """

    def __init__(self, tokens: dict[int, bytes]) -> None:
        joined = np.zeros((256, 256), bool)
        for t in tokens.values():
            b = np.frombuffer(t, np.uint8)
            joined[b[:-1], b[1:]] = True
        starts = np.ones(256, bool)
        starts[0x80:0xC0] = False
        starts[ord("'")] = False
        self.allowed = (~joined & starts[None, :]).ravel()
        lead = np.arange(256)
        self.visible = (lead > 0x20) & (lead < 0x7F)
        # First bytes of the 2-, 3- and 4-byte characters among which there is no white space.
        self.two = (lead >= 0xC3) & (lead < 0xE0)
        self.three = (lead >= 0xE0) & (lead < 0xF0) & ~np.isin(lead, (0xE1, 0xE2, 0xE3))
        self.four = lead >= 0xF0

    def cuts(self, data: bytes) -> list[int]:
        """Offsets that bound the fragments of ``data``, its start and end included."""
        b = np.frombuffer(data, np.uint8)
        if b.size < 2:
            return [0, b.size]
        after = self.visible[b[:-1]]
        for width, leads in ((2, self.two), (3, self.three), (4, self.four)):
            after[width - 1 :] |= leads[b[: -width]]
        found = np.flatnonzero(after & self.allowed[b[:-1].astype(np.uint16) * 256 + b[1:]]) + 1
        return [0, *found.tolist(), b.size]


class Fragments(dict):
    """Ids (little-endian, 32 bits each) by fragment, merged when first asked for."""

    def __init__(self, tokenizer_json: str) -> None:
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def __missing__(self, fragment: bytes) -> bytes:
        ids = self.tokenizer.encode(fragment.decode(), add_special_tokens=False).ids
        packed = np.array(ids, "<u4").tobytes()
        if len(fragment) <= LONGEST:
            if len(self) >= REMEMBERED:
                self.clear()
            self[fragment] = packed
        return packed


def text_to_ids(tokenizer_json: str) -> Callable[[str | None], bytes]:
    """A function from a text to its packed ids."""
    boundaries, known = Boundaries(token_bytes(tokenizer_json)), Fragments(tokenizer_json)

    def ids(text: str | None) -> bytes:
        data = (text or "").encode()
        cuts = boundaries.cuts(data)
        return b"".join([known[data[a:b]] for a, b in zip(cuts, cuts[1:]) if a < b])

    return ids


def ids_to_text(tokenizer_json: str) -> Callable[[bytes | None], str]:
    """A function from packed ids to their text."""
    table = token_bytes(tokenizer_json)

    def text(packed: bytes | None) -> str:
        ids = np.frombuffer(packed or b"", "<u4").tolist()
        return b"".join([table.get(i, b"") for i in ids]).decode("utf-8", "replace")

    return text


def _mapped(shared, make: Callable, kind: str) -> Callable:
    """A column function that applies what ``make`` returns for the shared tokenizer to each value."""

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        convert = make(shared.value)
        for batch in batches:
            done, size = [], 0
            for value in batch:  # results leave in portions, so that those of long texts don't pile up
                done.append(convert(value))
                size += len(done[-1])
                if size >= PORTION:
                    yield pd.Series(done, dtype=object)
                    done, size = [], 0
            if done:
                yield pd.Series(done, dtype=object)

    return F.pandas_udf(run, kind)


def read_tokenizer(path: str) -> str:
    """The tokenizer file as text; it is a few MB at most and goes to every executor."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def encode(docs: DataFrame, tokenizer_json: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of column ``text`` packed into binary column ``ids``.

    Ids are unsigned 32-bit little-endian integers. Null and empty text have none.
    Strings of special tokens inside a text become those tokens. A column that is
    already called ``ids`` is replaced; all others are kept as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    return docs.withColumn(ids, _mapped(shared, text_to_ids, "binary")(F.col(text)))


def decode(encoded: DataFrame, tokenizer_json: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """``encoded`` with the text of the packed ids in column ``text``; ids outside the vocabulary give nothing."""
    shared = encoded.sparkSession.sparkContext.broadcast(tokenizer_json)
    return encoded.withColumn(text, _mapped(shared, ids_to_text, "string")(F.col(ids)))


def default_tokenizer(path: str | None = None) -> str:
    """The tokenizer file at ``path``, or the 50,000-token one in the folder that TOKENIZER_DIR names."""
    return read_tokenizer(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def token_digests(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Every document's token count with digests of its ids and of the text decoded from them."""
    shared = spark.sparkContext.broadcast(default_tokenizer(tokenizer_path))

    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encode_one, decode_one = text_to_ids(shared.value), ids_to_text(shared.value)
        for batch in batches:
            rows = []
            for text in batch:  # one text at a time, so that neither ids nor decoded texts pile up
                ids = encode_one(text)
                rows.append((len(ids) // 4, sha256(ids).hexdigest(), sha256(decode_one(ids).encode()).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    digest = F.pandas_udf(digests, "n_tokens long, ids_sha256 string, decoded_sha256 string")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return docs.select("doc_id", digest("text").alias("d")).select("doc_id", "d.*")
