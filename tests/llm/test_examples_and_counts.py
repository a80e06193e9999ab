"""Fill-in-the-middle examples, token counts and the filter audit against plain Python on small rows made for each test."""

from __future__ import annotations

import os
import random
import re
from hashlib import sha256
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from reviewlens.llm import fill_in_middle, filter_audit, token_counts

ODD = [None, "", "   \n", "a", " a", "a ", "one two three", "é　漢字 😀 x", "word " * 3000, "x" * 50_000, "ab" * 20_000 + " \t", "a <M> b"]
UNIT = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+"


def mixed_texts(n: int, pieces: list[str], seed: int = 1, most: int = 400) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice(pieces) for _ in range(rng.randint(0, most))) for _ in range(n)]


def docs_of(spark, texts: list[str | None], columns: str = "n long, form string"):
    """Documents with those texts, ids from 0, and columns that clash with the operators' own."""
    return spark.createDataFrame([(i, t, 7, "x") for i, t in enumerate(texts)], f"doc_id long, text string, {columns}")


def test_examples_equal_plain_rearrangement(spark):
    passage = mixed_texts(1, ["shared ", "passage", "漢 ", "\n"], most=5000)[0]
    texts = ODD + mixed_texts(400, ["word", " ", "é", "\n", "😀", "  x", "<P", ">", passage])
    docs = docs_of(spark, texts)
    made = fill_in_middle.rearranged(docs).withColumn("back", fill_in_middle.restored(F.col("form"), F.col("example")))
    forms = set()
    for r in made.collect():
        text = r.text or ""
        units = re.findall(UNIT, text)
        digest = sha256(f"42:{r.doc_id}".encode()).hexdigest()
        h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
        a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
        prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
        plain = not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50
        form = "plain" if plain else "spm" if h[3] % 100 < 80 else "psm"
        example = {"plain": text, "psm": f"<P>{prefix}<S>{suffix}<M>{middle}", "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"}[form]
        assert (r.n, r.form, r.example, r.back) == (len(units), form, example, text)
        assert (r.prefix_chars, r.middle_chars) == ((None, None) if plain else (len(prefix), len(middle)))
        forms.add(form)
    assert forms == {"plain", "psm", "spm"}
    assert fill_in_middle.rearranged(docs.limit(0)).count() == 0


def test_shared_passages_give_shared_chunks():
    a, b, passage = mixed_texts(3, ["lorem ", "ipsum ", "dolor ", "é "], most=20_000)
    own = set(fill_in_middle.chunks(passage.encode()))
    for text in (a + passage, b + passage):
        assert "".join(c.decode() for c in fill_in_middle.chunks(text.encode())) == text
        assert len(own & set(fill_in_middle.chunks(text.encode()))) > 0.9 * len(own)


def test_token_counts_equal_the_library(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = [*"abTREΣσİß' \t\n\r.,!-_#€é漢😀\x00\x85\x1c　٣0", "é", "<|endoftext|>", "<|EndOfText|>", "'re", "  ", "the", "tion", " "]
    texts = ODD + mixed_texts(1500, pieces, most=40) + ["Ab1" * 5000]
    known, docs = Tokenizer.from_file(path), docs_of(spark, texts, "n_tokens long, form string")
    found = token_counts.with_token_counts(docs, token_counts.default_tokenizer()).collect()
    assert [r.n_tokens for r in found] == [len(known.encode(r.text or "", add_special_tokens=False).ids) for r in found]
    assert len(found) == len(texts)


def audited(docs: list[tuple], labels: list[tuple]) -> dict[tuple, tuple]:
    """The audit as its definition reads, document by document."""
    good = {i for i, quality, _ in labels if quality == 1}
    toxic = {i for i, _, t in labels if t == 1}
    failed = {}
    for i, _, text in docs:
        text = text or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        checks = {
            "A": len(w) < 200, "B": 100 * len(set(w)) < 50 * len(w), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": any((t or "") == text and j < i for j, _, t in docs),
        }
        failed[i] = {f for f, fails in checks.items() if fails}
    rows = {}
    for part in {lang or "" for _, lang, _ in docs}:
        ids, work = [i for i, lang, _ in docs if (lang or "") == part], dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = set(ids)
            for step, f in enumerate(order, 1):
                fails = {i for i in ids if f in failed[i]}
                gone, late = left & fails, fails - left
                left -= gone
                work[f] += len(gone)
                only = sum(failed[i] == {f} for i in ids)
                rows[part, "".join(order), step] = (len(left), len(gone), len(late), only, len(gone & good), len(gone & toxic))
        for (p, order, step), values in list(rows.items()):
            if p == part:
                rows[p, order, step] = (*values, work[order[step - 1]])
    return rows


def test_filter_audit_equals_the_definition(spark):
    rng = random.Random(3)
    texts = [None, "", "", "short", "short", "X" * 300]
    for i in range(60):
        vocabulary = [rng.choice(("Aa", "b", "cc")) + str(j) for j in range(rng.choice((20, 150, 400)))]
        texts.append(" ".join(rng.choice(vocabulary) for _ in range(rng.choice((150, 250, 600)))) + rng.choice(("", "", " #")))
    texts += rng.choices(texts, k=40)
    docs = [(3 * i, rng.choice(("en", "de", None, "")), t) for i, t in enumerate(texts)]
    labels = [(i, rng.choice((0, 1, None)), rng.choice((0, 1))) for i, _, _ in docs if rng.random() < 0.7]
    rng.shuffle(docs)
    tables = spark.createDataFrame(docs, "doc_id long, lang string, text string"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = filter_audit.interactions(filter_audit.cells(*tables)).collect()
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in found} == audited(docs, labels)
    assert len(found) == 3 * 600
    assert filter_audit.interactions(filter_audit.cells(tables[0].limit(0), tables[1])).count() == 0


@pytest.mark.parametrize("symbols, merges, left", [("abab", ["a b", "ab ab"], 1), ("aaaa", ["a a"], 2), ("abc", ["b c", "a b"], 2), ("", [], 0)])
def test_pairs_are_merged_by_rank(symbols, merges, left):
    assert token_counts.tokens_after_merging(list(symbols), {tuple(m.split()): i for i, m in enumerate(merges)}) == left
