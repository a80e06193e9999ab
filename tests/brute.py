"""Plain-Python versions of the text rules, used as brute-force checks in tests."""

from __future__ import annotations

import json
import math
import string
from collections import Counter

NEGATORS = {"not", "no", "never", "seldom", "nothing", "hardly"}
_NO_HYPHEN = str.maketrans("", "", string.punctuation.replace("-", ""))
_ALL = str.maketrans("", "", string.punctuation)


def tokens(text, mode):
    if text is None:
        return None
    if mode == "words":
        return text.translate(_NO_HYPHEN).lower().split()
    if mode == "spaces":
        return text.translate(_ALL).lower().split(" ")
    if mode == "alpha":
        return ["".join(ch for ch in piece if ch.isalpha()) for piece in text.split(" ")]
    raise ValueError(mode)


def grams(toks, length):
    if not toks or len(toks) < length:
        return []
    return [" ".join(toks[i:i + length]) for i in range(len(toks) - length + 1)]


def features(text, positive, negative):
    t = tokens(text, "words") or []
    pos = neg = 0
    for i, w in enumerate(t):
        if w in positive:
            if i >= 3 and any(x in NEGATORS for x in t[i - 3:i]):
                neg += 1
            else:
                pos += 1
        if w in negative:
            neg += 1
    return pos, neg, len(t)


def polarity(stars):
    if stars is None:
        return None
    return "good" if stars >= 4 else "bad" if stars <= 2 else None


def top_k(counter: Counter, k):
    ranked = sorted(counter.items(), key=lambda kv: (-kv[1], kv[0]))[:k]
    return [(g, n, i + 1) for i, (g, n) in enumerate(ranked)]


def distinct_reviews(rows):
    seen = {}
    for r in rows:
        seen.setdefault(r["review_id"], r)
    return list(seen.values())


_KIND_INT = (int,)


def parse_line(line):
    """Status, type and entity id of one raw feed line."""
    stripped = line.strip()
    doc = None
    if stripped.startswith("{") and stripped.endswith("}"):
        try:
            doc = json.loads(line)
        except ValueError:
            doc = None
    if not isinstance(doc, dict):
        return "malformed", None, None
    typ = doc.get("type")
    if not isinstance(typ, str):
        return "malformed", None, None
    key = {"review": "review_id", "business": "business_id", "checkin": "business_id", "user": "user_id", "tip": "user_id"}.get(typ)
    entity = doc.get(key) if key else None
    entity = entity if isinstance(entity, str) else None
    status = "ok" if typ in ("business", "user", "review", "tip") else "unknown_type"
    return status, typ, entity


def review_stars(value):
    """A review's rating from its JSON value: integers and integral floats only."""
    if isinstance(value, bool) or value is None:
        return None
    if isinstance(value, int):
        return value
    if isinstance(value, float) and math.isfinite(value) and value == math.floor(value):
        return int(value)
    return None
