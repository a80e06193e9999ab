"""Column expressions for cleaning and tokenising review text.

Everything here builds JVM-side expressions (no Python UDFs), so it stays inside
whole-stage code generation and runs on the executors next to the scan.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII whitespace characters removed by strip_ascii: space, tab,
# newline, carriage return, vertical tab and form feed.
ASCII_WHITESPACE = " \t\n\r\x0b\x0c"

# All 32 ASCII punctuation characters, and the 31 of them other than '-'.
ALL_PUNCTUATION = string.punctuation
PUNCTUATION_EXCEPT_HYPHEN = string.punctuation.replace("-", "")

# Words that flip a following positive word to negative in lexicon scoring.
NEGATORS = ("not", "no", "never", "seldom", "nothing", "hardly")

# One token of the 'words' mode: a run of characters that are neither Unicode
# whitespace nor the information separators U+001C to U+001F.
_WORD_RUN = r"(?U)[^\s\x{1c}-\x{1f}]+"

TOKEN_MODES = ("words", "spaces", "alpha")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ascii(c: Column | str) -> Column:
    """Remove leading and trailing ASCII whitespace; case and inner text are kept.

    ``trim`` only removes spaces, so tabs and newlines need the explicit set.
    """
    return F.btrim(_col(c), F.lit(ASCII_WHITESPACE))


def tokens(c: Column | str, mode: str = "words") -> Column:
    """Tokenise a text column.

    * ``words``: delete ASCII punctuation except ``-``, lower-case, split on runs
      of Unicode whitespace; no empty tokens.
    * ``spaces``: delete all ASCII punctuation, lower-case, split at every single
      space; empty tokens are kept and newlines stay inside tokens.
    * ``alpha``: split the original text at every single space, then keep only
      Unicode letters of each piece; case is kept and empty pieces stay.

    A null text gives a null array in every mode.
    """
    text = _col(c)
    if mode == "words":
        cleaned = F.lower(F.translate(text, PUNCTUATION_EXCEPT_HYPHEN, ""))
        return F.regexp_extract_all(cleaned, F.lit(_WORD_RUN), 0)
    if mode == "spaces":
        cleaned = F.lower(F.translate(text, ALL_PUNCTUATION, ""))
        return F.split(cleaned, " ", -1)
    if mode == "alpha":
        return F.split(F.regexp_replace(text, r"[^\p{L} ]+", ""), " ", -1)
    raise ValueError(f"unknown token mode {mode!r}; expected one of {TOKEN_MODES}")


def ngrams(tok: Column | str, length: int) -> Column:
    """Overlapping n-grams of a token array, each joined by single spaces.

    Arrays shorter than ``length`` give an empty array (``sequence(1, 0)`` would
    count downwards, so the guard is needed); a null array stays null.
    """
    if length < 1:
        raise ValueError("n-gram length must be at least 1")
    t = _col(tok)
    if length == 1:
        return t
    n_grams = F.array_size(t) - F.lit(length - 1)
    return F.when(
        n_grams >= 1,
        F.transform(F.sequence(F.lit(1), n_grams), lambda i: F.array_join(F.slice(t, i, length), " ")),
    ).otherwise(F.when(t.isNotNull(), F.array().cast("array<string>")))


def ngram_count(tok: Column | str, length: int) -> Column:
    """Number of n-grams in a token array: ``max(0, size - length + 1)``; 0 for null."""
    t = _col(tok)
    return F.greatest(F.coalesce(F.array_size(t), F.lit(0)) - F.lit(length - 1), F.lit(0)).cast("long")


def char_length(c: Column | str) -> Column:
    """Length in Unicode code points."""
    return F.length(_col(c))
