"""Seeded, partition-independent hashes for sampling, splitting and fold assignment.

A row's fate depends only on (salt, seed, key): the first eight hex digits of
``md5(salt:seed:key)`` read as an unsigned 32-bit number. Each operator uses its
own salt so that, for example, balancing and splitting with the same seed are
not correlated.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_RANGE = 2**32


def seeded_hash(key: Column | str, seed: int, salt: str) -> Column:
    """Unsigned 32-bit hash of ``salt:seed:key`` as a long in ``[0, 2**32)``."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{salt}:{seed}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
