"""Bloom-filter arithmetic for the seen set of (task, URL key) pairs.

The filter is sized for ``n`` keys at false-positive rate ``p``:
``m = ceil(-n ln p / (ln 2)^2)`` bits and ``k = trunc((m div n) ln 2)``
hashes.  A key's positions come from double hashing (Kirsch and
Mitzenmacher): ``h1`` and ``h2`` are the first and second 8 hex digits of
the key's MD5, read as unsigned integers, and position ``i`` is
``(h1 + i h2) mod m``.  The filter is stored as rows ``(word, bits)``: bit
``pos mod 64`` of 64-bit word ``pos div 64``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Seen-set capacity and error rate of the service's default configuration.
DEFAULT_CAPACITY = 1_000_000
DEFAULT_ERROR_RATE = 0.01


def bloom_size(n: int = DEFAULT_CAPACITY, p: float = DEFAULT_ERROR_RATE) -> tuple[int, int]:
    """``(m, k)`` for capacity ``n`` and error rate ``p``."""
    m = math.ceil(-n * math.log(p) / (math.log(2) ** 2))
    if m > 2**31 - 1:
        raise ValueError(f"Bloom filter of {m} bits exceeds 2^31 - 1")
    k = int((m // n) * math.log(2))
    return m, k


def positions(key: Column, m: int, k: int) -> Column:
    """ARRAY<BIGINT> of the ``k`` bit positions of ``key`` (UTF-8 text)."""
    digest = F.md5(key)
    h1 = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    h2 = F.conv(F.substring(digest, 9, 8), 16, 10).cast("bigint")
    return F.transform(F.sequence(F.lit(0).cast("bigint"), F.lit(k - 1).cast("bigint")),
                       lambda i: F.pmod(h1 + i * h2, F.lit(m).cast("bigint")))


def word_of(pos: Column) -> Column:
    return F.floor(pos / 64).cast("bigint")


def mask_of(pos: Column) -> Column:
    """The signed 64-bit word with only bit ``pos mod 64`` set."""
    return F.call_function("shiftleft", F.lit(1).cast("bigint"),
                           F.pmod(pos, F.lit(64)).cast("int"))
