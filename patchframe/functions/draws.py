"""Seeded pseudo-random draws as column expressions.

Every draw is a pure function of ``(seed, tag, key)`` computed with
``md5``, never ``rand()``: a retried task, a lost executor or a different
partitioning gives exactly the same values, and DuckDB's ``md5`` agrees.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Default seed of every draw.
DEFAULT_SEED = 2002


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def draw_key(seed: int, tag: str, *parts: Column | str) -> Column:
    """Hex ``md5("<seed>:<tag>:<part>:...")``: a sort key that is a seeded permutation."""
    return F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(tag),
                             *[_c(p).cast("string") for p in parts]))


def uniform(seed: int, tag: str, *parts: Column | str, word: int = 0) -> Column:
    """A uniform double in [0, 1) from 32 bits of the md5 hash.

    ``word`` (0-3) picks which 32-bit word of the 128-bit hash to use, so one
    hash yields four independent draws.
    """
    hexd = draw_key(seed, tag, *parts)
    bits = F.conv(F.substring(hexd, 1 + 8 * word, 8), 16, 10).cast("long")
    return bits.cast("double") / F.lit(4294967296.0)


def coin(seed: int, tag: str, *parts: Column | str, word: int = 0) -> Column:
    """A seeded fair coin: true with probability one half."""
    return uniform(seed, tag, *parts, word=word) < F.lit(0.5)


def bucket_of(key: Column, buckets: int) -> Column:
    """Bucket of a hex md5 key by its leading 24 bits, preserving key order.

    Keys in a lower bucket always sort before keys in a higher one, which is
    what lets a large group be ranked in many independent pieces.
    """
    lead = F.conv(F.substring(key, 1, 6), 16, 10).cast("long")
    return (lead * F.lit(buckets) / F.lit(1 << 24)).cast("int")
