"""Keyed uniform draws.

``rand(seed)`` depends on how rows fall into partitions, so a rerun on another
cluster would draw differently. Instead every draw hashes the seed, a salt naming
the purpose of the draw, and the row's key: the first 32 bits of the MD5 digest,
divided by 2^32, give a number in [0, 1) that depends on nothing else.

The same value in SQL is
``conv(substring(md5(concat_ws('|', seed, salt, k1, k2, ...)), 1, 8), 16, 10) / 4294967296``,
with dates written as ``yyyy-MM-dd`` and integers in decimal digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_TO_32 = 4294967296.0


def draw_key(seed: int, salt: str, *keys: Column | str) -> Column:
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    return F.concat_ws("|", F.lit(str(seed)), F.lit(salt), *[c.cast("string") for c in cols])


def uniform(seed: int, salt: str, *keys: Column | str) -> Column:
    """A deterministic draw in [0, 1) per (seed, salt, key)."""
    digest = F.md5(draw_key(seed, salt, *keys))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(TWO_TO_32)


def uniform_sql(seed: int, salt: str, *keys: str) -> str:
    """The same draw as SQL text, for engines that run the statements of the tests."""
    parts = ", ".join([f"'{seed}'", f"'{salt}'"] + [f"CAST({k} AS VARCHAR)" for k in keys])
    return f"(('0x' || substr(md5(concat_ws('|', {parts})), 1, 8))::BIGINT / 4294967296.0)"
