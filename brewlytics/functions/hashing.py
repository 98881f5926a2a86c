"""Portable seeded hashing.

Splits, menus, samples and the noise control are decided by a hash of the row's
key instead of a random generator, so results do not depend on partitioning,
retries or row order, and any engine with MD5 can reproduce them.  The hash is
the integer value of the first eight hexadecimal digits of the MD5 of
``'<salt>|<seed>|<key1>|<key2>...'``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_bucket(salt: str, seed: int, *keys: str | Column) -> Column:
    """Integer in [0, 2**32) from the MD5 of ``salt|seed|key...``."""
    parts = [F.lit(salt), F.lit(str(seed))]
    parts += [F.col(k).cast("string") if isinstance(k, str) else k.cast("string") for k in keys]
    digest = F.md5(F.concat_ws("|", *parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def md5_bucket_sql(salt: str, seed: int, *keys: str) -> str:
    """The same hash in DuckDB SQL, for reference queries."""
    body = " || '|' || ".join([f"'{salt}'", f"'{seed}'"] + [f"CAST({k} AS VARCHAR)" for k in keys])
    return f"('0x' || substr(md5({body}), 1, 8))::BIGINT"
