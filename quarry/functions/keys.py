"""Seeded key hashes.

A row's pseudo-random draw is a hash of the seed and a key, so it does not depend
on partitioning or on the order in which tasks run.  ``md5_unit`` is also easy to
compute in other SQL engines: the first 8 hex digits of ``md5('<seed>:<key>')``
read as an unsigned 32-bit integer, divided by 2^32.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_unit(seed, *keys: Column | str) -> Column:
    """Uniform draw in [0, 1) from ``md5('<seed>:<key1>:<key2>...')``."""
    parts = [F.lit(str(seed))] + [F.coalesce(F.col(k).cast("string") if isinstance(k, str) else k.cast("string"),
                                             F.lit("\u0000")) for k in keys]
    text = F.concat_ws(":", *parts)
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def hash64(seed, *cols: Column | str) -> Column:
    """64-bit seeded hash of whole rows or keys (xxhash64), cheap and codegen-friendly."""
    return F.xxhash64(F.lit(int(seed)), *[F.col(c) if isinstance(c, str) else c for c in cols])
