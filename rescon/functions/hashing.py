"""A stable row hash for sampling and splitting.

Row choices (which majority rows a balanced sample keeps, which rows go to
train) must not depend on partitioning, task order or the run.  They are made
from a hash of a salt and the row key instead of a random stream:

    h = first 8 hex digits of md5(salt || ':' || k1 || ':' || k2 ...) as an integer

``h`` is uniform on [0, 2^32).  The same text is easy to state in other SQL
engines, so a plan can be checked against an independent query.  Different
purposes must use different salts, or (for instance) the kept majority rows
would all fall into train.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_RANGE = 1 << 32


def unit_hash(salt: str, *keys: Column | str) -> Column:
    """32-bit hash of the salt and the key columns, as a bigint in [0, 2^32)."""
    parts: list[Column] = [F.lit(salt)]
    for key in keys:
        column = F.col(key) if isinstance(key, str) else key
        parts.append(F.coalesce(column.cast("string"), F.lit("")))
    text = F.concat_ws(":", *parts)
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def unit_hash_sql(salt: str, *keys: str) -> str:
    """The same hash as DuckDB SQL text over the given key expressions."""
    parts = " || ':' || ".join([f"'{salt}'"] + [f"COALESCE(CAST({k} AS VARCHAR), '')" for k in keys])
    return f"CAST(('0x' || substr(md5({parts}), 1, 8)) AS BIGINT)"


def threshold(share: float) -> int:
    """Hash threshold below which a share of rows falls."""
    return int(share * HASH_RANGE)
