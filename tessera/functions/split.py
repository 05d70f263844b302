"""Reproducible train/test assignment from a key hash.

``randomSplit`` depends on partitioning and row order, so the same seed does
not name the same rows on another cluster. Instead each row gets a number
``u`` in [0, 1) from the md5 of ``"<seed>:<key>"``: the first eight hex digits
read as an integer and divided by 2^32. A row trains when ``u < fraction``.
The value depends only on the key, so the split is stable under any
partitioning, and one row trains at 0.5 whenever it trains at 0.6 or 0.7.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def split_u(*key_parts, seed: int = 11) -> Column:
    """u = int(md5(f"{seed}:{k1}:{k2}...")[:8], 16) / 2**32, computed in the JVM."""
    parts: list[Column] = [F.lit(f"{seed}:")]
    for i, part in enumerate(key_parts):
        if i:
            parts.append(F.lit(":"))
        col = F.col(part) if isinstance(part, str) else part
        parts.append(col.cast("string"))
    digest = F.md5(F.concat(*parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(TWO_POW_32)
