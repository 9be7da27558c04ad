"""Repeatable exact-size samples without replacement.

Rows are ranked by a seeded 64-bit hash of their key columns, so the sample
does not depend on partitioning or row order, and every row has a chance. A
plain ``orderBy(hash).limit(n)`` merges n rows from *every* partition in a
single task; for large inputs the hash range is first cut at a threshold
that keeps slightly more than n rows in expectation, and only those are
ranked exactly.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TWO_64 = float(2**64)


def seeded_hash(seed: int, key_cols: Sequence[str]):
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in key_cols])


def sample_exact(df: DataFrame, n: int, seed: int, key_cols: Sequence[str], total: int | None = None) -> DataFrame:
    """Exactly min(n, rows) rows of ``df``. Rows equal in every key column
    hash alike; they are either both in or tied at the cut, and then any of
    them is the same row."""
    rows = df.count() if total is None else total
    if rows <= n:
        return df
    h = seeded_hash(seed, key_cols)
    ranked = df.withColumn("_h", h)
    fraction = n / rows
    # Keep the hash range that holds n rows plus six standard deviations.
    slack = 6.0 * math.sqrt(rows * fraction * (1 - fraction)) + 10
    keep = min(1.0, (n + slack) / rows)
    cut = -(2**63) + keep * _TWO_64
    candidates = ranked.filter(F.col("_h").cast("double") < F.lit(cut)) if keep < 1.0 else ranked
    if keep < 1.0 and candidates.count() < n:
        candidates = ranked
    return candidates.orderBy("_h", *key_cols).limit(n).drop("_h")
