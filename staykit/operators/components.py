"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staykit.sources.store import reliable_checkpoint


def components(links: DataFrame) -> DataFrame:
    """``member`` and ``root``, the smallest id that links lead to, for every
    id in ``links`` (``a``, ``b``) but the smallest of each component. Each
    round hangs every id's neighbours on the smallest of them, first the
    larger ones, then the smaller ones, so long chains fold up quickly."""
    stars, before = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b"), None
    while True:
        stars = reliable_checkpoint(stars)
        state = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return stars.toDF("member", "root")
        before = state
        both = stars.unionAll(stars.select("b", "a")).toDF("a", "b")
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        nearest = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(nearest, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        stars = smaller.unionAll(nearest.toDF("a", "b")).distinct()
