"""Listings that share guests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Guests of more listings are busy: their listings are not paired with each other.
BUSY = 1_000


def co_visited_listings(reviews: DataFrame, common: int = 3, busy: int = BUSY) -> DataFrame:
    """Pairs of listings with at least ``common`` guests in common:
    ``listing_a``, ``listing_b`` (smaller id first), ``common_guests`` and
    ``lift``, how much more often they meet than if guests chose at random.

    Pairs come from guests of up to ``busy`` listings. A busier guest would make
    a pair of any two of very many listings; such guests are kept as a set per
    listing and added to the pairs found otherwise. Listings that only busy
    guests connect must share one that is not among the last ``common - 1`` of
    either set, which finds them all."""
    visits = reviews.where("listing_id IS NOT NULL AND reviewer_id IS NOT NULL").select("listing_id", "reviewer_id").distinct()
    everyone = visits.select(F.count_distinct("reviewer_id")).scalar()
    guests = visits.groupBy("listing_id").agg(F.count("*").alias("guests")).where(F.col("guests") >= common)
    rows = visits.join(guests.select("listing_id"), "listing_id")
    stays = rows.groupBy("reviewer_id").agg(F.count("*").alias("stays")).where("stays > 1")
    rows = rows.join(stays, "reviewer_id")

    def paired(of: DataFrame, shared: int) -> DataFrame:
        a, b = (of.select("reviewer_id", F.col("listing_id").alias(f"listing_{x}")) for x in "ab")
        return a.join(b, "reviewer_id").where("listing_a < listing_b").select("listing_a", "listing_b", F.lit(shared).alias("shared"))

    sets = rows.where(F.col("stays") > busy).groupBy("listing_id").agg(F.sort_array(F.collect_set("reviewer_id")).alias("busy"))
    leading = F.slice("busy", 1, F.greatest(F.size("busy") - (common - 1), F.lit(0)))
    prefixes = sets.select("listing_id", F.explode(leading).alias("reviewer_id"))
    pairs = paired(rows.where(F.col("stays") <= busy), 1).unionAll(paired(prefixes, 0).distinct())
    found = pairs.groupBy("listing_a", "listing_b").agg(F.sum("shared").alias("shared"))
    for x in "ab":
        found = found.join(sets.toDF(f"listing_{x}", f"busy_{x}"), f"listing_{x}", "left")
    both_busy = F.coalesce(F.size(F.array_intersect("busy_a", "busy_b")), F.lit(0))
    total = F.col("shared") + F.when(F.col("busy_a").isNull() | F.col("busy_b").isNull(), 0).otherwise(both_busy)
    found = found.withColumn("common_guests", total.cast("long")).where(F.col("common_guests") >= common)
    for x in "ab":
        found = found.join(guests.toDF(f"listing_{x}", f"guests_{x}"), f"listing_{x}")
    lift = F.col("common_guests") * everyone / (F.col("guests_a") * F.col("guests_b"))
    return found.select("listing_a", "listing_b", "common_guests", lift.alias("lift"))
