"""A history of listings from successive snapshots of the market."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staykit.streaming.snapshots import complete_versions, write_version

#: Values whose change opens a new row.
TRACKED = ("host_id", "room_type", "price_clean", "minimum_nights", "availability_365")


def merged_history(history: DataFrame | None, snapshot: DataFrame, day: date) -> DataFrame:
    """``history`` after a snapshot of cleaned listings (unique ``id``).

    One row per listing and run of snapshots with equal tracked values:
    ``id``, the values, ``valid_from``, ``valid_to`` (the first snapshot after
    the run, null while it lasts) and ``is_current``."""
    fresh = snapshot.select(
        "id", *TRACKED, F.lit(day).alias("valid_from"), F.lit(None).cast("date").alias("valid_to"), F.lit(True).alias("is_current")
    )
    if history is None:
        return fresh
    new = fresh.select("id", F.struct(*fresh.columns).alias("new"))
    old = history.where("is_current").select("id", F.struct(*fresh.columns).alias("old"))
    closed = F.col("old").withField("valid_to", F.lit(day)).withField("is_current", F.lit(False))
    same = F.lit(True)
    for c in TRACKED:
        same &= F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}"))
    rows = (
        F.when(F.col("old").isNull(), F.array("new"))
        .when(F.col("new").isNull(), F.array(closed))
        .when(same, F.array("old"))
        .otherwise(F.array(closed, F.col("new")))
    )
    return history.where("NOT is_current").unionByName(old.join(new, "id", "full_outer").select(F.inline(rows)))


def merge_snapshot(spark: SparkSession, root: str, snapshot: DataFrame, day: date) -> DataFrame:
    """Merge a snapshot into the history stored at ``root``; snapshots come in
    order of date. Each date has its own version, written from the one before,
    so merging the latest snapshot again changes nothing. The changes up to
    each snapshot are stored beside it, see ``stored_changes``."""
    version = int(day.strftime("%Y%m%d"))
    earlier = [folder for v, folder in complete_versions(spark, f"{root}/history").items() if v < version]
    history = spark.read.parquet(earlier[-1]) if earlier else None
    merged = spark.read.parquet(write_version(merged_history(history, snapshot, day), f"{root}/history", version))
    write_version(changes_by_snapshot(merged), f"{root}/changes", version)
    return merged


def stored_changes(spark: SparkSession, root: str) -> DataFrame:
    """The report stored with the last merge: listings ``added``, ``changed``
    and ``removed`` by snapshot date."""
    return spark.read.parquet(list(complete_versions(spark, f"{root}/changes").values())[-1])


def changes_by_snapshot(history: DataFrame) -> DataFrame:
    """Listings ``added``, ``changed`` and ``removed`` by snapshot date."""
    opened = history.select("id", F.col("valid_from").alias("snapshot"), F.lit(True).alias("opens"))
    closed = history.where("valid_to IS NOT NULL").select("id", F.col("valid_to").alias("snapshot"), F.lit(False).alias("opens"))
    events = opened.unionAll(closed).groupBy("snapshot", "id").agg(
        F.bool_or("opens").alias("opened"), F.bool_or(~F.col("opens")).alias("closed")
    )
    return events.groupBy("snapshot").agg(
        F.count_if(F.col("opened") & ~F.col("closed")).alias("added"),
        F.count_if(F.col("opened") & F.col("closed")).alias("changed"),
        F.count_if(~F.col("opened")).alias("removed"),
    )
