"""Stretches of closed nights."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def closed_night_stretches(calendar: DataFrame) -> DataFrame:
    """Unbroken stretches of closed nights per listing, from the cleaned
    calendar: ``listing_id, first_night, last_night, nights``.

    A night is closed if none of its rows is open, so a listing of many units
    is closed only when every unit is. Rows are reduced to one per listing and
    night before they are put in order."""
    usable = calendar.where(F.col("date").isNotNull() & F.col("available_bool").isNotNull())
    nights = usable.groupBy("listing_id", "date").agg(F.bool_or("available_bool").alias("open"))
    place = F.row_number().over(Window.partitionBy("listing_id").orderBy("date"))
    # Successive dates move on as fast as their places, so the difference stays.
    runs = nights.where(~F.col("open")).withColumn("run", F.date_sub("date", place))
    return runs.groupBy("listing_id", "run").agg(
        F.min("date").alias("first_night"), F.max("date").alias("last_night"), F.count("*").alias("nights")
    ).drop("run")


def closed_stretch_revenue(calendar: DataFrame) -> DataFrame:
    """What each closed stretch may have earned: its ``nights`` times
    ``last_open_price``, the lowest price stated for the latest open night
    before it (``price_date``), however far back; NULL if there is none.

    Each night is one row with the lowest price at which it was open. Rows are
    dealt by listing and date before they are grouped: few of them share both, so
    grouping them where they are read would take memory and save nothing."""
    usable = calendar.where(F.col("date").isNotNull() & F.col("available_bool").isNotNull())
    stated = F.when(F.col("available_bool"), F.col("price_clean")).alias("price")
    nights = usable.select("listing_id", "date", "available_bool", stated).repartition("listing_id", "date").groupBy("listing_id", "date").agg(
        F.bool_or("available_bool").alias("open"), F.min("price").alias("price")
    )
    until = Window.partitionBy("listing_id").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offer = F.when(F.col("price").isNotNull(), F.struct("date", "price"))
    # No closed night has an offer, so all nights of a stretch have the same latest one.
    closed = nights.select(
        "listing_id", "date", "open", F.last(offer, ignorenulls=True).over(until).alias("latest"),
        F.date_sub("date", F.count_if(~F.col("open")).over(until).cast("int")).alias("run"),
    ).where(~F.col("open"))
    stretches = closed.groupBy("listing_id", "run").agg(
        F.min("date").alias("first_night"), F.count("*").alias("nights"),
        F.min("latest.date").alias("price_date"), F.min("latest.price").alias("last_open_price"),
    )
    return stretches.drop("run").withColumn("estimated_revenue", F.col("nights") * F.col("last_open_price"))


def forward_availability(calendar: DataFrame, days: int = 30) -> DataFrame:
    """For every listing and known night, how many of the ``days`` dates from
    then on are known, and how many of them are open in at least one unit.
    Missing dates are neither."""
    usable = calendar.where(F.col("date").isNotNull() & F.col("available_bool").isNotNull())
    nights = usable.groupBy("listing_id", "date").agg(F.bool_or("available_bool").alias("open"))
    ahead = Window.partitionBy("listing_id").orderBy(F.unix_date("date")).rangeBetween(0, days - 1)
    return nights.select(
        "listing_id", "date", F.count("*").over(ahead).alias(f"known_nights_{days}"),
        F.count_if("open").over(ahead).alias(f"open_nights_{days}"),
    )
