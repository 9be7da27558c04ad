"""Exploratory summaries of the master and calendar.

Unlike the warehouse questions these are unrounded, drop NULL keys and count
non-NULL ids. The rating histogram is a table of bin counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F



def eda_room_type_supply(master: DataFrame) -> DataFrame:
    return (
        master.filter(F.col("room_type").isNotNull())
        .groupBy("room_type")
        .agg(
            F.count("id").alias("listing_count"),
            F.avg("availability_365").alias("average_availability_365"),
            F.median("availability_365").cast("double").alias("median_availability_365"),
            F.avg("number_of_reviews").alias("average_number_of_reviews"),
        )
        .orderBy(F.col("listing_count").desc(), F.col("room_type").asc())
    )


def eda_room_type_availability(master: DataFrame) -> DataFrame:
    return (
        master.filter(F.col("room_type").isNotNull() & F.col("availability_365").isNotNull())
        .groupBy("room_type")
        .agg(
            F.count("id").alias("listing_count"),
            F.avg("availability_365").alias("average_availability_365"),
            F.median("availability_365").cast("double").alias("median_availability_365"),
        )
        .orderBy(F.col("average_availability_365").desc(), F.col("room_type").asc())
    )


def eda_top_neighbourhoods(master: DataFrame, k: int = 10) -> DataFrame:
    return (
        master.filter(F.col("neighbourhood_cleansed").isNotNull())
        .groupBy("neighbourhood_cleansed")
        .agg(
            F.count("id").alias("listing_count"),
            F.avg("availability_365").alias("average_availability_365"),
            F.avg("number_of_reviews").alias("average_number_of_reviews"),
            F.avg("review_scores_rating").alias("average_review_score"),
        )
        .orderBy(F.col("listing_count").desc(), F.col("neighbourhood_cleansed").asc())
        .limit(k)
    )


def eda_room_type_reviews(master: DataFrame) -> DataFrame:
    return (
        master.filter(F.col("room_type").isNotNull())
        .groupBy("room_type")
        .agg(
            F.count("id").alias("listing_count"),
            F.avg("number_of_reviews").alias("average_number_of_reviews"),
            F.median("number_of_reviews").cast("double").alias("median_number_of_reviews"),
            F.avg("reviews_per_month").alias("average_reviews_per_month"),
        )
        .orderBy(F.col("average_number_of_reviews").desc_nulls_last(), F.col("room_type").asc())
    )


def monthly_availability(clean_calendar: DataFrame) -> DataFrame:
    """Share of open nights per ``yyyy-MM`` month over rows with a valid
    date and a known flag."""
    return (
        clean_calendar.filter(F.col("date").isNotNull() & F.col("available_bool").isNotNull())
        .groupBy(F.date_format("date", "yyyy-MM").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("calendar_records"),
            F.avg(F.col("available_bool").cast("int")).alias("availability_rate"),
        )
        .orderBy("month")
    )


def eda_top_hosts(master: DataFrame, k: int = 20, labelled: int = 10) -> DataFrame:
    """Top hosts by listings; the first ``labelled`` rows get a display
    label, the name or else the id."""
    top = (
        master.filter(F.col("host_id").isNotNull())
        .groupBy("host_id", "host_name")
        .agg(
            F.count("id").alias("listing_count"),
            F.avg("availability_365").alias("average_availability_365"),
            F.avg("number_of_reviews").alias("average_number_of_reviews"),
        )
        .orderBy(F.col("listing_count").desc(), F.col("host_id").asc(), F.col("host_name").asc_nulls_last())
        .limit(k)
    )
    # The window runs over at most k rows that are already ordered.
    from pyspark.sql import Window

    order = Window.orderBy(F.col("listing_count").desc(), F.col("host_id").asc(), F.col("host_name").asc_nulls_last())
    rank = F.row_number().over(order)
    label = F.when(rank <= labelled, F.coalesce(F.col("host_name"), F.col("host_id").cast("string")))
    return top.withColumn("host_label", label).orderBy(
        F.col("listing_count").desc(), F.col("host_id").asc(), F.col("host_name").asc_nulls_last()
    )


def rating_histogram(spark: SparkSession, master: DataFrame, bins: int = 30, column: str = "review_scores_rating") -> DataFrame:
    """Counts of non-NULL ratings in ``bins`` equal-width bins from the lowest
    to the highest rating; the last bin includes the highest. A single
    distinct value widens the range by 0.5 each side. All bins are listed,
    empty ones with 0; no rows without ratings.

    The bounds are one scalar aggregate; bin assignment is a narrow
    projection, so the only shuffle carries one partial count per bin."""
    ratings = master.select(F.col(column).cast("double").alias("r")).filter(F.col("r").isNotNull())
    bounds = ratings.agg(F.min("r").alias("lo0"), F.max("r").alias("hi0"), F.count(F.lit(1)).alias("n"))
    same = F.col("lo0") == F.col("hi0")
    bounds = bounds.filter(F.col("n") > 0).select(
        F.when(same, F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
        F.when(same, F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"),
    )
    lo = bounds.select("lo").scalar()
    hi = bounds.select("hi").scalar()
    width = (hi - lo) / F.lit(float(bins))

    def edge(i):
        return F.when(i >= bins, hi).otherwise(lo + i.cast("double") * width)

    guess = F.least(F.greatest(F.floor((F.col("r") - lo) / width), F.lit(0)), F.lit(bins - 1)).cast("int")
    # Correct the float guess against the actual edges, as NumPy does.
    lower_fix = F.when(F.col("r") < edge(F.col("g")), F.col("g") - 1).otherwise(F.col("g"))
    upper_fix = F.when(
        (F.col("g1") < bins - 1) & (F.col("r") >= edge(F.col("g1") + 1)), F.col("g1") + 1
    ).otherwise(F.col("g1"))
    assigned = (
        ratings.select("r", guess.alias("g"))
        .select("r", lower_fix.alias("g1"))
        .select((upper_fix + 1).alias("bin"))
    )
    counts = assigned.groupBy("bin").agg(F.count(F.lit(1)).alias("rating_count"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    grid = grid.filter(lo.isNotNull())
    b = F.col("bin")
    return (
        grid.join(counts, "bin", "left")
        .select(
            b.alias("bin"),
            edge(b - 1).alias("bin_start"),
            edge(b).alias("bin_end"),
            F.coalesce(F.col("rating_count"), F.lit(0)).cast("bigint").alias("rating_count"),
        )
        .orderBy("bin")
    )

