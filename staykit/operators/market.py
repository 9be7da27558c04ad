"""The warehouse's market questions.

Measures are means or medians over non-NULL values, rounded half away from
zero (2 dp, occupancy 4 dp). NULL keys form their own group. Every top-k
breaks ties on the group key, ascending with NULLs last, so results do not
depend on partitioning. Each question is one partial/final aggregate; the
top-k runs as ``TakeOrderedAndProject`` over the small aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staykit.functions.flags import lenient_flag

from staykit.functions.numbers import round_mean_half_away


def _avg(c: str, places: int = 2) -> Column:
    return round_mean_half_away(F.avg(c), places)


def _median(c: str, places: int = 2, approximate: bool = False, accuracy: int = 10000) -> Column:
    m = F.percentile_approx(c, 0.5, accuracy) if approximate else F.median(c)
    return round_mean_half_away(m, places)


def room_type_supply(fact_listing: DataFrame, approximate_median: bool = False) -> DataFrame:
    """By room type: listings, mean and median availability, mean reviews."""
    return (
        fact_listing.groupBy("room_type")
        .agg(
            F.count(F.lit(1)).alias("listing_count"),
            _avg("availability_365").alias("average_availability_365"),
            _median("availability_365", approximate=approximate_median).alias("median_availability_365"),
            _avg("number_of_reviews").alias("average_number_of_reviews"),
        )
        .orderBy(F.col("listing_count").desc(), F.col("room_type").asc_nulls_last())
    )


def top_neighbourhood_supply(fact_listing: DataFrame, k: int = 10) -> DataFrame:
    return (
        fact_listing.groupBy("neighbourhood_cleansed")
        .agg(
            F.count(F.lit(1)).alias("listing_count"),
            _avg("availability_365").alias("average_availability_365"),
            _avg("number_of_reviews").alias("average_number_of_reviews"),
            _avg("review_scores_rating").alias("average_review_score"),
        )
        .orderBy(F.col("listing_count").desc(), F.col("neighbourhood_cleansed").asc_nulls_last())
        .limit(k)
    )


def top_neighbourhood_occupancy(fact_listing: DataFrame, k: int = 10) -> DataFrame:
    """Ranked by the rounded mean occupancy among listings with an estimate."""
    return (
        fact_listing.filter(F.col("occupancy_rate_estimate").isNotNull())
        .groupBy("neighbourhood_cleansed")
        .agg(
            F.count(F.lit(1)).alias("listing_count"),
            _avg("occupancy_rate_estimate", 4).alias("average_occupancy_rate_estimate"),
            _avg("availability_365").alias("average_availability_365"),
            _avg("number_of_reviews").alias("average_number_of_reviews"),
        )
        .orderBy(F.col("average_occupancy_rate_estimate").desc(), F.col("neighbourhood_cleansed").asc_nulls_last())
        .limit(k)
    )


def superhost_scores(fact_listing: DataFrame, dim_host: DataFrame) -> DataFrame:
    """Rated listings joined to every host-dimension row of their host.

    Both sides are counted by host first and the counts multiplied, so a host
    with many listings and many dimension rows stays a few rows."""
    rated = (
        fact_listing.filter(F.col("review_scores_rating").isNotNull())
        .groupBy("host_id", "review_scores_rating")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.count("number_of_reviews").alias("counted"),
            F.sum("number_of_reviews").alias("reviews"),
        )
    )
    hosts = dim_host.groupBy("host_id", "host_is_superhost").agg(F.count(F.lit(1)).alias("times"))
    times = F.coalesce("times", F.lit(1))
    weight = F.col("listings") * times
    return (
        rated.join(hosts, "host_id", "left")
        .groupBy("host_is_superhost")
        .agg(
            F.sum(weight).alias("listing_count"),
            round_mean_half_away(F.sum(F.col("review_scores_rating") * weight) / F.sum(weight), 2).alias("average_review_score"),
            round_mean_half_away(F.percentile("review_scores_rating", F.lit(0.5), weight), 2).alias("median_review_score"),
            round_mean_half_away(
                F.try_divide(F.sum(F.col("reviews") * times), F.sum(F.col("counted") * times)), 2
            ).alias("average_number_of_reviews"),
        )
        .orderBy(F.col("average_review_score").desc_nulls_last(), F.col("host_is_superhost").desc_nulls_last())
    )


def weekend_availability(fact_calendar_daily: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Share of nights open, weekend against weekday; NULL flags count as
    closed, rows without a valid date form the NULL group. Nights are counted
    by date first, so only a few hundred rows meet the date dimension."""
    by_date = fact_calendar_daily.groupBy("date").agg(
        F.count(F.lit(1)).alias("nights"), F.count_if(F.col("available_bool")).alias("open_nights")
    )
    return (
        by_date.join(dim_date.select("date", "is_weekend"), "date", "left")
        .groupBy("is_weekend")
        .agg(
            F.sum("nights").alias("calendar_records"),
            round_mean_half_away(F.sum("open_nights") / F.sum("nights"), 4).alias("availability_rate"),
        )
        .orderBy(F.col("is_weekend").desc_nulls_last())
    )


def host_concentration(fact_listing: DataFrame, dim_host: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` hosts with the most listings, counted by host before the
    join to the host dimension (see ``superhost_scores``)."""
    measures = ("availability_365", "number_of_reviews")
    listings = fact_listing.groupBy(F.col("host_id").alias("listing_host_id")).agg(
        F.count("listing_id").alias("listings"),
        *[F.sum(c).alias(f"{c}_sum") for c in measures],
        *[F.count(c).alias(f"{c}_count") for c in measures],
    )
    hosts = dim_host.groupBy("host_id", "host_name").agg(F.count(F.lit(1)).alias("times"))
    times = F.coalesce("times", F.lit(1))

    def mean(c: str) -> Column:
        total = F.try_divide(F.sum(F.col(f"{c}_sum") * times), F.sum(F.col(f"{c}_count") * times))
        return round_mean_half_away(total, 2).alias(f"average_{c}")

    return (
        listings.join(hosts, F.col("listing_host_id") == F.col("host_id"), "left")
        .groupBy("host_id", "host_name")
        .agg(F.sum(F.col("listings") * times).alias("listing_count"), *map(mean, measures))
        .orderBy(
            F.col("listing_count").desc(),
            F.col("host_id").asc_nulls_last(),
            F.col("host_name").asc_nulls_last(),
        )
        .limit(k)
    )


def room_type_activity(fact_listing: DataFrame) -> DataFrame:
    return (
        fact_listing.groupBy("room_type")
        .agg(
            F.count(F.lit(1)).alias("listing_count"),
            _avg("number_of_reviews").alias("average_number_of_reviews"),
            _avg("reviews_per_month").alias("average_reviews_per_month"),
            _avg("availability_365").alias("average_availability_365"),
            _avg("review_scores_rating").alias("average_review_score"),
        )
        .orderBy(F.col("listing_count").desc(), F.col("room_type").asc_nulls_last())
    )


HEADLINE_COLUMNS = (
    "headline", "subject", "listing_count", "average_availability_365", "average_number_of_reviews",
    "average_occupancy_rate_estimate", "average_review_score",
)


def _headline(df: DataFrame, name: str, subject: Column, occupancy: bool, rating: bool) -> DataFrame:
    top = df.limit(1)
    return top.select(
        F.lit(name).alias("headline"),
        subject.cast("string").alias("subject"),
        "listing_count",
        "average_availability_365",
        "average_number_of_reviews",
        (F.col("average_occupancy_rate_estimate") if occupancy else F.lit(None).cast("double")).alias(
            "average_occupancy_rate_estimate"
        ),
        (F.col("average_review_score") if rating else F.lit(None).cast("double")).alias("average_review_score"),
    )


def market_headlines(fact_listing: DataFrame, dim_host: DataFrame) -> DataFrame:
    """Leading room type, neighbourhood by supply and by occupancy, and
    leading host, as one four-row table."""
    parts = [
        _headline(room_type_supply(fact_listing), "room_type_supply", F.col("room_type"), False, False),
        _headline(top_neighbourhood_supply(fact_listing, 1), "neighbourhood_supply",
                  F.col("neighbourhood_cleansed"), False, True),
        _headline(top_neighbourhood_occupancy(fact_listing, 1), "neighbourhood_occupancy",
                  F.col("neighbourhood_cleansed"), True, False),
        _headline(host_concentration(fact_listing, dim_host, 1), "host_concentration",
                  F.coalesce(F.col("host_name"), F.col("host_id").cast("string")), False, False),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def neighbourhood_scorecard(master: DataFrame, sentiment_by_neighbourhood: DataFrame) -> DataFrame:
    """One row per non-NULL neighbourhood: supply, availability, occupancy,
    rating, median analysis price, calendar openness and review sentiment.

    Calendar nights come from the master's listing-grain calendar figures,
    so the calendar is not re-read; sentiment is the neighbourhood-level
    table, joined on the key. Neighbourhoods without reviews get 0 reviews
    and a NULL score."""
    base = master.filter(F.col("neighbourhood_cleansed").isNotNull()).groupBy("neighbourhood_cleansed").agg(
        F.count(F.lit(1)).alias("listing_count"),
        F.avg("availability_365").alias("average_availability_365"),
        F.avg("occupancy_rate_estimate").alias("average_occupancy_rate_estimate"),
        F.avg("review_scores_rating").alias("average_review_score"),
        F.median("analysis_price").cast("double").alias("median_analysis_price"),
        F.coalesce(F.sum("total_calendar_days"), F.lit(0)).cast("bigint").alias("calendar_nights"),
        F.sum("available_days").alias("_open"),
    )
    sentiment = sentiment_by_neighbourhood.select("neighbourhood_cleansed", "total_reviews", "average_sentiment_score")
    return base.join(sentiment, "neighbourhood_cleansed", "left").select(
        "neighbourhood_cleansed",
        "listing_count",
        "average_availability_365",
        "average_occupancy_rate_estimate",
        "average_review_score",
        "median_analysis_price",
        "calendar_nights",
        F.try_divide(F.col("_open").cast("double"), F.col("calendar_nights")).alias("calendar_availability_rate"),
        F.coalesce(F.col("total_reviews"), F.lit(0)).cast("bigint").alias("total_reviews"),
        "average_sentiment_score",
    )


def supply_cube(master: DataFrame) -> DataFrame:
    """Listings, distinct hosts and median price for every combination of
    neighbourhood, room type and superhost status, with all subtotals and the
    grand total. A column that a subtotal leaves out is NULL and its mark true;
    with the mark false, NULL stands for listings without a value."""
    marks = {"neighbourhood_cleansed": "all_neighbourhoods", "room_type": "all_room_types", "host_is_superhost": "all_superhosts"}
    rows = master.select(
        "neighbourhood_cleansed", "room_type", lenient_flag("host_is_superhost").alias("host_is_superhost"), "host_id", "analysis_price"
    )
    return rows.cube(*marks).agg(
        *[(F.grouping(column) == 1).alias(mark) for column, mark in marks.items()],
        F.count("*").alias("listing_count"),
        F.count_distinct("host_id").alias("host_count"),
        F.median("analysis_price").alias("median_price"),
    )
