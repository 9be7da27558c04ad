"""Star schema over the listing master and the cleaned calendar and reviews.

Dimensions are whole-row DISTINCT with a non-NULL natural key: no surrogate
keys, no history. A host whose listings disagree on an attribute keeps one
dimension row per combination, as the warehouse questions expect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staykit.functions.flags import lenient_flag

DIM_HOST_COLUMNS = (
    "host_id", "host_name", "host_since", "host_is_superhost",
    "host_response_rate_clean", "host_acceptance_rate_clean", "host_tenure_years",
)

DIM_NEIGHBOURHOOD_COLUMNS = (
    "neighbourhood_cleansed", "listing_count_neighbourhood", "median_price_neighbourhood",
    "average_price_neighbourhood", "average_rating_neighbourhood",
)

FACT_LISTING_COLUMNS = (
    "id", "host_id", "neighbourhood_cleansed", "room_type", "analysis_price", "property_type",
    "accommodates", "bedrooms", "beds", "price_clean", "price_per_bedroom", "minimum_nights",
    "maximum_nights", "availability_365", "number_of_reviews", "review_scores_rating",
    "review_scores_cleanliness", "review_scores_location", "review_scores_communication",
    "reviews_per_month", "total_calendar_days", "available_days", "unavailable_days",
    "occupancy_rate_estimate", "estimated_annual_revenue", "total_reviews_from_reviews_file",
    "review_frequency_per_month",
)

FACT_CALENDAR_COLUMNS = (
    "listing_id", "date", "available_bool", "price_clean", "adjusted_price_clean",
    "minimum_nights", "maximum_nights",
)

FACT_REVIEW_COLUMNS = ("listing_id", "id", "date", "reviewer_id", "reviewer_name", "comments")


def _present(df: DataFrame, columns) -> list[str]:
    return [c for c in columns if c in df.columns]


def dim_host(master: DataFrame) -> DataFrame:
    cols = [
        lenient_flag("host_is_superhost").alias("host_is_superhost") if c == "host_is_superhost" else F.col(c)
        for c in _present(master, DIM_HOST_COLUMNS)
    ]
    return master.filter(F.col("host_id").isNotNull()).select(*cols).distinct()


def dim_neighbourhood(master: DataFrame) -> DataFrame:
    return (
        master.filter(F.col("neighbourhood_cleansed").isNotNull())
        .select(*_present(master, DIM_NEIGHBOURHOOD_COLUMNS))
        .distinct()
    )


def dim_room_type(master: DataFrame) -> DataFrame:
    return master.filter(F.col("room_type").isNotNull()).select("room_type").distinct()


def dim_date(clean_calendar: DataFrame) -> DataFrame:
    return (
        clean_calendar.filter(F.col("date").isNotNull())
        .select("date", "day_of_week", "is_weekend")
        .distinct()
    )


def fact_listing(master: DataFrame) -> DataFrame:
    return master.select(
        *[F.col(c).alias("listing_id") if c == "id" else F.col(c) for c in _present(master, FACT_LISTING_COLUMNS)]
    )


def fact_calendar_daily(clean_calendar: DataFrame) -> DataFrame:
    return clean_calendar.select(*_present(clean_calendar, FACT_CALENDAR_COLUMNS))


def fact_reviews(clean_reviews: DataFrame) -> DataFrame:
    return clean_reviews.select(
        *[F.col(c).alias("review_id") if c == "id" else F.col(c) for c in _present(clean_reviews, FACT_REVIEW_COLUMNS)]
    )
