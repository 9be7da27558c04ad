"""Declared column types of the four raw inputs, in raw scrape order.

Columns are bound by name, so a feed may omit columns or add new ones; only
the declared ones are cast.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L, _D, _S = T.LongType(), T.DoubleType(), T.StringType()

# Listings: 79 columns in the scraper's order with their stored types.
LISTINGS_COLUMNS: list[tuple[str, T.DataType]] = [
    ("id", _L), ("listing_url", _S), ("scrape_id", _L), ("last_scraped", _S), ("source", _S),
    ("name", _S), ("description", _S), ("neighborhood_overview", _S), ("picture_url", _S),
    ("host_id", _L), ("host_url", _S), ("host_name", _S), ("host_since", _S),
    ("host_location", _S), ("host_about", _S), ("host_response_time", _S),
    ("host_response_rate", _S), ("host_acceptance_rate", _S), ("host_is_superhost", _S),
    ("host_thumbnail_url", _S), ("host_picture_url", _S), ("host_neighbourhood", _S),
    ("host_listings_count", _D), ("host_total_listings_count", _D), ("host_verifications", _S),
    ("host_has_profile_pic", _S), ("host_identity_verified", _S), ("neighbourhood", _S),
    ("neighbourhood_cleansed", _S), ("neighbourhood_group_cleansed", _S), ("latitude", _D),
    ("longitude", _D), ("property_type", _S), ("room_type", _S), ("accommodates", _L),
    ("bathrooms", _D), ("bathrooms_text", _S), ("bedrooms", _D), ("beds", _D), ("amenities", _S),
    ("price", _S), ("minimum_nights", _L), ("maximum_nights", _L),
    ("minimum_minimum_nights", _D), ("maximum_minimum_nights", _D),
    ("minimum_maximum_nights", _D), ("maximum_maximum_nights", _D),
    ("minimum_nights_avg_ntm", _D), ("maximum_nights_avg_ntm", _D), ("calendar_updated", _S),
    ("has_availability", _S), ("availability_30", _L), ("availability_60", _L),
    ("availability_90", _L), ("availability_365", _L), ("calendar_last_scraped", _S),
    ("number_of_reviews", _L), ("number_of_reviews_ltm", _L), ("number_of_reviews_l30d", _L),
    ("availability_eoy", _L), ("number_of_reviews_ly", _L), ("estimated_occupancy_l365d", _L),
    ("estimated_revenue_l365d", _D), ("first_review", _S), ("last_review", _S),
    ("review_scores_rating", _D), ("review_scores_accuracy", _D),
    ("review_scores_cleanliness", _D), ("review_scores_checkin", _D),
    ("review_scores_communication", _D), ("review_scores_location", _D),
    ("review_scores_value", _D), ("license", _S), ("instant_bookable", _S),
    ("calculated_host_listings_count", _L), ("calculated_host_listings_count_entire_homes", _L),
    ("calculated_host_listings_count_private_rooms", _L),
    ("calculated_host_listings_count_shared_rooms", _L), ("reviews_per_month", _D),
]

CALENDAR_COLUMNS: list[tuple[str, T.DataType]] = [
    ("listing_id", _L), ("date", _S), ("available", _S), ("price", _S),
    ("adjusted_price", _S), ("minimum_nights", _L), ("maximum_nights", _L),
]

REVIEWS_COLUMNS: list[tuple[str, T.DataType]] = [
    ("listing_id", _L), ("id", _L), ("date", _S), ("reviewer_id", _L),
    ("reviewer_name", _S), ("comments", _S),
]

NEIGHBOURHOODS_COLUMNS: list[tuple[str, T.DataType]] = [
    ("neighbourhood_group", _S), ("neighbourhood", _S),
]


def as_struct(columns: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in columns])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "listings": as_struct(LISTINGS_COLUMNS),
    "calendar": as_struct(CALENDAR_COLUMNS),
    "reviews": as_struct(REVIEWS_COLUMNS),
    "neighbourhoods": as_struct(NEIGHBOURHOODS_COLUMNS),
}

# Columns without which a later stage cannot run.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "listings": ("id",),
    "calendar": ("listing_id", "available", "price"),
    "reviews": ("listing_id",),
    "neighbourhoods": (),
}

RAW_TABLES = ("listings", "calendar", "reviews", "neighbourhoods")
