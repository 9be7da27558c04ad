"""Per-listing summaries and the enriched listing master.

The calendar and reviews are aggregated to listing grain *before* they meet
the listings, so each big table is shuffled once on its listing id with
map-side partial aggregation; a listing that dominates the calendar only
contributes partial aggregates from every task. The neighbourhood figures are
a second small aggregate joined back; adaptive execution broadcasts it after
measuring its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staykit.functions.numbers import round_half_even, safe_divide
from staykit.operators.cleaning import conform_columns
from staykit.sources.store import reliable_checkpoint

MASTER_LISTING_COLUMNS = (
    "id", "name", "host_id", "host_name", "host_since", "host_is_superhost",
    "host_response_rate_clean", "host_acceptance_rate_clean", "host_tenure_years",
    "neighbourhood_cleansed", "latitude", "longitude", "property_type", "room_type",
    "accommodates", "bedrooms", "beds", "price", "price_clean", "price_per_bedroom",
    "minimum_nights", "maximum_nights", "availability_365", "number_of_reviews",
    "review_scores_rating", "review_scores_cleanliness", "review_scores_location",
    "review_scores_communication", "reviews_per_month",
)

CALENDAR_SUMMARY_COLUMNS = (
    "total_calendar_days", "available_days", "average_calendar_price", "median_calendar_price",
    "unavailable_days", "occupancy_rate_estimate", "estimated_annual_revenue",
)

REVIEW_SUMMARY_COLUMNS = (
    "total_reviews_from_reviews_file", "first_review_date", "last_review_date",
    "review_period_days", "review_frequency_per_month",
)

NEIGHBOURHOOD_METRIC_COLUMNS = (
    "listing_count_neighbourhood", "median_price_neighbourhood",
    "average_price_neighbourhood", "average_rating_neighbourhood",
)

DAYS_PER_MONTH = 30.44


def calendar_summary(calendar: DataFrame, approximate_median: bool = False, accuracy: int = 10000) -> DataFrame:
    """Per listing: nights with a known flag, open and booked nights, mean
    and median price, occupancy estimate (4 dp) and booked-night revenue
    (2 dp, not scaled to a year).

    The exact median keeps each listing's distinct prices in its aggregation
    buffer; ``approximate_median`` switches to ``percentile_approx`` for
    calendars where that is too much."""
    median = (
        F.percentile_approx("price_clean", 0.5, accuracy)
        if approximate_median
        else F.median("price_clean")
    )
    has_flag = "available_bool" in calendar.columns
    agg = calendar.filter(F.col("listing_id").isNotNull()).groupBy("listing_id").agg(
        (F.count("available_bool") if has_flag else F.lit(0).cast("bigint")).alias("total_calendar_days"),
        (F.count_if(F.col("available_bool")) if has_flag else F.lit(0).cast("bigint")).alias("available_days"),
        F.avg("price_clean").alias("average_calendar_price"),
        median.cast("double").alias("median_calendar_price"),
    )
    unavailable = F.col("total_calendar_days") - F.col("available_days")
    return agg.select(
        "listing_id",
        "total_calendar_days",
        "available_days",
        "average_calendar_price",
        "median_calendar_price",
        unavailable.alias("unavailable_days"),
        round_half_even(safe_divide(unavailable, F.col("total_calendar_days")), 4).alias("occupancy_rate_estimate"),
        round_half_even(unavailable * F.col("average_calendar_price"), 2).alias("estimated_annual_revenue"),
    )


def review_summary(reviews: DataFrame) -> DataFrame:
    """Per listing: review rows, first and last valid date, span in days and
    reviews per month (2 dp, NULL for a zero or unknown span)."""
    base = reviews.filter(F.col("listing_id").isNotNull())
    if "date" not in reviews.columns:
        return base.groupBy("listing_id").agg(F.count(F.lit(1)).alias("total_reviews_from_reviews_file"))
    agg = base.groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("total_reviews_from_reviews_file"),
        F.min("date").alias("first_review_date"),
        F.max("date").alias("last_review_date"),
    )
    period = F.datediff("last_review_date", "first_review_date").cast("bigint")
    return agg.select(
        "listing_id",
        "total_reviews_from_reviews_file",
        "first_review_date",
        "last_review_date",
        period.alias("review_period_days"),
        round_half_even(
            safe_divide(F.col("total_reviews_from_reviews_file"), period / F.lit(DAYS_PER_MONTH)), 2
        ).alias("review_frequency_per_month"),
    )


def attach_summaries(listings: DataFrame, calendar_figures: DataFrame, review_figures: DataFrame) -> DataFrame:
    """Left-join both listing-grain summaries on ``id``; unmatched listings
    get NULL figures (counts included)."""
    cal = calendar_figures.withColumnRenamed("listing_id", "id")
    rev = review_figures.withColumnRenamed("listing_id", "id")
    return listings.join(cal, "id", "left").join(rev, "id", "left")


def analysis_price(df: DataFrame) -> DataFrame:
    """Listing price, else the calendar's median price, else its mean."""
    sources = [c for c in ("price_clean", "median_calendar_price", "average_calendar_price") if c in df.columns]
    if not sources:
        return df
    return df.withColumn("analysis_price", F.coalesce(*[F.col(c) for c in sources]).cast("double"))


def neighbourhood_metrics(master: DataFrame) -> DataFrame:
    """Per non-NULL neighbourhood: listings, median and mean analysis price
    and mean rating."""
    aggs = [F.count(F.lit(1)).alias("listing_count_neighbourhood")]
    if "analysis_price" in master.columns:
        aggs += [
            F.median("analysis_price").cast("double").alias("median_price_neighbourhood"),
            F.avg("analysis_price").alias("average_price_neighbourhood"),
        ]
    if "review_scores_rating" in master.columns:
        aggs.append(F.avg("review_scores_rating").alias("average_rating_neighbourhood"))
    return master.filter(F.col("neighbourhood_cleansed").isNotNull()).groupBy("neighbourhood_cleansed").agg(*aggs)


def attach_neighbourhood_metrics(master: DataFrame) -> DataFrame:
    if "neighbourhood_cleansed" not in master.columns:
        return master
    metrics = neighbourhood_metrics(master)
    return master.join(metrics, "neighbourhood_cleansed", "left").select(
        *master.columns,
        *[c for c in NEIGHBOURHOOD_METRIC_COLUMNS if c in metrics.columns],
    )


def listing_master(
    clean_listings: DataFrame,
    clean_calendar: DataFrame,
    clean_reviews: DataFrame,
    materialize: bool = False,
) -> DataFrame:
    """One row per cleaned listing: its 29 listing columns, calendar and
    review figures, analysis price and neighbourhood figures (46 columns).

    The neighbourhood figures read the calendar-derived analysis price a
    second time. With ``materialize`` the listing-grain calendar summary is
    checkpointed to the session's checkpoint folder first, so the calendar
    is scanned and shuffled once; ask for it where the whole master is
    stored. Without it everything stays lazy, and a query that uses no
    calendar column reads no calendar."""
    from staykit.sources.raw import require_columns

    require_columns(clean_listings, "listings", ["id"])
    require_columns(clean_calendar, "calendar", ["listing_id"])
    require_columns(clean_reviews, "reviews", ["listing_id"])
    base = conform_columns(clean_listings, MASTER_LISTING_COLUMNS, required=["id"])
    cal = calendar_summary(clean_calendar)
    rev = review_summary(clean_reviews)
    if materialize:
        cal = reliable_checkpoint(cal)
    joined = attach_summaries(base, cal, rev)
    return attach_neighbourhood_metrics(analysis_price(joined))
