"""Cleaning outputs, listing-grain summaries and the listing master."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staykit.operators import enrichment, nights
from staykit.plans import inputs
from staykit.plans.inputs import (
    CALENDAR_SUMMARY_SQL_BODY,
    CLEAN_CALENDAR_SQL,
    CLEAN_REVIEWS_SQL,
    MASTER_SQL_CTES,
    REVIEW_SUMMARY_SQL_BODY,
    sql_title,
)
from staykit.sources.store import Workspace


def clean_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned listings: parsed price, dates and rates, tidy categories,
    valid coordinates only, host tenure and price per bedroom."""
    return inputs.clean_listings(spark, source_dir)


def clean_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every calendar row with parsed date, day name, weekend flag, parsed
    prices and a strict availability flag."""
    return inputs.clean_calendar(spark, source_dir)


def clean_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every review row with its date parsed."""
    return inputs.clean_reviews(spark, source_dir)


def clean_neighbourhoods(spark: SparkSession, source_dir: str) -> DataFrame:
    """The neighbourhood lookup, trimmed and title-cased."""
    return inputs.clean_neighbourhoods(spark, source_dir)


def calendar_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-listing nights, open and booked nights, prices, occupancy and
    booked-night revenue."""
    return enrichment.calendar_summary(inputs.clean_calendar(spark, source_dir))


def approx_calendar_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """``calendar_summary`` with a bounded-memory approximate median price."""
    return enrichment.calendar_summary(inputs.clean_calendar(spark, source_dir), approximate_median=True)


def review_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-listing review count, first and last date, span and monthly rate."""
    return enrichment.review_summary(inputs.clean_reviews(spark, source_dir))


def listing_master_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the listing master, store it as ``listing_master`` (replacing
    the earlier one) and return the stored table."""
    ws = Workspace.for_source(spark, source_dir)
    return ws.store(inputs.listing_master(spark, source_dir, materialize=True), "listing_master")


def closed_night_stretches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unbroken stretches of closed nights per listing, which tell short stays
    from long blocks behind the occupancy estimate."""
    return nights.closed_night_stretches(inputs.clean_calendar(spark, source_dir))


def closed_stretch_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each closed stretch may have earned at the last open price."""
    return nights.closed_stretch_revenue(inputs.clean_calendar(spark, source_dir))


def forward_availability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open nights among the next 30, for every listing and night."""
    return nights.forward_availability(inputs.clean_calendar(spark, source_dir))


CLEAN_CALENDAR_REFERENCE_SQL = CLEAN_CALENDAR_SQL
CLEAN_REVIEWS_REFERENCE_SQL = CLEAN_REVIEWS_SQL
CLEAN_NEIGHBOURHOODS_REFERENCE_SQL = (
    f"SELECT {sql_title('neighbourhood_group')} AS neighbourhood_group, "
    f"{sql_title('neighbourhood')} AS neighbourhood FROM neighbourhoods"
)
CALENDAR_SUMMARY_REFERENCE_SQL = f"WITH clean_calendar AS ({CLEAN_CALENDAR_SQL}) {CALENDAR_SUMMARY_SQL_BODY}"
REVIEW_SUMMARY_REFERENCE_SQL = f"WITH clean_reviews AS ({CLEAN_REVIEWS_SQL}) {REVIEW_SUMMARY_SQL_BODY}"
LISTING_MASTER_REFERENCE_SQL = MASTER_SQL_CTES + " SELECT * FROM listing_master"
CLOSED_NIGHT_STRETCHES_REFERENCE_SQL = f"""
WITH clean_calendar AS ({CLEAN_CALENDAR_SQL}),
closed AS (
  SELECT listing_id, date FROM clean_calendar WHERE date IS NOT NULL AND available_bool IS NOT NULL
  GROUP BY listing_id, date HAVING NOT bool_or(available_bool)
),
opening AS (
  SELECT *, date - lag(date) OVER (PARTITION BY listing_id ORDER BY date) IS DISTINCT FROM 1 AS opens FROM closed
),
numbered AS (SELECT *, sum(opens::int) OVER (PARTITION BY listing_id ORDER BY date) AS run FROM opening)
SELECT listing_id, min(date) AS first_night, max(date) AS last_night, max(date) - min(date) + 1 AS nights
FROM numbered GROUP BY listing_id, run"""
CLOSED_STRETCH_REVENUE_REFERENCE_SQL = f"""
WITH stretch AS ({CLOSED_NIGHT_STRETCHES_REFERENCE_SQL}),
offer AS (
  SELECT listing_id, date, min(price_clean) AS price FROM ({CLEAN_CALENDAR_SQL})
  WHERE date IS NOT NULL AND available_bool AND price_clean IS NOT NULL GROUP BY listing_id, date
)
SELECT s.listing_id, first_night, nights, o.date AS price_date, o.price AS last_open_price, nights * o.price AS estimated_revenue
FROM stretch s ASOF LEFT JOIN offer o ON s.listing_id = o.listing_id AND s.first_night > o.date"""
FORWARD_AVAILABILITY_REFERENCE_SQL = f"""
SELECT listing_id, date, count(*) OVER ahead AS known_nights_30, count(*) FILTER (open) OVER ahead AS open_nights_30
FROM (
  SELECT listing_id, date, bool_or(available_bool) AS open FROM ({CLEAN_CALENDAR_SQL})
  WHERE date IS NOT NULL AND available_bool IS NOT NULL GROUP BY listing_id, date
)
WINDOW ahead AS (PARTITION BY listing_id ORDER BY date RANGE BETWEEN CURRENT ROW AND INTERVAL 29 DAYS FOLLOWING)"""
