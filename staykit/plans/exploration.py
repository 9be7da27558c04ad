"""Exploratory summaries over the master and the cleaned calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staykit.operators import exploration
from staykit.plans import inputs
from staykit.plans.inputs import CLEAN_CALENDAR_SQL, MASTER_SQL_CTES


def eda_room_type_supply(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listings, mean and median availability and mean reviews by room type."""
    return exploration.eda_room_type_supply(inputs.listing_master(spark, source_dir))


def eda_room_type_availability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Availability by room type over listings that state both."""
    return exploration.eda_room_type_availability(inputs.listing_master(spark, source_dir))


def eda_top_neighbourhoods(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten neighbourhoods with the most listings, unrounded."""
    return exploration.eda_top_neighbourhoods(inputs.listing_master(spark, source_dir))


def rating_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review ratings in 30 equal-width bins."""
    return exploration.rating_histogram(spark, inputs.clean_listings(spark, source_dir))


def eda_room_type_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review volume by room type."""
    return exploration.eda_room_type_reviews(inputs.listing_master(spark, source_dir))


def monthly_availability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of open nights per calendar month."""
    return exploration.monthly_availability(inputs.clean_calendar(spark, source_dir))


def eda_top_hosts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty hosts with the most listings, the first ten labelled."""
    return exploration.eda_top_hosts(inputs.listing_master(spark, source_dir))


EDA_ROOM_TYPE_SUPPLY_REFERENCE_SQL = MASTER_SQL_CTES + """
SELECT room_type, CAST(count(id) AS BIGINT) AS listing_count, avg(availability_365) AS average_availability_365,
       median(availability_365) AS median_availability_365, avg(number_of_reviews) AS average_number_of_reviews
FROM listing_master WHERE room_type IS NOT NULL GROUP BY room_type ORDER BY listing_count DESC, room_type"""

EDA_ROOM_TYPE_AVAILABILITY_REFERENCE_SQL = MASTER_SQL_CTES + """
SELECT room_type, CAST(count(id) AS BIGINT) AS listing_count, avg(availability_365) AS average_availability_365,
       median(availability_365) AS median_availability_365
FROM listing_master WHERE room_type IS NOT NULL AND availability_365 IS NOT NULL
GROUP BY room_type ORDER BY average_availability_365 DESC, room_type"""

EDA_TOP_NEIGHBOURHOODS_REFERENCE_SQL = MASTER_SQL_CTES + """
SELECT neighbourhood_cleansed, CAST(count(id) AS BIGINT) AS listing_count,
       avg(availability_365) AS average_availability_365, avg(number_of_reviews) AS average_number_of_reviews,
       avg(review_scores_rating) AS average_review_score
FROM listing_master WHERE neighbourhood_cleansed IS NOT NULL GROUP BY neighbourhood_cleansed
ORDER BY listing_count DESC, neighbourhood_cleansed LIMIT 10"""

EDA_ROOM_TYPE_REVIEWS_REFERENCE_SQL = MASTER_SQL_CTES + """
SELECT room_type, CAST(count(id) AS BIGINT) AS listing_count, avg(number_of_reviews) AS average_number_of_reviews,
       median(number_of_reviews) AS median_number_of_reviews, avg(reviews_per_month) AS average_reviews_per_month
FROM listing_master WHERE room_type IS NOT NULL GROUP BY room_type
ORDER BY average_number_of_reviews DESC NULLS LAST, room_type"""

MONTHLY_AVAILABILITY_REFERENCE_SQL = f"""
WITH clean_calendar AS ({CLEAN_CALENDAR_SQL})
SELECT strftime(date, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS calendar_records,
       avg(CASE WHEN available_bool THEN 1 ELSE 0 END) AS availability_rate
FROM clean_calendar WHERE date IS NOT NULL AND available_bool IS NOT NULL GROUP BY month ORDER BY month"""

EDA_TOP_HOSTS_REFERENCE_SQL = MASTER_SQL_CTES + """
SELECT host_id, host_name, listing_count, average_availability_365, average_number_of_reviews,
       CASE WHEN row_number() OVER (ORDER BY listing_count DESC, host_id, host_name NULLS LAST) <= 10
            THEN coalesce(host_name, CAST(host_id AS VARCHAR)) END AS host_label
FROM (
  SELECT host_id, host_name, CAST(count(id) AS BIGINT) AS listing_count,
         avg(availability_365) AS average_availability_365, avg(number_of_reviews) AS average_number_of_reviews
  FROM listing_master WHERE host_id IS NOT NULL GROUP BY host_id, host_name
  ORDER BY listing_count DESC, host_id, host_name NULLS LAST LIMIT 20
) ORDER BY listing_count DESC, host_id, host_name NULLS LAST"""

RATING_HISTOGRAM_REFERENCE_SQL = MASTER_SQL_CTES + """,
r AS (SELECT CAST(review_scores_rating AS DOUBLE) AS r FROM listing_master WHERE review_scores_rating IS NOT NULL),
b0 AS (SELECT min(r) AS lo0, max(r) AS hi0, count(*) AS n FROM r),
b AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM b0 WHERE n > 0),
edges AS (SELECT i AS bin, lo + (i - 1) * ((hi - lo) / 30.0) AS bin_start,
                 CASE WHEN i = 30 THEN hi ELSE lo + i * ((hi - lo) / 30.0) END AS bin_end
          FROM b, range(1, 31) t(i))
SELECT CAST(e.bin AS INTEGER) AS bin, e.bin_start, e.bin_end,
       CAST((SELECT count(*) FROM r WHERE r.r >= e.bin_start AND (r.r < e.bin_end OR (e.bin = 30 AND r.r <= e.bin_end))) AS BIGINT) AS rating_count
FROM edges e ORDER BY bin"""
