"""Lazy builders of the cleaned tables and the listing master from a source
folder. Nothing is computed until an action; Catalyst prunes every raw column
a query does not use, down to the Parquet scan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staykit.operators import cleaning, enrichment, warehouse
from staykit.sources.raw import read_table


def raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return read_table(spark, source_dir, name)


def clean_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.clean_listings(raw(spark, source_dir, "listings"))


def clean_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.clean_calendar(raw(spark, source_dir, "calendar"))


def clean_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.clean_reviews(raw(spark, source_dir, "reviews"))


def clean_neighbourhoods(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.clean_neighbourhoods(raw(spark, source_dir, "neighbourhoods"))


def listing_master(spark: SparkSession, source_dir: str, materialize: bool = False) -> DataFrame:
    return enrichment.listing_master(
        clean_listings(spark, source_dir),
        clean_calendar(spark, source_dir),
        clean_reviews(spark, source_dir),
        materialize,
    )


def fact_listing(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse.fact_listing(listing_master(spark, source_dir))


def dim_host(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse.dim_host(listing_master(spark, source_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the same tables, used by the tests to check the
# Spark plans. The raw tables are views named listings, calendar, reviews and
# neighbourhoods. The fragments below spell out the cleaning rules in SQL.
# ---------------------------------------------------------------------------

DECIMAL_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def sql_strip(e: str) -> str:
    return f"regexp_replace({e}, '^\\s+|\\s+$', '', 'g')"


def sql_decimal(e: str) -> str:
    t = sql_strip(f"CAST({e} AS VARCHAR)")
    return f"(CASE WHEN regexp_full_match({t}, '{DECIMAL_RE}') THEN TRY_CAST({t} AS DOUBLE) END)"


def sql_currency(e: str) -> str:
    return sql_decimal(f"replace(replace({e}, '$', ''), ',', '')")


def sql_percent(e: str) -> str:
    return f"({sql_decimal(f'replace({e}, chr(37), {chr(39)}{chr(39)})')} / 100.0)"


def sql_date(e: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({e}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({e}, '%Y-%m-%d') AS DATE) END)"
    )


def sql_title(e: str) -> str:
    s = sql_strip(e)
    ch = "substr(_s, CAST(i AS BIGINT), 1)"
    prev = "substr(_s, CAST(i - 1 AS BIGINT), 1)"
    body = (
        f"CASE WHEN regexp_full_match({ch}, '\\p{{L}}') AND (i = 1 OR NOT regexp_full_match({prev}, '\\p{{L}}')) "
        f"THEN upper({ch}) ELSE lower({ch}) END"
    )
    return (
        f"(SELECT CASE WHEN _s IS NULL THEN NULL WHEN _s = '' THEN '' ELSE array_to_string(list_transform("
        f"generate_series(1, length(_s)), lambda i: {body}), '') END FROM (SELECT {s} AS _s))"
    )


def sql_half_even(e: str, places: int) -> str:
    return f"(round_even(CAST({e} AS DOUBLE) * {10 ** places}.0, 0) / {10 ** places}.0)"


def sql_half_away(e: str, places: int) -> str:
    """Half away from zero on the decimal value of a mean, as the Spark side."""
    return f"CAST(round(CAST({e} AS DECIMAL(38,10)), {places}) AS DOUBLE)"


def sql_lenient_flag(e: str) -> str:
    t = f"lower({sql_strip(f'CAST({e} AS VARCHAR)')})"
    return f"(CASE WHEN {t} IN ('t','true','1','yes') THEN TRUE WHEN {t} IN ('f','false','0','no') THEN FALSE END)"


CLEAN_CALENDAR_SQL = f"""
SELECT listing_id, {sql_date('date')} AS date, available, price, adjusted_price, minimum_nights, maximum_nights,
       dayname({sql_date('date')}) AS day_of_week,
       coalesce(dayofweek({sql_date('date')}) IN (0, 6), FALSE) AS is_weekend,
       {sql_currency('price')} AS price_clean,
       {sql_currency('adjusted_price')} AS adjusted_price_clean,
       CASE WHEN available = 't' THEN TRUE WHEN available = 'f' THEN FALSE END AS available_bool
FROM calendar
"""

CLEAN_REVIEWS_SQL = f"""
SELECT listing_id, id, {sql_date('date')} AS date, reviewer_id, reviewer_name, comments FROM reviews
"""

# The 29 listing columns the master keeps, cleaned as clean_listings does.
CLEAN_LISTINGS_CORE_SQL = f"""
SELECT * FROM (
  SELECT id, name, host_id, host_name, {sql_date('host_since')} AS host_since, host_is_superhost,
         {sql_percent('host_response_rate')} AS host_response_rate_clean,
         {sql_percent('host_acceptance_rate')} AS host_acceptance_rate_clean,
         {sql_half_even(f"datediff('day', {sql_date('host_since')}, (SELECT max({sql_date('calendar_last_scraped')}) FROM listings)) / 365.25", 2)} AS host_tenure_years,
         {sql_title('neighbourhood_cleansed')} AS neighbourhood_cleansed, latitude, longitude,
         {sql_title('property_type')} AS property_type, {sql_title('room_type')} AS room_type,
         accommodates, bedrooms, beds, price, {sql_currency('price')} AS price_clean,
         {sql_currency('price')} / CASE WHEN bedrooms = 0 THEN NULL ELSE bedrooms END AS price_per_bedroom,
         minimum_nights, maximum_nights, availability_365, number_of_reviews, review_scores_rating,
         review_scores_cleanliness, review_scores_location, review_scores_communication, reviews_per_month
  FROM listings
) WHERE (price_clean >= 0 OR price_clean IS NULL)
  AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
"""

CALENDAR_SUMMARY_SQL_BODY = f"""
SELECT listing_id, total_calendar_days, available_days, average_calendar_price, median_calendar_price,
       total_calendar_days - available_days AS unavailable_days,
       {sql_half_even('(total_calendar_days - available_days) / NULLIF(total_calendar_days, 0)', 4)} AS occupancy_rate_estimate,
       {sql_half_even('(total_calendar_days - available_days) * average_calendar_price', 2)} AS estimated_annual_revenue
FROM (
  SELECT listing_id, CAST(count(available_bool) AS BIGINT) AS total_calendar_days,
         CAST(count_if(available_bool) AS BIGINT) AS available_days,
         avg(price_clean) AS average_calendar_price, median(price_clean) AS median_calendar_price
  FROM clean_calendar GROUP BY listing_id
)
"""

REVIEW_SUMMARY_SQL_BODY = f"""
SELECT listing_id, total_reviews_from_reviews_file, first_review_date, last_review_date,
       CAST(datediff('day', first_review_date, last_review_date) AS BIGINT) AS review_period_days,
       {sql_half_even("total_reviews_from_reviews_file / NULLIF(datediff('day', first_review_date, last_review_date) / 30.44, 0)", 2)} AS review_frequency_per_month
FROM (
  SELECT listing_id, CAST(count(*) AS BIGINT) AS total_reviews_from_reviews_file,
         min(date) AS first_review_date, max(date) AS last_review_date
  FROM clean_reviews GROUP BY listing_id
)
"""

MASTER_SQL_CTES = f"""
WITH clean_calendar AS ({CLEAN_CALENDAR_SQL}),
clean_reviews AS ({CLEAN_REVIEWS_SQL}),
clean_listings_core AS ({CLEAN_LISTINGS_CORE_SQL}),
calendar_figures AS ({CALENDAR_SUMMARY_SQL_BODY}),
review_figures AS ({REVIEW_SUMMARY_SQL_BODY}),
joined AS (
  SELECT l.*, c.total_calendar_days, c.available_days, c.average_calendar_price, c.median_calendar_price,
         c.unavailable_days, c.occupancy_rate_estimate, c.estimated_annual_revenue,
         r.total_reviews_from_reviews_file, r.first_review_date, r.last_review_date, r.review_period_days,
         r.review_frequency_per_month,
         coalesce(l.price_clean, c.median_calendar_price, c.average_calendar_price) AS analysis_price
  FROM clean_listings_core l
  LEFT JOIN calendar_figures c ON l.id = c.listing_id
  LEFT JOIN review_figures r ON l.id = r.listing_id
),
neighbourhood_figures AS (
  SELECT neighbourhood_cleansed, CAST(count(*) AS BIGINT) AS listing_count_neighbourhood,
         median(analysis_price) AS median_price_neighbourhood, avg(analysis_price) AS average_price_neighbourhood,
         avg(review_scores_rating) AS average_rating_neighbourhood
  FROM joined WHERE neighbourhood_cleansed IS NOT NULL GROUP BY neighbourhood_cleansed
),
listing_master AS (
  SELECT j.*, n.listing_count_neighbourhood, n.median_price_neighbourhood, n.average_price_neighbourhood,
         n.average_rating_neighbourhood
  FROM joined j LEFT JOIN neighbourhood_figures n ON j.neighbourhood_cleansed = n.neighbourhood_cleansed
),
fact_listing AS (
  SELECT id AS listing_id, host_id, neighbourhood_cleansed, room_type, analysis_price, property_type,
         accommodates, bedrooms, beds, price_clean, price_per_bedroom, minimum_nights, maximum_nights,
         availability_365, number_of_reviews, review_scores_rating, review_scores_cleanliness,
         review_scores_location, review_scores_communication, reviews_per_month, total_calendar_days,
         available_days, unavailable_days, occupancy_rate_estimate, estimated_annual_revenue,
         total_reviews_from_reviews_file, review_frequency_per_month
  FROM listing_master
),
dim_host AS (
  SELECT DISTINCT host_id, host_name, host_since, {sql_lenient_flag('host_is_superhost')} AS host_is_superhost,
         host_response_rate_clean, host_acceptance_rate_clean, host_tenure_years
  FROM listing_master WHERE host_id IS NOT NULL
),
dim_date AS (
  SELECT DISTINCT date, day_of_week, is_weekend FROM clean_calendar WHERE date IS NOT NULL
)
"""
