"""Warehouse dimensions, facts and the market questions over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staykit.operators import amenities, guests, market, nearby, warehouse
from staykit.plans import inputs
from staykit.plans.inputs import MASTER_SQL_CTES, sql_currency, sql_half_away, sql_lenient_flag, sql_strip, sql_title


def market_supply_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Supply, hosts and median price with all subtotals."""
    return market.supply_cube(inputs.listing_master(spark, source_dir))


def amenity_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which amenities go with higher prices, by room type."""
    return amenities.amenity_prices(inputs.raw(spark, source_dir, "listings"))


def nearby_comparables(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each listing's price compares with its kind within 500 m."""
    return nearby.nearby_comparables(inputs.raw(spark, source_dir, "listings"))


def co_visited_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listings that the same guests visit."""
    return guests.co_visited_listings(inputs.raw(spark, source_dir, "reviews"))


def dim_host(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct host attribute combinations of the master."""
    return warehouse.dim_host(inputs.listing_master(spark, source_dir))


def dim_neighbourhood(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each neighbourhood with its master-level figures."""
    return warehouse.dim_neighbourhood(inputs.listing_master(spark, source_dir))


def dim_room_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct cleaned room types."""
    return warehouse.dim_room_type(inputs.clean_listings(spark, source_dir))


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct valid calendar nights with day name and weekend flag."""
    return warehouse.dim_date(inputs.clean_calendar(spark, source_dir))


def fact_listing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listing measures and keys of the master."""
    return inputs.fact_listing(spark, source_dir)


def fact_calendar_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every cleaned calendar row's keys, flag, prices and stay limits."""
    return warehouse.fact_calendar_daily(inputs.clean_calendar(spark, source_dir))


def fact_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every cleaned review row, id renamed review_id."""
    return warehouse.fact_reviews(inputs.clean_reviews(spark, source_dir))


def room_type_supply(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listing supply by room type."""
    return market.room_type_supply(inputs.fact_listing(spark, source_dir))


def approx_room_type_supply(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listing supply by room type with an approximate median availability."""
    return market.room_type_supply(inputs.fact_listing(spark, source_dir), approximate_median=True)


def top_neighbourhood_supply(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten neighbourhoods with the most listings."""
    return market.top_neighbourhood_supply(inputs.fact_listing(spark, source_dir))


def top_neighbourhood_occupancy(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten neighbourhoods with the highest mean occupancy estimate."""
    return market.top_neighbourhood_occupancy(inputs.fact_listing(spark, source_dir))


def superhost_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review scores of superhosts against other hosts."""
    master = inputs.listing_master(spark, source_dir)
    return market.superhost_scores(warehouse.fact_listing(master), warehouse.dim_host(master))


def weekend_availability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of open nights, weekend against weekday."""
    cal = inputs.clean_calendar(spark, source_dir)
    return market.weekend_availability(warehouse.fact_calendar_daily(cal), warehouse.dim_date(cal))


def host_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten hosts with the most listings."""
    master = inputs.listing_master(spark, source_dir)
    return market.host_concentration(warehouse.fact_listing(master), warehouse.dim_host(master))


def room_type_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review activity, availability and rating by room type."""
    return market.room_type_activity(inputs.fact_listing(spark, source_dir))


def market_headlines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Leading room type, neighbourhoods and host as one table."""
    master = inputs.listing_master(spark, source_dir)
    return market.market_headlines(warehouse.fact_listing(master), warehouse.dim_host(master))


# Reference SQL (DuckDB) over the raw views, one statement per question.

DIM_HOST_REFERENCE_SQL = MASTER_SQL_CTES + " SELECT * FROM dim_host"
DIM_NEIGHBOURHOOD_REFERENCE_SQL = MASTER_SQL_CTES + """
SELECT DISTINCT neighbourhood_cleansed, listing_count_neighbourhood, median_price_neighbourhood,
       average_price_neighbourhood, average_rating_neighbourhood
FROM listing_master WHERE neighbourhood_cleansed IS NOT NULL"""
DIM_ROOM_TYPE_REFERENCE_SQL = MASTER_SQL_CTES + (
    " SELECT DISTINCT room_type FROM listing_master WHERE room_type IS NOT NULL"
)
DIM_DATE_REFERENCE_SQL = MASTER_SQL_CTES + " SELECT * FROM dim_date"
FACT_LISTING_REFERENCE_SQL = MASTER_SQL_CTES + " SELECT * FROM fact_listing"
FACT_CALENDAR_DAILY_REFERENCE_SQL = MASTER_SQL_CTES + """
SELECT listing_id, date, available_bool, price_clean, adjusted_price_clean, minimum_nights, maximum_nights
FROM clean_calendar"""
FACT_REVIEWS_REFERENCE_SQL = MASTER_SQL_CTES + """
SELECT listing_id, id AS review_id, date, reviewer_id, reviewer_name, comments FROM clean_reviews"""

ROOM_TYPE_SUPPLY_REFERENCE_SQL = MASTER_SQL_CTES + f"""
SELECT room_type, CAST(count(*) AS BIGINT) AS listing_count,
       {sql_half_away('avg(availability_365)', 2)} AS average_availability_365,
       {sql_half_away('median(availability_365)', 2)} AS median_availability_365,
       {sql_half_away('avg(number_of_reviews)', 2)} AS average_number_of_reviews
FROM fact_listing GROUP BY room_type ORDER BY listing_count DESC, room_type ASC NULLS LAST"""

TOP_NEIGHBOURHOOD_SUPPLY_REFERENCE_SQL = MASTER_SQL_CTES + f"""
SELECT neighbourhood_cleansed, CAST(count(*) AS BIGINT) AS listing_count,
       {sql_half_away('avg(availability_365)', 2)} AS average_availability_365,
       {sql_half_away('avg(number_of_reviews)', 2)} AS average_number_of_reviews,
       {sql_half_away('avg(review_scores_rating)', 2)} AS average_review_score
FROM fact_listing GROUP BY neighbourhood_cleansed
ORDER BY listing_count DESC, neighbourhood_cleansed ASC NULLS LAST LIMIT 10"""

TOP_NEIGHBOURHOOD_OCCUPANCY_REFERENCE_SQL = MASTER_SQL_CTES + f"""
SELECT neighbourhood_cleansed, CAST(count(*) AS BIGINT) AS listing_count,
       {sql_half_away('avg(occupancy_rate_estimate)', 4)} AS average_occupancy_rate_estimate,
       {sql_half_away('avg(availability_365)', 2)} AS average_availability_365,
       {sql_half_away('avg(number_of_reviews)', 2)} AS average_number_of_reviews
FROM fact_listing WHERE occupancy_rate_estimate IS NOT NULL GROUP BY neighbourhood_cleansed
ORDER BY average_occupancy_rate_estimate DESC, neighbourhood_cleansed ASC NULLS LAST LIMIT 10"""

SUPERHOST_SCORES_REFERENCE_SQL = MASTER_SQL_CTES + f"""
SELECT h.host_is_superhost, CAST(count(*) AS BIGINT) AS listing_count,
       {sql_half_away('avg(f.review_scores_rating)', 2)} AS average_review_score,
       {sql_half_away('median(f.review_scores_rating)', 2)} AS median_review_score,
       {sql_half_away('avg(f.number_of_reviews)', 2)} AS average_number_of_reviews
FROM fact_listing f LEFT JOIN dim_host h ON f.host_id = h.host_id
WHERE f.review_scores_rating IS NOT NULL
GROUP BY h.host_is_superhost ORDER BY average_review_score DESC, h.host_is_superhost DESC NULLS LAST"""

WEEKEND_AVAILABILITY_REFERENCE_SQL = MASTER_SQL_CTES + f"""
SELECT d.is_weekend, CAST(count(*) AS BIGINT) AS calendar_records,
       {sql_half_away('avg(CASE WHEN c.available_bool THEN 1 ELSE 0 END)', 4)} AS availability_rate
FROM clean_calendar c LEFT JOIN dim_date d ON c.date = d.date
GROUP BY d.is_weekend ORDER BY d.is_weekend DESC NULLS LAST"""

HOST_CONCENTRATION_REFERENCE_SQL = MASTER_SQL_CTES + f"""
SELECT h.host_id, h.host_name, CAST(count(f.listing_id) AS BIGINT) AS listing_count,
       {sql_half_away('avg(f.availability_365)', 2)} AS average_availability_365,
       {sql_half_away('avg(f.number_of_reviews)', 2)} AS average_number_of_reviews
FROM fact_listing f LEFT JOIN dim_host h ON f.host_id = h.host_id
GROUP BY h.host_id, h.host_name
ORDER BY listing_count DESC, h.host_id ASC NULLS LAST, h.host_name ASC NULLS LAST LIMIT 10"""

ROOM_TYPE_ACTIVITY_REFERENCE_SQL = MASTER_SQL_CTES + f"""
SELECT room_type, CAST(count(*) AS BIGINT) AS listing_count,
       {sql_half_away('avg(number_of_reviews)', 2)} AS average_number_of_reviews,
       {sql_half_away('avg(reviews_per_month)', 2)} AS average_reviews_per_month,
       {sql_half_away('avg(availability_365)', 2)} AS average_availability_365,
       {sql_half_away('avg(review_scores_rating)', 2)} AS average_review_score
FROM fact_listing GROUP BY room_type ORDER BY listing_count DESC, room_type ASC NULLS LAST"""


MARKET_HEADLINES_REFERENCE_SQL = MASTER_SQL_CTES + f""",
q1 AS ({ROOM_TYPE_SUPPLY_REFERENCE_SQL.replace(MASTER_SQL_CTES, '')} LIMIT 1),
q2 AS ({TOP_NEIGHBOURHOOD_SUPPLY_REFERENCE_SQL.replace(MASTER_SQL_CTES, '').replace('LIMIT 10', 'LIMIT 1')}),
q3 AS ({TOP_NEIGHBOURHOOD_OCCUPANCY_REFERENCE_SQL.replace(MASTER_SQL_CTES, '').replace('LIMIT 10', 'LIMIT 1')}),
q6 AS ({HOST_CONCENTRATION_REFERENCE_SQL.replace(MASTER_SQL_CTES, '').replace('LIMIT 10', 'LIMIT 1')})
SELECT 'room_type_supply' AS headline, room_type AS subject, listing_count, average_availability_365,
       average_number_of_reviews, CAST(NULL AS DOUBLE) AS average_occupancy_rate_estimate,
       CAST(NULL AS DOUBLE) AS average_review_score FROM q1
UNION ALL
SELECT 'neighbourhood_supply', neighbourhood_cleansed, listing_count, average_availability_365,
       average_number_of_reviews, NULL, average_review_score FROM q2
UNION ALL
SELECT 'neighbourhood_occupancy', neighbourhood_cleansed, listing_count, average_availability_365,
       average_number_of_reviews, average_occupancy_rate_estimate, NULL FROM q3
UNION ALL
SELECT 'host_concentration', coalesce(host_name, CAST(host_id AS VARCHAR)), listing_count,
       average_availability_365, average_number_of_reviews, NULL, NULL FROM q6"""



def neighbourhood_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Supply, availability, occupancy, rating, price, calendar openness and
    sentiment per neighbourhood."""
    from staykit.operators import review_text
    from staykit.sources.raw import read_table

    master = inputs.listing_master(spark, source_dir)
    scored = review_text.review_sentiment(review_text.review_corpus(read_table(spark, source_dir, "reviews")))
    sentiment = review_text.neighbourhood_sentiment(review_text.listing_sentiment(scored, master))
    return market.neighbourhood_scorecard(master, sentiment)

MARKET_SUPPLY_CUBE_REFERENCE_SQL = MASTER_SQL_CTES + f"""
SELECT neighbourhood_cleansed, room_type, host_is_superhost, grouping(neighbourhood_cleansed) = 1 AS all_neighbourhoods,
       grouping(room_type) = 1 AS all_room_types, grouping(host_is_superhost) = 1 AS all_superhosts,
       count(*) AS listing_count, count(DISTINCT host_id) AS host_count, median(analysis_price) AS median_price
FROM (SELECT * REPLACE ({sql_lenient_flag('host_is_superhost')} AS host_is_superhost) FROM listing_master)
GROUP BY CUBE (neighbourhood_cleansed, room_type, host_is_superhost)"""

AMENITY_PRICES_REFERENCE_SQL = f"""
WITH readable AS MATERIALIZED (
  SELECT id, {sql_title('room_type')} AS room_type, {sql_currency('price')} AS p, amenities::JSON AS names
  FROM listings WHERE json_valid(amenities)
), lists AS (
  SELECT id, room_type, CASE WHEN p > 0 THEN p END AS price, list_distinct(from_json(names, '["VARCHAR"]')) AS names
  FROM readable
  WHERE json_type(names) = 'ARRAY' AND len(list_filter(json_type(names, '$[*]'), lambda t: t <> 'VARCHAR')) = 0
), offered AS (SELECT DISTINCT room_type, unnest(names) AS amenity FROM lists)
SELECT o.room_type, o.amenity,
  count(*) FILTER (list_contains(l.names, o.amenity)) AS listings_with,
  count(*) FILTER (NOT list_contains(l.names, o.amenity)) AS listings_without,
  median(l.price) FILTER (list_contains(l.names, o.amenity)) AS median_price_with,
  median(l.price) FILTER (NOT list_contains(l.names, o.amenity)) AS median_price_without
FROM offered o JOIN lists l ON l.room_type IS NOT DISTINCT FROM o.room_type
GROUP BY ALL
"""

NEARBY_COMPARABLES_REFERENCE_SQL = f"""
WITH place AS (
  SELECT id, lower({sql_strip('room_type')}) AS kind, radians(latitude) AS lat, radians(longitude) AS lon,
         CASE WHEN {sql_currency('price')} > 0 THEN {sql_currency('price')} END AS price
  FROM listings WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
)
SELECT a.id, count(b.id) AS comparable_count, median(b.price) AS median_price, any_value(a.price) / median(b.price) AS price_ratio
FROM place a LEFT JOIN place b ON a.id != b.id AND a.kind = b.kind AND 2 * 6371000 * asin(least(1, sqrt(
  pow(sin((a.lat - b.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * pow(sin((a.lon - b.lon) / 2), 2)))) <= 500
GROUP BY a.id"""

CO_VISITED_LISTINGS_REFERENCE_SQL = """
WITH visit AS (SELECT DISTINCT listing_id, reviewer_id FROM reviews),
guest AS (SELECT listing_id, count(*) AS n FROM visit GROUP BY listing_id),
pair AS (
  SELECT a.listing_id AS listing_a, b.listing_id AS listing_b, count(*) AS common_guests
  FROM visit a JOIN visit b ON a.reviewer_id = b.reviewer_id AND a.listing_id < b.listing_id
  GROUP BY ALL HAVING count(*) >= 3
)
SELECT listing_a, listing_b, common_guests,
       common_guests * (SELECT count(DISTINCT reviewer_id) FROM visit) / (a.n * b.n) AS lift
FROM pair JOIN guest a ON listing_a = a.listing_id JOIN guest b ON listing_b = b.listing_id"""
