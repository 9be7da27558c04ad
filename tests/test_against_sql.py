"""Queries compared row for row with their reference SQL, run by DuckDB over
the same raw tables at sf0.01 and on the odd-rows copy."""

from __future__ import annotations

import pytest

from oracle import assert_same
from staykit.plans import exploration, market, master, review_text

CASES = [
    ("clean_calendar", master.clean_calendar, master.CLEAN_CALENDAR_REFERENCE_SQL),
    ("clean_reviews", master.clean_reviews, master.CLEAN_REVIEWS_REFERENCE_SQL),
    ("clean_neighbourhoods", master.clean_neighbourhoods, master.CLEAN_NEIGHBOURHOODS_REFERENCE_SQL),
    ("calendar_summary", master.calendar_summary, master.CALENDAR_SUMMARY_REFERENCE_SQL),
    ("closed_stretch_revenue", master.closed_stretch_revenue, master.CLOSED_STRETCH_REVENUE_REFERENCE_SQL),
    ("forward_availability", master.forward_availability, master.FORWARD_AVAILABILITY_REFERENCE_SQL),
    ("market_supply_cube", market.market_supply_cube, market.MARKET_SUPPLY_CUBE_REFERENCE_SQL),
    ("amenity_prices", market.amenity_prices, market.AMENITY_PRICES_REFERENCE_SQL),
    ("nearby_comparables", market.nearby_comparables, market.NEARBY_COMPARABLES_REFERENCE_SQL),
    ("co_visited_listings", market.co_visited_listings, market.CO_VISITED_LISTINGS_REFERENCE_SQL),
    ("review_summary", master.review_summary, master.REVIEW_SUMMARY_REFERENCE_SQL),
    ("closed_night_stretches", master.closed_night_stretches, master.CLOSED_NIGHT_STRETCHES_REFERENCE_SQL),
    ("listing_master_build", master.listing_master_build, master.LISTING_MASTER_REFERENCE_SQL),
    ("dim_host", market.dim_host, market.DIM_HOST_REFERENCE_SQL),
    ("dim_neighbourhood", market.dim_neighbourhood, market.DIM_NEIGHBOURHOOD_REFERENCE_SQL),
    ("dim_room_type", market.dim_room_type, market.DIM_ROOM_TYPE_REFERENCE_SQL),
    ("dim_date", market.dim_date, market.DIM_DATE_REFERENCE_SQL),
    ("fact_listing", market.fact_listing, market.FACT_LISTING_REFERENCE_SQL),
    ("fact_reviews", market.fact_reviews, market.FACT_REVIEWS_REFERENCE_SQL),
    ("room_type_supply", market.room_type_supply, market.ROOM_TYPE_SUPPLY_REFERENCE_SQL),
    ("top_neighbourhood_supply", market.top_neighbourhood_supply, market.TOP_NEIGHBOURHOOD_SUPPLY_REFERENCE_SQL),
    ("top_neighbourhood_occupancy", market.top_neighbourhood_occupancy, market.TOP_NEIGHBOURHOOD_OCCUPANCY_REFERENCE_SQL),
    ("superhost_scores", market.superhost_scores, market.SUPERHOST_SCORES_REFERENCE_SQL),
    ("weekend_availability", market.weekend_availability, market.WEEKEND_AVAILABILITY_REFERENCE_SQL),
    ("host_concentration", market.host_concentration, market.HOST_CONCENTRATION_REFERENCE_SQL),
    ("room_type_activity", market.room_type_activity, market.ROOM_TYPE_ACTIVITY_REFERENCE_SQL),
    ("market_headlines", market.market_headlines, market.MARKET_HEADLINES_REFERENCE_SQL),
    ("eda_room_type_supply", exploration.eda_room_type_supply, exploration.EDA_ROOM_TYPE_SUPPLY_REFERENCE_SQL),
    ("eda_room_type_availability", exploration.eda_room_type_availability, exploration.EDA_ROOM_TYPE_AVAILABILITY_REFERENCE_SQL),
    ("eda_top_neighbourhoods", exploration.eda_top_neighbourhoods, exploration.EDA_TOP_NEIGHBOURHOODS_REFERENCE_SQL),
    ("rating_histogram", exploration.rating_histogram, exploration.RATING_HISTOGRAM_REFERENCE_SQL),
    ("eda_room_type_reviews", exploration.eda_room_type_reviews, exploration.EDA_ROOM_TYPE_REVIEWS_REFERENCE_SQL),
    ("monthly_availability", exploration.monthly_availability, exploration.MONTHLY_AVAILABILITY_REFERENCE_SQL),
    ("eda_top_hosts", exploration.eda_top_hosts, exploration.EDA_TOP_HOSTS_REFERENCE_SQL),
    ("review_corpus", review_text.review_corpus, review_text.REVIEW_CORPUS_REFERENCE_SQL),
    ("review_sentiment", review_text.review_sentiment, review_text.REVIEW_SENTIMENT_REFERENCE_SQL),
    ("sentiment_summary", review_text.sentiment_summary, review_text.SENTIMENT_SUMMARY_REFERENCE_SQL),
    ("listing_sentiment", review_text.listing_sentiment, review_text.LISTING_SENTIMENT_REFERENCE_SQL),
    ("neighbourhood_sentiment", review_text.neighbourhood_sentiment, review_text.NEIGHBOURHOOD_SENTIMENT_REFERENCE_SQL),
    ("room_type_sentiment", review_text.room_type_sentiment, review_text.ROOM_TYPE_SENTIMENT_REFERENCE_SQL),
]

ORDERED = {name for name, _, sql in CASES if "ORDER BY" in sql.rsplit(")", 1)[-1]}


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, query, sql):
    assert_same(query(spark, sf001), sql, sf001, ordered=name in ORDERED)


@pytest.mark.parametrize("name,query,sql", CASES[:27], ids=[c[0] for c in CASES[:27]])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name, query, sql):
    assert_same(query(spark, odd_dir), sql, odd_dir, ordered=False)
