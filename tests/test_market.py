"""Warehouse questions on hand-built rows: host fan-out, NULL groups and
the weekend share with unknown flags."""

from __future__ import annotations

import datetime as dt

from staykit.operators import exploration, market, warehouse


def test_host_fan_out_multiplies_listings(spark):
    master = spark.createDataFrame(
        [(1, 7, "Ann", None, "t", 0.9, 0.8, 2.0, 100, 5, 4.5), (2, 7, "Ann", None, "t", 0.5, 0.8, 2.0, 200, 7, 4.0)],
        "id bigint, host_id bigint, host_name string, host_since date, host_is_superhost string, "
        "host_response_rate_clean double, host_acceptance_rate_clean double, host_tenure_years double, "
        "availability_365 bigint, number_of_reviews bigint, review_scores_rating double",
    )
    dims = warehouse.dim_host(master)
    assert dims.count() == 2
    facts = master.withColumnRenamed("id", "listing_id")
    top = market.host_concentration(facts, dims).collect()
    assert top[0]["listing_count"] == 4


def test_weekend_share_counts_unknown_flags_as_closed(spark):
    day = dt.date(2025, 9, 13)
    cal = spark.createDataFrame([(1, day, True), (1, day, False), (1, day, None)],
                                "listing_id bigint, date date, available_bool boolean")
    dates = spark.createDataFrame([(day, "Saturday", True)], "date date, day_of_week string, is_weekend boolean")
    q5 = market.weekend_availability(cal, dates).collect()
    assert [(r["is_weekend"], r["calendar_records"], r["availability_rate"]) for r in q5] == [(True, 3, 0.3333)]
    e6 = exploration.monthly_availability(cal).collect()
    assert [(r["month"], r["calendar_records"], r["availability_rate"]) for r in e6] == [("2025-09", 2, 0.5)]


def test_histogram_single_value_widens_range(spark):
    master = spark.createDataFrame([(5.0,), (5.0,), (None,)], "review_scores_rating double")
    bins = exploration.rating_histogram(spark, master).collect()
    assert len(bins) == 30
    assert bins[0]["bin_start"] == 4.5 and bins[-1]["bin_end"] == 5.5
    assert [b["bin"] for b in bins if b["rating_count"]] == [16]
    assert sum(b["rating_count"] for b in bins) == 2


def test_histogram_maximum_in_last_bin(spark):
    master = spark.createDataFrame([(1.0,), (2.0,), (5.0,)], "review_scores_rating double")
    bins = exploration.rating_histogram(spark, master).collect()
    assert bins[-1]["rating_count"] == 1 and bins[0]["rating_count"] == 1


def test_scorecard_on_tables(spark, sf001):
    from staykit.plans import inputs, market as plans_market, review_text

    card = plans_market.neighbourhood_scorecard(spark, sf001).toPandas().set_index("neighbourhood_cleansed")
    master = inputs.listing_master(spark, sf001).toPandas()
    master = master[master.neighbourhood_cleansed.notna()]
    by = master.groupby("neighbourhood_cleansed")
    assert (card.listing_count == by.size().reindex(card.index)).all()
    assert (card.calendar_nights == by.total_calendar_days.sum().reindex(card.index).astype("int64")).all()
    sent = review_text.neighbourhood_sentiment(spark, sf001).toPandas().set_index("neighbourhood_cleansed")
    joined = card.join(sent[["total_reviews"]], rsuffix="_s")
    assert (joined.total_reviews == joined.total_reviews_s.fillna(0)).all()
