"""Rules over raw tables, on small made-up rows."""

from __future__ import annotations

from collections import Counter

from staykit.operators import rules
from staykit.plans import quality
from staykit.sources.store import Workspace


def failed(rows):
    return Counter(r["test_name"] for r in rows.collect())


def test_each_rule_finds_its_rows(spark):
    listings = spark.createDataFrame(
        [
            (1, 50.0, 4.0, "$80.00", " old town", "2026-03-14"),
            (2, None, 4.0, None, "Old Town", "2026-03-14"),
            (3, 95.0, 4.0, "-$5.00", None, "2026-03-14"),
            (4, 50.0, 181.0, "ask", "Elsewhere", "2026-03-13"),
        ],
        "id bigint, latitude double, longitude double, price string, neighbourhood_cleansed string, calendar_last_scraped string",
    )
    lookup = spark.createDataFrame([("Old Town",), ("Old Town",)], "neighbourhood string")
    found = rules.failing_listings(listings, lookup)
    assert found.columns == ["test_name", *listings.columns]
    assert failed(found) == {"listing_coordinates": 3, "listing_price": 2, "listing_neighbourhood": 2}

    nights = spark.createDataFrame(
        [(1, "2026-03-14", "t"), (1, "2026-02-30", "T"), (9, "14/03/2026", None), (None, None, "f")],
        "listing_id bigint, date string, available string",
    )
    assert failed(rules.failing_nights(nights, listings)) == {"calendar_date": 3, "calendar_available": 2, "calendar_listing": 2}

    reviews = spark.createDataFrame(
        [(1, 7, "2026-03-14"), (1, 7, "2026-03-14"), (1, 7, "2026-03-14"), (9, 8, "2026-03-15"), (2, 9, "2019-13-01")],
        "listing_id bigint, id bigint, date string",
    )
    assert failed(rules.failing_reviews(reviews, listings)) == {"review_date": 2, "review_listing": 1, "review_repeated": 2}


def test_report_lists_every_rule_and_quarantine_is_replaced(spark, odd_dir):
    first = quality.data_quality_tests(spark, odd_dir).collect()
    again = quality.data_quality_tests(spark, odd_dir).collect()
    assert first == again and len(first) == 9
    ws = Workspace.for_source(spark, odd_dir)
    stored = {name for dataset in rules.RULES for name in failed(ws.load(f"quarantine_{dataset}"))}
    assert stored == {r["test_name"] for r in first if r["rows_failed"]}
