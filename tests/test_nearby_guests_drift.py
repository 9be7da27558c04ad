"""Comparables, shared guests and drift on rows made for the test."""

from __future__ import annotations

import random
from datetime import date
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from staykit.operators import drift, guests, nearby


def test_comparables_across_cells_poles_and_the_date_line(spark, monkeypatch):
    monkeypatch.setattr(nearby, "CELL_PART", 3)
    rows = [(i, "Private room", "$%d.00" % (10 + i), 50.0, 8.0) for i in range(10)]
    rows += [(20, " private ROOM\t", None, 50.0, 8.0069), (21, "Private room", "$5.00", 50.0, 8.0071), (22, None, "$5.00", 50.0, 8.0)]
    rows += [(30, "x", "$1.00", 0.0, 179.999), (31, "x", "$3.00", 0.0, -179.999), (40, "x", "$1.00", 89.999, 0.0), (41, "x", "$0.00", 89.999, 180.0)]
    rows += [(50, "x", "$1.00", 91.0, 0.0)]
    found = {r["id"]: r for r in nearby.nearby_comparables(
        spark.createDataFrame(rows, "id bigint, room_type string, price string, latitude double, longitude double")
    ).collect()}
    assert 50 not in found and len(found) == len(rows) - 1
    assert found[0]["comparable_count"] == 10 and found[0]["median_price"] == 15 and found[0]["price_ratio"] == 10 / 15
    assert found[20]["comparable_count"] == 11 and found[20]["price_ratio"] is None
    assert (found[21]["comparable_count"], found[22]["comparable_count"]) == (1, 0)
    assert found[30]["median_price"] == 3 and found[31]["median_price"] == 1
    assert (found[40]["comparable_count"], found[40]["median_price"]) == (1, None)


@pytest.mark.parametrize("spread", [0.0, 0.3, 1.0, 4.0])
def test_prices_nearby_equal_brute_force_in_a_crowd(spread):
    rng = np.random.default_rng(7)
    places = rng.normal(0, spread, (900, 3)).round(1)
    prices = np.sort(np.where(rng.random(900) < 0.3, np.nan, rng.integers(20, 60, 900)))
    own = rng.permutation(900)[:700]
    count, median = nearby.nearby_prices(places[own], own, places, prices, 1.05)
    near = ((places[own, None] - places) ** 2).sum(axis=2) <= 1.05**2
    near[np.arange(700), own] = False
    assert count.tolist() == near.sum(axis=1).tolist()
    for found, row in zip(median, near):
        priced = prices[row][~np.isnan(prices[row])]
        assert found == np.median(priced) if len(priced) else np.isnan(found)


@pytest.mark.parametrize("busy", [2, 6, 1000])
def test_shared_guests_equal_brute_force_with_busy_guests(spark, busy):
    rng = random.Random(4)
    visits = {(rng.randrange(30), rng.randrange(60)) for _ in range(300)} | {(i, 100 + g) for i in range(30) for g in range(4) if rng.random() < 0.7}
    rows = [*visits, *list(visits)[:50]]
    found = guests.co_visited_listings(spark.createDataFrame(rows, "listing_id bigint, reviewer_id bigint"), busy=busy).collect()
    of = {i: {g for j, g in visits if i == j} for i in range(30)}
    everyone = len({g for _, g in visits})
    expected = {(a, b): len(of[a] & of[b]) for a, b in combinations(range(30), 2) if len(of[a] & of[b]) >= 3}
    assert {(r["listing_a"], r["listing_b"]): r["common_guests"] for r in found} == expected and len(found) == len(expected)
    assert all(abs(r["lift"] - r["common_guests"] * everyone / len(of[r["listing_a"]]) / len(of[r["listing_b"]])) < 1e-9 for r in found)


def test_drift_against_exact_distributions(spark, tmp_path):
    before = spark.range(20_000, numPartitions=7).select(
        F.concat(F.lit("$"), F.col("id") % 1000).alias("price"), (F.col("id") % 3).alias("minimum_nights"),
        F.lit(None).cast("bigint").alias("availability_365"), F.col("id").alias("number_of_reviews"),
        F.when(F.col("id") % 4 == 0, F.lit(float("nan"))).otherwise(4.5).alias("review_scores_rating"),
    )
    after = before.withColumn("price", F.concat(F.lit("$"), F.regexp_replace("price", r"\$", "").cast("int") + 250))
    assert drift.snapshot_drift(spark, str(tmp_path), before, date(2026, 1, 1)).count() == 0
    found = {r["column_name"]: r for r in drift.snapshot_drift(spark, str(tmp_path), after, date(2026, 2, 1)).collect()}
    assert abs(found["price"]["shift"] - 0.25) < 0.02 and abs(found["price"]["median_after"] - 749.5) < 20
    assert found["minimum_nights"]["shift"] <= 0.02 and found["minimum_nights"]["median_before"] == 1
    assert found["availability_365"]["missing_after"] == 1 and found["availability_365"]["shift"] is None
    assert found["review_scores_rating"]["missing_before"] == 0.25 and found["review_scores_rating"]["median_after"] == 4.5
    assert abs(found["number_of_reviews"]["median_before"] - 10_000) < 200
    # Sketches of parts, merged, are as good as one over all rows.
    parts = [drift.summarise(before.where(F.col("number_of_reviews") % 2 == i)) for i in (0, 1)]
    merged = parts[0].unionAll(parts[1]).where("column_name = 'number_of_reviews'").agg(F.kll_merge_agg_double("sketch").alias("s"))
    assert abs(merged.select(F.kll_sketch_get_quantile_double("s", F.lit(0.5))).first()[0] - 10_000) < 200
