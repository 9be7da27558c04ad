"""Density groups, amenity prices and weekly demand against plain Python, on
rows made up for the test."""

from __future__ import annotations

import json
import math
import random
from collections import defaultdict
from datetime import date, timedelta
from statistics import median

import pytest

from staykit.operators import density
from staykit.operators.amenities import amenity_prices
from staykit.streaming import demand

LISTING = "id bigint, room_type string, price string, amenities string"


def grouped_by_brute_force(points, radius, least):
    near = {i: [j for j, (k2, q) in points.items() if k == k2 and math.dist(p, q) <= radius] for i, (k, p) in points.items()}
    cores = {i for i in points if len(near[i]) >= least}
    group = {}
    for i in sorted(cores):
        reached = [] if i in group else [i]
        while reached:
            j = reached.pop()
            if j not in group:
                group[j] = i
                reached += [n for n in near[j] if n in cores]
    border = {i: min(group[j] for j in near[i] if j in cores) for i in points if i not in cores and cores & set(near[i])}
    return {i: ("core", group[i]) if i in group else ("border", border[i]) if i in border else ("outlier", None) for i in points}


@pytest.mark.parametrize("part", [3, 2000])
def test_density_groups_equal_brute_force(spark, monkeypatch, part):
    monkeypatch.setattr(density, "SQUARE_PART", part)
    rng = random.Random(8)
    ring = [[4 * math.cos(a / 12), 4 * math.sin(a / 12), 0.0, 0.0] for a in range(75)]
    inside = [[rng.gauss(0, 0.5) for _ in range(4)] for _ in range(60)]
    loose = [[rng.uniform(-6, 6) for _ in range(4)] for _ in range(60)]
    equal = [[9.0, 9.0, 9.0, 9.0]] * 5 + [[-9.0, 9.0, 0.0, 0.0]] * 4 + [[9.0, 9.0, 9.0, 10.0]]
    places = ring + inside + loose + equal
    ids = rng.sample(range(1000), len(places))
    points = {i: ([float(rng.random() < 0.1)], p) for i, p in zip(ids, places)}
    points.update({i: ([0.0], p) for i, p in zip(ids[-10:], equal)})
    rows = spark.createDataFrame([(i, k, p) for i, (k, p) in points.items()], "id bigint, kind array<double>, features array<double>")
    found = {r["id"]: (r["role"], r["group_id"]) for r in density.density_groups(rows).collect()}
    assert found == grouped_by_brute_force(points, 1.0, 5)
    assert {role for role, _ in found.values()} == {"core", "border", "outlier"}
    assert density.density_groups(rows.limit(0)).count() == 0


def test_a_crowd_is_grouped_without_its_distances(spark, monkeypatch):
    asked, near_pairs = [], density.near_pairs

    def counted(rows, *others):
        asked.append(rows.count())
        return near_pairs(rows, *others)

    monkeypatch.setattr(density, "near_pairs", counted)
    rng = random.Random(4)
    crowd = [[rng.uniform(0, 3) for _ in range(3)] for _ in range(3000)]
    apart = [[4.5, 1.5, 1.5 + i / 100] for i in range(6)]
    rows = [(i, [1.0], p) for i, p in enumerate(crowd + apart)]
    found = density.density_groups(spark.createDataFrame(rows, "id bigint, kind array<double>, features array<double>"))
    assert {(r["role"], r["group_id"]) for r in found.collect()} == {("core", 0), ("core", 3000)}
    assert sum(asked) < 100


def test_amenity_prices_equal_brute_force(spark):
    rng = random.Random(3)
    names = ["Wifi", "wifi ", "Café \"au lait\"", "Pool", "Gym"]
    rows = []
    for i in range(300):
        offered = [n for n in names if rng.random() < 0.4] + ["Heating"]
        price = rng.choice([None, "$0.00", "bad", *[f"${rng.randrange(1, 12)}0.50" for _ in range(9)]])
        rows.append((i, rng.choice([" private ROOM", "Private room", None, "Loft"]), price, json.dumps(offered + offered[:1])))
    rows += [(900, "Loft", "$70.00", "[]"), (901, "Attic", "$9.00", "[]"), (902, "Attic", None, '["Pool"]')]
    odd = [None, "", "Wifi", '{"a": 1}', "[1]", '["Gym", null]', '["Gym", 2]', '["Gym"] x', '["Gym"], ["Pool"]', '["Gym"', '[["Gym"]]', '"Gym"']
    found = amenity_prices(spark.createDataFrame(rows + [(1000 + i, "Loft", "$5.00", a) for i, a in enumerate(odd)], LISTING)).collect()
    types = defaultdict(list)
    for _, kind, price, text in rows:
        number = float(price[1:]) if price and price[0] == "$" and price != "$0.00" else None
        types[kind and kind.strip().title()].append((number, set(json.loads(text))))

    def middle(prices):
        filled = [p for p in prices if p is not None]
        return median(filled) if filled else None

    expected = set()
    for kind, listed in types.items():
        for name in set().union(*[offered for _, offered in listed]):
            sides = [[p for p, offered in listed if (name in offered) == has] for has in (True, False)]
            expected.add((kind, name, *map(len, sides), *map(middle, sides)))
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_weekly_demand_counts_late_reviews_and_survives_a_restart(spark, tmp_path):
    source, monday = str(tmp_path), date(2025, 3, 3)
    listings = [(1, " old TOWN"), (2, None)]
    spark.createDataFrame(listings, "id bigint, neighbourhood_cleansed string").write.parquet(f"{source}/listings.parquet")

    def arrive(*reviews):
        rows = [(listing, 7, str(day)) for listing, day in reviews]
        spark.createDataFrame(rows, "listing_id bigint, id bigint, date string").coalesce(1).write.mode("append").parquet(f"{source}/reviews.parquet")
        return {tuple(r) for r in demand.review_stream_weekly_demand(spark, source).collect()}

    sunday = monday + timedelta(6)
    arrive((1, monday), (1, sunday), (2, monday), (1, "not a date"))
    arrive((1, sunday + timedelta(28)))
    assert demand.closed_weeks(spark, source).count() == 0
    arrive((3, sunday + timedelta(29)), (1, monday))
    found = arrive((1, sunday), (3, monday), (3, sunday + timedelta(29)))
    assert found == {
        (monday, "Old Town", 4, 1), (monday, None, 2, 1), (monday + timedelta(28), "Old Town", 1, 0), (monday + timedelta(35), None, 2, 0),
    }
    assert {tuple(r) for r in demand.closed_weeks(spark, source).collect()} == {(monday, "Old Town", 3), (monday, None, 1)}
    assert {tuple(r) for r in demand.review_stream_weekly_demand(spark, source).collect()} == found
    # The same batch again, as after a failure before the stream noted its end.
    again = spark.createDataFrame([(monday, "Old Town", monday)], "week_start date, neighbourhood string, date date")
    roots = f"{source}/counts", f"{source}/closed"
    for batch_id in (0, 0, 1, 1):
        demand.count_batch(*roots)(again, batch_id)
    assert demand.latest(spark, roots[0], demand.WEEK).first()["reviews"] == 2
