"""Closed stretches and their prices, on nights made up for the test."""

from __future__ import annotations

from datetime import date

from staykit.operators.nights import closed_stretch_revenue


def test_stretches_take_the_last_open_price_from_one_reading(spark, tmp_path):
    nights = [
        (1, 1, False, 9.0), (1, 2, True, 50.0), (1, 2, True, 40.0), (1, 2, False, 5.0), (1, 3, False, 7.0), (1, 4, False, None),
        (1, 4, False, None), (1, 5, True, None), (1, 6, False, 1.0), (1, 9, True, 70.0), (1, 12, None, 3.0), (1, 13, False, None), (2, 3, False, None),
    ]
    rows = [(i, date(2026, 5, day), is_open, price) for i, day, is_open, price in nights] + [(1, None, True, 2.0)]
    spark.createDataFrame(rows, "listing_id bigint, date date, available_bool boolean, price_clean double").write.parquet(f"{tmp_path}/calendar")
    found = closed_stretch_revenue(spark.read.parquet(f"{tmp_path}/calendar"))
    day = {n: date(2026, 5, n) for n in range(1, 14)}
    assert sorted(map(tuple, found.collect()), key=lambda r: r[:2]) == [
        (1, day[1], 1, None, None, None), (1, day[3], 2, day[2], 40.0, 80.0), (1, day[6], 1, day[2], 40.0, 40.0),
        (1, day[13], 1, day[9], 70.0, 70.0), (2, day[3], 1, None, None, None),
    ]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parquet") == 1
