"""Edge cases of the column expressions and cleaning rules on small
hand-built rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from staykit.functions.dates import day_name, is_weekend, parse_iso_date, tenure_years
from staykit.functions.flags import lenient_flag, strict_flag
from staykit.functions.numbers import parse_currency, parse_decimal, parse_percent, round_half_away, round_half_even
from staykit.functions.text import clean_category, normalise_review_text
from staykit.operators import cleaning, enrichment


def one_col(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_currency(spark):
    df = one_col(spark, ["$1,234.00", "ask", "1d", "NaN", None, " $85.50 ", "-$5.00", "Infinity", "0x1p3"])
    got = [r[0] for r in df.select(parse_currency("v")).collect()]
    assert got == [1234.0, None, None, None, None, 85.5, -5.0, None, None]


def test_percent(spark):
    got = [r[0] for r in one_col(spark, ["95%", "50", "N/A", None]).select(parse_percent("v")).collect()]
    assert got == [0.95, 0.5, None, None]


def test_decimal_accepts_exponents_only_in_plain_form(spark):
    got = [r[0] for r in one_col(spark, ["1e3", ".5", "5.", "+2", "1f", ""]).select(parse_decimal("v")).collect()]
    assert got == [1000.0, 0.5, 5.0, 2.0, None, None]


def test_title_case(spark):
    df = one_col(spark, ["entire HOME/apt", "o'neil 2nd", None, " private ROOM\t", "St. Orrin's", "Île basse", "zell am vane"])
    got = [r[0] for r in df.select(clean_category("v")).collect()]
    assert got == ["Entire Home/Apt", "O'Neil 2Nd", None, "Private Room", "St. Orrin'S", "Île Basse", "Zell Am Vane"]


def test_dates(spark):
    df = one_col(spark, ["2025-02-30", "2026-03-14", "14/03/2026", "2019-13-01", None, "2026-3-14"])
    got = [r[0] for r in df.select(parse_iso_date("v")).collect()]
    assert got == [None, dt.date(2026, 3, 14), None, None, None, None]


def test_day_features(spark):
    df = spark.createDataFrame([(dt.date(2025, 9, 13),), (None,)], "d date")
    got = [tuple(r) for r in df.select(day_name("d"), is_weekend("d")).collect()]
    assert got == [("Saturday", True), (None, False)]


def test_flags(spark):
    df = one_col(spark, ["t", "f", "T", "y", "true", " Yes ", "0", None])
    got = [tuple(r) for r in df.select(strict_flag("v"), lenient_flag("v")).collect()]
    assert got == [(True, True), (False, False), (None, True), (None, None), (None, True), (None, True),
                   (None, False), (None, None)]


def test_rounding_rules(spark):
    df = spark.createDataFrame([(0.125,), (1.015,), (-0.125,), (2.5,)], "x double")
    got = [tuple(r) for r in df.select(round_half_even("x", 2), round_half_away("x", 2)).collect()]
    assert got == [(0.12, 0.13), (1.01, 1.01), (-0.12, -0.13), (2.5, 2.5)]


def test_tenure(spark):
    df = spark.createDataFrame([(dt.date(2020, 9, 12),)], "d date")
    assert df.select(tenure_years("d", F.lit("2025-09-12").cast("date"))).first()[0] == 5.0


def test_review_normalisation(spark):
    df = one_col(spark, ["GREAT<br/>café &amp; 5 stars", "Ok!", None, "a<b\n>c"])
    got = [r[0] for r in df.select(normalise_review_text("v")).collect()]
    assert got == ["great caf amp stars", "ok", "", "a b c"]


def listing_rows(spark, rows):
    schema = "id bigint, price string, latitude double, longitude double, bedrooms double, host_since string, calendar_last_scraped string"
    return spark.createDataFrame(rows, schema)


def test_clean_listings_filters_and_derivations(spark):
    raw = listing_rows(spark, [
        (1, "-$5.00", 0.0, 0.0, 1.0, "2020-09-12", "2025-09-12"),
        (2, "$0.00", 90.0, 0.0, 0.0, "2020-09-12", "2025-09-12"),
        (3, None, 95.0, 0.0, 2.0, None, "2025-09-12"),
        (4, "$100.00", None, 0.0, 2.0, "unknown", "2025-09-12"),
        (5, "$100.00", 10.0, 10.0, 2.0, "2020-09-12", "2025-09-12"),
        (6, "ask", 10.0, 10.0, None, "2020-09-12", "2025-09-12"),
    ])
    out = {r["id"]: r for r in cleaning.clean_listings(raw).collect()}
    assert sorted(out) == [2, 5, 6]
    assert out[2]["price_per_bedroom"] is None
    assert out[5]["price_per_bedroom"] == 50.0
    assert out[5]["host_tenure_years"] == 5.0
    assert out[6]["price_clean"] is None


def test_calendar_summary_cases(spark):
    rows = [
        (1, True, 100.0), (1, False, 200.0), (1, False, None), (1, None, 600.0),
        (2, None, None), (2, None, None),
    ]
    cal = spark.createDataFrame(rows, "listing_id bigint, available_bool boolean, price_clean double")
    got = {r["listing_id"]: r for r in enrichment.calendar_summary(cal).collect()}
    one = got[1]
    assert (one["total_calendar_days"], one["available_days"], one["unavailable_days"]) == (3, 1, 2)
    assert one["average_calendar_price"] == 300.0 and one["median_calendar_price"] == 200.0
    assert one["occupancy_rate_estimate"] == 0.6667 and one["estimated_annual_revenue"] == 600.0
    two = got[2]
    assert (two["total_calendar_days"], two["available_days"], two["occupancy_rate_estimate"]) == (0, 0, None)


def test_review_summary_cases(spark):
    rows = [(1, dt.date(2025, 1, 1)), (1, dt.date(2025, 3, 2)), (1, None), (2, dt.date(2025, 1, 1))]
    rev = spark.createDataFrame(rows, "listing_id bigint, date date")
    got = {r["listing_id"]: r for r in enrichment.review_summary(rev).collect()}
    assert (got[1]["total_reviews_from_reviews_file"], got[1]["review_period_days"], got[1]["review_frequency_per_month"]) == (3, 60, 1.52)
    assert (got[2]["review_period_days"], got[2]["review_frequency_per_month"]) == (0, None)
