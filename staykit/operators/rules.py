"""Validity and reference rules over the raw tables.

A rule is a condition that failing rows meet. All rules of a table are tested
in one pass; failing rows come out unchanged, once per rule they break.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staykit.functions.dates import parse_iso_date
from staykit.functions.numbers import parse_currency
from staykit.functions.text import clean_category
from staykit.operators.cleaning import clean_neighbourhoods, scrape_date

#: Rules by table, in the order of the report.
RULES = {
    "listings": ("listing_coordinates", "listing_price", "listing_neighbourhood"),
    "calendar": ("calendar_date", "calendar_available", "calendar_listing"),
    "reviews": ("review_date", "review_listing", "review_repeated"),
}


def marked(rows: DataFrame, key: Column, known: DataFrame) -> DataFrame:
    """``rows`` with ``_known``: whether ``key`` is in the one column of ``known``."""
    found = known.toDF("_key").distinct().withColumn("_known", F.lit(True))
    joined = rows.withColumn("_own_key", key).join(found, F.col("_own_key") == F.col("_key"), "left")
    return joined.withColumn("_known", F.coalesce("_known", F.lit(False)))


def failing_rows(rows: DataFrame, rules: dict[str, Column], columns: list[str]) -> DataFrame:
    """``test_name`` and the original columns of every failing row."""
    names = F.array(*[F.when(failed, F.lit(name)) for name, failed in rules.items()])
    return rows.select(F.explode(F.array_compact(names)).alias("test_name"), *[F.col(f"`{c}`") for c in columns])


def failing_listings(listings: DataFrame, neighbourhoods: DataFrame) -> DataFrame:
    price = parse_currency("price")
    placed = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    known = clean_neighbourhoods(neighbourhoods).select("neighbourhood")
    return failing_rows(marked(listings, clean_category("neighbourhood_cleansed"), known), {
        "listing_coordinates": ~F.coalesce(placed, F.lit(False)),
        "listing_price": F.col("price").isNotNull() & (price.isNull() | (price < 0)),
        "listing_neighbourhood": ~F.col("_known"),
    }, listings.columns)


def failing_nights(calendar: DataFrame, listings: DataFrame) -> DataFrame:
    return failing_rows(marked(calendar, F.col("listing_id"), listings.select("id")), {
        "calendar_date": parse_iso_date("date").isNull(),
        "calendar_available": ~F.coalesce(F.col("available").isin("t", "f"), F.lit(False)),
        "calendar_listing": ~F.col("_known"),
    }, calendar.columns)


def failing_reviews(reviews: DataFrame, listings: DataFrame) -> DataFrame:
    """Of rows that share an id, all but one are repeats."""
    date = parse_iso_date("date")
    numbered = reviews.withColumn("_copy", F.row_number().over(Window.partitionBy("id").orderBy("date")))
    return failing_rows(marked(numbered, F.col("listing_id"), listings.select("id")), {
        "review_date": date.isNull() | (date > scrape_date(listings)),
        "review_listing": ~F.col("_known"),
        "review_repeated": F.col("_copy") > 1,
    }, reviews.columns)
