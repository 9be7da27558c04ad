"""Cleaning of the four raw tables.

All steps are narrow projections and filters: no shuffle, one pass per table,
and a derivation whose input column is absent is skipped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staykit.functions.dates import day_name, is_weekend, parse_iso_date, tenure_years
from staykit.functions.flags import strict_flag
from staykit.functions.numbers import parse_currency, parse_percent, safe_divide
from staykit.functions.text import clean_category

LISTING_DATE_COLUMNS = ("host_since", "first_review", "last_review", "calendar_last_scraped", "last_scraped")
LISTING_RATE_COLUMNS = ("host_response_rate", "host_acceptance_rate")
LISTING_CATEGORY_COLUMNS = ("room_type", "property_type", "neighbourhood_cleansed")


def _replace(df: DataFrame, changes: dict[str, Column]) -> DataFrame:
    """Replace existing columns in place and append new ones, in one select."""
    present = {c: e for c, e in changes.items() if c in df.columns}
    added = [e.alias(c) for c, e in changes.items() if c not in df.columns]
    cols = [present[c].alias(c) if c in present else F.col(f"`{c}`") for c in df.columns]
    return df.select(*cols, *added)


def normalize_currency(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return _replace(df, {f"{c}_clean": parse_currency(c) for c in columns if c in df.columns})


def normalize_percent(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return _replace(df, {f"{c}_clean": parse_percent(c) for c in columns if c in df.columns})


def normalize_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return _replace(df, {c: clean_category(c) for c in columns if c in df.columns})


def normalize_dates(df: DataFrame, columns: Sequence[str], fmt: str = "yyyy-MM-dd") -> DataFrame:
    return _replace(df, {c: parse_iso_date(c, fmt) for c in columns if c in df.columns})


def filter_valid_price(df: DataFrame, column: str = "price_clean") -> DataFrame:
    """Keep a non-negative price or a missing one."""
    if column not in df.columns:
        return df
    return df.filter((F.col(column) >= 0) | F.col(column).isNull())


def filter_valid_coordinates(df: DataFrame) -> DataFrame:
    """Keep latitude in [-90, 90] and longitude in [-180, 180]; NULL is dropped."""
    if "latitude" not in df.columns or "longitude" not in df.columns:
        return df
    return df.filter(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))


def scrape_date(listings: DataFrame) -> Column:
    """The scrape's calendar date as a scalar subquery: the latest
    ``calendar_last_scraped`` (else ``last_scraped``) of the raw listings.

    Using the data's own date keeps host tenure reproducible, unlike the
    wall clock."""
    for c in ("calendar_last_scraped", "last_scraped"):
        if c in listings.columns:
            return listings.select(F.max(parse_iso_date(c))).scalar()
    return F.current_date()


def clean_listings(raw: DataFrame, as_of: Column | str | None = None) -> DataFrame:
    """Parse price, dates and rates, tidy categories, drop negative prices and
    impossible coordinates, add tenure and price per bedroom.

    Added columns, in order: price_clean, host_response_rate_clean,
    host_acceptance_rate_clean, host_tenure_years, price_per_bedroom.
    ``as_of`` (a date or ``yyyy-MM-dd`` text) defaults to the scrape date."""
    if as_of is None:
        as_of_col = scrape_date(raw)
    elif isinstance(as_of, str):
        as_of_col = F.lit(as_of).cast("date")
    else:
        as_of_col = as_of
    df = normalize_currency(raw, ["price"])
    df = filter_valid_price(df)
    df = normalize_dates(df, LISTING_DATE_COLUMNS)
    df = normalize_percent(df, LISTING_RATE_COLUMNS)
    df = normalize_categories(df, LISTING_CATEGORY_COLUMNS)
    df = filter_valid_coordinates(df)
    extra: dict[str, Column] = {}
    if "host_since" in df.columns:
        extra["host_tenure_years"] = tenure_years("host_since", as_of_col)
    if "bedrooms" in df.columns and "price_clean" in df.columns:
        extra["price_per_bedroom"] = safe_divide(F.col("price_clean"), F.col("bedrooms"))
    return _replace(df, extra)


def day_features(df: DataFrame, column: str = "date") -> DataFrame:
    return _replace(df, {"day_of_week": day_name(column), "is_weekend": is_weekend(column)})


def clean_calendar(raw: DataFrame) -> DataFrame:
    """Every row kept: parsed night date, day name, weekend flag, parsed
    prices and a strict availability flag (exactly 't' / 'f')."""
    df = normalize_dates(raw, ["date"])
    if "date" in df.columns:
        df = day_features(df)
    df = normalize_currency(df, ["price", "adjusted_price"])
    if "available" in df.columns:
        df = _replace(df, {"available_bool": strict_flag("available")})
    return df


def clean_reviews(raw: DataFrame) -> DataFrame:
    """Every row kept; only the review date is parsed."""
    return normalize_dates(raw, ["date"])


def clean_neighbourhoods(raw: DataFrame) -> DataFrame:
    """Trim and title-case every text column of the lookup."""
    text_columns = [f.name for f in raw.schema.fields if isinstance(f.dataType, T.StringType)]
    return normalize_categories(raw, text_columns)


def conform_columns(
    df: DataFrame,
    wanted: Sequence[str],
    required: Sequence[str] = (),
    rename: dict[str, str] | None = None,
) -> DataFrame:
    """Project the wanted columns that exist, in the order given, enforce the
    required ones and rename."""
    from staykit.sources.raw import MissingColumnsError

    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError("input", missing)
    rename = rename or {}
    return df.select(*[F.col(c).alias(rename.get(c, c)) for c in wanted if c in df.columns])
