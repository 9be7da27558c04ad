"""Streaming summaries equal their batch versions, also across a restart
with more files arriving in between."""

from __future__ import annotations

import os
import tempfile

import pytest

from oracle import rows
from staykit.operators import cleaning, enrichment, exploration, review_text
from staykit.sources.raw import read_table
from staykit.streaming import summaries


def split_source(spark, source_dir, name, parts):
    """A fresh source folder whose table is a folder of ``parts`` files."""
    target = tempfile.mkdtemp(prefix="stream-src-")
    df = read_table(spark, source_dir, name)
    pieces = df.randomSplit([1.0] * parts, seed=3)
    for i, piece in enumerate(pieces):
        piece.write.mode("append").parquet(os.path.join(target, f"{name}.parquet"))
        if i == 0:
            first_files = set(os.listdir(os.path.join(target, f"{name}.parquet")))
    return target, df, first_files


def same(a, b):
    x, y = sorted(rows(a.toPandas()), key=str), sorted(rows(b.toPandas()), key=str)
    assert x == y


def test_review_summary_stream_equals_batch(spark, sf001):
    src, df, _ = split_source(spark, sf001, "reviews", 4)
    got = summaries.review_stream_listing_summary(spark, src, max_files_per_trigger=1)
    same(got, enrichment.review_summary(cleaning.clean_reviews(df)))


def test_review_summary_survives_restart_with_new_files(spark, sf001):
    target = tempfile.mkdtemp(prefix="stream-src-")
    df = read_table(spark, sf001, "reviews")
    first, second = df.randomSplit([1.0, 1.0], seed=5)
    path = os.path.join(target, "reviews.parquet")
    first.repartition(2).write.parquet(path)
    summaries.review_stream_listing_summary(spark, target, max_files_per_trigger=1)
    second.repartition(2).write.mode("append").parquet(path)
    got = summaries.review_stream_listing_summary(spark, target, max_files_per_trigger=1)
    same(got, enrichment.review_summary(cleaning.clean_reviews(df)))


def test_sentiment_stream_appends_each_row_once(spark, sf001):
    src, df, _ = split_source(spark, sf001, "reviews", 3)
    summaries.review_stream_sentiment(spark, src, max_files_per_trigger=1)
    got = summaries.review_stream_sentiment(spark, src, max_files_per_trigger=1)
    same(got, review_text.review_sentiment(review_text.review_corpus(df)))


def test_calendar_streams_equal_batch(spark, sf001):
    src, df, _ = split_source(spark, sf001, "calendar", 3)
    cal = cleaning.clean_calendar(df)
    same(summaries.calendar_stream_monthly_availability(spark, src, 1), exploration.monthly_availability(cal))
    batch = enrichment.calendar_summary(cal).select(
        "listing_id", "total_calendar_days", "available_days", "unavailable_days", "occupancy_rate_estimate",
        "average_calendar_price",
    )
    got = summaries.calendar_stream_occupancy(spark, src, 1).toPandas().sort_values("listing_id")
    want = batch.toPandas().sort_values("listing_id")
    assert len(got) == len(want)
    assert got["total_calendar_days"].tolist() == want["total_calendar_days"].tolist()
    assert got["average_calendar_price"].fillna(-1).tolist() == pytest.approx(want["average_calendar_price"].fillna(-1).tolist())


def test_incremental_merge_stores_each_review_once(spark, sf001):
    src, df, _ = split_source(spark, sf001, "reviews", 3)
    merged = summaries.reviews_incremental_merge(spark, src, max_files_per_trigger=1)
    assert merged.count() == df.select("id").distinct().count()
    assert merged.select("review_id").distinct().count() == merged.count()
    root = tempfile.mkdtemp(prefix="merge-")
    batch = df.limit(500)
    once = summaries.merge_reviews(spark, root, batch, 0).count()
    again = summaries.merge_reviews(spark, root, batch, 1).count()
    assert once == again == batch.select("id").distinct().count()
