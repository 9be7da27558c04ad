"""Weekly review counts per neighbourhood from arriving reviews."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staykit.functions.text import clean_category
from staykit.operators.cleaning import clean_reviews
from staykit.sources.raw import read_table
from staykit.sources.store import Workspace
from staykit.streaming.snapshots import complete_versions, latest, write_version
from staykit.streaming.summaries import run_stream, stream_table

#: Days after a week's Sunday for which its reviews are waited for.
DAYS_OPEN = 28
WEEK = ["week_start", "neighbourhood"]


def is_closed(newest) -> Column:
    """Whether a week is closed once a review of date ``newest`` has arrived."""
    return F.coalesce(F.date_add("week_start", 6 + DAYS_OPEN) < F.lit(newest).cast("date"), F.lit(False))


def count_batch(counts_root: str, closed_root: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that adds a batch of dated reviews to the
    counts by week and neighbourhood, those of weeks that earlier batches
    closed as late, and writes the weeks that this batch closes, once each.

    Both are versions named by the batch id and derived from earlier versions
    alone, so a batch repeated after a failure counts once."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        arrived = batch.groupBy(*WEEK).agg(F.count("*").alias("reviews"), F.max("date").alias("newest"))
        stored = latest(spark, counts_root, WEEK, batch_id)
        before = stored.agg(F.max("newest")).first()[0] if stored is not None else None
        rows = arrived.withColumn("late_reviews", F.when(is_closed(before), F.col("reviews")).otherwise(0).cast("bigint"))
        if stored is not None:
            rows = rows.unionByName(stored)
        totals = rows.groupBy(*WEEK).agg(*[F.sum(c).alias(c) for c in ("reviews", "late_reviews")], F.max("newest").alias("newest"))
        counted = spark.read.parquet(write_version(totals, counts_root, batch_id))
        now = counted.agg(F.max("newest")).first()[0]
        write_version(counted.where(is_closed(now) & ~is_closed(before)).select(*WEEK, "reviews"), closed_root, batch_id)

    return apply


def closed_weeks(spark: SparkSession, source_dir: str) -> DataFrame | None:
    """Every closed week as it was when it closed; None before the first batch."""
    folders = complete_versions(spark, Workspace.for_source(spark, source_dir).table_path("stream_closed_weeks"))
    return spark.read.parquet(*folders.values()) if folders else None


def review_stream_weekly_demand(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Reviews by week (its Monday) and neighbourhood, with those that arrived
    after their week had closed. Processes what has arrived since the last run."""
    ws = Workspace.for_source(spark, source_dir)
    counts, closed = ws.table_path("stream_weekly_demand"), ws.table_path("stream_closed_weeks")
    places = read_table(spark, source_dir, "listings").select(
        F.col("id").alias("listing_id"), clean_category("neighbourhood_cleansed").alias("neighbourhood")
    )
    reviews = clean_reviews(stream_table(spark, source_dir, "reviews", max_files_per_trigger)).where("date IS NOT NULL")
    dated = reviews.select("listing_id", "date", F.date_trunc("week", "date").cast("date").alias("week_start"))
    located = dated.join(places, "listing_id", "left").select(*WEEK, "date")
    run_stream(located, ws.state_path("stream_weekly_demand"), foreach=count_batch(counts, closed), output_mode="append")
    current = latest(spark, counts, WEEK)
    if current is None:
        return spark.createDataFrame([], "week_start date, neighbourhood string, reviews bigint, late_reviews bigint")
    return current.select(*WEEK, "reviews", "late_reviews")
