"""Streaming review and calendar summaries.

Each function starts a stream over a source folder's table, processes what
has arrived (``availableNow``), and returns the stored result. Run it again
after more files land and it continues from its checkpoint.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staykit.functions.numbers import round_half_even, safe_divide
from staykit.operators import cleaning, review_text
from staykit.operators.enrichment import DAYS_PER_MONTH
from staykit.sources.raw import csv_options, table_files, table_location, typed_csv
from staykit.sources.schemas import RAW_SCHEMAS, RAW_TABLES
from staykit.sources.store import Workspace
from staykit.streaming.snapshots import insert_batch, latest, upsert_batch


def stream_table(spark: SparkSession, source_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of raw table ``name``, Parquet or CSV: every file of
    the table folder (or the single table file) is a unit of arrival."""
    found = table_files(spark, source_dir, name)
    if found is None:
        raise FileNotFoundError(f"no raw table {name!r} under {source_dir}")
    path = table_location(source_dir, name) + found[0]
    # The one-character class makes the path a glob, which the file source
    # accepts for a single file as well as for a folder of files.
    arrivals = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.option("basePath", source_dir.rstrip("/"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if found[0] == ".parquet":
        return reader.schema(RAW_SCHEMAS[name]).parquet(arrivals)
    header = csv_options(spark.read).csv(path).schema
    return typed_csv(csv_options(reader).schema(header).csv(arrivals), RAW_SCHEMAS[name])


def run_stream(query_builder, checkpoint: str, foreach=None, sink_path: str | None = None, output_mode: str = "update"):
    writer = query_builder.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if foreach is not None:
        writer = writer.foreachBatch(foreach)
    else:
        writer = writer.format("parquet").option("path", sink_path)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def review_listing_state(stream: DataFrame) -> DataFrame:
    reviews = cleaning.clean_reviews(stream)
    return reviews.groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("total_reviews_from_reviews_file"),
        F.min("date").alias("first_review_date"),
        F.max("date").alias("last_review_date"),
    )


def finish_review_summary(state: DataFrame) -> DataFrame:
    period = F.datediff("last_review_date", "first_review_date").cast("bigint")
    return state.select(
        "listing_id",
        "total_reviews_from_reviews_file",
        "first_review_date",
        "last_review_date",
        period.alias("review_period_days"),
        round_half_even(safe_divide(F.col("total_reviews_from_reviews_file"), period / F.lit(DAYS_PER_MONTH)), 2).alias(
            "review_frequency_per_month"
        ),
    )


def review_stream_listing_summary(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-listing review summary kept current as reviews arrive, upserted
    by listing_id."""
    ws = Workspace.for_source(spark, source_dir)
    root = ws.table_path("stream_review_summary")
    state = review_listing_state(stream_table(spark, source_dir, "reviews", max_files_per_trigger))
    run_stream(state, ws.state_path("stream_review_summary"), foreach=upsert_batch(root, ["listing_id"]))
    current = latest(spark, root, ["listing_id"])
    if current is None:
        return spark.createDataFrame([], finish_review_summary(state).schema)
    return finish_review_summary(current)


def review_stream_sentiment(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Scored reviews appended exactly once to a stored table."""
    ws = Workspace.for_source(spark, source_dir)
    sink = ws.table_path("stream_review_sentiment")
    stream = stream_table(spark, source_dir, "reviews", max_files_per_trigger)
    scored = review_text.review_sentiment(review_text.review_corpus(stream))
    run_stream(scored, ws.state_path("stream_review_sentiment"), sink_path=sink, output_mode="append")
    return spark.read.schema(scored.schema).parquet(sink)


def calendar_month_state(stream: DataFrame) -> DataFrame:
    cal = cleaning.clean_calendar(stream)
    return (
        cal.filter(F.col("date").isNotNull() & F.col("available_bool").isNotNull())
        .groupBy(F.date_format("date", "yyyy-MM").alias("month"))
        .agg(F.count(F.lit(1)).alias("calendar_records"), F.count_if(F.col("available_bool")).alias("open_nights"))
    )


def calendar_stream_monthly_availability(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Monthly availability shares updated in place as calendar rows arrive;
    late nights update their own month whenever they come."""
    ws = Workspace.for_source(spark, source_dir)
    root = ws.table_path("stream_monthly_availability")
    state = calendar_month_state(stream_table(spark, source_dir, "calendar", max_files_per_trigger))
    run_stream(state, ws.state_path("stream_monthly_availability"), foreach=upsert_batch(root, ["month"]))
    current = latest(spark, root, ["month"])
    if current is None:
        current = spark.createDataFrame([], state.schema)
    return current.select(
        "month",
        "calendar_records",
        (F.col("open_nights") / F.col("calendar_records")).alias("availability_rate"),
    ).orderBy("month")


def calendar_listing_state(stream: DataFrame) -> DataFrame:
    cal = cleaning.clean_calendar(stream)
    return cal.groupBy("listing_id").agg(
        F.count("available_bool").alias("total_calendar_days"),
        F.count_if(F.col("available_bool")).alias("available_days"),
        F.sum("price_clean").alias("price_sum"),
        F.count("price_clean").alias("price_count"),
    )


def calendar_stream_occupancy(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-listing nights, occupancy estimate and mean price upserted as
    calendar rows stream in."""
    ws = Workspace.for_source(spark, source_dir)
    root = ws.table_path("stream_calendar_occupancy")
    state = calendar_listing_state(stream_table(spark, source_dir, "calendar", max_files_per_trigger))
    run_stream(state, ws.state_path("stream_calendar_occupancy"), foreach=upsert_batch(root, ["listing_id"]))
    current = latest(spark, root, ["listing_id"])
    if current is None:
        current = spark.createDataFrame([], state.schema)
    unavailable = F.col("total_calendar_days") - F.col("available_days")
    return current.select(
        "listing_id",
        "total_calendar_days",
        "available_days",
        unavailable.alias("unavailable_days"),
        round_half_even(safe_divide(unavailable, F.col("total_calendar_days")), 4).alias("occupancy_rate_estimate"),
        safe_divide(F.col("price_sum"), F.col("price_count")).alias("average_calendar_price"),
    )


MERGED_REVIEW_COLUMNS = ("review_id", "listing_id", "date", "reviewer_id", "reviewer_name", "comments")


def merge_review_batches(stream_or_batch: DataFrame) -> DataFrame:
    reviews = cleaning.clean_reviews(stream_or_batch)
    return reviews.select(F.col("id").alias("review_id"), *[c for c in MERGED_REVIEW_COLUMNS[1:]])


def reviews_incremental_merge(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Delivered review rows merged into a table keyed by review id: a new id
    is inserted, a known id is left as stored."""
    ws = Workspace.for_source(spark, source_dir)
    root = ws.table_path("merged_reviews")
    rows = merge_review_batches(stream_table(spark, source_dir, "reviews", max_files_per_trigger))
    run_stream(
        rows,
        ws.state_path("merged_reviews"),
        foreach=insert_batch(root, ["review_id"]),
        output_mode="append",
    )
    current = latest(spark, root)
    if current is None:
        return spark.createDataFrame([], rows.schema)
    return current


def merge_reviews(spark: SparkSession, root: str, batch: DataFrame, batch_id: int) -> DataFrame:
    """Merge one batch of raw review rows into the keyed table at ``root`` as
    version ``batch_id``; merging the same batch again changes nothing."""
    insert_batch(root, ["review_id"])(merge_review_batches(batch), batch_id)
    return latest(spark, root)


def control_totals(name: str, table: DataFrame) -> DataFrame:
    """Rows, filled values and characters of text, to hold against the sender's."""
    filled = [F.count(f"`{c}`") for c in table.columns]
    text = [
        F.coalesce(F.sum(F.char_length(f"`{f.name}`")), F.lit(0))
        for f in table.schema.fields if isinstance(f.dataType, T.StringType)
    ]
    zero = F.lit(0).cast("bigint")
    return table.agg(
        F.count(F.lit(1)).alias("row_count"), sum(filled, zero).alias("filled_values"), sum(text, zero).alias("text_characters")
    ).select(F.lit(name).alias("dataset"), "*")


def delivery_ingest(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Load the files of a delivery as they arrive, each once, into typed
    tables ``delivered_<table>`` and report their control totals. Fails if a
    table has no files."""
    ws = Workspace.for_source(spark, source_dir)
    totals = []
    for name in RAW_TABLES:
        stream = stream_table(spark, source_dir, name, max_files_per_trigger)
        sink = ws.table_path(f"delivered_{name}")
        run_stream(stream, ws.state_path(f"delivered_{name}"), sink_path=sink, output_mode="append")
        totals.append(control_totals(name, spark.read.schema(stream.schema).parquet(sink)))
    return reduce(DataFrame.unionByName, totals)
