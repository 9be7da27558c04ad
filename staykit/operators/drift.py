"""Drift of listing figures between market snapshots.

A snapshot is summarised once: for each column, its rows, missing values and a
quantile sketch (KLL), which Spark merges from all partitions. A later snapshot
is compared with the stored summary alone.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staykit.functions.numbers import parse_currency

COLUMNS = ("price", "minimum_nights", "availability_365", "number_of_reviews", "review_scores_rating")
#: Size of a sketch: ranks are off by less than 0.5 % of the values.
SKETCH_SIZE = 1_000
#: Shares at which two distributions are compared.
STEPS = 500


def summarise(listings: DataFrame) -> DataFrame:
    """``column_name, row_count, missing, sketch`` of each compared column of a
    raw snapshot, in one pass. NULL and NaN are missing."""
    def value(name: str) -> Column:
        number = parse_currency(name) if name == "price" else F.col(name).cast("double")
        return F.when(~F.isnan(number), number)

    values = listings.select(*[value(name).alias(name) for name in COLUMNS])
    figures = [
        F.struct(
            F.lit(name).alias("column_name"), F.count("*").alias("row_count"), (F.count("*") - F.count(name)).alias("missing"),
            F.kll_sketch_agg_double(name, SKETCH_SIZE).alias("sketch"),
        )
        for name in COLUMNS
    ]
    return values.agg(F.array(*figures).alias("figures")).select(F.inline("figures"))


def compare(before: DataFrame, after: DataFrame) -> DataFrame:
    """How far each column moved between two summaries: shares of missing
    values, medians, and ``shift``, the largest difference between the shares
    of values up to any number. NULL where a snapshot has no values."""
    sides = [df.select("column_name", *[F.col(c).alias(f"{c}_{x}") for c in ("row_count", "missing", "sketch")])
             for df, x in ((before, "before"), (after, "after"))]
    both = sides[0].join(sides[1], "column_name")
    filled = F.expr("missing_before < row_count_before AND missing_after < row_count_after")
    steps = F.array(*[F.lit(i / STEPS) for i in range(STEPS + 1)])
    before_steps, after_steps = (F.kll_sketch_get_quantile_double(f"sketch_{x}", steps) for x in ("before", "after"))
    placed = both.withColumn("steps_before", F.when(filled, before_steps)).withColumn("steps_after", F.when(filled, after_steps))

    def up_to(x: Column, steps: str) -> Column:
        return F.size(F.filter(steps, lambda step: step <= x)) / (STEPS + 1)

    points = F.array_distinct(F.concat("steps_before", "steps_after"))
    shift = F.array_max(F.transform(points, lambda x: F.abs(up_to(x, "steps_before") - up_to(x, "steps_after"))))

    def share(x: str) -> Column:
        return F.try_divide(F.col(f"missing_{x}"), F.col(f"row_count_{x}")).alias(f"missing_{x}")

    def median(x: str) -> Column:
        middle = F.kll_sketch_get_quantile_double(f"sketch_{x}", F.lit(0.5))
        return F.when(F.col(f"missing_{x}") < F.col(f"row_count_{x}"), middle).alias(f"median_{x}")

    return placed.select(
        "column_name", share("before"), share("after"), median("before"), median("after"), F.when(filled, shift).alias("shift")
    )


def snapshot_drift(spark: SparkSession, root: str, listings: DataFrame, day: date) -> DataFrame:
    """Add the summary of the snapshot of ``day`` to those in the folder
    ``root`` and compare it with the latest one of an earlier day. Of several
    summaries of a day the newest counts. No rows for the first snapshot."""
    path = f"{root.rstrip('/')}/summaries"
    summary = summarise(listings).select(F.lit(day).alias("snapshot_date"), F.current_timestamp().alias("written_at"), "*")
    summary.write.mode("append").parquet(path)
    stored = spark.read.parquet(path)
    last = stored.where(F.col("snapshot_date") < F.lit(day)).select(F.max("snapshot_date")).first()[0]

    def newest(when: date | None) -> DataFrame:
        of_day = stored.where(F.col("snapshot_date").eqNullSafe(F.lit(when).cast("date")))
        figures = F.struct("column_name", "row_count", "missing", "sketch")
        return of_day.groupBy("column_name").agg(F.max_by(figures, "written_at").alias("f")).select("f.*")

    return compare(newest(last), newest(day))
