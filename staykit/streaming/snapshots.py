"""Keyed tables upserted one micro-batch at a time.

A table is a folder of versions ``v=<batch id>``, each with one folder per
attempt to write it; the newest complete attempt counts. A version holds only the rows that its batch added or
changed, so a batch writes in proportion to itself; every ``WHOLE_EVERY``-th
version holds the whole table, so a read opens a bounded number of versions.
A replayed batch writes its own version anew from the ones before it. Versions
before the last whole one are no longer read; they stay until the workspace is
cleaned.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staykit.sources.store import newest_folder, next_folder, numbered_folders

WHOLE_EVERY = 50


def complete_versions(spark: SparkSession, root: str) -> dict[int, str]:
    """The folder of each version that was written to its end, ascending."""
    attempts = {v: newest_folder(spark, f"{root}/v={v}", "attempt") for v in numbered_folders(spark, root, "v")}
    return {v: folder for v, folder in attempts.items() if folder}


def write_version(rows: DataFrame, root: str, version: int) -> str:
    """Write ``rows`` as the newest attempt at a version; returns its folder."""
    folder = next_folder(rows.sparkSession, f"{root}/v={version}", "attempt")
    rows.write.parquet(folder)
    return folder


def newest_rows(rows: DataFrame, keys: Sequence[str], version: str = "v") -> DataFrame:
    """For each key the row of the highest version, without that column."""
    columns = [c for c in rows.columns if c != version]
    values = F.struct(*[c for c in columns if c not in keys])
    newest = rows.groupBy(*keys).agg(F.max_by(values, version).alias("newest"))
    return newest.select(*[c if c in keys else f"newest.{c}" for c in columns])


def latest(spark: SparkSession, root: str, keys: Sequence[str] = (), below: int | None = None) -> DataFrame | None:
    """The table as its versions (those ``below`` a batch id) leave it; None
    before the first. With ``keys``, rows of later versions replace earlier
    ones; a table that only grows is read without."""
    versions = {v: folder for v, folder in complete_versions(spark, root).items() if below is None or v < below}
    if not versions:
        return None
    start = max((v for v in versions if v % WHOLE_EVERY == 0), default=min(versions))
    rows = spark.read.option("basePath", root).parquet(*[folder for v, folder in versions.items() if v >= start]).drop("attempt")
    return newest_rows(rows, keys) if keys else rows.drop("v")


def upsert_batch(root: str, keys: Sequence[str]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function whose rows replace stored ones with the same
    keys (the batch carries complete values, as update-mode aggregates do)."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        stored = latest(batch.sparkSession, root, keys, batch_id) if batch_id % WHOLE_EVERY == 0 else None
        if stored is not None:
            both = stored.withColumn("v", F.lit(0)).unionByName(batch.withColumn("v", F.lit(1)))
            batch = newest_rows(both, keys)
        write_version(batch, root, batch_id)

    return apply


def insert_batch(root: str, keys: Sequence[str]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that adds rows with new keys and leaves
    stored rows as they are."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        stored = latest(batch.sparkSession, root, below=batch_id)
        rows = batch.dropDuplicates(list(keys))
        if stored is not None:
            rows = rows.join(stored.select(*keys), list(keys), "left_anti").select(*batch.columns)
            if batch_id % WHOLE_EVERY == 0:
                rows = stored.unionByName(rows)
        write_version(rows, root, batch_id)

    return apply
