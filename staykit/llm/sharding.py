"""Contiguous shards of equal size.

Documents keep their order by id. Each partition of the ordered table adds up
its own bytes; the few partition totals give every partition its start, and a
document's place on the global byte scale decides its shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staykit.llm.corpus import read_documents, whole_texts
from staykit.sources.store import reliable_checkpoint

SHARDS = 40
#: Bytes a document takes besides its text.
ROW_BYTES = 16


def balanced_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """One row per document: ``doc_id``, ``size`` (UTF-8 bytes of the text and
    ROW_BYTES), ``text_crc32``, ``shard`` (0 to ``shards`` - 1, sizes as equal
    as whole documents allow, ids ascending from shard to shard) and ``slot``
    (0, 1, ... within the shard).

    A null text has no bytes; null ids come first, rows with equal ids follow
    each other. With fewer documents than shards some shards stay empty."""
    sized = whole_texts(docs).select(
        "doc_id",
        (F.octet_length("text") + F.lit(ROW_BYTES)).cast("long").alias("size"),
        F.crc32("text").alias("text_crc32"),
    )
    order = ["doc_id", "text_crc32", "size"]
    # Range boundaries are drawn anew each time the plan runs, so the ordered
    # table is stored before its partition numbers are used twice.
    ordered = reliable_checkpoint(
        sized.repartitionByRange(*order).withColumn("part", F.spark_partition_id())
    )
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = ordered.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    starts = totals.select(
        "part",
        F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(Window.partitionBy()).alias("all_bytes"),
    )
    within = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("bytes_before") + F.col("bytes_here") - F.col("size") / 2
    placed = (
        ordered.withColumn("bytes_here", F.sum("size").over(within))
        .withColumn("row_here", F.row_number().over(Window.partitionBy("part").orderBy(*order)))
        .join(F.broadcast(starts), "part")  # one row per partition
        .withColumn("shard", F.least(F.floor(middle * shards / F.col("all_bytes")), F.lit(shards - 1)).cast("int"))
        .withColumn("row", F.col("rows_before") + F.col("row_here") - 1)
    )
    first_rows = placed.groupBy("shard").agg(F.min("row").alias("first_row"))
    return placed.join(F.broadcast(first_rows), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("row") - F.col("first_row")).alias("slot")
    )


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in 40 shards of near equal bytes. Shards are cut by size
    alone, so ``grown_shard``, where a document would go with one shard more
    under a law that moves few rows, is null."""
    return balanced_shards(read_documents(spark, source_dir)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
