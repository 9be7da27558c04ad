"""Document fingerprints: word shingles whose hash is below a threshold.

A sketch keeps every distinct shingle hash in the lowest ``fraction`` of all
hashes, the same for every text, and the lowest of any four in a row, so that a
short passage leaves a trace wherever it stands. So its size follows the text's, sketches of
parts merge by union, and the share of a small document inside a far larger one
is found as well as that of two equals, which sketches of a fixed size cannot
do. All of it is built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staykit.llm.corpus import read_documents, whole_texts

SHINGLE_WORDS = 5
SMALLEST_HASH = -(1 << 63)
#: Half of all hashes: texts of a few dozen words still keep enough to compare.
FRACTION = 0.5
#: Of so many shingles in a row, at least one is kept.
RUN_SHINGLES = 4
#: Ordered blocks per shuffle partition, so that partitions come out even.
BLOCKS_PER_PARTITION = 4


def with_sketch(df: DataFrame, text: str, sketch: str, fraction: float = FRACTION) -> DataFrame:
    """Add the sketch of column ``text``: its distinct shingle hashes in the
    lowest ``fraction`` (above 0, up to 1) and the lowest of each run of four,
    ascending. A text below five words counts as one shingle."""
    highest = min(SMALLEST_HASH + int(fraction * (1 << 64)), (1 << 63) - 1)
    words = f"{sketch}_words"
    df = df.withColumn(words, F.transform(F.split(F.trim(text), r"\s+"), lambda word: F.xxhash64(word)))

    def shingle(word: Column, i: Column) -> Column:
        return F.xxhash64(word, *(F.get(F.col(words), i + k) for k in range(1, SHINGLE_WORDS)))

    shingles = F.slice(F.transform(words, shingle), 1, F.greatest(F.size(words) - (SHINGLE_WORDS - 1), F.lit(1)))
    df = df.withColumn(sketch, shingles).drop(words)
    run_starts = F.sequence(F.lit(0), F.greatest(F.size(sketch) - RUN_SHINGLES, F.lit(0)))
    lowest = F.transform(run_starts, lambda i: F.least(*[F.get(F.col(sketch), i + k) for k in range(RUN_SHINGLES)]))
    kept = F.concat(F.filter(sketch, lambda h: h <= highest), lowest)
    return df.withColumn(sketch, F.sort_array(F.array_distinct(kept)))


def merged(a: str, b: str) -> Column:
    """The sketch of all shingles of two texts, from their sketches."""
    return F.sort_array(F.array_union(a, b))


def likeness(a: str, b: str) -> Column:
    """Estimated share of the smaller text's shingles that the other has too."""
    return F.size(F.array_intersect(a, b)) / F.least(F.size(a), F.size(b))


def with_next_text(docs: DataFrame) -> DataFrame:
    """Every row's ``doc_id`` and ``text`` with the ``block`` it is in and the
    rows that open the next block as guests at the end, so that the following
    row can be looked up within a block. Ids are cut into blocks at quantiles;
    the last block is followed by the first."""
    n = BLOCKS_PER_PARTITION * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = whole_texts(docs).withColumn("place", F.coalesce("doc_id", F.lit(SMALLEST_HASH)))
    first, cuts = rows.agg(
        F.min("place"), F.percentile_approx("place", [i / n for i in range(1, n)], F.lit(100 * n))
    ).first()
    starts = sorted({first, *(cuts or [])} - {None})
    if not starts:
        return rows.select("*", F.lit(0).alias("block"), F.lit(False).alias("guest"))
    block = F.size(F.filter(F.lit(starts), lambda start: start <= F.col("place"))) - 1
    own = F.struct(block.alias("block"), F.lit(False).alias("guest"))
    earlier = F.struct(F.pmod(block - 1, F.lit(len(starts))).alias("block"), F.lit(True).alias("guest"))
    opens = F.col("place").isin(starts)
    return rows.select("*", F.inline(F.when(opens, F.array(own, earlier)).otherwise(F.array(own))))


def edited_fingerprints(docs: DataFrame, fraction: float = FRACTION) -> DataFrame:
    """Fingerprint every text and an edited version of it, in which the last
    quarter of its code points gives way to as many from the start of the next
    document (ascending id; the first follows the last).

    Returns ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next``. Null texts count as empty, null ids come first,
    rows with equal ids follow each other by text."""
    order = Window.partitionBy("block").orderBy("guest", "place", "text")
    rows = with_sketch(with_next_text(docs).repartition("block"), "text", "sketch", fraction)
    rows = rows.select(
        "doc_id", "guest", "text", "sketch",
        F.lead("text").over(order).alias("next_text"), F.lead("sketch").over(order).alias("next_sketch"),
    ).where(~F.col("guest"))
    rows = rows.withColumn("n_chars", F.char_length("text").cast("long"))
    cut = F.floor(F.col("n_chars") / 4).cast("int")
    edited = F.concat(
        F.substring(F.col("text"), F.lit(1), F.col("n_chars").cast("int") - cut),
        F.substring(F.col("next_text"), F.lit(1), cut),
    )
    rows = with_sketch(rows.withColumn("edited", edited), "edited", "edited_sketch", fraction)

    def written(sketch: str) -> Column:
        return F.array_join(F.transform(sketch, lambda h: F.hex(h)), " ")

    return rows.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        written("sketch").alias("fingerprint"),
        written("edited_sketch").alias("edited_fingerprint"),
        likeness("sketch", "edited_sketch").alias("near_edited"),
        likeness("sketch", "next_sketch").alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of all documents, each held against an edited version of
    its text and against the next document."""
    return edited_fingerprints(read_documents(spark, source_dir))
