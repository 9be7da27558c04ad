"""Groups of equal documents.

Texts are equal when they agree after deleting ASCII white space. Documents
meet by a 128-bit hash of that form; the text itself is part of the grouping
key, so different texts that share a hash stay apart. Copies are counted
before the shuffle, so a group holding much of the corpus costs one row per
task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staykit.llm.corpus import read_documents, whole_texts

WHITE_SPACE = " \t\n\v\f\r"


def without_white_space(text: Column) -> Column:
    for character in WHITE_SPACE:
        text = F.replace(text, F.lit(character), F.lit(""))
    return text


def equal_documents(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id`` (of its group, the
    document with the most code points as delivered, then the smallest id),
    ``group_size``, ``kept`` and ``text_sha256`` of the compared form.

    Null texts count as empty and so are equal to blank ones. Of rows that
    repeat an id, all are listed with the same ``keep_id``; a null id stays
    only if its group has no other."""
    texts = whole_texts(docs).select(
        "doc_id", F.char_length("text").alias("n_chars"), without_white_space(F.col("text")).alias("compared")
    )
    hashed = texts.select(
        "doc_id", "n_chars", "compared", F.unhex(F.md5("compared")).alias("hash"), F.sha2("compared", 256).alias("text_sha256")
    )
    first = F.struct("n_chars", -F.col("doc_id"))
    groups = (
        hashed.groupBy("hash", "compared", "text_sha256")
        .agg(F.max(first).alias("best"), F.count("*").alias("group_size"))
        .select("hash", "text_sha256", "group_size", (-F.col("best.col2")).alias("keep_id"))
    )
    members = hashed.select("doc_id", "hash", "text_sha256")
    return members.join(groups, ["hash", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def document_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents are copies of which, over the whole table."""
    return equal_documents(read_documents(spark, source_dir))
