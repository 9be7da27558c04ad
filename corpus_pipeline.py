"""Preparation of a corpus of documents for training, stage by stage.

Each stage takes the documents that the one before kept, drops or changes
some, and hands on a table with the columns of ``documents``; the last one
returns the packed sequences.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staykit.llm import exact, languages, neardup, packing, secretscan
from staykit.llm.bpe import tokenizer_file
from staykit.llm.corpus import read_documents
from staykit.sources.store import checkpoint_dir, reliable_checkpoint

#: A language is accepted if it is likelier than all others together.
LEAST_LANGUAGE_SCORE = 0.5
#: Up to so many decisions (a few bytes each) are broadcast to the documents;
#: more are joined to them.
BROADCAST_DECISIONS = 1_000_000
#: Texts that go to a Python process at once. Spark's default of 10,000 whole
#: documents takes much memory on both sides.
TEXTS_PER_BATCH = 1_000
BATCH_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"


def unused(docs: DataFrame, name: str) -> str:
    """``name``, made longer until no column has it."""
    while name.lower() in map(str.lower, docs.columns):
        name += "_"
    return name


def with_row_keys(docs: DataFrame) -> tuple[DataFrame, str]:
    """The rows and the name of a column that tells them apart: ``doc_id`` if
    it does, else a new one, ascending with ``doc_id``. Rows are then stored,
    so that each keeps its key."""
    n, filled, distinct = docs.agg(F.count("*"), F.count("doc_id"), F.count_distinct("doc_id")).first()
    if n == filled == distinct:
        return docs, "doc_id"
    key = unused(docs, "row_key")
    ordered = docs.orderBy(F.col("doc_id").asc_nulls_last())
    return reliable_checkpoint(ordered.withColumn(key, F.monotonically_increasing_id())), key


def joined(rows: DataFrame, decisions: DataFrame, key: str, how: str) -> DataFrame:
    """``rows`` joined with stored ``decisions``, so that texts only move if
    the decisions are too many to broadcast."""
    decisions = reliable_checkpoint(decisions)
    few = decisions.count() <= BROADCAST_DECISIONS
    return rows.join(F.broadcast(decisions) if few else decisions, key, how)


def keep_rows(docs: DataFrame, decide: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Rows but those that ``decide`` marks as not ``kept``, in their own
    columns."""
    rows, key = with_row_keys(docs)
    decided = decide(rows.select(F.col(key).alias("doc_id"), "text"))
    dropped = decided.where("NOT kept").select(F.col("doc_id").alias(key))
    return joined(rows, dropped, key, "left_anti").select(*docs.columns)


def identify_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents in none of the languages that labelled documents are in;
    a missing language label is filled in. Rows without a text go too."""
    rows, key = with_row_keys(docs)
    own = rows.select(F.col(key).alias("doc_id"), "text", "lang")
    found = reliable_checkpoint(languages.identify(own, languages.train(own)))
    judged = languages.in_learned_language(found, own.select("doc_id", "lang"))
    accepted = F.col("learned") & (F.col("lang_pred") != languages.UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE)
    judged = reliable_checkpoint(judged.select("doc_id", "lang_pred", accepted.alias("accepted")))
    kept = joined(rows, judged.where("NOT accepted").select(F.col("doc_id").alias(key)), key, "left_anti")
    filled = unused(docs, "filled_lang")
    missing = judged.where("accepted").join(own.where("lang IS NULL").select("doc_id"), "doc_id")
    labelled = joined(kept, missing.select(F.col("doc_id").alias(key), F.col("lang_pred").alias(filled)), key, "left")
    return labelled.withColumn("lang", F.coalesce("lang", filled)).select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one of each group of equal documents."""
    return keep_rows(docs, exact.equal_documents)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one of each group of near-duplicate documents."""
    return keep_rows(docs, neardup.near_duplicates)


def redact_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace secrets within texts; every document stays."""
    ratios = secretscan.train(secretscan.labelled_tokens(docs))
    clean = docs.withColumn("text", secretscan.cleaned(F.col("text"), ratios))
    return clean.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Tokenise what is left and pack it into sequences, with the token ids."""
    return packing.pack(reliable_checkpoint(packing.tokenised_pieces(docs, tokenizer_file(packing.TOKENIZER))))


STAGES = [
    ("language identification", identify_language),
    ("exact copies", drop_copies),
    ("near duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of a source folder. Every stage's
    result is written to the session's checkpoint folder and read back, so a
    lost executor costs no more than the stage it was in."""
    docs = read_documents(spark, source_dir)
    folder = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    batch = spark.conf.get(BATCH_CONF)
    spark.conf.set(BATCH_CONF, TEXTS_PER_BATCH)
    try:
        for place, (_, stage) in enumerate(STAGES):
            stage(spark, docs, source_dir).write.parquet(f"{folder}/{place}")
            docs = spark.read.parquet(f"{folder}/{place}")
    finally:
        spark.conf.set(BATCH_CONF, batch)
    return docs
