"""Packing tokenised documents into sequences of a fixed length.

The plan is made on the histogram of lengths, which has one entry per possible
length however many documents there are: patterns of a few documents that fill
a sequence exactly get repeat counts by non-negative least squares, rounded
counts are taken off the histogram, and what remains is packed best fit first,
longest first. Spark then deals the documents of each length out to the slots
that the plan holds for that length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staykit.llm.bpe import tokenizer_file, word_encoder
from staykit.llm.corpus import read_documents, whole_texts
from staykit.sources.store import reliable_checkpoint

TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
#: Closes every document.
END_ID = 1
#: Documents of one length are numbered in so many groups at a time.
RANK_GROUPS = 64
#: In patterns of three or more, the first document is followed by equal ones.
PATTERN_FOLLOWERS = (2, 3, 4)
FIT_STEPS = 200
#: Texts whose ids a task holds at once before it hands them on.
TEXTS_AT_ONCE = 500


class Slot(NamedTuple):
    """Room for documents of one length: ranks ``first`` to ``last`` (end
    exclusive) go to ``sequences`` sequences in turn, the first time at
    ``offset``, then behind each other."""

    length: int
    first: int
    last: int
    sequence: int
    sequences: int
    offset: int


def exact_patterns(counts: np.ndarray, capacity: int) -> list[dict[int, int]]:
    """Patterns of two to five present lengths that fill a sequence exactly:
    every pair, and each length followed by equal parts of what it leaves."""
    patterns = {}
    for longest in np.flatnonzero(counts).tolist():
        rest = capacity - longest
        for parts in (1, *PATTERN_FOLLOWERS):
            part, odd = divmod(rest, parts)
            lengths = [longest, *[part] * (parts - 1), part + odd]
            if part and all(counts[x] for x in lengths):
                patterns[tuple(sorted(lengths, reverse=True))] = None
    return [{x: p.count(x) for x in p} for p in patterns]


def fit_repeats(patterns: list[dict[int, int]], counts: np.ndarray) -> np.ndarray:
    """Repeats of each pattern whose documents come nearest to ``counts`` in
    the least-squares sense, none negative (multiplicative updates)."""
    which = np.repeat(np.arange(len(patterns)), [len(p) for p in patterns])
    length = np.array([x for p in patterns for x in p])
    times = np.array([k for p in patterns for k in p.values()], dtype=float)
    repeats = np.ones(len(patterns))
    wanted = np.bincount(which, times * counts[length])
    for _ in range(FIT_STEPS):
        used = np.bincount(length, times * repeats[which], minlength=len(counts))
        repeats *= wanted / np.maximum(np.bincount(which, times * used[length]), 1e-12)
    return repeats


def best_fit(counts: np.ndarray, capacity: int) -> Iterator[tuple[dict[int, int], int]]:
    """Pack ``counts`` longest first, each length into the fullest sequences
    that still have room; yields patterns and their repeats."""
    open_by_room: dict[int, list[tuple[dict[int, int], int]]] = {}
    has_room = np.zeros(capacity + 1, dtype=bool)

    def put(pattern: dict[int, int], repeats: int, room: int) -> None:
        open_by_room.setdefault(room, []).append((pattern, repeats))
        has_room[room] = True

    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        while left:
            fits = int(np.argmax(has_room[length:])) + length
            if has_room[fits]:
                pattern, repeats = open_by_room[fits].pop()
                has_room[fits] = bool(open_by_room[fits])
            else:
                fits, pattern, repeats = capacity, {}, -(-left // (capacity // length))
            each = min(fits // length, left)
            filled = min(repeats, left // each)
            if filled < repeats and pattern:
                put(pattern, repeats - filled, fits)
            put({**pattern, length: each}, filled, fits - each * length)
            left -= filled * each
    for groups in open_by_room.values():
        yield from groups


def plan_slots(counts: np.ndarray, capacity: int) -> list[Slot]:
    """Slots for every document counted in ``counts`` (index: length)."""
    left = counts.astype(np.int64).copy()
    chosen: list[tuple[dict[int, int], int]] = []
    if patterns := exact_patterns(left, capacity):
        repeats = fit_repeats(patterns, left)
        for i in np.argsort(-repeats, kind="stable").tolist():
            taken = min(round(repeats[i]), *(int(left[x]) // k for x, k in patterns[i].items()))
            if taken:
                chosen.append((patterns[i], taken))
                for x, k in patterns[i].items():
                    left[x] -= k * taken
    slots, ranks, sequence = [], np.zeros(len(counts), dtype=np.int64), 0
    for pattern, repeats in [*chosen, *best_fit(left, capacity)]:
        offset = 0
        for length, times in pattern.items():
            first = int(ranks[length])
            ranks[length] += times * repeats
            slots.append(Slot(length, first, int(ranks[length]), sequence, repeats, offset))
            offset += times * length
        sequence += repeats
    return slots


def tokenised_pieces(docs: DataFrame, definition: bytes, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise every whole text, close it with the end id, and cut only what
    exceeds ``capacity``: ``doc_id, piece, start, length, ids``. An empty or
    null text is one piece with the end id alone."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    end = END_ID.to_bytes(4, "little")
    width = 4 * capacity

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(shared.value)
        for batch in (whole.slice(at, TEXTS_AT_ONCE) for whole in batches for at in range(0, whole.num_rows, TEXTS_AT_ONCE)):
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encoder.encode(text.as_py()) + end
                rows += [(doc_id, i // width, i // 4, ids[i : i + width]) for i in range(0, len(ids), width)]
            doc_ids, pieces, starts, ids = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(doc_ids, pa.int64()),
                "piece": pa.array(pieces, pa.int32()),
                "start": pa.array(starts, pa.int64()),
                "length": pa.array([len(x) // 4 for x in ids], pa.int64()),
                "ids_crc32": pa.array([zlib.crc32(x) for x in ids], pa.int64()),
                "ids": pa.array(ids, pa.binary()),
            })

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, ids binary"
    return whole_texts(docs).mapInArrow(run, schema)


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece``
    and a ``length`` of 1 to ``capacity``. ``pieces`` must give the same rows
    each time it is read (a stored table or a checkpoint). Only counts by
    length reach the driver."""
    spark = pieces.sparkSession
    grouped = pieces.withColumn("rank_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_GROUPS)))
    before = Window.partitionBy("length").orderBy("rank_group")
    groups = (
        grouped.groupBy("length", "rank_group").agg(F.count("*").alias("n"))
        .withColumn("ranks_before", F.sum("n").over(before) - F.col("n"))
    )
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in pieces.groupBy("length").count().collect():
        counts[length] = n
    slots = spark.createDataFrame(
        plan_slots(counts, capacity),
        "slot_length bigint, first bigint, last bigint, sequence bigint, sequences bigint, first_offset bigint",
    )
    within = Window.partitionBy("length", "rank_group").orderBy("doc_id", "piece")
    ranked = (
        grouped.withColumn("rank", F.row_number().over(within) - 1)
        .join(groups.drop("n"), ["length", "rank_group"])
        .withColumn("rank", F.col("rank") + F.col("ranks_before"))
    )
    turn = F.col("rank") - F.col("first")
    fits = (F.col("length") == F.col("slot_length")) & F.col("rank").between(F.col("first"), F.col("last") - 1)
    return ranked.join(F.broadcast(slots), fits).select(
        *pieces.columns,
        (F.col("sequence") + turn % F.col("sequences")).alias("sequence_id"),
        (F.col("first_offset") + F.floor(turn / F.col("sequences")) * F.col("length")).alias("offset"),
    )


def pack_documents(docs: DataFrame, definition: bytes) -> DataFrame:
    """Tokenise and pack documents; one row per piece, without its ids. The
    pieces (a few numbers each) are checkpointed, so text is tokenised once."""
    return pack(reliable_checkpoint(tokenised_pieces(docs, definition).drop("ids")))


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 4096 tokens."""
    return pack_documents(read_documents(spark, source_dir), tokenizer_file(TOKENIZER))
