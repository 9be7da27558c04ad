"""Groups of near-duplicate documents by order MinHash.

A document's words, labelled by how often each occurred before, are hashed
under several seeds. For each seed the five smallest labelled words, in text
order, name a bucket: documents meet in a bucket if they share these words in
the same order, which the more edits lie between them the less they do. An
edited word spoils no other, so it doesn't matter how edits are spread.

Documents are compared in rounds. In each, every bucket names leaders, first
the document that meets the most others, as an original does that copies were
made from, and every other group's documents there are held against them alone.
Pairs that look alike are verified by a banded alignment of the two texts, and
verified links join groups. After the first round, when few documents are left
but a leader may meet crowds of them, they are compared in blocks, and pairs
that have too few words in common to be similar are never made. A leader has then met its whole bucket and leaves
it; rounds end when no bucket holds documents of several groups.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staykit.llm.corpus import read_documents, whole_texts
from staykit.llm.passages import BYTE_VALUES, WORDS, mixed, run_hashes
from staykit.sources.store import reliable_checkpoint

SIMILARITY = 0.8
#: Smallest words that name a bucket, and buckets per document. Texts that
#: differ in every fifth word share two thirds of all their words and miss each
#: other in all buckets about once in 100 cases.
SMALLEST = 5
BUCKETS = 48
#: Documents look alike unless fewer smallest hashes agree than the shared words
#: of similar texts of their lengths would give, less so many standard deviations.
DEVIATIONS = 2.5
#: Leaders that a bucket names in a round, over those of the round before.
MORE_LEADERS = 32
#: Places by which matched words may lie apart in the first try.
NARROW_BAND = 64
#: Labelled words of a text are counted in so many bins for a bound on the words
#: that two texts share.
WORD_BINS = 4096
#: Documents of one bucket that are compared with others as one block.
BLOCK_DOCUMENTS = 64
#: Up to so many pairs, the ids in them are broadcast (16 bytes a pair).
BROADCAST_PAIRS = 500_000
#: Texts of a round's pairs are broadcast up to this size, and the pairs dealt
#: out so many to a task.
BROADCAST_TEXT_BYTES = 32 << 20
PAIRS_PER_TASK = 4_000
SEEDS = np.random.default_rng(5).integers(1 << 63, size=(BUCKETS, 1), dtype=np.uint64)


def word_hashes(text: bytes) -> np.ndarray:
    data = np.frombuffer(text, dtype=np.uint8)
    return run_hashes(BYTE_VALUES[data], *WORDS.spans(data))


def labelled(hashes: np.ndarray) -> np.ndarray:
    """Hashes that also tell how often the same one stood before."""
    order = np.argsort(hashes, kind="stable")
    fresh = np.concatenate(([True], np.diff(hashes[order]) != 0))
    if fresh.all():
        return mixed(hashes)
    at = np.arange(len(hashes))
    occurrence = np.empty(len(hashes), dtype=np.uint64)
    occurrence[order] = at - np.maximum.accumulate(np.where(fresh, at, 0))
    return mixed(hashes + occurrence)


def order_minhash(text: bytes) -> tuple[list[int], bytes, int]:
    """A text's buckets, two bytes of the smallest hash under each seed, and
    its number of words."""
    words = word_hashes(text)
    hashes = mixed(labelled(words if len(words) else np.zeros(1, dtype=np.uint64)) ^ SEEDS)
    if hashes.shape[1] > SMALLEST:
        places = np.sort(np.argpartition(hashes, SMALLEST, axis=1)[:, :SMALLEST], axis=1)
        smallest = np.take_along_axis(hashes, places, axis=1)
    else:
        smallest = hashes
    bucket = SEEDS[:, 0]
    for column in smallest.T:
        bucket = mixed(bucket * np.uint64(3) + column)
    return bucket.view(np.int64).tolist(), smallest.min(axis=1).astype(np.uint16).tobytes(), len(words)


def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [order_minhash(text.as_py().encode()) for text in batch["text"]]
        yield pa.RecordBatch.from_arrays(
            [
                batch["doc_id"], batch["content"],
                pa.array([f[0] for f in found], pa.list_(pa.int64())), pa.array([f[1] for f in found], pa.binary()),
                pa.array([f[2] for f in found], pa.int64()),
            ],
            ["doc_id", "content", "buckets", "minima", "n_words"],
        )


def least_agreeing(longer: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Smallest hashes that agree at least in nearly all pairs of similar texts
    with so many words: each agrees with the share of words that both have."""
    share = SIMILARITY * longer / np.maximum(longer + shorter - SIMILARITY * longer, 1)
    return BUCKETS * share - DEVIATIONS * np.sqrt(BUCKETS * share * (1 - share))


def look_alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n_a, n_b = (batch[c].to_numpy() for c in ("n_words_a", "n_words_b"))
        a, b = (
            np.frombuffer(b"".join(batch[c].to_pylist()), dtype=np.uint16).reshape(-1, BUCKETS)
            for c in ("minima_a", "minima_b")
        )
        yield batch.select(["a", "b"]).filter(
            pa.array((a == b).sum(axis=1) >= least_agreeing(np.maximum(n_a, n_b), np.minimum(n_a, n_b)))
        )


def word_bins(text: bytes) -> tuple[bytes, int]:
    """Bits of the bins that hold a labelled word of the text, then of those
    that hold two, and the number of words beyond two in a bin."""
    words = word_hashes(text)
    counts = np.bincount((labelled(words) % np.uint64(WORD_BINS)).astype(np.int64) if len(words) else [], minlength=WORD_BINS)
    return np.packbits([counts > 0, counts > 1]).tobytes(), int(np.maximum(counts - 2, 0).sum())


def most_shared(bins: np.ndarray, beyond: np.ndarray, other: np.ndarray, other_beyond: int) -> np.ndarray:
    """Upper bounds of the words that texts share with another one, and so of
    the words that an alignment can match."""
    return np.bitwise_count(bins & other).sum(axis=1, dtype=np.int64) + np.minimum(beyond, other_beyond)


def bin_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [word_bins(text.as_py().encode()) for text in batch["text"]]
        yield pa.RecordBatch.from_arrays(
            [batch["content"], pa.array([f[0] for f in found], pa.binary()), pa.array([f[1] for f in found], pa.int64())],
            ["content", "bins", "beyond"],
        )


def block_columns(block: pa.ListScalar) -> tuple[np.ndarray, ...]:
    """Ids, groups, numbers of words, smallest hashes, bins and words beyond
    them of the documents in a block."""
    documents = block.values
    ids, groups, n_words, beyond = (documents.field(c).to_numpy() for c in ("doc_id", "group_id", "n_words", "beyond"))
    minima = np.frombuffer(b"".join(documents.field("minima").to_pylist()), dtype=np.uint16).reshape(-1, BUCKETS)
    bins = np.frombuffer(b"".join(documents.field("bins").to_pylist()), dtype=np.uint64).reshape(len(ids), -1)
    return ids, groups, n_words, minima, bins, beyond


def compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of a leader and a document of another group that look alike and
    may share enough words to be similar."""
    for batch in batches:
        for documents, leaders in zip(batch["documents"], batch["leaders"]):
            ids, groups, n_words, minima, bins, beyond = block_columns(documents)
            found = []
            for leader, group, words, smallest, own_bins, own_beyond in zip(*block_columns(leaders)):
                longer, shorter = np.maximum(n_words, words), np.minimum(n_words, words)
                at = np.flatnonzero((groups != group) & (shorter >= SIMILARITY * longer))
                at = at[(minima[at] == smallest).sum(axis=1) >= least_agreeing(longer[at], shorter[at])]
                at = at[most_shared(bins[at], beyond[at], own_bins, own_beyond) >= SIMILARITY * longer[at]]
                found.append(np.stack([np.minimum(ids[at], leader), np.maximum(ids[at], leader)]))
            a, b = np.concatenate(found, axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def meeting_rows(distinct: DataFrame) -> DataFrame:
    """``bucket, doc_id, n_words, met, group_id`` for documents that share a
    bucket: ``met`` counts the documents they meet over all buckets; each is
    its own group."""
    rows = distinct.select(F.explode("buckets").alias("bucket"), "doc_id", "n_words")
    sizes = rows.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    shared = rows.join(sizes, "bucket").groupBy("doc_id").agg(
        F.collect_list("bucket").alias("buckets"), F.max("n_words").alias("n_words"), F.sum("n").alias("met")
    )
    return shared.select(F.explode("buckets").alias("bucket"), "doc_id", "n_words", "met", F.col("doc_id").alias("group_id"))


def named_leaders(rows: DataFrame, leaders: int, single_first: bool) -> DataFrame:
    """Up to so many ``leaders`` in each bucket, those that meet the most
    others; with ``single_first``, documents without a group come before."""
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(leaders)).alias("slot")
    single = F.lit(single_first) & (F.col("doc_id") == F.col("group_id"))
    best = F.max(F.struct(single.alias("single"), "met", (-F.col("doc_id")).alias("order"), "doc_id", "n_words", "group_id")).alias("best")
    return rows.groupBy("bucket", slot).agg(best).select("bucket", "best.doc_id", "best.n_words", "best.group_id")


def pairs_with_leaders(rows: DataFrame, leaders: DataFrame, sketches: DataFrame) -> DataFrame:
    """Distinct pairs ``a < b`` of a leader and a document of its bucket that
    look alike and are in different groups."""
    named = leaders.toDF("bucket", "leader", "leader_words", "leader_group")
    near_length = F.least("n_words", "leader_words") >= SIMILARITY * F.greatest("n_words", "leader_words")
    met = rows.join(named, "bucket").where(near_length & F.expr("group_id != leader_group"))
    pairs = met.select(F.least("doc_id", "leader").alias("a"), F.greatest("doc_id", "leader").alias("b")).distinct()
    for x in "ab":
        own = sketches.select("doc_id", "minima", "n_words").toDF(x, f"minima_{x}", f"n_words_{x}")
        pairs = pairs.join(own, x)
    return pairs.mapInArrow(look_alike, "a bigint, b bigint").distinct()


def crowd_sketches(rows: DataFrame, distinct: DataFrame, texts: DataFrame) -> DataFrame:
    """Number of words, smallest hashes and bins of the documents in ``rows``,
    stored."""
    ids = reliable_checkpoint(rows.select("doc_id").distinct())
    ids = F.broadcast(ids) if ids.count() <= BROADCAST_PAIRS else ids
    firsts = distinct.select("content", "doc_id", "n_words", "minima").join(ids, "doc_id", "left_semi")
    binned = texts.join(ids, "doc_id", "left_semi").select("content", "text").mapInArrow(
        bin_words, "content binary, bins binary, beyond bigint"
    )
    return reliable_checkpoint(firsts.join(binned.dropDuplicates(["content"]), "content").drop("content"))


def pairs_in_blocks(rows: DataFrame, leaders: DataFrame, crowd: DataFrame) -> DataFrame:
    """Like ``pairs_with_leaders``, but without the pairs that share too few
    words, and with a row for each two blocks of a bucket instead of each two
    documents."""
    sizes = rows.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK_DOCUMENTS).alias("blocks"))

    def blocks(members: DataFrame, name: str) -> DataFrame:
        block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).alias("block")
        document = F.struct("doc_id", "group_id", "n_words", "minima", "bins", "beyond")
        own = members.select("bucket", "doc_id", "group_id").join(sizes, "bucket").join(crowd, "doc_id")
        return own.groupBy("bucket", block).agg(F.collect_list(document).alias(name)).drop("block")

    met = blocks(rows, "documents").join(blocks(leaders, "leaders"), "bucket")
    return met.select("documents", "leaders").mapInArrow(compare_blocks, "a bigint, b bigint").distinct()


def still_open(rows: DataFrame, leaders: DataFrame, groups: DataFrame) -> DataFrame:
    """Rows whose bucket still holds several groups without its past leaders,
    which have been held against every document there."""
    left = rows.join(leaders.select("bucket", "doc_id"), ["bucket", "doc_id"], "left_anti").drop("group_id")
    grouped = left.join(groups, "doc_id", "left").withColumn("group_id", F.coalesce("group_id", "doc_id"))
    several = grouped.groupBy("bucket").agg(F.min("group_id").alias("least"), F.max("group_id").alias("most")).where("least < most")
    return grouped.join(several.select("bucket"), "bucket").select(*rows.columns)


def matched_words(a: list[int], b: list[int], band: int) -> int:
    """Words matched by the best alignment that keeps their order, none of
    them further apart than ``band`` places. One bit per word of ``b`` within
    reach holds the state of the alignment; a zero bit is a matched word."""
    matched, low, high, state = 0, 0, 0, 0
    for start in range(0, len(a), band + 1):
        rows = a[start : start + band + 1]
        base, end = max(start - band, 0), min(start + len(rows) + band, len(b))
        passed = base - low
        matched += passed - (state & (1 << passed) - 1).bit_count()
        state = state >> passed | (1 << end - base) - (1 << high - base)
        low, high = base, end
        full = (1 << end - base) - 1
        places: dict[int, int] = {}
        for j, word in enumerate(b[base:end]):
            places[word] = places.get(word, 0) | 1 << j
        near = (1 << 2 * band + 1) - 1
        for i, word in enumerate(rows, start - base):
            match = places.get(word, 0)
            match &= near << i - band if i > band else near >> band - i
            match &= state
            if match:
                state = ((state + match) | (state - match)) & full
    return matched + high - low - state.bit_count()


def aligned_similarity(a: list[int], b: list[int], least: float = SIMILARITY) -> float:
    """Words matched by the best alignment that keeps their order, over the
    words of the longer text. Words that lie further apart than an alignment
    of similarity ``least`` allows are not matched."""
    longer = max(len(a), len(b))
    band = longer - math.ceil(least * longer)
    if not longer or longer - min(len(a), len(b)) > band:
        return float(not longer)
    return matched_words(a, b, band) / longer


def shared_words(a: np.ndarray, b: np.ndarray) -> int:
    """Words that two texts have in common, in any order, with repeats."""
    (words_a, times_a), (words_b, times_b) = (np.unique(x, return_counts=True) for x in (a, b))
    _, at_a, at_b = np.intersect1d(words_a, words_b, assume_unique=True, return_indices=True)
    return int(np.minimum(times_a[at_a], times_b[at_b]).sum())


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two texts align with at least ``SIMILARITY``. Texts that share
    too few words in any order are not aligned. Equal beginnings
    and ends are matched at once; a narrow band, which suffices for most
    copies, is tried before the widest that could still succeed."""
    longer, shorter = max(len(a), len(b)), min(len(a), len(b))
    needed = math.ceil(SIMILARITY * longer)
    if shorter < needed or shared_words(a, b) < needed:
        return False
    differ = np.flatnonzero(a[:shorter] != b[:shorter])
    start = int(differ[0]) if len(differ) else shorter
    differ = np.flatnonzero(a[::-1][: shorter - start] != b[::-1][: shorter - start])
    end = int(differ[0]) if len(differ) else shorter - start
    needed -= start + end
    a_rest, b_rest = a[start : len(a) - end].tolist(), b[start : len(b) - end].tolist()
    widest, band = longer - math.ceil(SIMILARITY * longer), max(NARROW_BAND, longer - shorter)
    while needed > 0 and band < widest:
        if matched_words(a_rest, b_rest, band) >= needed:
            return True
        band *= 8
    return needed <= 0 or matched_words(a_rest, b_rest, widest) >= needed


def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [
            similar(*(word_hashes(text.as_py().encode()) for text in texts)) for texts in zip(batch["text_a"], batch["text_b"])
        ]
        yield pa.RecordBatch.from_arrays([batch["a"], batch["b"], pa.array(found, pa.bool_())], ["a", "b", "similar"])


def verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """``pairs`` and whether their texts are ``similar``, stored. Only texts of
    documents in a pair are moved; if they are small they are broadcast, so a
    text in many pairs isn't copied for each of them."""
    pairs = reliable_checkpoint(pairs)
    n = pairs.count()
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    needed = texts.select("doc_id", "text").join(F.broadcast(ids) if n <= BROADCAST_PAIRS else ids, "doc_id", "left_semi")
    few = n <= BROADCAST_PAIRS and (needed.agg(F.sum(F.octet_length("text"))).first()[0] or 0) <= BROADCAST_TEXT_BYTES
    both = pairs.repartition(n // PAIRS_PER_TASK + 1) if few else pairs
    for x in "ab":
        side = needed.toDF(x, f"text_{x}")
        both = both.join(F.broadcast(side) if few else side, x)
    return reliable_checkpoint(both.select("a", "b", "text_a", "text_b").mapInArrow(verify, "a bigint, b bigint, similar boolean"))


def components(links: DataFrame) -> DataFrame:
    """``doc_id`` and ``group_id``, the smallest id that links lead to, for
    every id in ``links`` (``a``, ``b``) but the smallest of each group. Each
    round hangs every id's neighbours on the smallest of them, first the
    larger ones, then the smaller ones, so long chains fold up quickly."""
    stars, before = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), None
    while True:
        stars = reliable_checkpoint(stars)
        state = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return stars.select(F.col("a").alias("doc_id"), F.col("b").alias("group_id"))
        before = state
        both = stars.unionAll(stars.select("b", "a")).toDF("a", "b")
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        nearest = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(nearest, "a")
        stars = (
            smaller.where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .unionAll(nearest.toDF("a", "b"))
            .distinct()
        )


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``group_id`` (smallest id of its
    group) and ``kept`` (whether it is that one).

    Equal texts are one text from the start. Null texts count as empty. Rows
    that repeat an id get the same result; a null id belongs to the group of
    an equal text if there is one, else to none (null), and is kept then."""
    texts = whole_texts(docs).withColumn("content", F.unhex(F.md5("text")))
    sketches = texts.where("doc_id IS NOT NULL").mapInArrow(
        sketch, "doc_id bigint, content binary, buckets array<bigint>, minima binary, n_words bigint"
    )
    first = F.min(F.struct("doc_id", "buckets", "minima", "n_words")).alias("first")
    distinct = reliable_checkpoint(sketches.groupBy("content").agg(first).select("content", "first.*"))
    rows = reliable_checkpoint(meeting_rows(distinct))
    no_pairs = distinct.select(F.col("doc_id").alias("a"), F.col("doc_id").alias("b")).limit(0)
    groups, unlike, leaders_each, turn = no_pairs.toDF("doc_id", "group_id"), no_pairs, 1, 0
    while not rows.isEmpty():
        leaders = reliable_checkpoint(named_leaders(rows, leaders_each, single_first=turn > 1))
        if turn == 1:
            crowd = crowd_sketches(rows, distinct, texts)
        pairs = pairs_in_blocks(rows, leaders, crowd) if turn else pairs_with_leaders(rows, leaders, distinct)
        tried = verified(pairs.join(unlike, ["a", "b"], "left_anti"), texts)
        unlike = unlike.unionAll(tried.where("NOT similar").select("a", "b"))
        groups = components(tried.where("similar").select("a", "b").unionAll(groups.toDF("a", "b")))
        rows = reliable_checkpoint(still_open(rows, leaders, groups))
        leaders_each, turn = leaders_each * MORE_LEADERS, turn + 1
    groups = groups.toDF("first_id", "linked_id")
    firsts = distinct.select("content", F.col("doc_id").alias("first_id"))
    found = texts.select("doc_id", "content").join(firsts, "content", "left").join(groups, "first_id", "left")
    return found.select("doc_id", F.coalesce("linked_id", "first_id").alias("group_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("group_id"))
    )


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(read_documents(spark, source_dir))
