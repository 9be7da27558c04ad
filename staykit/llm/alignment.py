"""Alignment of two tokenizers over the same texts.

Both tokenizers cut a text's bytes into tokens, and all their cuts together into
stretches. As sparse matrices of tokens by stretches, in compressed rows, the
product of one with the other's transpose links the tokens that share bytes. Offsets at which tokens of both end cut the text
into groups; the product of tokens by groups links the tokens of a group.
Links are counted over the whole corpus, which tells how two vocabularies map
onto each other.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from staykit.llm.bpe import BYTE_CHARACTERS, LATIN_CLASSES, SPLIT_PATTERN, UNICODE_CLASSES, Memo, as_characters, is_latin, tokenizer_file
from staykit.llm.corpus import read_documents, whole_texts
from staykit.sources.store import reliable_checkpoint

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
SPACE = "▁"
#: Stands after the ids of a piece of text that a tokenizer changes.
CHANGED = -1
#: Up to so many distinct pairs of ids, their counts (17 bytes a pair) are
#: broadcast; beyond it they are joined.
BROADCAST_PAIRS = 3_000_000


class Rows(NamedTuple):
    """A sparse matrix in compressed rows: the columns of row ``i`` are
    ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray


def product(a: Rows, b: Rows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nonzero rows and columns of ``a @ b`` for matrices of ones, ordered, and
    their values. For each entry of a row of ``a``, the row of ``b`` that it
    names is added up."""
    sizes = np.diff(b.starts)[a.columns]
    row = np.repeat(np.repeat(np.arange(len(a.starts) - 1), np.diff(a.starts)), sizes)
    first = np.repeat(b.starts[:-1][a.columns] - np.cumsum(sizes) + sizes, sizes)
    column = b.columns[first + np.arange(len(row))]
    width = int(b.columns.max(initial=0)) + 1
    cells = np.sort(row * width + column, kind="stable")
    fresh = np.flatnonzero(np.diff(cells, prepend=-1))
    return cells[fresh] // width, cells[fresh] % width, np.diff(fresh, append=len(cells))


def one_each(columns: np.ndarray) -> Rows:
    """Rows with a single entry."""
    return Rows(np.arange(len(columns) + 1), columns)


def overlap_links(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the tokens of both sides that share bytes."""
    stretches = np.union1d(ends_a, ends_b)
    by_stretch = Rows(np.concatenate(([0], np.searchsorted(stretches, ends_a) + 1)), np.arange(len(stretches)))
    return product(by_stretch, one_each(np.searchsorted(ends_b, stretches)))[:2]


def groups(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of each token of both sides."""
    cuts = np.intersect1d(ends_a, ends_b, assume_unique=True)
    return np.searchsorted(cuts, ends_a), np.searchsorted(cuts, ends_b)


def group_links(group_a: np.ndarray, group_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the tokens of both sides that are in one group."""
    members = np.searchsorted(group_b, np.arange(int(group_b.max(initial=-1)) + 2))
    return product(one_each(group_a), Rows(members, np.arange(len(group_b))))[:2]


def packed(ids: list[int], table: list[bytes], piece: str) -> bytes:
    """The ids of a piece of text, and ``CHANGED`` if their bytes are not its own."""
    same = b"".join(map(table.__getitem__, ids)) == piece.encode()
    return np.array(ids if same else [*ids, CHANGED], dtype="<i4").tobytes()


class Tokenizers:
    """Both tokenizers with their tokens' bytes. Each is called once for every
    distinct piece of text that none of its tokens can cross."""

    def __init__(self, definition: bytes, piece_model: bytes):
        self.model = Tokenizer.from_str(definition.decode()).model
        self.pieces = regex.compile(SPLIT_PATTERN.format(**UNICODE_CLASSES))
        self.latin_pieces = re.compile(SPLIT_PATTERN.format(**LATIN_CLASSES))
        byte_of = {character: byte for byte, character in enumerate(BYTE_CHARACTERS)}
        vocabulary = Tokenizer.from_str(definition.decode()).get_vocab(with_added_tokens=True)
        self.bytes_a = [b""] * (max(vocabulary.values()) + 1)
        for token, at in vocabulary.items():
            self.bytes_a[at] = bytes(byte_of[c] for c in token)
        self.sentences = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        names = [self.sentences.id_to_piece(i) for i in range(self.sentences.get_piece_size())]
        self.bytes_b = [
            bytes([int(name[3:5], 16)]) if self.sentences.is_byte(i) else name.replace(SPACE, " ").encode()
            for i, name in enumerate(names)
        ]
        #: Words may be encoded alone if no token holds a space after a letter.
        self.by_word = not any(re.search(f"[^{SPACE}]{SPACE}", name) for name in names)
        self.ids_a, self.ids_b = Memo(self._byte_ids), Memo(self._piece_ids)
        self.lengths_a, self.lengths_b = (np.array([len(t) for t in table]) for table in (self.bytes_a, self.bytes_b))

    def _byte_ids(self, piece: str) -> bytes:
        return packed([t.id for t in self.model.tokenize(as_characters(piece.encode()))], self.bytes_a, piece)

    def _piece_ids(self, piece: str) -> bytes:
        # The library adds a space before a text, but not to an empty one.
        ids = self.sentences.encode(piece[1:], num_threads=1) if len(piece) > 1 else [self.sentences.piece_to_id(SPACE)]
        return packed(ids, self.bytes_b, piece)

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both for a space and ``text``; none if the tokens' bytes are
        not exactly the text's."""
        spaced = " " + text
        cut = (self.latin_pieces if is_latin(text) else self.pieces).findall(spaced)
        words = re.findall(" +[^ ]*", spaced) if self.by_word else [spaced]
        data = spaced.encode()
        found = []
        for ids_of, pieces, lengths, table in (
            (self.ids_a, cut, self.lengths_a, self.bytes_a), (self.ids_b, words, self.lengths_b, self.bytes_b),
        ):
            ids = np.frombuffer(b"".join(map(ids_of.__getitem__, pieces)), "<i4").astype(np.int64)
            kept = ids[ids != CHANGED]
            # Unchanged pieces are the whole text if they are as long.
            same = lengths[ids].sum() == len(data) if len(kept) == len(ids) else b"".join(map(table.__getitem__, kept.tolist())) == data
            if not text or not same:
                return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
            found.append(kept)
        return found[0], found[1]


@lru_cache(maxsize=1)
def tokenizers(definition: bytes, piece_model: bytes) -> Tokenizers:
    """One pair for all tasks of a Python worker."""
    return Tokenizers(definition, piece_model)


@lru_cache(maxsize=4)
def numbers(size: int, between: str, after: str) -> np.ndarray:
    """Decimal numbers below ``size``, followed by one sign, then by the other."""
    return np.array([f"{i}{sign}" for sign in (between, after) for i in range(size)], dtype=object)


def written_groups(ids_a: np.ndarray, ids_b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray) -> str:
    """Ids by group: ``a1,a2|b1;a3|b2,b3``."""
    parts = []
    for ids, group, after in ((ids_a, group_a, "|"), (ids_b, group_b, ";")):
        size = max(1 << int(ids.max()).bit_length(), 1 << 16)
        last = np.diff(group, append=-1) != 0
        parts.append(numbers(size, ",", after)[ids + last * size])
    order = np.argsort(np.concatenate((2 * group_a, 2 * group_b + 1)), kind="stable")
    return "".join(np.concatenate(parts)[order].tolist())[:-1]


def align(docs: DataFrame, definition: bytes, piece_model: bytes) -> DataFrame:
    """One row per document: ``row`` (a key), ``doc_id``, the numbers of tokens
    ``n_a`` and ``n_b``, ``n_groups``, ``n_group_links`` (pairs of tokens in one
    group), the overlap links as packed ids ``a * 2**32 + b`` in ``linked`` with
    how often each occurs in ``times``, and ``groups_sha256``. The result is
    stored. Null and empty texts, and those that a tokenizer changes, have no
    tokens."""
    shared = docs.sparkSession.sparkContext.broadcast((definition, piece_model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = tokenizers(*shared.value)
        for batch in batches:
            rows = [align_text(both, text.as_py()) for text in batch["text"]]
            columns = dict(zip(ALIGNED, zip(*rows)))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"],
                **{c: pa.array(columns[c], pa.int64()) for c in ALIGNED[:4]},
                **{c: pa.array(columns[c], pa.binary()) for c in ALIGNED[4:6]},
                "groups_sha256": pa.array(columns["groups_sha256"], pa.string()),
            })

    schema = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_group_links bigint, linked binary, times binary, groups_sha256 string"
    return reliable_checkpoint(whole_texts(docs).mapInArrow(run, schema).withColumn("row", F.monotonically_increasing_id()))


ALIGNED = ["n_a", "n_b", "n_groups", "n_group_links", "linked", "times", "groups_sha256"]


def align_text(both: Tokenizers, text: str) -> tuple:
    ids_a, ids_b = both.encode(text)
    if not len(ids_a):
        return 0, 0, 0, 0, b"", b"", ""
    ends_a, ends_b = np.cumsum(both.lengths_a[ids_a]), np.cumsum(both.lengths_b[ids_b])
    at_a, at_b = overlap_links(ends_a, ends_b)
    pairs, times = np.unique(ids_a[at_a] << 32 | ids_b[at_b], return_counts=True)
    group_a, group_b = groups(ends_a, ends_b)
    in_group = int(np.bincount(group_a) @ np.bincount(group_b))
    digest = hashlib.sha256(written_groups(ids_a, ids_b, group_a, group_b).encode()).hexdigest()
    return len(ids_a), len(ids_b), int(group_a[-1]) + 1, in_group, pairs.astype("<i8").tobytes(), times.astype("<u4").tobytes(), digest


def listed_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document and distinct pair of ids."""
    for batch in batches:
        linked = batch["linked"].to_pylist()
        yield pa.RecordBatch.from_pydict({
            "row": np.repeat(batch["row"].to_numpy(), [len(x) // 8 for x in linked]),
            "pair": np.frombuffer(b"".join(linked), "<i8"),
            "n": np.frombuffer(b"".join(batch["times"].to_pylist()), "<u4").astype(np.int64),
        })


def added_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links per pair of ids, added up within each batch."""
    for batch in listed_links(batches):
        pairs, at = np.unique(batch["pair"].to_numpy(), return_inverse=True)
        n = np.bincount(at, batch["n"].to_numpy(), len(pairs)).astype(np.int64)
        yield pa.RecordBatch.from_pydict({"pair": pairs, "n": n})


def pair_counts(aligned: DataFrame) -> DataFrame:
    """For each pair of ids, its links over all documents as ``count`` and
    whether no other pair with its second id has more (``best``)."""
    added = aligned.select("row", "linked", "times").mapInArrow(added_up, "pair bigint, n bigint")
    counts = reliable_checkpoint(added.groupBy("pair").agg(F.sum("n").alias("count")))
    second = F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF)).alias("b")
    most = counts.groupBy(second).agg(F.max("count").alias("most"))
    return counts.select("pair", "count", second).join(most, "b").select("pair", "count", (F.col("count") == F.col("most")).alias("best"))


def with_counts(aligned: DataFrame, counts: DataFrame, broadcast_pairs: int = BROADCAST_PAIRS) -> DataFrame:
    """Add ``n_links``, ``n_best`` (links of a best pair) and ``count_sum``
    (counts of all links, added up) to each row of ``aligned``."""
    counts = reliable_checkpoint(counts)
    if counts.count() > broadcast_pairs:
        links = aligned.select("row", "linked", "times").mapInArrow(listed_links, "row bigint, pair bigint, n bigint")
        sums = links.join(counts, "pair").groupBy("row").agg(
            F.sum("n").alias("n_links"),
            F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
            F.sum(F.col("n") * F.col("count")).alias("count_sum"),
        )
        return aligned.join(sums, "row", "left").fillna(0, ["n_links", "n_best", "count_sum"]).drop("linked", "times")
    known = counts.orderBy("pair").toPandas()
    shared = aligned.sparkSession.sparkContext.broadcast(tuple(known[c].to_numpy() for c in ("pair", "count", "best")))
    kept = [c for c in aligned.columns if c not in ("linked", "times")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, count, best = shared.value
        for batch in batches:
            sums = np.zeros((batch.num_rows, 3), dtype=np.int64)
            for i, (linked, times) in enumerate(zip(batch["linked"].to_pylist(), batch["times"].to_pylist())):
                if linked:
                    at, n = np.searchsorted(pairs, np.frombuffer(linked, "<i8")), np.frombuffer(times, "<u4").astype(np.int64)
                    sums[i] = n.sum(), n @ best[at], n @ count[at]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), *map(pa.array, sums.T.copy())], [*kept, "n_links", "n_best", "count_sum"])

    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in aligned.schema if f.name in kept)
    return aligned.mapInArrow(run, f"{columns}, n_links bigint, n_best bigint, count_sum bigint")


def aligned_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a word-piece tokenizer map onto each
    other in every document."""
    aligned = align(read_documents(spark, source_dir), tokenizer_file(BYTE_TOKENIZER), tokenizer_file(PIECE_TOKENIZER))
    return with_counts(aligned, pair_counts(aligned)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "n_group_links"
    )
