"""Byte-pair encoding of whole texts with the ``tokenizers`` library.

A tokenizer cuts text into pieces by a pattern and merges bytes within each
piece, so the library's model is called once for each distinct piece that a
worker meets. Ids travel as packed
little-endian unsigned 32-bit integers (a binary column).
"""

from __future__ import annotations

import base64
import os
import re
import struct
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType
from tokenizers import Tokenizer, models

from staykit.llm.corpus import read_documents, whole_texts

#: How text is cut before merging, as published with the tokenizer files;
#: L, N and S stand for letters, numbers and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"""
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d|[{L}]+|[{N}]|[^{S}{L}{N}]+"""
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
#: Distinct pieces that a Python worker remembers (about 100 MB).
REMEMBERED_PIECES = 600_000


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Contents of a tokenizer file; the folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level
    vocabularies: printable Latin-1 bytes stand for themselves, the others
    take the code points from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


BYTE_CHARACTERS = byte_characters()
_TO_CHARACTERS = dict(enumerate(BYTE_CHARACTERS))


def as_characters(data: bytes) -> str:
    return data.decode("latin-1").translate(_TO_CHARACTERS)


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class Memo(dict):
    """Ids of the pieces met so far; ``learn`` encodes others. It fills up
    with common pieces first, and starts afresh once too many are new."""

    def __init__(self, learn: Callable[[str], bytes]):
        super().__init__()
        self.learn = learn
        self.missed = 0

    def __missing__(self, piece: str) -> bytes:
        ids = self.learn(piece)
        self.missed += 1
        if self.missed > 8 * REMEMBERED_PIECES:
            self.clear()
            self.missed = 0
        if len(self) < REMEMBERED_PIECES:
            self[piece] = ids
        return ids


UNICODE_CLASSES = {"L": r"\p{L}", "N": r"\p{N}", "S": r"\s"}
#: The same classes within Latin-1, for the standard matcher, which is faster.
LATIN_CLASSES = {
    name: "".join(re.escape(chr(c)) for c in range(256) if regex.match(pattern, chr(c)))
    for name, pattern in UNICODE_CLASSES.items()
}


def is_latin(text: str) -> bool:
    try:
        return text.isascii() or bool(text.encode("latin-1"))
    except UnicodeEncodeError:
        return False


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Byte sequences and their ranks from a rank file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())}


class RankEncoder:
    """Encodes by merge ranks: of all neighbouring pairs whose joined bytes
    have a rank, the lowest is merged first. The library's model wants pairs,
    so every split of every token into two tokens is listed in rank order."""

    def __init__(self, rank_file: bytes):
        ranks = read_ranks(rank_file)
        pairs = sorted(
            (rank, max(ranks[token[:i]], ranks[token[i:]]), as_characters(token[:i]), as_characters(token[i:]))
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        )
        self.model = models.BPE(
            vocab={as_characters(token): rank for token, rank in ranks.items()},
            merges=[(left, right) for *_, left, right in pairs],
            ignore_merges=True,
        )
        self.pieces = regex.compile(SPLIT_PATTERN.format(**UNICODE_CLASSES))
        self.latin_pieces = re.compile(SPLIT_PATTERN.format(**LATIN_CLASSES))
        self.ids = Memo(self._piece)

    def _piece(self, piece: str) -> bytes:
        return pack_ids([t.id for t in self.model.tokenize(as_characters(piece.encode()))])

    def encode(self, text: str) -> bytes:
        pieces = self.latin_pieces if is_latin(text) else self.pieces
        return b"".join(map(self.ids.__getitem__, pieces.findall(text)))


class WordEncoder:
    """Encodes with a tokenizer definition that folds case, drops white space
    and cuts text by WORD_PATTERN. Latin-1 text needs no other normalisation,
    so its pieces go to the model directly."""

    def __init__(self, definition: bytes):
        self.tokenizer = Tokenizer.from_str(definition.decode())
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.latin_pieces = re.compile(WORD_PATTERN.format(**LATIN_CLASSES))
        self.ids = Memo(self._piece)

    def _piece(self, piece: str) -> bytes:
        return pack_ids([t.id for t in self.model.tokenize(as_characters(piece.encode()))])

    def encode(self, text: str) -> bytes:
        if is_latin(text):
            return b"".join(map(self.ids.__getitem__, self.latin_pieces.findall(text.lower())))
        return pack_ids(self.tokenizer.encode(text, add_special_tokens=False).ids)


@lru_cache(maxsize=1)
def rank_encoder(rank_file: bytes) -> RankEncoder:
    """One encoder for all tasks of a Python worker."""
    return RankEncoder(rank_file)


@lru_cache(maxsize=1)
def word_encoder(definition: bytes) -> WordEncoder:
    """One encoder for all tasks of a Python worker."""
    return WordEncoder(definition)


def token_offsets(ids: bytes, tokens: dict[int, bytes]) -> list[int]:
    """The code point in which each token starts; a token that continues a
    character gets that character's offset."""
    pieces = [tokens[i] for i in np.frombuffer(ids, dtype="<u4").tolist()]
    data = np.frombuffer(b"".join(pieces), dtype=np.uint8)
    character = np.cumsum((data & 0xC0) != 0x80) - 1
    starts = np.cumsum([0, *map(len, pieces)])[:-1]
    return character[starts].tolist()


def encode(docs: DataFrame, rank_file: bytes, offsets: bool = False) -> DataFrame:
    """Encode every whole text: ``doc_id``, ``n_tokens``, ``ids`` and, if
    asked for, ``offsets`` (see ``token_offsets``). An empty or null text has
    no tokens; repeated rows give repeated results."""
    shared = docs.sparkSession.sparkContext.broadcast(rank_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = rank_encoder(shared.value)
        tokens = {rank: token for token, rank in read_ranks(shared.value).items()} if offsets else {}
        for batch in batches:
            ids = [encoder.encode(text.as_py()) for text in batch["text"]]
            columns = {
                "doc_id": batch["doc_id"],
                "n_tokens": pa.array([len(x) // 4 for x in ids], pa.int64()),
                "ids": pa.array(ids, pa.binary()),
            }
            if offsets:
                columns["offsets"] = pa.array([token_offsets(x, tokens) for x in ids], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id bigint, n_tokens bigint, ids binary" + ", offsets array<int>" * offsets
    return whole_texts(docs).mapInArrow(run, schema)


def decode(encoded: DataFrame, rank_file: bytes) -> DataFrame:
    """Decode the ``ids`` of every row: the exact bytes as ``decoded``, every
    other column kept. The bytes of a sequence that was cut inside a character
    are no valid text; ``readable`` turns them into text."""
    shared = encoded.sparkSession.sparkContext.broadcast(rank_file)
    kept = [c for c in encoded.columns if c != "decoded"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = {rank: token for token, rank in read_ranks(shared.value).items()}
        for batch in batches:
            decoded = [
                b"".join(map(tokens.__getitem__, np.frombuffer(ids.as_py() or b"", dtype="<u4").tolist()))
                for ids in batch["ids"]
            ]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in kept), pa.array(decoded, pa.binary())], [*kept, "decoded"]
            )

    source = encoded.select(*kept)
    schema = StructType([*source.schema, StructField("decoded", BinaryType())])
    return source.mapInArrow(run, schema)


def readable(decoded: Column) -> Column:
    """Decoded bytes as text, U+FFFD for incomplete characters."""
    return F.make_valid_utf8(decoded.cast("string"))


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the bytes they
    decode to, which equal the text's own."""
    ranks = tokenizer_file(MULTILINGUAL_RANKS)
    decoded = decode(encode(read_documents(spark, source_dir), ranks), ranks)
    return decoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
