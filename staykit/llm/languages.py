"""Language identification by prediction by partial matching.

For each language, counts of bytes after the preceding one, two and three
bytes form a context tree. The tree gives every byte a probability: its share
among the bytes seen in the longest known context, or the context's escape
probability times what the next shorter context gives it among the bytes not
seen. A text's code length under a language is the sum of the negative
logarithms; the language with the shortest code wins. Statistics are frozen
after training, so the code lengths of all (context, byte) pairs are computed
once and scoring is a table lookup per byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staykit.llm.corpus import read_documents, whole_texts

UNDETERMINED = "und"
#: Labelled documents per language to learn from, drawn by a hash of the id.
TRAINING_DOCUMENTS = 600
#: Contexts met less often, over all languages, are left to shorter ones.
CONTEXT_COUNT = 12
DEPTH = 3
#: Text is preceded by this many line feeds as its first context.
START = b"\n" * DEPTH
BLOCK_BYTES = 1 << 20
#: A text is foreign if its code is so many times as long as is usual, and more
#: than these bits beyond that.
FOREIGN_TIMES = 2.5
FREE_BITS = 32.0


@dataclass
class LanguageModel:
    languages: list[str]
    #: Symbol of each byte value; 0 for bytes never met in training.
    symbols: np.ndarray
    #: Longest known context of each run of DEPTH symbols.
    contexts: np.ndarray
    #: Bits for a symbol in a context: row context * n_symbols + symbol, one column per language.
    bits: np.ndarray

    def code_lengths(self, text: bytes) -> np.ndarray:
        """Bits that ``text`` takes under each language."""
        n = int(self.symbols.max()) + 1
        symbols = self.symbols[np.frombuffer(START + text, dtype=np.uint8)].astype(np.int64)
        total = np.zeros(len(self.languages))
        for at in range(0, len(text), BLOCK_BYTES):
            s = symbols[at : at + BLOCK_BYTES + DEPTH]
            context = self.contexts[(s[:-3] * n + s[1:-2]) * n + s[2:-1]]
            total += self.bits[context * n + s[3:]].sum(axis=0, dtype=np.float64)
        return total

    def predict(self, text: bytes) -> tuple[str, float, float]:
        """The likeliest language, its probability, all being equally likely
        beforehand, and the bits that the text takes under it."""
        bits = self.code_lengths(text)
        best = int(bits.argmin())
        return self.languages[best], float(1 / np.exp2(np.maximum(bits[best] - bits, -1000.0)).sum()), float(bits[best])


def build_model(languages: list[str], language: np.ndarray, grams: np.ndarray, counts: np.ndarray) -> LanguageModel:
    """Model from counts of byte runs: ``grams`` has DEPTH bytes of context
    and the byte that follows, ``language`` the index of the language."""
    seen = np.unique(grams)
    symbols = np.zeros(256, dtype=np.int32)
    symbols[seen] = np.arange(1, len(seen) + 1)
    n, runs = len(seen) + 1, symbols[grams].astype(np.int64)
    contexts = np.zeros((n, n, n), dtype=np.int32)
    # The root's escape leads to all 256 byte values alike.
    shorter = np.full((len(languages), 1, n), 1 / 256)
    parent_of = np.zeros(n**DEPTH, dtype=np.int64)
    tables, first_node = [], 0
    for depth in range(DEPTH + 1):
        key = np.zeros(len(runs), dtype=np.int64)
        for at in range(DEPTH - depth, DEPTH):
            key = key * n + runs[:, at]
        met = np.bincount(key, counts)
        known = np.flatnonzero(met >= (CONTEXT_COUNT if depth else 1))
        index = np.full(len(met), -1)
        index[known] = np.arange(len(known))
        kept = index[key] >= 0
        table = np.zeros((len(languages), len(known), n))
        np.add.at(table, (language[kept], index[key[kept]], runs[kept, DEPTH]), counts[kept])
        backed = shorter[:, parent_of[known % n ** max(depth - 1, 0)]]
        total, kinds = table.sum(axis=2, keepdims=True), (table > 0).sum(axis=2, keepdims=True)
        unseen = np.where(table > 0, 0, backed).sum(axis=2, keepdims=True)
        escape = np.where(total > 0, kinds / np.maximum(total + kinds, 1) / np.maximum(unseen, 1e-9), 1)
        shorter = np.where(table > 0, table / np.maximum(total + kinds, 1), escape * backed)
        tables.append(shorter)
        parent_of[known] = np.arange(len(known))
        nodes = np.arange(first_node, first_node + len(known), dtype=np.int32)
        if depth == 1:
            contexts[:, :, known] = nodes
        elif depth == 2:
            contexts[:, known // n, known % n] = nodes
        elif depth == DEPTH:
            contexts.reshape(-1)[known] = nodes
        first_node += len(known)
    bits = -np.log2(np.maximum(np.concatenate(tables, axis=1), 1e-30))
    return LanguageModel(
        languages, symbols, contexts.reshape(-1), bits.transpose(1, 2, 0).reshape(-1, len(languages)).astype(np.float32)
    )


def count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of runs of four bytes by language, one row per run and batch."""
    for batch in batches:
        by_language: dict[str, list[bytes]] = {}
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            by_language.setdefault(lang, []).append(START + text.encode())
        for lang, texts in by_language.items():
            data = np.frombuffer(b"".join(texts), dtype=np.uint8).astype(np.int64)
            runs = (data[:-3] << 24) | (data[1:-2] << 16) | (data[2:-1] << 8) | data[3:]
            run, n = np.unique(runs, return_counts=True)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(run), pa.string()), "run": run, "n": n})


def train(labelled: DataFrame, training_documents: int = TRAINING_DOCUMENTS) -> LanguageModel | None:
    """Learn from the rows with ``text`` and ``lang``, about
    ``training_documents`` of each language. None without such rows."""
    rows = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang")
    share = rows.groupBy("lang").agg((F.lit(training_documents) / F.count("*")).alias("share"))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < F.col("share") * 1_000_003
    sample = rows.join(F.broadcast(share), "lang").where(drawn).select("lang", "text")  # one row per language
    runs = (
        sample.mapInArrow(count_runs, "lang string, run bigint, n bigint").groupBy("lang", "run").agg(F.sum("n").alias("n"))
    ).toPandas()
    if runs.empty:
        return None
    languages, language = np.unique(runs["lang"].to_numpy(dtype=str), return_inverse=True)
    run = runs["run"].to_numpy()
    grams = np.stack([(run >> shift) & 255 for shift in (24, 16, 8, 0)], axis=1)
    return build_model(languages.tolist(), language, grams, runs["n"].to_numpy(dtype=float))


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``doc_id, lang_pred, score, bits, n_bytes`` for every row, from its whole
    text alone: the language, its probability, the text's code length and size.
    A null text, one without a letter, and any text when there is no model
    are undetermined with score 0."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            found = [
                model.predict(text.as_py().encode()) if model and lettered.as_py() else (UNDETERMINED, 0.0, 0.0)
                for text, lettered in zip(batch["text"], batch["lettered"])
            ]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"],
                "lang_pred": pa.array([f[0] for f in found], pa.string()),
                "score": pa.array([f[1] for f in found], pa.float64()),
                "bits": pa.array([f[2] for f in found], pa.float64()),
                "n_bytes": batch["n_bytes"],
            })

    lettered = whole_texts(docs).select("*", F.col("text").rlike(r"\p{L}").alias("lettered"), F.octet_length("text").cast("long").alias("n_bytes"))
    return lettered.mapInArrow(run, "doc_id bigint, lang_pred string, score double, bits double, n_bytes bigint")


def in_learned_language(found: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``learned`` to the result of ``identify``: whether a text is in its
    predicted language at all. It isn't if its code is far longer than that
    of texts labelled so (``labels``: ``doc_id, lang``), byte for byte; short
    texts get some bits more. Without a labelled text, none is."""
    right = found.join(labels.where("lang IS NOT NULL"), "doc_id").where("lang = lang_pred AND n_bytes > 0")
    usual = right.groupBy("lang_pred").agg(F.percentile_approx(F.col("bits") / F.col("n_bytes"), 0.5).alias("usual_bits"))
    allowed = F.lit(FOREIGN_TIMES) * F.col("usual_bits") * F.col("n_bytes") + FREE_BITS
    known = found.join(F.broadcast(usual), "lang_pred", "left")  # one row per language
    return known.withColumn("learned", F.coalesce(F.col("bits") <= allowed, F.lit(False))).drop("usual_bits")


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the ids, never learnt from; not null ids."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def identified_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document; the labels of held-out documents
    are not learnt from, so they measure the accuracy."""
    docs = read_documents(spark, source_dir)
    found = identify(docs, train(docs.where(~held_out(F.col("doc_id")))))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
