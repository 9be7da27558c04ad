"""Ranked lexical search over all documents, term at a time.

Documents are scored where they lie: every task indexes a batch of its
documents, and each query goes through its terms, rarest first. A document gets
an accumulator when a term reaches it, until the terms left could not lift a new
one to the k-th best score found so far; from then on only documents that have
an accumulator are updated. They end with their exact scores, and each task
hands on its best k.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staykit.llm.corpus import read_documents, whole_texts

RESULTS = 20
#: Runs of ASCII letters and digits and of any other characters beyond ASCII.
TERM = re.compile(rb"[0-9a-z\x80-\xff]+")
#: Bytes of queries that are answered in one pass over the documents.
QUERY_BYTES = 32 << 20


def terms(text: str) -> list[bytes]:
    return TERM.findall(text.encode().lower())


class Query(NamedTuple):
    number: int
    #: Terms with how often the query holds them.
    terms: dict[bytes, int]


class Corpus(NamedTuple):
    documents: int
    terms: int
    #: In how many documents each query term stands.
    frequencies: dict[bytes, int]

    def weight(self, term: bytes) -> int:
        return math.floor(1000 * math.log((2 * self.documents + 2) / (2 * self.frequencies.get(term, 0) + 1)))


def statistics(texts: DataFrame, wanted: set[bytes]) -> Corpus:
    """Documents with a term, terms with repeats, and the documents that hold
    each ``wanted`` one, counted over all texts."""
    shared = texts.sparkSession.sparkContext.broadcast(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents, total, found = 0, 0, Counter()
        for batch in batches:
            for text in batch["text"]:
                held = terms(text.as_py())
                documents, total = documents + bool(held), total + len(held)
                found.update(shared.value.intersection(held))
        names = [b" documents", b" terms", *found]
        yield pa.RecordBatch.from_pydict({"term": pa.array(names, pa.binary()), "n": pa.array([documents, total, *found.values()], pa.int64())})

    counts = texts.select("text").mapInArrow(run, "term binary, n bigint").groupBy("term").agg(F.sum("n").alias("n"))
    known = {bytes(r["term"]): r["n"] for r in counts.collect()}
    return Corpus(known.pop(b" documents", 0), known.pop(b" terms", 0), known)


class Index:
    """Terms of a batch of documents and what each adds to their scores."""

    def __init__(self, texts: list[str], wanted: dict[bytes, int], corpus: Corpus):
        places: dict[bytes, list[int]] = {}
        times: dict[bytes, list[int]] = {}
        norms = np.zeros(len(texts), dtype=np.int64)
        for at, text in enumerate(texts):
            held = terms(text)
            norms[at] = 100 - 25 + 25 * len(held) * corpus.documents // max(corpus.terms, 1)
            for term, n in Counter(filter(wanted.__contains__, held)).items():
                places.setdefault(term, []).append(at)
                times.setdefault(term, []).append(n)
        self.size, self.postings = len(texts), {}
        for term, at in places.items():
            documents, tf = np.array(at), np.array(times[term], dtype=np.int64)
            self.postings[term] = documents, wanted[term] * (1_000_000_000 * tf // (1000 * tf + 12 * norms[documents]))


def best_documents(index: Index, query: list[tuple[bytes, int, int]], least: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents of the index that may be among the best k, and their scores.
    ``query`` lists terms, repeats and the highest score that the term and all
    after it can give; ``least`` is a score that k documents reach already."""
    scores = np.zeros(index.size, dtype=np.int64)
    open_to_new = True
    for place, (term, repeats, bound) in enumerate(query):
        if open_to_new and place:
            if index.size > k:
                least = max(least, int(np.partition(scores, -k)[-k]))
            open_to_new = bound >= least
        if term in index.postings:
            documents, added = index.postings[term]
            if not open_to_new:
                known = scores[documents] > 0
                documents, added = documents[known], added[known]
            scores[documents] += repeats * added
    found = np.flatnonzero(scores >= max(least, 1))
    return found, scores[found]


def search_pass(texts: DataFrame, queries: list[Query], k: int) -> DataFrame:
    """The best k documents of every task for each query."""
    corpus = statistics(texts, {term for query in queries for term in query.terms})
    weights = {term: corpus.weight(term) for term in corpus.frequencies}
    plans = []
    for number, held in queries:
        ordered = sorted((t for t in held if t in weights), key=lambda t: (-weights[t], t))
        # Repeats in a document lift a term's share to less than a million.
        highest = [held[t] * weights[t] * 1_000_000 for t in ordered]
        bounds = np.cumsum(highest[::-1], dtype=np.int64)[::-1].tolist() if ordered else []
        plans.append((number, [(t, held[t], bound) for t, bound in zip(ordered, bounds)]))
    shared = texts.sparkSession.sparkContext.broadcast((corpus, weights, plans))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        corpus, weights, plans = shared.value
        best: dict[int, list[tuple[int, bool, int]]] = {number: [] for number, _ in plans}
        for batch in batches:
            index = Index(batch["text"].to_pylist(), weights, corpus)
            ids = batch["doc_id"].to_pylist()
            for number, plan in plans:
                known = best[number]
                least = -known[k - 1][0] if len(known) >= k else 0
                documents, scores = best_documents(index, plan, least, k)
                new = [(-score, ids[at] is not None, ids[at] or 0) for at, score in zip(documents.tolist(), scores.tolist())]
                best[number] = sorted(known + new)[:k]
        rows = [(number, doc_id if named else None, -score) for number, found in best.items() for score, named, doc_id in found]
        columns = list(zip(*rows)) or [[], [], []]
        yield pa.RecordBatch.from_pydict({name: pa.array(column, pa.int64()) for name, column in zip(("number", "doc_id", "score"), columns)})

    return texts.mapInArrow(run, "number bigint, doc_id bigint, score bigint")


def search(docs: DataFrame, items: DataFrame, k: int = RESULTS) -> DataFrame:
    """``item_id, rank, doc_id, score`` of the ``k`` documents that match the
    ``text`` of each item best, with a score above 0; equal scores by ascending
    id, nulls first. Rows of ``items`` that are equal count once; a null text
    matches nothing. Items are answered in as many passes as their size asks
    for."""
    texts = whole_texts(docs)
    asked = whole_texts(items.select(F.col("item_id").alias("doc_id"), "text")).distinct()
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = size // QUERY_BYTES + 1
    found, names = [], []
    for turn in range(passes):
        rows = asked.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == turn).collect()
        queries = [Query(len(names) + i, Counter(terms(r["text"]))) for i, r in enumerate(rows)]
        names += [(q.number, r["doc_id"]) for q, r in zip(queries, rows)]
        found.append(search_pass(texts, queries, k))
    best = found[0]
    for more in found[1:]:
        best = best.unionAll(more)
    order = Window.partitionBy("number").orderBy(F.desc("score"), F.asc_nulls_first("doc_id"))
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    named = docs.sparkSession.createDataFrame(names, "number bigint, item_id bigint")
    return ranked.join(named, "number").select("item_id", "rank", "doc_id", "score")


def documents_for_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    items = spark.read.parquet(f"{source_dir.rstrip('/')}/benchmark.parquet")
    return search(read_documents(spark, source_dir), items)
