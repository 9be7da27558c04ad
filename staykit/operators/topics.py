"""Themes of reviews: a topic model over word counts."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staykit.operators.review_text import default_stop_words, document_tokens
from staykit.sources.store import reliable_checkpoint

TOPICS = 8
#: Passes over all reviews while topics are fitted.
PASSES = 12
#: The first guess of the topics is the best of several, each made from about
#: so many reviews in so many passes.
GUESSES = 8
GUESS_REVIEWS = 20_000
GUESS_PASSES = 40
#: Rounds in which a review's mix of topics settles.
ROUNDS = 8
#: Added to a review's words of each topic, and to a topic's count of each word.
MIX_PRIOR = 0.1
WORD_PRIOR = 0.01


@dataclass
class TopicModel:
    """Each word's probability in each topic, a row of ``weights`` per word."""

    vocabulary: list[str]
    weights: np.ndarray

    def save(self, spark: SparkSession, path: str) -> None:
        rows = [(word, row.tolist()) for word, row in zip(self.vocabulary, self.weights)]
        spark.createDataFrame(rows, "word string, weights array<double>").write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TopicModel:
        rows = spark.read.parquet(path).orderBy("word").collect()
        return cls([r["word"] for r in rows], np.array([r["weights"] for r in rows]))


def topic_vocabulary(words: DataFrame, least_documents: int = 20, most_share: float = 0.8) -> list[str]:
    """Words found in at least ``least_documents`` rows of ``words`` and at most
    ``most_share`` of them, in order. A language has few such words however
    many reviews there are, so they fit on the driver."""
    found = words.select(F.explode(F.array_distinct("words")).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    return [r["word"] for r in found.where(F.col("n").between(least_documents, most_share * words.count())).orderBy("word").collect()]


def review_words(corpus: DataFrame, stop_words: Sequence[str] | None = None) -> DataFrame:
    """``listing_id, review_id, words`` of every review: words of two letters
    or more without stop words, repeats kept."""
    stops = default_stop_words() if stop_words is None else stop_words
    return corpus.select("listing_id", "review_id", document_tokens(stops).alias("words"))


def vocabulary_places(words: DataFrame, vocabulary: list[str]) -> DataFrame:
    """``listing_id, review_id`` and, for each vocabulary word of the review,
    its place in the vocabulary as ``places``, repeats kept."""
    known = pa.array(vocabulary, pa.string())

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("words")
            places = pc.index_in(lists.flatten().cast(pa.string()), value_set=known)
            kept = np.concatenate([[0], np.cumsum(places.is_valid().to_numpy(zero_copy_only=False))])
            ends = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy())])
            dealt = pa.ListArray.from_arrays(pa.array(kept[ends], pa.int32()), places.drop_null())
            yield pa.RecordBatch.from_arrays([batch.column("listing_id"), batch.column("review_id"), dealt], ["listing_id", "review_id", "places"])

    ids = words.select("listing_id", "review_id").schema.simpleString()[len("struct<"):-1]
    return words.select("listing_id", "review_id", "words").mapInArrow(found, f"{ids},places:array<int>")


def settled_mixes(places: np.ndarray, lengths: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """For reviews of ``lengths`` words (none empty) laid end to end: each
    review's share of every topic, each word's, and the words' log-likelihood."""
    starts = np.cumsum(lengths) - lengths
    likely = weights[places]
    mixes = np.full((len(lengths), weights.shape[1]), 1 / weights.shape[1], weights.dtype)
    for _ in range(ROUNDS):
        shares = likely * np.repeat(mixes, lengths, axis=0)
        total = shares.sum(axis=1, keepdims=True)
        shares /= total
        mixes = np.add.reduceat(shares, starts, axis=0) + weights.dtype.type(MIX_PRIOR)
        mixes /= mixes.sum(axis=1, keepdims=True)
    return mixes, shares, float(np.log(total).sum(dtype=float))


def word_counts(places: np.ndarray, shares: np.ndarray, size: int) -> np.ndarray:
    """How often each word stands for each topic."""
    return np.stack([np.bincount(places, share, size) for share in shares.T], axis=1)


def as_weights(counts: np.ndarray) -> np.ndarray:
    smooth = counts + WORD_PRIOR
    return smooth / smooth.sum(axis=0)


def first_guess(counted: DataFrame, size: int, topics: int, seed: int) -> np.ndarray:
    """Topics from some of the reviews, to start from: the likeliest of
    several guesses, one task each."""

    def guess(key: tuple, reviews: pd.DataFrame) -> pd.DataFrame:
        lengths, places = reviews["places"].map(len).to_numpy(), np.concatenate(reviews["places"].to_list())
        random = np.random.default_rng([seed, int(key[0])])
        weights = as_weights(random.gamma(1.0, size=(size, topics)))
        for _ in range(GUESS_PASSES):
            _, shares, likelihood = settled_mixes(places, lengths, weights.astype("float32"))
            weights = as_weights(word_counts(places, shares, size))
        return pd.DataFrame({"likelihood": [likelihood], "weights": [weights.ravel()]})

    filled = counted.where(F.size("places") > 0)
    some = filled.sample(min(1.0, GUESS_REVIEWS / max(filled.count(), 1)), seed).select("places")
    guesses = some.withColumn("guess", F.explode(F.sequence(F.lit(1), F.lit(GUESSES)))).groupBy("guess")
    best = guesses.applyInPandas(guess, "likelihood double, weights array<double>").orderBy(F.desc("likelihood")).first()
    return np.array(best["weights"]).reshape(size, topics)


def laid_out(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The places of all reviews end to end, and each review's number of them."""
    lists = batch.column("places")
    return lists.flatten().to_numpy(), pc.list_value_length(lists).to_numpy()


def fit_topics(words: DataFrame, vocabulary: list[str], topics: int = TOPICS, seed: int = 42) -> tuple[TopicModel, DataFrame]:
    """Fit topics to all reviews, and find the vocabulary's words in each.

    Every pass gives each word of each review to the topics in proportion to
    how well they explain it, and counts the words of each topic anew. So the
    work grows as the reviews do, and only the topics' word counts reach the driver."""
    size, names = len(vocabulary), [f"topic_{i}" for i in range(topics)]
    parts = 2 * words.sparkSession.sparkContext.defaultParallelism
    counted = reliable_checkpoint(vocabulary_places(words, vocabulary).repartition(parts))
    weights = first_guess(counted, size, topics, seed)

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, current = np.zeros((size, topics)), weights.astype("float32")
        for batch in batches:
            places, lengths = laid_out(batch)
            if len(places):
                total += word_counts(places, settled_mixes(places, lengths[lengths > 0], current)[1], size)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), *map(pa.array, total.T.copy())], ["place", *names])

    schema = ", ".join(["place bigint", *[f"{name} double" for name in names]])
    for _ in range(PASSES):
        found = counted.select("places").mapInArrow(counts, schema).groupBy("place").agg(*[F.sum(name).alias(name) for name in names])
        weights = as_weights(found.toPandas().sort_values("place")[names].to_numpy())
    return TopicModel(vocabulary, weights), counted


def topic_words(words: DataFrame, model: TopicModel, vocabulary: list[str]) -> DataFrame:
    """``topic, word, weight``: each word's probability in each topic."""
    rows = [(topic, word, float(w)) for word, row in zip(vocabulary, model.weights) for topic, w in enumerate(row)]
    return words.sparkSession.createDataFrame(rows, "topic int, word string, weight double")


def topic_mixes(counted: DataFrame, model: TopicModel) -> DataFrame:
    """``listing_id, review_id`` and the review's share of each topic as
    ``topic_shares``; a review without vocabulary words has zeros."""
    weights = model.weights

    def mixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, lengths = laid_out(batch)
            shares = np.zeros((len(lengths), weights.shape[1]))
            if len(places):
                shares[lengths > 0] = settled_mixes(places, lengths[lengths > 0], weights)[0]
            ends = pa.array(np.arange(len(lengths) + 1) * weights.shape[1], pa.int32())
            dealt = pa.ListArray.from_arrays(ends, pa.array(shares.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("listing_id"), batch.column("review_id"), dealt], ["listing_id", "review_id", "topic_shares"])

    ids = counted.select("listing_id", "review_id").schema.simpleString()[len("struct<"):-1]
    return counted.mapInArrow(mixes, f"{ids},topic_shares:array<double>")
