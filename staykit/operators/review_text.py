"""Review text: normalised corpus, lexicon sentiment, summaries at review,
listing, neighbourhood and room-type grain, vocabulary and TF-IDF themes.

Text is taken apart in Spark SQL, by regular expressions, arrays and
higher-order functions; terms are counted and weighted in Arrow batches that
hold whole documents, so documents need no ids and are never regrouped; the only
shuffles carry partial counts and sums per term.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staykit.functions.text import normalise_review_text
from staykit.operators.sampling import sample_exact
from staykit.sources.store import reliable_checkpoint

# Sentiment lexicons: 18 positive and 18 negative words.
POSITIVE_WORDS = (
    "amazing", "beautiful", "clean", "comfortable", "convenient", "easy", "excellent", "friendly",
    "good", "great", "helpful", "lovely", "nice", "perfect", "quiet", "recommend", "spacious",
    "wonderful",
)
NEGATIVE_WORDS = (
    "bad", "broken", "cold", "dirty", "difficult", "disappointing", "hot", "issue", "late", "noisy",
    "poor", "problem", "rude", "small", "smell", "unclean", "uncomfortable", "unsafe",
)

MIN_CHARS = 10


def default_stop_words() -> list[str]:
    """Spark's English stop-word list."""
    from pyspark.ml.feature import StopWordsRemover

    return list(StopWordsRemover.loadDefaultStopWords("english"))


def review_corpus(reviews: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """(listing_id, review_id, clean_comments) for every review row whose
    normalised text has at least ``min_chars`` characters."""
    from staykit.sources.raw import require_columns

    require_columns(reviews, "reviews", ["listing_id", "id", "comments"])
    text = normalise_review_text("comments")
    return (
        reviews.select("listing_id", F.col("id").alias("review_id"), text.alias("clean_comments"))
        .filter(F.length("clean_comments") >= min_chars)
    )


def _lexicon_hits(tokens: Column, words: Sequence[str]) -> Column:
    return F.size(F.array_intersect(tokens, F.array(*[F.lit(w) for w in words]))).cast("int")


def review_sentiment(corpus: DataFrame, positive: Sequence[str] = POSITIVE_WORDS, negative: Sequence[str] = NEGATIVE_WORDS) -> DataFrame:
    """Distinct lexicon words present, score = positive - negative, label by
    the sign."""
    tokens = F.split(F.col("clean_comments"), " ")
    pos = _lexicon_hits(tokens, positive)
    neg = _lexicon_hits(tokens, negative)
    scored = corpus.select("listing_id", "review_id", pos.alias("positive_word_count"), neg.alias("negative_word_count"))
    score = (F.col("positive_word_count") - F.col("negative_word_count")).cast("int")
    return scored.select(
        "listing_id",
        "review_id",
        "positive_word_count",
        "negative_word_count",
        score.alias("sentiment_score"),
        F.when(score > 0, "positive").when(score < 0, "negative").otherwise("neutral").alias("sentiment_label"),
    )


def sentiment_summary(scored: DataFrame) -> DataFrame:
    by_label = scored.groupBy("sentiment_label").agg(
        F.count("review_id").alias("review_count"),
        F.avg("sentiment_score").alias("average_sentiment_score"),
        F.avg("positive_word_count").alias("average_positive_word_count"),
        F.avg("negative_word_count").alias("average_negative_word_count"),
    )
    # At most three label rows, so the global window is trivial.
    share = F.col("review_count") / F.sum("review_count").over(Window.partitionBy())
    return by_label.withColumn("review_share", share).orderBy(
        F.col("review_count").desc(), F.col("sentiment_label").asc()
    )


LISTING_ATTRIBUTES = ("neighbourhood_cleansed", "room_type", "review_scores_rating", "availability_365", "occupancy_rate_estimate")


def listing_sentiment(scored: DataFrame, master: DataFrame) -> DataFrame:
    """Per listing with scored reviews, left-joined to five master columns."""
    per = scored.filter(F.col("listing_id").isNotNull()).groupBy("listing_id").agg(
        F.count("review_id").alias("review_count"),
        F.avg("sentiment_score").alias("average_sentiment_score"),
        F.count_if(F.col("sentiment_label") == "positive").alias("positive_reviews"),
        F.count_if(F.col("sentiment_label") == "negative").alias("negative_reviews"),
        F.count_if(F.col("sentiment_label") == "neutral").alias("neutral_reviews"),
    )
    per = per.withColumn(
        "positive_review_share", F.try_divide(F.col("positive_reviews").cast("double"), F.col("review_count"))
    ).withColumn("negative_review_share", F.try_divide(F.col("negative_reviews").cast("double"), F.col("review_count")))
    attrs = master.select(F.col("id").alias("listing_id"), *[c for c in LISTING_ATTRIBUTES if c in master.columns])
    return per.join(attrs, "listing_id", "left")


def _sentiment_by(listings: DataFrame, key: str) -> DataFrame:
    return (
        listings.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("listing_count"),
            F.sum("review_count").alias("total_reviews"),
            F.avg("average_sentiment_score").alias("average_sentiment_score"),
            F.avg("positive_review_share").alias("average_positive_review_share"),
            F.avg("negative_review_share").alias("average_negative_review_share"),
        )
        .orderBy(F.col("total_reviews").desc(), F.col(key).asc())
    )


def neighbourhood_sentiment(listing_figures: DataFrame) -> DataFrame:
    return _sentiment_by(listing_figures, "neighbourhood_cleansed")


def room_type_sentiment(listing_figures: DataFrame) -> DataFrame:
    return _sentiment_by(listing_figures, "room_type")


# ------------------------------------------------------------- vocabulary

#: Up to so many frequent words are listed in the plan to leave out pairs of
#: others early; beyond it all pairs are counted, with the same result.
FREQUENT_WORDS = 10_000


def document_tokens(stop_words: Sequence[str]) -> Column:
    """Words of two or more letters minus stop words, repeats kept, in order."""
    # ``isin`` with many literals becomes a hash-set lookup (InSet).
    stops = sorted(set(stop_words))
    return F.filter(F.split(F.col("clean_comments"), " "), lambda t: (F.length(t) >= 2) & ~t.isin(*stops))


def adjacent_pairs(tokens: Column, words: Sequence[str] | None = None) -> Column:
    """Each two adjacent tokens joined by a space; with ``words``, only pairs
    of these. ``tokens`` should be a column reference: it is read twice."""
    rest = F.greatest(F.size(tokens) - 1, F.lit(0))

    def joined(a: Column, b: Column) -> Column:
        pair = F.concat(a, F.lit(" "), b)
        return pair if words is None else F.when(a.isin(*words) & b.isin(*words), pair)

    pairs = F.zip_with(F.slice(tokens, 1, rest), F.slice(tokens, 2, rest), joined)
    return pairs if words is None else F.filter(pairs, lambda pair: pair.isNotNull())


def document_terms(corpus: DataFrame, stop_words: Sequence[str], paired: Sequence[str] | None = None) -> DataFrame:
    """One ``terms`` array per document: unigrams, then bigrams; with
    ``paired``, only bigrams of these words."""
    return corpus.select(document_tokens(stop_words).alias("tokens")).select(
        F.concat("tokens", adjacent_pairs(F.col("tokens"), paired)).alias("terms")
    )


def term_statistics(documents: DataFrame) -> DataFrame:
    """(term, document_frequency, term_count) over documents with an array
    ``terms``. Terms are counted by batches of documents, so only one row per
    batch and distinct term is shuffled."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coded = batch["terms"].flatten().dictionary_encode(null_encoding="encode")
            codes, n = coded.indices.to_numpy(), len(coded.dictionary)
            if n:
                document = pc.list_parent_indices(batch["terms"]).to_numpy().astype(np.int64)
                once = np.unique(document * n + codes) % n
                yield pa.RecordBatch.from_pydict({
                    "term": coded.dictionary,
                    "document_frequency": np.bincount(once, minlength=n),
                    "term_count": np.bincount(codes, minlength=n),
                })

    counted = documents.select("terms").mapInArrow(count, "term string, document_frequency bigint, term_count bigint")
    return counted.groupBy("term").agg(
        F.sum("document_frequency").alias("document_frequency"), F.sum("term_count").alias("term_count")
    )


def review_vocabulary(corpus: DataFrame, stop_words: Sequence[str] | None = None, min_df: int = 20,
                      max_df: float = 0.8, size: int = 50) -> DataFrame:
    """The ``size`` most frequent terms with min_df <= document frequency <=
    max_df * N; ties by term.

    Words are counted first. A pair occurs no more often than its rarer word,
    so only pairs of words that are as frequent as the last word of a
    vocabulary of words alone can enter, and only they are counted."""
    stops = default_stop_words() if stop_words is None else list(stop_words)
    n_docs = corpus.count()
    in_range = F.col("document_frequency").between(min_df, n_docs * F.lit(max_df))
    by_count = F.col("term_count").desc(), F.col("term").asc()
    tokens = corpus.select(document_tokens(stops).alias("terms"))
    words = reliable_checkpoint(term_statistics(tokens))

    n_best, last = words.where(in_range).orderBy(*by_count).limit(size).agg(F.count("*"), F.min("term_count")).first()
    least = last if n_best == size else min_df
    frequent = words.where((F.col("term_count") >= least) & (F.col("document_frequency") >= min_df)).select("term")
    listed = [r["term"] for r in frequent.limit(FREQUENT_WORDS + 1).collect()]
    pairs = tokens.select(adjacent_pairs(F.col("terms"), listed if len(listed) <= FREQUENT_WORDS else None).alias("terms"))
    return words.unionByName(term_statistics(pairs)).where(in_range).orderBy(*by_count).limit(size)


def summed_weights(documents: DataFrame, idf: Mapping[str, float]) -> DataFrame:
    """(term, weight): the TF-IDF weights of each term in ``idf``, normalised
    within each document's array ``terms`` and summed over all documents. They
    are summed by batches of documents, so only one row per batch and term is
    shuffled."""
    vocabulary, factors = list(idf), np.array(list(idf.values()))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = pc.index_in(batch["terms"].flatten(), value_set=pa.array(vocabulary))
            document = pc.list_parent_indices(batch["terms"]).filter(codes.is_valid()).to_numpy().astype(np.int64)
            held, times = np.unique(document * len(vocabulary) + codes.drop_null().to_numpy(), return_counts=True)
            if len(held):
                document, term = np.divmod(held, len(vocabulary))
                weights = times * factors[term]
                norms = np.sqrt(np.bincount(document, weights * weights))
                sums = np.bincount(term, weights / norms[document], minlength=len(vocabulary))
                yield pa.RecordBatch.from_pydict({"term": vocabulary, "weight": sums})

    return documents.select("terms").mapInArrow(weigh, "term string, weight double").groupBy("term").agg(
        F.sum("weight").alias("weight")
    )


def top_review_terms(corpus: DataFrame, stop_words: Sequence[str] | None = None, k: int = 30, min_df: int = 20,
                     max_df: float = 0.8, size: int = 50) -> DataFrame:
    """Mean L2-normalised TF-IDF weight of each vocabulary term over all N
    documents (documents without a vocabulary term count as zeros); the
    ``k`` highest, ties by term.

    The vocabulary (at most ``size`` terms) is the only thing brought to the
    driver."""
    stops = default_stop_words() if stop_words is None else list(stop_words)
    vocab_rows = review_vocabulary(corpus, stops, min_df, max_df, size).collect()
    spark = corpus.sparkSession
    if not vocab_rows:
        return spark.createDataFrame([], "term string, average_tfidf_score double")
    n_docs = corpus.count()
    idf = {r["term"]: math.log((1.0 + n_docs) / (1.0 + r["document_frequency"])) + 1.0 for r in vocab_rows}
    # Only words of the vocabulary's pairs are paired.
    paired = sorted({word for term in idf if " " in term for word in term.split(" ")})
    documents = document_terms(corpus, stops, paired).select(F.filter("terms", lambda t: t.isin(*idf)).alias("terms"))
    scores = summed_weights(documents, idf).select(
        "term", (F.col("weight") / F.lit(float(n_docs))).alias("average_tfidf_score")
    )
    return scores.orderBy(F.col("average_tfidf_score").desc(), F.col("term").asc()).limit(k)


def capped_review_sample(corpus: DataFrame, n: int = 100_000, seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) corpus rows, repeatable for the seed."""
    return sample_exact(corpus, n, seed, ["listing_id", "review_id", "clean_comments"])
