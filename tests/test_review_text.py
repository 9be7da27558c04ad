"""Review text operators against brute-force Python on made-up reviews."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from staykit.operators import review_text
from staykit.operators.sampling import sample_exact

# Made-up review texts for the tests.
WORDS = ["great", "stay", "host", "clean", "dirty", "place", "the", "and", "a", "x", "view", "noisy", "room"]


def corpus_frame(spark, texts):
    rows = [(i % 5, i, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "listing_id bigint, review_id bigint, clean_comments string")


def test_tfidf_worked_example(spark):
    corpus = corpus_frame(spark, ["great stay", "great great host", "the and of it"])
    got = {r["term"]: r["average_tfidf_score"] for r in review_text.top_review_terms(corpus, min_df=1, max_df=1.0).collect()}
    assert got["great"] == pytest.approx(0.377829, abs=1e-6)
    assert got["stay"] == pytest.approx(0.207589, abs=1e-6)
    assert got["great stay"] == pytest.approx(0.207589, abs=1e-6)
    for t in ("host", "great great", "great host"):
        assert got[t] == pytest.approx(0.144605, abs=1e-6)


def brute_terms(text, stops):
    tokens = [t for t in text.split(" ") if len(t) >= 2 and t not in stops]
    return tokens + [f"{a} {b}" for a, b in zip(tokens, tokens[1:])]


def test_vocabulary_and_scores_match_brute_force(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choice(WORDS) for _ in range(rng.randint(1, 40))) for _ in range(300)]
    texts += texts[:5]
    stops = {"the", "and", "a"}
    corpus = corpus_frame(spark, texts)
    vocab = review_text.review_vocabulary(corpus, sorted(stops), min_df=3, max_df=0.8, size=20).collect()
    docs = [brute_terms(t, stops) for t in texts]
    df, tc = Counter(), Counter()
    for d in docs:
        tc.update(d)
        df.update(set(d))
    n = len(docs)
    kept = sorted((t for t in df if 3 <= df[t] <= 0.8 * n), key=lambda t: (-tc[t], t))[:20]
    assert [(r["term"], r["document_frequency"], r["term_count"]) for r in vocab] == [(t, df[t], tc[t]) for t in kept]
    idf = {t: math.log((1 + n) / (1 + df[t])) + 1 for t in kept}
    totals = Counter()
    for d in docs:
        c = Counter(x for x in d if x in idf)
        w = {t: c[t] * idf[t] for t in c}
        norm = math.sqrt(sum(v * v for v in w.values()))
        for t, v in w.items():
            totals[t] += v / norm
    expected = sorted(((t, totals[t] / n) for t in kept), key=lambda p: (-p[1], p[0]))[:10]
    got = review_text.top_review_terms(corpus, sorted(stops), k=10, min_df=3, max_df=0.8, size=20).collect()
    assert [r["term"] for r in got] == [t for t, _ in expected]
    assert [r["average_tfidf_score"] for r in got] == pytest.approx([s for _, s in expected], abs=1e-12)


def test_sentiment_counts_distinct_words(spark):
    corpus = corpus_frame(spark, ["great great not clean", "dirty and noisy but great", "nothing to say here"])
    got = {r["review_id"]: r for r in review_text.review_sentiment(corpus).collect()}
    assert (got[0]["positive_word_count"], got[0]["negative_word_count"], got[0]["sentiment_label"]) == (2, 0, "positive")
    assert (got[1]["sentiment_score"], got[1]["sentiment_label"]) == (-1, "negative")
    assert got[2]["sentiment_label"] == "neutral"


def test_corpus_drops_short_and_keeps_repeats(spark):
    rows = [(1, 1, "Ok!"), (1, 2, "GREAT<br/>café &amp; 5 stars"), (1, 2, "GREAT<br/>café &amp; 5 stars"), (2, 3, None)]
    reviews = spark.createDataFrame(rows, "listing_id bigint, id bigint, comments string")
    got = review_text.review_corpus(reviews).collect()
    assert [r["clean_comments"] for r in got] == ["great caf amp stars"] * 2


def test_sample_is_exact_and_repeatable(spark):
    df = spark.range(0, 5000).selectExpr("id", "id % 7 as k")
    a = sample_exact(df, 300, 42, ["id"]).collect()
    b = sample_exact(df.repartition(13), 300, 42, ["id"]).collect()
    assert len(a) == 300 and sorted(a) == sorted(b)
    assert len({r["id"] for r in a}) == 300
    assert sample_exact(df, 10000, 42, ["id"]).count() == 5000


def test_terms_are_counted_before_they_are_moved(spark):
    rng = random.Random(6)
    documents = [rng.choices(WORDS, k=rng.randrange(12)) for _ in range(200)]
    found = review_text.term_statistics(spark.createDataFrame([(d,) for d in documents], "terms array<string>"))
    held, times = Counter(w for d in documents for w in set(d)), Counter(w for d in documents for w in d)
    assert {tuple(r) for r in found.collect()} == {(w, held[w], times[w]) for w in times}
    assert "Generate" not in found._jdf.queryExecution().toString()  # no row for each word


def test_weights_are_summed_before_they_are_moved(spark):
    documents = [["great", "stay", "great", "odd"], ["stay"], ["odd"], [], None, ["stay"]]
    frame = spark.createDataFrame([(d,) for d in documents], "terms array<string>").repartition(3)
    idf = {"stay": 1.0, "great": 1.5, "view": 2.0}
    found = review_text.summed_weights(frame, idf)
    norm = math.sqrt(3.0**2 + 1.0**2)
    weights = {r["term"]: r["weight"] for r in found.collect()}
    assert weights == pytest.approx({"stay": 2 + 1 / norm, "great": 3 / norm, "view": 0.0})
    assert "Generate" not in found._jdf.queryExecution().toString()  # no row for each term of a document
