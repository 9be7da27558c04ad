"""The price model and the topic model."""

from __future__ import annotations

import os
import random

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from staykit.operators import pricing, topics
from staykit.plans import inputs
from staykit.plans import pricing as pricing_plans
from staykit.plans import topics as topic_plans
from staykit.sources.store import Workspace


def test_prices_beat_the_median_and_cover_every_listing(spark, sf001):
    source = os.path.join(os.path.dirname(sf001), "sf0.1")
    found = pricing_plans.price_model(spark, source).toPandas()
    listings = inputs.clean_listings(spark, source)
    assert found["id"].is_unique and len(found) == listings.count()
    assert np.isfinite(found["predicted_price"]).all() and (found["predicted_price"] > 0).all()
    assert (found["split"].isna() == ~(found["price_clean"] > 0)).all()
    ws = Workspace.for_source(spark, source)
    errors = ws.load("price_model_errors").first()
    tested = found[found["split"] == "test"]
    usual = found.loc[found["split"] == "train", "price_clean"].median()
    assert np.isclose(errors["median_price_error"], (tested["price_clean"] - usual).abs().median())
    assert np.isclose(errors["model_error"], (tested["price_clean"] - tested["predicted_price"]).abs().median())
    assert errors["model_error"] < 0.85 * errors["median_price_error"]
    # The stored model scores listings without prices as it did then.
    unpriced = pricing.price_features(listings.withColumn("price_clean", F.lit(None).cast("double")))
    again = pricing.estimated_prices(unpriced, PipelineModel.load(errors["model_path"])).toPandas()
    both = found.merge(again, on="id")
    assert np.allclose(both["predicted_price_x"], both["predicted_price_y"])


def test_split_takes_a_fifth(spark):
    rows = spark.range(2000).withColumn("price_clean", F.lit(5.0)).select(pricing.split_of().alias("split")).groupBy("split").count()
    assert 300 < {r["split"]: r["count"] for r in rows.collect()}["test"] < 500


def test_estimates_without_any_price(spark):
    rows = spark.createDataFrame([(1, None, 2), (2, 0.0, None)], "id bigint, price_clean double, beds int")
    features = pricing.price_features(rows)
    assert pricing.fit_price_model(features) is None
    assert [r["predicted_price"] for r in pricing.estimated_prices(features, None).collect()] == [1.0, 1.0]


def test_planted_topics_are_recovered(spark):
    rng = random.Random(6)
    themes = [[f"{chr(97 + t)}{chr(97 + i)}x" for i in range(12)] for t in range(3)]
    rows = [(1, i, [rng.choice(themes[i % 3]) for _ in range(15)]) for i in range(600)] + [(1, 600, []), (None, None, ["unseen"])]
    words = spark.createDataFrame(rows, "listing_id bigint, review_id bigint, words array<string>")
    vocabulary = topics.topic_vocabulary(words)
    assert vocabulary == sorted(w for theme in themes for w in theme)
    model, counted = topics.fit_topics(words, vocabulary, 3)
    weights = topics.topic_words(words, model, vocabulary).toPandas().pivot(index="topic", columns="word", values="weight")
    assert np.allclose(weights.sum(axis=1), 1)
    strongest = {int(weights[theme].sum(axis=1).idxmax()) for theme in themes}
    assert len(strongest) == 3 and all(weights[theme].sum(axis=1).max() > 0.9 for theme in themes)
    mixes = topics.topic_mixes(counted, model).collect()
    assert len(mixes) == len(rows)
    assert all(max(r["topic_shares"]) > 0.8 for r in mixes if r["review_id"] is not None and r["review_id"] < 600)


def test_fitting_topics_takes_as_many_jobs_for_more_reviews(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(topics, "GUESS_REVIEWS", 100)

    def jobs(copies: int) -> int:
        rows = [(1, i, ["red", "green"] if i % 2 else ["salt", "sugar"]) for i in range(100 * copies)]
        words = spark.createDataFrame(rows, "listing_id bigint, review_id bigint, words array<string>")
        spark.sparkContext.setJobGroup(f"topics of {copies}", "")
        model, _ = topics.fit_topics(words, ["green", "red", "salt", "sugar"], 2)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        model.save(spark, f"{tmp_path}/{copies}")
        again = topics.TopicModel.load(spark, f"{tmp_path}/{copies}")
        assert again.vocabulary == model.vocabulary and np.allclose(again.weights, model.weights)
        assert np.allclose(sorted(model.weights[0]), [0, 0.5], atol=0.01)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"topics of {copies}"))

    assert jobs(200) == jobs(1)


def test_topics_explain_reviews_better_than_word_frequencies(spark, sf001):
    weights = topic_plans.review_topics(spark, sf001).toPandas().pivot(index="topic", columns="word", values="weight")
    assert len(weights) == 8 and np.allclose(weights.sum(axis=1), 1, atol=1e-6) and (weights.max() > 0).all()
    words = topics.review_words(topic_plans.review_text.review_corpus(spark, sf001)).select("words").toPandas()["words"]
    place = {word: i for i, word in enumerate(weights.columns)}
    held = [np.array([place[w] for w in row if w in place], dtype=int) for row in words]
    overall = np.bincount(np.concatenate(held), minlength=len(place))
    overall = overall / overall.sum()
    by_topics = by_frequency = 0.0
    for row in held:
        mix, likely = np.full(8, 1 / 8), weights.to_numpy()[:, row]
        for _ in range(30):
            joint = mix[:, None] * likely
            mix = (joint / joint.sum(axis=0)).mean(axis=1) if len(row) else mix
        by_topics += np.log(mix @ likely).sum()
        by_frequency += np.log(overall[row]).sum()
    assert by_topics > by_frequency
    assert Workspace.for_source(spark, sf001).load("review_topic_mixes").count() == len(words)
