"""The themes that guests write about."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staykit.operators import topics
from staykit.plans import review_text
from staykit.sources.store import Workspace, reliable_checkpoint


def review_topics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit eight topics to all review texts and give every vocabulary word's
    weight in each.

    Stores the weights as ``review_topics`` and each review's mix of topics as
    ``review_topic_mixes``, replacing those of an earlier run. The fitted model
    is stored where ``review_topic_model`` says. No rows if no word is frequent enough."""
    ws = Workspace.for_source(spark, source_dir)
    words = reliable_checkpoint(topics.review_words(review_text.review_corpus(spark, source_dir)))
    vocabulary = topics.topic_vocabulary(words)
    if not vocabulary:
        return ws.store(spark.createDataFrame([], "topic int, word string, weight double"), "review_topics")
    model, counted = topics.fit_topics(words, vocabulary)
    path = ws.new_model_path("review_topics")
    model.save(spark, path)
    ws.store(spark.createDataFrame([(path,)], "model_path string"), "review_topic_model")
    ws.store(topics.topic_mixes(counted, model), "review_topic_mixes")
    return ws.store(topics.topic_words(words, model, vocabulary), "review_topics")
