"""Review text jobs and queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staykit.operators import review_text
from staykit.plans import inputs
from staykit.sources.raw import read_table, require_columns
from staykit.sources.store import Workspace, reliable_checkpoint


def _corpus(spark: SparkSession, source_dir: str) -> DataFrame:
    return review_text.review_corpus(read_table(spark, source_dir, "reviews"))


def review_corpus(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalised review text of at least ten characters."""
    return _corpus(spark, source_dir)


def review_sentiment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lexicon sentiment per corpus row."""
    return review_text.review_sentiment(_corpus(spark, source_dir))


def sentiment_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviews, mean score and word counts per label, with shares."""
    return review_text.sentiment_summary(review_text.review_sentiment(_corpus(spark, source_dir)))


def listing_sentiment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-listing sentiment with five master attributes."""
    scored = review_text.review_sentiment(_corpus(spark, source_dir))
    return review_text.listing_sentiment(scored, inputs.listing_master(spark, source_dir))


def neighbourhood_sentiment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unweighted means of listing sentiment per neighbourhood."""
    return review_text.neighbourhood_sentiment(listing_sentiment(spark, source_dir))


def room_type_sentiment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unweighted means of listing sentiment per room type."""
    return review_text.room_type_sentiment(listing_sentiment(spark, source_dir))


def review_vocabulary(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fifty most frequent terms of moderate document frequency."""
    return review_text.review_vocabulary(reliable_checkpoint(_corpus(spark, source_dir).select("clean_comments")))


def top_review_terms(spark: SparkSession, source_dir: str) -> DataFrame:
    """The thirty terms with the highest mean normalised TF-IDF weight."""
    return review_text.top_review_terms(reliable_checkpoint(_corpus(spark, source_dir).select("clean_comments")))


def capped_review_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """A repeatable sample of at most 100,000 corpus rows."""
    return review_text.capped_review_sample(_corpus(spark, source_dir))


TEXT_EXPORTS = (
    ("review_sentiment_summary", True),
    ("listing_sentiment", False),
    ("sentiment_by_neighbourhood", True),
    ("sentiment_by_room_type", True),
    ("top_review_terms", True),
)


def review_text_analysis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score, summarise and export the five review-text tables; one row per
    export with its row count."""
    reviews = read_table(spark, source_dir, "reviews")
    require_columns(reviews, "reviews", ["listing_id", "id", "date", "comments"])
    ws = Workspace.for_source(spark, source_dir)
    corpus = ws.store(review_text.review_corpus(reviews), "review_corpus")
    scored = ws.store(review_text.review_sentiment(corpus), "review_sentiment")
    per_listing = ws.store(review_text.listing_sentiment(scored, inputs.listing_master(spark, source_dir)), "listing_sentiment")
    tables = {
        "review_sentiment_summary": review_text.sentiment_summary(scored),
        "listing_sentiment": per_listing,
        "sentiment_by_neighbourhood": review_text.neighbourhood_sentiment(per_listing),
        "sentiment_by_room_type": review_text.room_type_sentiment(per_listing),
        "top_review_terms": review_text.top_review_terms(corpus),
    }
    counts = [(name, ws.export_csv(tables[name], name, single_file=small)) for name, small in TEXT_EXPORTS]
    return spark.createDataFrame(counts, "output_name string, row_count bigint")


# Reference SQL (DuckDB) over the raw views.

_POSITIVE_SQL = ", ".join(f"'{w}'" for w in review_text.POSITIVE_WORDS)
_NEGATIVE_SQL = ", ".join(f"'{w}'" for w in review_text.NEGATIVE_WORDS)

REVIEW_CORPUS_REFERENCE_SQL = r"""
SELECT listing_id, review_id, clean_comments FROM (
  SELECT listing_id, id AS review_id,
         trim(regexp_replace(regexp_replace(lower(coalesce(comments, '')), '<[^>\n]*>', ' ', 'g'), '[^a-z]+', ' ', 'g')) AS clean_comments
  FROM reviews
) WHERE length(clean_comments) >= 10"""

REVIEW_SENTIMENT_REFERENCE_SQL = f"""
WITH corpus AS ({REVIEW_CORPUS_REFERENCE_SQL}),
counted AS (
  SELECT listing_id, review_id,
         CAST(len(list_intersect(list_distinct(string_split(clean_comments, ' ')), [{_POSITIVE_SQL}])) AS INTEGER) AS positive_word_count,
         CAST(len(list_intersect(list_distinct(string_split(clean_comments, ' ')), [{_NEGATIVE_SQL}])) AS INTEGER) AS negative_word_count
  FROM corpus
)
SELECT listing_id, review_id, positive_word_count, negative_word_count,
       CAST(positive_word_count - negative_word_count AS INTEGER) AS sentiment_score,
       CASE WHEN positive_word_count > negative_word_count THEN 'positive'
            WHEN positive_word_count < negative_word_count THEN 'negative' ELSE 'neutral' END AS sentiment_label
FROM counted"""

SENTIMENT_SUMMARY_REFERENCE_SQL = f"""
WITH scored AS ({REVIEW_SENTIMENT_REFERENCE_SQL})
SELECT sentiment_label, review_count, average_sentiment_score, average_positive_word_count,
       average_negative_word_count, review_count / sum(review_count) OVER () AS review_share
FROM (
  SELECT sentiment_label, CAST(count(review_id) AS BIGINT) AS review_count,
         avg(sentiment_score) AS average_sentiment_score, avg(positive_word_count) AS average_positive_word_count,
         avg(negative_word_count) AS average_negative_word_count
  FROM scored GROUP BY sentiment_label
) ORDER BY review_count DESC, sentiment_label"""


def _listing_sentiment_sql() -> str:
    from staykit.plans.inputs import MASTER_SQL_CTES

    return MASTER_SQL_CTES + f""",
scored AS ({REVIEW_SENTIMENT_REFERENCE_SQL}),
per AS (
  SELECT listing_id, CAST(count(review_id) AS BIGINT) AS review_count, avg(sentiment_score) AS average_sentiment_score,
         CAST(count_if(sentiment_label = 'positive') AS BIGINT) AS positive_reviews,
         CAST(count_if(sentiment_label = 'negative') AS BIGINT) AS negative_reviews,
         CAST(count_if(sentiment_label = 'neutral') AS BIGINT) AS neutral_reviews
  FROM scored GROUP BY listing_id
),
listing_figures AS (
  SELECT p.*, CAST(p.positive_reviews AS DOUBLE) / p.review_count AS positive_review_share,
         CAST(p.negative_reviews AS DOUBLE) / p.review_count AS negative_review_share,
         m.neighbourhood_cleansed, m.room_type, m.review_scores_rating, m.availability_365, m.occupancy_rate_estimate
  FROM per p LEFT JOIN listing_master m ON p.listing_id = m.id
)"""


LISTING_SENTIMENT_REFERENCE_SQL = _listing_sentiment_sql() + " SELECT * FROM listing_figures"


def _by(key: str) -> str:
    return _listing_sentiment_sql() + f"""
SELECT {key}, CAST(count(*) AS BIGINT) AS listing_count, CAST(sum(review_count) AS BIGINT) AS total_reviews,
       avg(average_sentiment_score) AS average_sentiment_score,
       avg(positive_review_share) AS average_positive_review_share,
       avg(negative_review_share) AS average_negative_review_share
FROM listing_figures WHERE {key} IS NOT NULL GROUP BY {key} ORDER BY total_reviews DESC, {key}"""


NEIGHBOURHOOD_SENTIMENT_REFERENCE_SQL = _by("neighbourhood_cleansed")
ROOM_TYPE_SENTIMENT_REFERENCE_SQL = _by("room_type")
