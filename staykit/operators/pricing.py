"""A model of nightly prices."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: What is known of a listing without its price: size, place, host, reviews and
#: stay limits.
NUMBERS = (
    "accommodates", "bedrooms", "beds", "bathrooms", "latitude", "longitude", "minimum_nights", "maximum_nights",
    "availability_365", "number_of_reviews", "reviews_per_month", "review_scores_rating", "review_scores_location",
    "review_scores_cleanliness", "host_tenure_years", "host_listings_count", "host_acceptance_rate_clean",
)
CATEGORIES = ("room_type", "property_type", "neighbourhood_cleansed", "host_is_superhost", "instant_bookable", "bathrooms_text")
#: Categories share this many places by their hash, so new ones can be scored.
HASHED = 512
#: One in so many listings only tests the model.
TESTED = 5


def split_of(listing_id: str = "id", price: str = "price_clean") -> Column:
    """``test`` or ``train`` for listings with a price above 0, always the same
    for an id; NULL for others."""
    tested = F.pmod(F.xxhash64(listing_id), F.lit(TESTED)) == 0
    return F.when(F.col(price) > 0, F.when(tested, "test").otherwise("train"))


def price_features(listings: DataFrame) -> DataFrame:
    """``id``, ``split``, ``price_clean``, the logarithm of a price above 0 and
    the model's inputs under their own names; absent columns are left out, and
    unknown numbers are -1, so that trees can set them apart."""
    numbers = [
        F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(None)), F.lit(-1.0)).alias(c) for c in NUMBERS if c in listings.columns
    ]
    categories = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in CATEGORIES if c in listings.columns]
    log_price = F.when(F.col("price_clean") > 0, F.ln("price_clean")).alias("log_price")
    return listings.select("id", split_of().alias("split"), "price_clean", log_price, *numbers, *categories)


def fit_price_model(features: DataFrame, trees: int = 60, depth: int = 8, seed: int = 42) -> PipelineModel | None:
    """A random forest for the logarithm of the price, fitted on the training
    listings; None if there are none."""
    training = features.where("split = 'train'")
    if training.isEmpty():
        return None
    names = {f.name: f.dataType for f in features.schema if f.name in NUMBERS + CATEGORIES}
    hasher = FeatureHasher(
        inputCols=list(names), outputCol="inputs", numFeatures=HASHED,
        categoricalCols=[c for c, kind in names.items() if isinstance(kind, T.StringType)],
    )
    model = RandomForestRegressor(
        featuresCol="inputs", labelCol="log_price", predictionCol="log_estimate", numTrees=trees, maxDepth=depth, seed=seed
    )
    return Pipeline(stages=[hasher, model]).fit(training)


def estimated_prices(features: DataFrame, model: PipelineModel | None) -> DataFrame:
    """``id, split, price_clean, predicted_price`` for every listing. Without a
    model, when no listing has a price, every estimate is 1."""
    estimate = F.exp("log_estimate") if model else F.lit(1.0)
    scored = model.transform(features) if model else features
    return scored.select("id", "split", "price_clean", estimate.alias("predicted_price"))


def price_errors(estimates: DataFrame) -> DataFrame:
    """One row: ``test_listings``, the median absolute error of the estimates
    over them, and that of the median training price."""
    usual = estimates.where("split = 'train'").select(F.median("price_clean")).scalar()
    tested = estimates.where("split = 'test'").withColumn("usual_price", usual)
    return tested.agg(
        F.count("*").alias("test_listings"),
        F.median(F.abs(F.col("price_clean") - F.col("predicted_price"))).alias("model_error"),
        F.median(F.abs(F.col("price_clean") - F.col("usual_price"))).alias("median_price_error"),
    )
