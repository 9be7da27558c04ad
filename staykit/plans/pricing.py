"""Price estimates and the figures behind them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staykit.operators import pricing
from staykit.plans import inputs
from staykit.sources.store import Workspace, reliable_checkpoint


def price_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate a nightly price for every listing, priced or not.

    Stores the estimates as ``listing_price_estimates`` and the test error beside
    that of the median price as ``price_model_errors``, replacing those of an
    earlier run. Its ``model_path`` names the stored model, which
    ``PipelineModel.load`` reads back to score ``pricing.price_features`` of new
    listings; NULL if no listing had a price."""
    ws = Workspace.for_source(spark, source_dir)
    features = reliable_checkpoint(pricing.price_features(inputs.clean_listings(spark, source_dir)))
    model = pricing.fit_price_model(features)
    path = ws.new_model_path("price_model") if model else None
    if model:
        model.save(path)
    estimates = ws.store(pricing.estimated_prices(features, model), "listing_price_estimates")
    ws.store(pricing.price_errors(estimates).withColumn("model_path", F.lit(path).cast("string")), "price_model_errors")
    return estimates
