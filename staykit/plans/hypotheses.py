"""The hypothesis tests over the master and the cleaned calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staykit.operators import hypotheses
from staykit.plans import inputs
from staykit.sources.store import Workspace


def room_type_availability_test(spark: SparkSession, source_dir: str) -> DataFrame:
    """H1: entire homes against private rooms on annual availability."""
    return hypotheses.room_type_availability_test(spark, inputs.listing_master(spark, source_dir))


def superhost_rating_test(spark: SparkSession, source_dir: str) -> DataFrame:
    """H2: superhost listings against other listings on rating."""
    return hypotheses.superhost_rating_test(spark, inputs.listing_master(spark, source_dir))


def neighbourhood_availability_test(spark: SparkSession, source_dir: str) -> DataFrame:
    """H3: annual availability across neighbourhoods."""
    return hypotheses.neighbourhood_availability_test(spark, inputs.listing_master(spark, source_dir))


def weekend_availability_test(spark: SparkSession, source_dir: str) -> DataFrame:
    """H4: weekend against weekday nights on the open flag."""
    return hypotheses.weekend_availability_test(spark, inputs.clean_calendar(spark, source_dir))


def hypothesis_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    """All four tests, stored as ``statistical_tests_summary``."""
    ws = Workspace.for_source(spark, source_dir)
    master = inputs.listing_master(spark, source_dir)
    summary = hypotheses.hypothesis_summary(spark, master, inputs.clean_calendar(spark, source_dir))
    return ws.store(summary, "statistical_tests_summary").orderBy("hypothesis")
