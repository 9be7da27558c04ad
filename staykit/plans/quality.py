"""Rule tests of a raw delivery, with a quarantine of failing rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staykit.operators import rules
from staykit.plans import inputs
from staykit.sources.store import Workspace


def data_quality_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test every row of the delivery against the rules for its table, store
    the failing ones as ``quarantine_<table>`` (replacing those of an earlier
    run) and count them by rule. The raw tables stay as they are."""
    ws = Workspace.for_source(spark, source_dir)
    raw = {name: inputs.raw(spark, source_dir, name) for name in ("listings", "calendar", "reviews", "neighbourhoods")}
    failing = {
        "listings": rules.failing_listings(raw["listings"], raw["neighbourhoods"]),
        "calendar": rules.failing_nights(raw["calendar"], raw["listings"]),
        "reviews": rules.failing_reviews(raw["reviews"], raw["listings"]),
    }
    report = []
    for dataset, names in rules.RULES.items():
        stored = ws.store(failing[dataset], f"quarantine_{dataset}")
        failed = {r["test_name"]: r["count"] for r in stored.groupBy("test_name").count().collect()}
        checked = raw[dataset].count()
        report += [(name, dataset, checked, failed.get(name, 0)) for name in names]
    return spark.createDataFrame(report, "test_name string, dataset string, rows_checked bigint, rows_failed bigint")
