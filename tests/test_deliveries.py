"""New deliveries, CSV sources, named warehouse tables and plan scopes."""

from __future__ import annotations

import os
import shutil

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from staykit.operators.ranktests import kruskal_wallis, mann_whitney
from staykit.plans import hypotheses, jobs, market
from staykit.sources.raw import MissingColumnsError, read_csv, require_columns
from staykit.streaming import summaries


@pytest.fixture
def delivery(sf0001, tmp_path):
    """A writable copy of the small raw tables."""
    for name in ("listings", "calendar", "reviews", "neighbourhoods"):
        shutil.copy(os.path.join(sf0001, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    return str(tmp_path)


def test_streams_read_csv(spark, delivery, tmp_path):
    expected = {tuple(r) for r in summaries.review_stream_listing_summary(spark, delivery).collect()}
    source = tmp_path / "csv"
    source.mkdir()
    reviews = spark.read.parquet(f"{delivery}/reviews.parquet").toPandas()
    reviews.to_csv(source / "reviews.csv.gz", index=False)
    assert {tuple(r) for r in summaries.review_stream_listing_summary(spark, str(source)).collect()} == expected
    with pytest.raises(FileNotFoundError):
        summaries.stream_table(spark, str(source), "calendar")
    some = read_csv(spark, str(source / "reviews.csv.gz"), limit=3)
    assert some.count() == 3
    with pytest.raises(MissingColumnsError):
        require_columns(some.drop("date"), "reviews", ["id", "date"])


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_rank_tests_with_many_distinct_values(spark, adaptive):
    rng = np.random.default_rng(11)
    values, sides = rng.normal(size=120_000).round(6), rng.integers(1, 3, size=120_000)
    table = spark.createDataFrame(
        [(i, float(v), int(s)) for i, (v, s) in enumerate(zip(values, sides))], "id bigint, v double, s int"
    )
    rows = table.repartition(6)
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    ranks = (np.cumsum(counts) - (counts - 1) / 2)[inverse]
    n1, n2 = (sides == 1).sum(), (sides == 2).sum()
    u = ranks[sides == 1].sum() - n1 * (n1 + 1) / 2
    n = n1 + n2
    h = 12 / (n * (n + 1)) * sum(ranks[sides == s].sum() ** 2 / (sides == s).sum() for s in (1, 2)) - 3 * (n + 1)
    h /= 1 - (counts.astype(float) ** 3 - counts).sum() / (float(n) ** 3 - n)
    spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    try:
        assert mann_whitney(rows, "v", "s").statistic == pytest.approx(u, abs=0.51)
        assert kruskal_wallis(rows, "v", "s", 30).statistic == pytest.approx(h, abs=1e-3)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


@pytest.mark.parametrize("query", [market.room_type_supply, market.superhost_scores, market.host_concentration, market.dim_host])
def test_listing_questions_read_no_calendar(spark, sf0001, query):
    plan = query(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "listings.parquet" in plan and "calendar.parquet" not in plan


def test_sql_over_named_warehouse_tables(spark, sf0001):
    jobs.warehouse_build(spark, sf0001)
    assert spark.table("fact_listing").count() == spark.table("listing_master").count()
    report = jobs.run_sql(spark, sf0001, [
        "SELECT room_type, count(*) AS n FROM fact_listing GROUP BY room_type",
        "SELECT count(*) AS nights FROM fact_calendar_daily",
    ]).collect()
    assert [r["output_name"] for r in report] == ["query_01_output", "query_02_output"]
    assert report[1]["row_count"] == 1
    assert jobs.sql_analysis_run(spark, sf0001).count() == 7


def test_sql_results_go_to_the_given_folder(spark, sf0001, tmp_path):
    statements = ["SELECT id, name FROM listing_master", "SELECT 1 AS one, NULL AS none"]
    report = jobs.run_sql(spark, sf0001, statements, str(tmp_path)).collect()
    exported = spark.read.csv(str(tmp_path / "query_01_output"), header=True, multiLine=True, escape='"')
    assert exported.columns == ["id", "name"] and exported.count() == report[0]["row_count"] > 0
    with pytest.raises(AnalysisException):
        jobs.run_sql(spark, sf0001, statements[1:] * 2, str(tmp_path))


def test_rank_tests_by_name(spark, sf0001):
    for test in (hypotheses.room_type_availability_test, hypotheses.weekend_availability_test):
        row = test(spark, sf0001).first()
        assert row["sample_size_group_1"] > 0 and 0 <= row["p_value"] <= 1
    assert hypotheses.neighbourhood_availability_test(spark, sf0001).first()["status"] == "Skipped"


def test_refresh_runs_all_its_stages(spark, delivery):
    stages = jobs.full_refresh_run(spark, delivery).collect()
    assert [r["status"] for r in stages] == ["succeeded"] * len(jobs.STAGES)
