"""Ingest, cleaning, warehouse and refresh jobs: reports, replacement on
rerun, and resume after a failed stage."""

from __future__ import annotations

from staykit.operators import enrichment
from staykit.plans import jobs
from staykit.sources.raw import read_table
from staykit.sources.store import Workspace


def test_ingest_report_and_rerun(spark, sf0001):
    first = {r["dataset"]: r for r in jobs.raw_ingest(spark, sf0001).collect()}
    again = {r["dataset"]: r for r in jobs.raw_ingest(spark, sf0001).collect()}
    assert first == again
    assert first["listings"]["column_count"] == 79 and first["calendar"]["column_count"] == 7
    assert all(r["missing_required"] == [] for r in first.values())
    assert first["calendar"]["row_count"] == read_table(spark, sf0001, "calendar").count()


def test_clean_stage_keeps_calendar_and_reviews_whole(spark, sf0001):
    out = {r["dataset"]: r for r in jobs.clean_stage(spark, sf0001).collect()}
    for name in ("calendar", "reviews", "neighbourhoods"):
        assert out[name]["rows_in"] == out[name]["rows_out"]
    assert out["listings"]["rows_out"] <= out["listings"]["rows_in"]


def test_warehouse_build_counts(spark, sf0001):
    out = {r["table_name"]: r["row_count"] for r in jobs.warehouse_build(spark, sf0001).collect()}
    assert len(out) == 10
    assert out["fact_listing"] == out["listing_master"]
    assert out["fact_calendar_daily"] == out["clean_calendar"] == read_table(spark, sf0001, "calendar").count()


def test_refresh_stops_at_failure_and_resumes(spark, sf0001):
    calls: list[str] = []

    def make(name, fail=False):
        def run():
            calls.append(name)
            if fail:
                raise RuntimeError("made-up failure for the test")
        return run

    lost: set[str] = set()

    def there(_, stage):
        return stage not in lost

    failing = {s: make(s, fail=(s == "warehouse_build")) for s in jobs.STAGES}
    first = {r["stage"]: r["status"] for r in jobs.refresh(spark, sf0001, stages=failing, complete=there).collect()}
    assert first["listing_master_build"] == "succeeded"
    assert first["warehouse_build"] == "failed"
    assert first["market_headlines"] == "not run"
    calls.clear()
    working = {s: make(s) for s in jobs.STAGES}
    second = {r["stage"]: r["status"] for r in jobs.refresh(spark, sf0001, stages=working, complete=there).collect()}
    assert calls[0] == "warehouse_build" and "raw_ingest" not in calls
    assert set(second.values()) == {"succeeded"}
    jobs.refresh(spark, sf0001, stages=failing, complete=there).collect()
    calls.clear()
    lost.add("clean_stage")
    jobs.refresh(spark, sf0001, stages=working, complete=there).collect()
    assert calls[0] == "clean_stage"


def test_outputs_are_replaced_without_deleting_and_missed_when_gone(spark, tmp_path):
    ws = Workspace(spark, str(tmp_path))
    assert not jobs.outputs_complete(ws, "market_headlines") and jobs.outputs_complete(ws, "eda_run")
    first = ws.store(spark.range(3), "market_headlines")
    assert ws.store(first.where("id > 0"), "market_headlines").count() == 2
    (tmp_path / "tables" / "market_headlines" / "run=2").mkdir()  # a write that never ended
    assert ws.load("market_headlines").count() == 2 and first.count() == 3
    assert ws.store(spark.range(1), "market_headlines").count() == ws.load("market_headlines").count() == 1
    assert jobs.outputs_complete(ws, "market_headlines")
    assert ws.export_csv(spark.range(4), "totals") == 4 and ws.exported("totals") and not ws.exported("others")
    assert spark.read.option("header", True).csv(f"{ws.export_path('totals')}/run=0").count() == 4


def test_warehouse_master_reads_the_stored_clean_tables(spark, sf0001, monkeypatch):
    read, build = [], enrichment.listing_master

    def watched(listings, calendar, reviews, materialize=False):
        read.extend(calendar.inputFiles() + reviews.inputFiles())
        return build(listings, calendar, reviews, materialize)

    monkeypatch.setattr(enrichment, "listing_master", watched)
    jobs.warehouse_build(spark, sf0001)
    stored = Workspace.for_source(spark, sf0001).root
    assert read and all(f"{stored}/tables/wh_clean_" in path for path in read)
