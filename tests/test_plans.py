"""Plan shape of the core queries: native expressions only, pruned and
filtered scans, no unpartitioned windows over rows."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

import pytest

from staykit.plans import exploration, market, master, review_text


def plan_text(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("query", [
    market.room_type_supply, market.weekend_availability, market.host_concentration,
    master.calendar_summary, exploration.monthly_availability, review_text.sentiment_summary,
])
def test_no_python_evaluation(spark, sf001, query):
    text = plan_text(query(spark, sf001))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "FlatMapGroupsInPandas" not in text


def test_scans_are_pruned_and_filtered(spark, sf001):
    text = plan_text(market.top_neighbourhood_occupancy(spark, sf001))
    assert "PushedFilters: [IsNotNull(latitude)" in text
    listing_scan = [line for line in text.splitlines() if line.startswith("ReadSchema: struct<id:bigint")]
    assert listing_scan and all("description" not in line for line in listing_scan)


def test_calendar_is_aggregated_before_the_join(spark, sf001):
    text = plan_text(market.room_type_supply(spark, sf001))
    assert "partial_count" in text
