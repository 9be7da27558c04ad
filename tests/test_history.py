"""Listing history over three small snapshots."""

from __future__ import annotations

from datetime import date

from staykit.operators.history import merge_snapshot, stored_changes

JANUARY, FEBRUARY, MARCH = date(2026, 1, 14), date(2026, 2, 14), date(2026, 3, 14)
SCHEMA = "id bigint, host_id bigint, room_type string, price_clean double, minimum_nights bigint, availability_365 bigint, name string"


def snapshot(spark, prices):
    return spark.createDataFrame([(i, 1, "Private room", p, 2, None, "x") for i, p in prices.items()], SCHEMA)


def test_history_of_kept_changed_removed_and_returning_listings(spark, tmp_path):
    root = str(tmp_path / "history")
    merge_snapshot(spark, root, snapshot(spark, {1: 10.0, 2: 20.0, 3: None}), JANUARY)
    merge_snapshot(spark, root, snapshot(spark, {1: 10.0, 3: None}), FEBRUARY)
    last = snapshot(spark, {1: 11.0, 2: 20.0, 3: None, 4: 40.0})

    def stored():
        rows = merge_snapshot(spark, root, last, MARCH).collect()
        assert all(r["is_current"] == (r["valid_to"] is None) for r in rows)
        return sorted((r["id"], r["price_clean"], r["valid_from"], r["valid_to"]) for r in rows)

    expected = [
        (1, 10.0, JANUARY, MARCH), (1, 11.0, MARCH, None), (2, 20.0, JANUARY, FEBRUARY), (2, 20.0, MARCH, None),
        (3, None, JANUARY, None), (4, 40.0, MARCH, None),
    ]
    assert stored() == expected
    assert stored() == expected
    changes = stored_changes(spark, root).collect()
    assert {tuple(r) for r in changes} == {(JANUARY, 3, 0, 0), (FEBRUARY, 0, 0, 1), (MARCH, 2, 1, 0)}
