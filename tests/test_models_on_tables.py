"""Segmentation and hypothesis tests on the sf0.01 tables: the stated
laws, checked against NumPy on the same rows."""

from __future__ import annotations

import numpy as np
import pytest
from staykit.plans import hypotheses, inputs
from test_ranktests import brute_mw


def test_superhost_test_matches_brute_force(spark, sf001):
    master = inputs.listing_master(spark, sf001).toPandas()
    flag = master.host_is_superhost.str.strip().str.lower()
    rated = master[master.review_scores_rating.notna()]
    a = rated[flag[rated.index].isin(["t", "true", "1", "yes"])].review_scores_rating.to_numpy()
    b = rated[flag[rated.index].isin(["f", "false", "0", "no"])].review_scores_rating.to_numpy()
    u, p, e = brute_mw(a, b)
    row = hypotheses.superhost_rating_test(spark, sf001).first()
    assert (row["sample_size_group_1"], row["sample_size_group_2"]) == (len(a), len(b))
    assert row["test_statistic"] == pytest.approx(u, abs=1e-4)
    assert row["p_value"] == pytest.approx(p, abs=2e-6)
    assert row["effect_size"] == pytest.approx(e, abs=1e-4)


def test_summary_has_four_rows_in_order(spark, sf001):
    got = hypotheses.hypothesis_tests(spark, sf001).collect()
    assert [r["hypothesis"][:3] for r in got] == ["H1:", "H2:", "H3:", "H4:"]
    assert all(r["status"] in ("Completed", "Skipped") for r in got)
