"""Fingerprints of a fraction of all shingle hashes against exact shares, on
texts made up for the test."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from staykit.llm import fingerprints


def shingles(text: str) -> set[tuple[str, ...]]:
    words = text.split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}


@pytest.mark.parametrize("fraction,most_off", [(0.125, 0.09), (0.5, 0.04), (1.0, 1e-12)])
def test_shares_in_far_longer_texts_are_close_to_exact_ones(spark, fraction, most_off):
    rng, rows = random.Random(6), []
    for i in range(60):
        short = [f"w{rng.randrange(5000)}" for _ in range(400)]
        common = short[: rng.randrange(401)]
        long = [f"v{rng.randrange(5000)}" for _ in range(rng.randrange(500, 8000))]
        at = rng.randrange(len(long))
        rows.append((i, " ".join(short), " ".join(long[:at] + common + long[at:])))
    df = spark.createDataFrame(rows, "id int, short string, long string")
    for column in ("short", "long"):
        df = fingerprints.with_sketch(df, column, f"{column}_sketch", fraction)
    found = df.select("id", fingerprints.likeness("short_sketch", "long_sketch").alias("share")).collect()
    exact = {i: len(shingles(a) & shingles(b)) / len(shingles(a)) for i, a, b in rows}
    assert sum(abs(r["share"] - exact[r["id"]]) for r in found) / len(rows) <= most_off


def test_sketches_merge_and_shrink_with_the_fraction(spark):
    rng = random.Random(7)
    text = [" ".join(f"w{rng.randrange(900)}" for _ in range(2000)) for _ in range(2)]
    df = spark.createDataFrame([tuple(text)], "a string, b string")
    for fraction, name in ((0.125, "eighth"), (0.5, "half"), (1.0, "whole")):
        df = fingerprints.with_sketch(df, "a", name, fraction)
    df = fingerprints.with_sketch(df, "b", "other").withColumn("both", fingerprints.merged("half", "other"))
    row = df.select("*", F.size("whole").alias("n"), fingerprints.likeness("half", "both").alias("within")).first()
    assert row["n"] == len(shingles(text[0])) and set(row["eighth"]) < set(row["half"]) < set(row["whole"])
    assert 0.45 < len(row["half"]) / row["n"] < 0.6 and row["within"] == 1
    assert set(row["both"]) == set(row["half"]) | set(row["other"])
