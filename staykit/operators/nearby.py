"""Comparable listings nearby."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staykit.functions.numbers import parse_currency, strip_outer
from staykit.operators.cleaning import filter_valid_coordinates
from staykit.sources.store import reliable_checkpoint

EARTH_METRES = 6_371_000.0
#: Listings of one kind in a cell that are compared with their neighbours in one task.
CELL_PART = 20_000
#: Listings close together that are held against their neighbours at once.
TOGETHER = 32


def nearby_prices(asked: np.ndarray, own: np.ndarray, places: np.ndarray, prices: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """For each place in ``asked``, how many others of ``places`` lie within
    ``reach`` and the median of their ``prices``, which ascend, missing ones
    last. ``own`` says which of ``places`` each asked one is.

    ``asked`` is halved until few are left, close together. What all of a half
    reach, or none does, is settled for all of them at once, so only places
    about ``reach`` away are measured one by one."""
    count, median = np.zeros(len(asked), dtype=np.int64), np.full(len(asked), np.nan)
    priced = int(np.count_nonzero(~np.isnan(prices)))
    price_at = np.append(prices[:priced], np.nan)

    def settle(some: np.ndarray, inside: list[np.ndarray], open_: np.ndarray) -> None:
        low, high = asked[some].min(axis=0), asked[some].max(axis=0)
        spread = np.sqrt(((high - low) ** 2).sum()) / 2 + 1e-9 * reach
        away = np.sqrt(((places[open_] - (low + high) / 2) ** 2).sum(axis=1))
        inside = [*inside, open_[away <= reach - spread]]
        open_ = open_[(away > reach - spread) & (away <= reach + spread)]
        if len(some) > TOGETHER:
            halves = np.argpartition(asked[some, np.argmax(high - low)], len(some) // 2)
            settle(some[halves[: len(some) // 2]], inside, open_)
            settle(some[halves[len(some) // 2 :]], inside, open_)
            return
        sure = np.sort(np.concatenate(inside), kind="stable")
        near = sum((asked[some, axis, None] - places[open_, axis]) ** 2 for axis in range(3)) <= reach**2
        count[some] = len(sure) + near.sum(axis=1) - 1

        sure, n_open = np.append(sure[: np.searchsorted(sure, priced)], priced), np.searchsorted(open_, priced)
        open_ = np.append(open_[:n_open], priced)
        passed = np.concatenate((np.zeros((len(some), 1), dtype=np.int64), near[:, :n_open].cumsum(axis=1)), axis=1)
        up_to = np.searchsorted(sure, open_[:-1]) + passed[:, 1:]
        row, mine = np.arange(len(some)), own[some]
        has_price = mine < priced
        before = np.searchsorted(sure[:-1], mine) + passed[row, np.searchsorted(open_[:-1], mine)]
        others = len(sure) - 1 + passed[:, -1] - has_price

        def price_of_rank(rank: np.ndarray) -> np.ndarray:
            """Price by its place among those nearby, the own one left out."""
            rank = rank + (has_price & (rank >= before))
            at = (up_to <= rank[:, None]).sum(axis=1)
            return price_at[np.minimum(sure[rank - passed[row, at]], open_[at])]

        median[some] = 0.5 * price_of_rank((others - 1) // 2) + 0.5 * price_of_rank(others // 2)

    if len(asked):
        settle(np.arange(len(asked)), [], np.arange(len(places)))
    return count, median


def nearby_comparables(listings: DataFrame, metres: float = 500.0) -> DataFrame:
    """For every raw listing with valid coordinates: ``id``, the number of
    other listings of its room type at most ``metres`` away, their median price,
    and its own price over that.

    The earth is cut into cubes a little over twice as wide as the distance,
    which treats all latitudes alike. A cube's listings are compared in one task
    with all that may be near them; many listings in a cube take several tasks."""
    price = parse_currency("price")
    rows = reliable_checkpoint(filter_valid_coordinates(listings).select(
        "id", F.lower(strip_outer(F.col("room_type"))).alias("kind"), F.when(price > 0, price).alias("price"),
        F.radians("latitude").alias("lat"), F.radians("longitude").alias("lon"),
    ))
    # Distance through the earth, whose radius is 1 here.
    reach = 2 * math.sin(min(metres / EARTH_METRES, math.pi) / 2)
    place = {"x": F.cos("lat") * F.cos("lon"), "y": F.cos("lat") * F.sin("lon"), "z": F.sin("lat")}
    located = rows.where("kind IS NOT NULL AND id IS NOT NULL").select("id", "kind", "price", *[p.alias(axis) for axis, p in place.items()])

    def cube(axis: str, shift: float = 0.0) -> Column:
        return F.floor((F.col(axis) + shift * reach) / (2.1 * reach))

    cell = ["kind", "cube_x", "cube_y", "cube_z"]
    asked = located.select("*", *[cube(axis).alias(f"cube_{axis}") for axis in "xyz"])
    sizes = asked.groupBy(*cell).agg(F.ceil(F.count("*") / CELL_PART).alias("parts"))
    asked = asked.join(sizes, cell).withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")))
    around = located
    for axis in "xyz":
        around = around.withColumn(f"cube_{axis}", F.explode(F.array_distinct(F.array(cube(axis, -1.01), cube(axis, 1.01)))))
    around = around.join(sizes, cell).withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))

    key, needed = [*cell, "part"], ["id", "x", "y", "z"]

    def compare(asked: pd.DataFrame, around: pd.DataFrame) -> pd.DataFrame:
        around = around.set_axis(key + needed + ["price"], axis=1).sort_values("price", na_position="last")
        own = pd.Index(around["id"]).get_indexer(asked["id"])
        count, median = nearby_prices(
            asked[["x", "y", "z"]].to_numpy(), own, around[["x", "y", "z"]].to_numpy(), around["price"].to_numpy(dtype=float), reach
        )
        return pd.DataFrame({"id": asked["id"], "comparable_count": count, "median_price": median})

    # Both sides come from one table: the columns of the second get names of their own.
    named = around.select(*[F.col(c).alias(f"near_{c}") for c in [*key, *needed, "price"]])
    found = asked.select(*key, *needed).groupBy(*key).cogroup(named.groupBy(*[f"near_{c}" for c in key])).applyInPandas(
        compare, "id bigint, comparable_count bigint, median_price double"
    )
    found = found.withColumn("median_price", F.nanvl("median_price", F.lit(None).cast("double")))
    return rows.join(found, "id", "left").select(
        "id", F.coalesce("comparable_count", F.lit(0)).cast("long").alias("comparable_count"), "median_price",
        (F.col("price") / F.col("median_price")).alias("price_ratio"),
    )
