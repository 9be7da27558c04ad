"""Groups of listings by density, and the listings that belong to none."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staykit.operators.components import components
from staykit.sources.store import reliable_checkpoint

#: Rows of a grid square that are held against others in one task.
SQUARE_PART = 2_000
SQUARE = ("kind", "x", "y", "z")
#: Grids of small cells, each moved by other parts of a cell. Points near each
#: other share a cell in one of them the more often the more grids there are.
GRIDS = 7
#: Rows whose distances to a part are computed at once.
ROWS_AT_ONCE = 64


def around(rows: DataFrame) -> DataFrame:
    """Every row once for its own square and for each one next to it."""
    for axis in "xyz":
        rows = rows.withColumn(axis, F.explode(F.array(*[F.col(axis) + step for step in (-1, 0, 1)])))
    return rows


def near_pairs(asked: DataFrame, others: DataFrame, key: str, radius: float, most: int | None = None) -> DataFrame:
    """Distinct ``a, b``: the ``key`` of a row of ``asked`` and that of one of
    ``others`` within ``radius``. With ``most``, a row that has more than so
    many others near it is only sure to get so many. Crowded squares are split
    over tasks."""

    def compare(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        found = [np.empty((0, 2), dtype=np.int64)]
        if len(a) and len(b):
            keys_a, keys_b = a[key].to_numpy(), b[key].to_numpy()
            p, q = np.stack(a["features"]), np.stack(b["features"])
            for at in range(0, len(p), ROWS_AT_ONCE):
                rows = p[at : at + ROWS_AT_ONCE]
                squares = np.zeros((len(rows), len(q)))
                for x, y in zip(rows.T, q.T):
                    squares += (x[:, None] - y) ** 2
                near = np.sqrt(squares) <= radius
                if most is not None:
                    near &= near.cumsum(axis=1) <= most
                i, j = np.nonzero(near)
                found.append(np.unique(np.stack([keys_a[at + i], keys_b[j]], axis=1), axis=0))
        return pd.DataFrame(np.concatenate(found), columns=["a", "b"])

    def parts(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy(*SQUARE).agg(F.ceil(F.count("*") / SQUARE_PART).alias(name))

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        """Rows in one of their ``own`` parts, once for each ``other`` part."""
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1))
        placed = rows.select(*SQUARE, key, "features").join(sizes, [*SQUARE])
        rows = placed.withColumn(own, F.pmod(F.xxhash64("features"), F.col(own))).withColumn(other, every)
        return rows.toDF(*rows.columns)  # new columns, since both sides may come from the same rows

    copies = around(asked)
    sizes = reliable_checkpoint(parts(copies, "part_a").join(parts(others, "part_b"), [*SQUARE]))
    left, right = dealt(copies, "part_a", "part_b"), dealt(others, "part_b", "part_a")
    block = [*SQUARE, "part_a", "part_b"]
    return left.groupBy(*block).cogroup(right.groupBy(*block)).applyInPandas(compare, "a bigint, b bigint").distinct()


def cells(side: float, grids: int = GRIDS) -> Column:
    """A point's cell in each grid: the grid's number and the cell's place."""
    def cell(grid: int) -> Column:
        moved = F.transform("features", lambda x, i: F.floor(x / side + F.lit(grid) * (i + 1) % GRIDS / GRIDS))
        return F.concat(F.array(F.lit(grid).cast("long")), moved)

    return F.array(*[cell(grid) for grid in range(grids)])


def where_groups_meet(cores: DataFrame) -> DataFrame:
    """``cores`` in squares that have several groups in or next to them."""
    groups = around(cores.select(*SQUARE, "group_id").distinct()).groupBy(*SQUARE)
    mixed = groups.agg(F.min("group_id").alias("least"), F.max("group_id").alias("most")).where("least < most")
    return cores.join(mixed.select(*SQUARE), [*SQUARE], "left_semi")


def grouped_cores(cores: DataFrame, radius: float, side: float) -> DataFrame:
    """``cores`` with ``group_id``. Core listings of one cell are near each
    other, so groups first form through the cells of all grids. Distances are
    computed only where different groups still meet, and not within the
    largest group of a kind."""
    first = cores.withColumn("cell", cells(side, 1)[0])
    named = first.groupBy("kind", "cell").agg(F.min("spot").alias("cell_id"))
    cores = reliable_checkpoint(first.join(named, ["kind", "cell"]).drop("cell"))

    def with_groups(links: DataFrame) -> DataFrame:
        found = components(links).toDF("cell_id", "group_id")
        return cores.join(found, "cell_id", "left").withColumn("group_id", F.coalesce("group_id", "cell_id"))

    placed = cores.select("kind", "cell_id", F.explode(cells(side)).alias("cell")).distinct()
    least = placed.groupBy("kind", "cell").agg(F.min("cell_id").alias("least"))
    links = placed.join(least, ["kind", "cell"]).select(F.col("cell_id").alias("a"), F.col("least").alias("b"))
    grouped = reliable_checkpoint(with_groups(links.where("a != b").distinct()))

    sizes = grouped.groupBy("kind", "group_id").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("kind").agg(F.max_by("group_id", F.struct("n", "group_id")).alias("group_id"))
    meeting = reliable_checkpoint(where_groups_meet(grouped))
    smaller = meeting.join(largest, ["kind", "group_id"], "left_anti")
    more = near_pairs(smaller, meeting, "group_id", radius).where("a != b")
    known = grouped.select("cell_id", "group_id").distinct()
    return with_groups(more.unionAll(known.toDF("a", "b")))


def density_groups(points: DataFrame, radius: float = 1.0, least: int = 5) -> DataFrame:
    """``id, role, group_id`` for points (unique ``id``, ``kind``, ``features``,
    an array of doubles). Points of different kinds count as far apart.

    A point is ``core`` if at least ``least`` points, itself included, lie
    within ``radius``. Core points within reach of each other share a group,
    named by its smallest core id. Others are ``border`` if they reach a core
    point, and take the smallest group they reach; the rest are ``outlier``.

    Equal points are one row with a count. Space is cut into cells so small
    that all points of a cell are near each other: points of a cell with enough
    of them are core without a distance, and a crowd costs links between cells,
    not points. Only points in sparse places are held against others."""
    dims = points.select(F.max(F.size("features"))).first()[0] or 1
    side = 0.999 * radius / math.sqrt(dims)
    axes = [F.floor(F.coalesce(F.get("features", F.lit(i)), F.lit(0.0)) / radius).alias(axis) for i, axis in enumerate("xyz")]
    spots = points.groupBy("kind", "features").agg(F.count("*").alias("n"), F.min("id").alias("spot"))
    spots = reliable_checkpoint(spots.select("*", *axes))

    placed = spots.select("kind", "spot", "n", F.explode(cells(side)).alias("cell"))
    crowded = placed.groupBy("kind", "cell").agg(F.sum("n").alias("near")).where(F.col("near") >= least)
    in_crowds = reliable_checkpoint(placed.join(crowded, ["kind", "cell"], "left_semi").select("spot").distinct())

    # Who isn't core has fewer than ``least`` near it, so all of them are listed.
    near = reliable_checkpoint(near_pairs(spots.join(in_crowds, "spot", "left_anti"), spots, "spot", radius, least))
    counted = near.join(spots.select(F.col("spot").alias("b"), "n"), "b").groupBy(F.col("a").alias("spot")).agg(F.sum("n").alias("near"))
    core_spots = in_crowds.unionAll(counted.where(F.col("near") >= least).select("spot"))
    cores = reliable_checkpoint(grouped_cores(spots.join(core_spots, "spot", "left_semi"), radius, side)).select("spot", "group_id")
    reached = near.join(cores.toDF("b", "group_id"), "b").groupBy(F.col("a").alias("spot")).agg(F.min("group_id").alias("group_id"))
    border = reached.join(cores, "spot", "left_anti")
    found = cores.select("spot", F.lit("core").alias("role"), "group_id").unionAll(border.select("spot", F.lit("border"), "group_id"))
    named = spots.select("kind", "features", "spot").join(found, "spot", "left")
    return points.join(named, ["kind", "features"]).select("id", F.coalesce("role", F.lit("outlier")).alias("role"), "group_id")
