"""Balance two classes with synthetic rows that lie between a row and one of its near neighbours.

Neighbours are searched within blocks of nearby rows. Blocks come from cutting the rows at quantiles of
one number after the other, so their size is bounded however the rows are spread, and no two rows
of different blocks are ever compared.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardstick.functions.resample import uniform
from yardstick.operators.modelling import global_position
from yardstick.session import stored


def nearby_blocks(points: DataFrame, key: str, numbers: list[str], size: int, seed: int = 5) -> DataFrame:
    """``points`` with ``_block``: blocks of about ``size`` rows that lie close together in all ``numbers``.

    Each number in turn cuts all blocks at their own quantiles. Rows that share a cut value are dealt to the pieces
    beside it by a hash of ``key``, so that even a value of very many rows is cut."""
    points = points.withColumn("_block", F.lit(0).cast("long"))
    wanted = points.count() / size
    for i, number in enumerate(numbers):
        pieces = math.ceil(wanted ** (1 / (len(numbers) - i)) - 1e-9) if wanted > 1 else 1
        wanted /= pieces
        if pieces == 1:
            continue
        shares = [k / pieces for k in range(1, pieces)]
        cuts = points.groupBy("_block").agg(F.percentile_approx(number, shares, max(10000, 100 * pieces)).alias("_cuts"))
        value = F.col(number)
        below, at = F.size(F.filter("_cuts", lambda cut: cut < value)), F.size(F.filter("_cuts", lambda cut: cut == value))
        piece = below + F.floor(uniform(seed, F.col(key), F.lit(number)) * (at + 1))
        points = stored(points.join(cuts, "_block").withColumn("_block", F.col("_block") * pieces + piece).drop("_cuts"), "blocks")
    return points


def near_neighbours(points: DataFrame, key: str, numbers: list[str], count: int, size: int) -> DataFrame:
    """Up to ``count`` near neighbours of each row: (``key``, ``neighbours``), an array of keys, nearest first.

    Distances are Euclidean. Rows near the edge of their block may miss a nearer one in the next block."""
    def search(block: pd.DataFrame) -> pd.DataFrame:
        values, keys = block[numbers].to_numpy(float), block[key].to_numpy()
        found = []
        for at in range(0, len(values), 256):
            gaps = ((values[at:at + 256, None] - values[None]) ** 2).sum(axis=2)
            gaps[np.arange(len(gaps)), at + np.arange(len(gaps))] = np.inf
            found += list(keys[np.argsort(gaps, axis=1, kind="stable")[:, :min(count, len(keys) - 1)]])
        return pd.DataFrame({key: keys, "neighbours": found})

    kind = points.schema[key].dataType.simpleString()
    return nearby_blocks(points, key, numbers, size).select("_block", key, *numbers).groupBy("_block").applyInPandas(
        search, f"{key} {kind}, neighbours array<{kind}>")


def oversample_between_neighbours(rows: DataFrame, key: str, label: str, numbers: list[str], categories: list[str], neighbours: int = 5,
                                  size: int = 2000, seed: int = 11) -> DataFrame:
    """All ``rows``, with ``neighbour_id`` null, and as many synthetic rows of the rarer ``label`` (0 or 1) as it lacks.

    A synthetic row lies on the line between a row (whose ``key`` it carries) and one of its near neighbours, by numbers
    scaled with their deviation over all rows; each category is that of the one or the other. Nothing is added if
    the rarer class has no more rows than ``neighbours``. Numbers must not be null, and keys be unique."""
    rows = stored(rows.select(key, *numbers, *categories, label), "labelled")
    real = rows.withColumn("neighbour_id", F.lit(None).cast(rows.schema[key].dataType))
    classes = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}  # two labels
    rare = min((0, 1), key=lambda c: (classes.get(c, 0), -c))
    have, lack = classes.get(rare, 0), abs(classes.get(0, 0) - classes.get(1, 0))
    if have <= neighbours or not lack:
        return real
    spreads = rows.agg(*[F.stddev_pop(c) for c in numbers]).first()
    own = rows.where(F.col(label) == rare)
    scaled = own.select(key, *[(F.col(c) / (s or 1.0)).alias(c) for c, s in zip(numbers, spreads, strict=True)])
    near = near_neighbours(scaled, key, numbers, neighbours, size).where(F.size("neighbours") > 0)
    # Every row serves equally often, and the first ones in a random order once more.
    order = global_position(near.withColumn("_draw", uniform(seed, F.col(key), F.lit("order"))), ["_draw", key])
    total = F.col("group_rows")
    times = F.floor(F.lit(lack) / total) + (F.col("position") < F.lit(lack) % total).cast("int")
    copies = order.withColumn("_times", times).where("_times > 0").select(key, "neighbours", F.explode(F.sequence(F.lit(1), "_times")).alias("_copy"))

    def draw(name: str):
        return uniform(seed, F.col(key), F.col("_copy"), F.lit(name))

    picked = copies.select(key, "_copy", F.get("neighbours", F.floor(draw("neighbour") * F.size("neighbours")).cast("int")).alias("neighbour_id"))
    other = own.select(F.col(key).alias("neighbour_id"), F.struct(*numbers, *categories).alias("_other"))
    between = [(F.col(c) + draw("share") * (F.col(f"_other.{c}") - F.col(c))).alias(c) for c in numbers]
    kept = [F.when(draw(c) < 0.5, F.col(c)).otherwise(F.col(f"_other.{c}")).alias(c) for c in categories]
    synthetic = picked.join(own, key).join(other, "neighbour_id").select(key, *between, *kept, label, "neighbour_id")
    return real.unionByName(synthetic)
