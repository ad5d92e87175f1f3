"""Link embeddings whose cosine reaches a threshold, exactly, as a range join in a metric space.

The angle between vectors is a metric. Pivots split the vectors into cells (nearest pivot), and the
triangle inequality tells which vectors of other cells can lie within the threshold angle of a
cell's own; copies of those are sent to the cell. Each cell is then joined on its own, in blocks of
bounded size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardstick.llm.components import least_keys, local_roots
from yardstick.llm.storage import hash_share, small_batches, store

FOUND = "node long, links long, other long"


def _unit(column: pa.Array, size: int) -> np.ndarray:
    rows = np.asarray(column.flatten(), np.float64).reshape(-1, size)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


class Cells:
    """Pivots by vector length, and the widest angle between each pivot and the vectors of its cell."""

    def __init__(self, pivots: list[np.ndarray], reach: float):
        self.reach, self.by_size, self.radius = reach, {}, {}
        for cell, pivot in enumerate(pivots):
            self.by_size.setdefault(len(pivot), []).append((cell, pivot))

    def angles(self, vectors: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the cells for vectors of this length, and the angle of each vector to each pivot."""
        if size not in self.by_size:
            return np.array([-size]), np.zeros((len(vectors), 1))
        cells, pivots = zip(*self.by_size[size], strict=True)
        near = _unit(vectors, size) @ _unit(pa.array(pivots, pa.list_(pa.float64())), size).T
        return np.array(cells), np.arccos(np.clip(near, -1, 1))

    def place(self, vectors: pa.Array) -> tuple[np.ndarray, np.ndarray, list]:
        """Of each vector: its cell, the angle to that cell's pivot, and all cells that need it."""
        sizes, n = vectors.value_lengths().to_numpy(), len(vectors)
        home, angle, needed = np.zeros(n, np.int64), np.zeros(n), [None] * n
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            cells, angles = self.angles(vectors.take(pa.array(rows)), int(size))
            best = angles.argmin(axis=1)
            home[rows], angle[rows] = cells[best], angles[np.arange(len(rows)), best]
            limits = np.array([self.radius.get(int(c), -1.0) for c in cells]) + self.reach
            within = (angles <= limits) & (angles <= angle[rows][:, None] + 2 * self.reach)
            within[np.arange(len(rows)), best] = True
            for row, has in zip(rows, within, strict=True):
                needed[row] = cells[has]
        return home, angle, needed


def _placement(cells: Cells) -> Column:
    """``Cells.place`` of column ``vector``."""

    @F.arrow_udf("home long, angle double, needed array<long>")
    def place(vectors: pa.Array) -> pa.Array:
        home, angle, needed = cells.place(vectors)
        return pa.StructArray.from_arrays([pa.array(home), pa.array(angle), pa.array(needed, pa.list_(pa.int64()))],
                                          ["home", "angle", "needed"])

    return place("vector")


def _compare(left: pa.Table, right: pa.Table, cosine: float, part: int = 1024) -> pa.Table:
    """For each vector of ``left``, how many rows of ``right`` it links to; for all that have links, one
    node that leads to everything connected within this block."""
    if not left.num_rows or not right.num_rows:
        return pa.table({"node": [], "links": [], "other": []}, pa.schema([(n, pa.int64()) for n in ("node", "links", "other")]))
    own, others = (t.column("vector").combine_chunks() for t in (left, right))
    size = len(own[0])
    own, others = _unit(own, size), _unit(others, size)
    nodes = np.concatenate([left.column("node").to_numpy(), right.column("node").to_numpy()])
    nodes, place = np.unique(nodes, return_inverse=True)
    rows, columns = place[:len(own)], place[len(own):]
    copies = right.column("copies").to_numpy()
    links, root = np.zeros(len(nodes), np.int64), np.arange(len(nodes))
    for at in range(0, len(own), part):
        i, j = np.nonzero(own[at:at + part] @ others.T >= cosine)
        np.add.at(links, rows[at + i], copies[j])
        a = np.concatenate([np.arange(len(nodes)), rows[at + i]])
        root = local_roots(len(nodes), a, np.concatenate([root, columns[j]]))
    met = (links > 0) | (root != np.arange(len(nodes)))
    return pa.table({"node": nodes[met], "links": links[met], "other": nodes[root[met]]})


def near_vectors(rows: DataFrame, key: str, vector: str, cosine: float = 0.95, cell: int = 4096,
                 most_pivots: int = 512) -> DataFrame:
    """(``key``, ``n_links``, ``component_id``, ``kept``) of every row.

    ``n_links`` counts the other rows whose cosine is at least ``cosine``; ``component_id`` is the
    least key in reach over links, and ``kept`` marks the row that has this key itself. Vectors that
    are null, empty, all zero or hold a null or non-finite number link with nothing, nor do vectors of
    different length or rows with a null key. Equal vectors are compared once, then counted.

    ``cell`` is the number of vectors per pivot aimed at and the size of the blocks in which cells are joined.
    In many dimensions vectors that are not alike are all about equally far apart, so that most cells
    need most vectors: the result stays exact, and the work nears that of comparing all blocks."""
    spark = rows.sparkSession
    small_batches(spark, 4096)
    usable = (F.col("key").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
              & F.exists("vector", lambda x: x != 0))
    rows = rows.select(F.col(key).alias("key"), F.col(vector).alias("vector"))
    nodes = store(rows.where(usable).groupBy("vector").agg(F.min("key").alias("low"), F.count("*").alias("copies"))
                  .withColumn("node", F.monotonically_increasing_id()), "distinct-vectors")
    pivots = min(most_pivots, max(1, nodes.count() // cell))
    chosen = nodes.select("vector").orderBy(hash_share(F.col("node"), 1), "node").limit(pivots).collect()
    cells = Cells([np.array(r[0], float) for r in chosen], float(np.arccos(cosine)) + 1e-9)
    own = nodes.select(_placement(cells).alias("at")).groupBy("at.home").agg(F.max("at.angle"), F.count("*")).collect()
    if not own:
        return rows.select(F.col("key").alias(key), F.lit(0).cast("long").alias("n_links"), F.col("key").alias("component_id"),
                           F.lit(True).alias("kept"))
    cells.radius = {r[0]: r[1] for r in own}  # one row per cell
    placed = store(nodes.select("node", "copies", "vector", _placement(cells).alias("at")), "placed-vectors")
    sent = dict(placed.select(F.explode("at.needed").alias("cell")).groupBy("cell").count().collect())
    lefts, rights = ({c: -(-n // cell) for c, n in counts.items()} for counts in ({r[0]: r[2] for r in own}, sent))

    def among(counts: dict) -> Column:  # one entry per cell
        return F.create_map(*[F.lit(x) for item in counts.items() for x in item])[F.col("cell")].cast("long")

    def one_of(counts: dict) -> Column:
        return F.pmod(F.xxhash64("node"), among(counts))

    def all_of(counts: dict) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), among(counts) - 1))

    values = ["node", "copies", "vector", "cell"]
    left = placed.withColumn("cell", F.col("at.home")).select(*values, one_of(lefts).alias("i"), all_of(rights).alias("j"))
    right = (placed.select("node", "copies", "vector", F.explode("at.needed").alias("cell")).where(F.col("cell").isin(*lefts))
             .select(*values, one_of(rights).alias("j"), all_of(lefts).alias("i")))
    found = store(left.groupBy("cell", "i", "j").cogroup(right.groupBy("cell", "i", "j"))
                  .applyInArrow(lambda a, b: _compare(a, b, cosine), FOUND), "vector-links")
    first = least_keys(nodes, found.where("node != other").select(F.col("node").alias("a"), F.col("other").alias("b")))
    links = store(found.groupBy("node").agg((F.sum("links") - 1).alias("n_links")), "link-counts")
    final = store(nodes.join(links, "node").join(first, "node").select("vector", "n_links", "first"), "vector-groups")
    joined = rows.withColumn("match", F.when(usable, F.col("vector"))).join(
        final.withColumnRenamed("vector", "match"), "match", "left")
    group = F.coalesce("first", "key")
    return joined.select(F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), group.alias("component_id"),
                         F.coalesce(F.col("key") == group, F.lit(True)).alias("kept"))
