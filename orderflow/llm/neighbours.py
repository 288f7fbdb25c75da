"""Nearest neighbours by inner product, through low-dimensional projections.

Vectors are projected onto ``PROJECTIONS`` random Gaussian directions.  The
squared projected distance of two vectors over their squared distance then
follows a chi-square distribution, whatever the data.  So candidates are
visited in the order of projected distance, by cells of a kd-tree over the
projections, and each is verified on the original vectors; the search stops
when the distribution says that a nearer neighbour would have been met by now
with probability ``CONFIDENCE``.

Largest inner products become smallest distances by one more component,
``sqrt(longest**2 - length**2)``, on the indexed vectors and 0 on queries.

The upper kd-tree is fitted on a bounded sample and cuts the table into at
most ``MAX_CELLS`` cells; cells with more than ``BLOCK_ROWS`` vectors are cut
into blocks by a hash, and queries into blocks of ``QUERY_ROWS``.  One block
of queries meets one block of vectors in a task, so memory is bounded for any
table and any distribution.  A first bound for each query comes from the
sample, so most distant cells are never opened.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import exp

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderflow.llm.shared import keep, read_table

NEIGHBOURS = 20
PROJECTIONS = 12
CONFIDENCE = 0.97
SAMPLE_ROWS = 4096
MAX_CELLS = 256
BLOCK_ROWS = 8192
QUERY_ROWS = 4096
LEAF_ROWS = 128
QUERY_EVERY = 20


def chi_square_quantile(p: float, degrees: int) -> float:
    """Quantile of the chi-square distribution with an even number of degrees of freedom."""
    low, high = 0.0, 100.0 * degrees
    for _ in range(100):
        middle = (low + high) / 2
        term = total = exp(-middle / 2)
        for i in range(1, degrees // 2):
            term *= middle / 2 / i
            total += term
        low, high = (middle, high) if 1 - total < p else (low, middle)
    return high


_STOP = chi_square_quantile(CONFIDENCE, PROJECTIONS)


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def kd_cells(points: np.ndarray, rows: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Cuts points at the median of their widest direction until at most ``rows`` are left: (members, low, high corner)."""
    out, pending = [], [np.arange(len(points))]
    while pending:
        members = pending.pop()
        low, high = points[members].min(axis=0), points[members].max(axis=0)
        if len(members) <= rows:
            out.append((members, low, high))
            continue
        order = members[np.argsort(points[members, np.argmax(high - low)], kind="stable")]
        pending += [order[: len(order) // 2], order[len(order) // 2 :]]
    return out


@dataclass
class UpperTree:
    """Split planes over the projections; a cell is the path of sides taken."""

    longest: float
    directions: np.ndarray
    sample_ids: np.ndarray
    sample: np.ndarray
    axes: np.ndarray
    cuts: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def fit(cls, ids: np.ndarray, vectors: np.ndarray, longest: float, levels: int) -> "UpperTree":
        directions = np.random.default_rng(17).standard_normal((vectors.shape[1] + 1, PROJECTIONS))
        tree = cls(longest, directions, ids, vectors, np.zeros(2**levels, int), np.full(2**levels, np.inf), None, None)
        points = tree.project(vectors)
        low, high = np.full((1, PROJECTIONS), -np.inf), np.full((1, PROJECTIONS), np.inf)
        members = [np.arange(len(points))]
        for level in range(levels):
            lows, highs, parts = [], [], []
            for i, own in enumerate(members):
                node = 2**level + i
                if len(own) > 1:
                    spread = points[own].max(axis=0) - points[own].min(axis=0)
                    tree.axes[node] = np.argmax(spread)
                    tree.cuts[node] = np.median(points[own, tree.axes[node]])
                axis, cut = tree.axes[node], tree.cuts[node]
                below = points[own, axis] < cut
                parts += [own[below], own[~below]]
                left_high, right_low = high[i].copy(), low[i].copy()
                left_high[axis], right_low[axis] = min(left_high[axis], cut), max(right_low[axis], cut)
                lows += [low[i], right_low]
                highs += [left_high, high[i]]
            members, low, high = parts, np.array(lows), np.array(highs)
        tree.lows, tree.highs = low, high
        return tree

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """Projections of indexed vectors."""
        rest = np.sqrt(np.maximum(self.longest**2 - (vectors * vectors).sum(axis=1), 0))
        return vectors @ self.directions[:-1] + rest[:, None] * self.directions[-1]

    def cell_of(self, points: np.ndarray) -> np.ndarray:
        node = np.ones(len(points), int)
        for _ in range(len(self.cuts).bit_length() - 1):
            node = 2 * node + (points[np.arange(len(points)), self.axes[node]] >= self.cuts[node])
        return node - len(self.cuts)

    def limits(self, queries: np.ndarray, kth: np.ndarray) -> np.ndarray:
        """Squared projected distance at which the search for each query stops, given its k-th inner product so far."""
        distance = (queries * queries).sum(axis=1) + self.longest**2 - 2 * kth
        return _STOP * np.maximum(distance, 0)


def _box_distances(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance from each point to each box."""
    total = np.zeros((len(points), len(low)))
    for axis in range(points.shape[1]):
        p = points[:, axis, None]
        total += np.maximum(np.maximum(low[:, axis] - p, p - high[:, axis]), 0) ** 2
    return total


def _kth_in_sample(tree: UpperTree, ids: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
    if len(tree.sample) <= k:
        return np.full(len(queries), -np.inf)
    scores = queries @ tree.sample.T
    scores[ids[:, None] == tree.sample_ids] = -np.inf
    return np.partition(scores, -k, axis=1)[:, -k]


def _place(tree: UpperTree):
    """Cell of each indexed vector."""

    def run(batches):
        for batch in batches:
            cells = tree.cell_of(tree.project(_matrix(batch.column("vector")))) if batch.num_rows else np.zeros(0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, pa.int32())], ["vec_id", "vector", "cell"])

    return run


def _route(tree: UpperTree, k: int):
    """The cells each query has to open, and the inner product it has to beat."""

    def run(batches):
        for batch in batches:
            if batch.num_rows == 0:
                continue
            ids, queries = batch.column("vec_id").to_numpy(), _matrix(batch.column("vector"))
            kth = _kth_in_sample(tree, ids, queries, k)
            open_cells = _box_distances(queries @ tree.directions[:-1], tree.lows, tree.highs) <= tree.limits(queries, kth)[:, None]
            offsets = np.concatenate(([0], np.cumsum(open_cells.sum(axis=1)))).astype(np.int32)
            cells = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.nonzero(open_cells)[1].astype(np.int32)))
            yield pa.RecordBatch.from_arrays([*batch.columns, cells, pa.array(kth)], ["vec_id", "vector", "cells", "kth"])

    return run


def _exact(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products row by row, summed in the same order for equal vectors wherever they stand."""
    return (queries * vectors).sum(axis=1)


def search_block(tree: UpperTree, query_ids, queries, kth, ids, vectors, k: int):
    """The k best of a block of vectors for each query: (query id, vector id, score) arrays."""
    leaves = kd_cells(tree.project(vectors), LEAF_ROWS)
    points = queries @ tree.directions[:-1]
    distances = _box_distances(points, np.array([x[1] for x in leaves]), np.array([x[2] for x in leaves]))
    visits = np.argsort(distances, axis=1)
    best_scores = np.full((len(queries), k), -np.inf)
    best_ids = np.full((len(queries), k), np.iinfo(np.int64).max)
    bound = kth.copy()
    active = np.arange(len(queries))
    for step in range(len(leaves)):
        leaf = visits[active, step]
        going = distances[active, leaf] <= tree.limits(queries[active], bound[active])
        active, leaf = active[going], leaf[going]
        if not len(active):
            break
        for number in np.unique(leaf):
            q, members = active[leaf == number], leaves[number][0]
            rough = queries[q] @ vectors[members].T
            slack = 1e-9 * (1 + np.abs(bound[q]))
            row, column = np.nonzero(rough >= np.where(np.isfinite(bound[q]), bound[q] - slack, -np.inf)[:, None])
            own, other = q[row], members[column]
            different = query_ids[own] != ids[other]
            own, other = own[different], other[different]
            if not len(own):
                continue
            scores = _exact(queries[own], vectors[other])
            touched = np.unique(own)
            all_rows = np.concatenate([np.repeat(touched, k), own])
            all_scores = np.concatenate([best_scores[touched].ravel(), scores])
            all_ids = np.concatenate([best_ids[touched].ravel(), ids[other]])
            order = np.lexsort((all_ids, -all_scores, all_rows))
            first = np.searchsorted(all_rows[order], touched)
            top = order[first[:, None] + np.arange(k)]
            best_scores[touched], best_ids[touched] = all_scores[top], all_ids[top]
            bound[touched] = np.maximum(bound[touched], best_scores[touched, -1])
    found = np.isfinite(best_scores)
    return np.repeat(query_ids, found.sum(axis=1)), best_ids[found], best_scores[found]


def _search(tree: UpperTree, k: int):
    def run(key, left: pa.Table, right: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not left.num_rows or not right.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        found = search_block(
            tree, left["vec_id"].to_numpy(), _matrix(left["vector"]), left["kth"].to_numpy().copy(), right["vec_id"].to_numpy(), _matrix(right["vector"]), k
        )
        return pa.table([pa.array(c) for c in found], names)

    return run


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """vec_id and vector (doubles) of the vectors that take part.

    Null and zero vectors and those with a null or non-finite component do
    not; nor do vectors whose length is not the most common one.
    """
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = embeddings.select("vec_id", vector.alias("vector")).where(finite & F.exists(vector, lambda x: x != 0))
    widths = kept.groupBy(F.size("vector").alias("width")).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "width").first()
    return kept.where(F.size("vector") == (widths["width"] if widths else 0))


def nearest_neighbours(queries: DataFrame, vectors: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """Columns query_id, rank (from 1), vec_id and score: each query's k largest inner products.

    Both tables need vec_id (unique) and vector, as ``usable_vectors`` gives
    them.  A query never finds the row with its own id; ties go to the
    smaller vec_id.  Where there are fewer than k candidates all are returned.
    """
    spark = vectors.sparkSession
    facts = vectors.agg(F.count(F.lit(1)).alias("n"), F.max(F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))).alias("longest")).first()
    if not facts["n"]:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toArrow()
    levels = int(np.ceil(np.log2(max(1, min(MAX_CELLS, facts["n"] / BLOCK_ROWS)))))
    tree = UpperTree.fit(sample["vec_id"].to_numpy(), _matrix(sample["vector"]), facts["longest"], levels)

    placed = keep(vectors.mapInArrow(_place(tree), "vec_id long, vector array<double>, cell int"), "placed-vectors")
    # One row per cell.
    cells = placed.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("blocks"))
    n_blocks = int(np.ceil(queries.count() / QUERY_ROWS)) or 1
    asked = queries.select("vec_id", "vector").mapInArrow(_route(tree, k), "vec_id long, vector array<double>, cells array<int>, kth double")
    asked = asked.withColumn("query_block", F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).cast("int"))
    asked = asked.withColumn("cell", F.explode("cells")).drop("cells").join(F.broadcast(cells), "cell")
    asked = asked.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("blocks")
    offered = placed.join(F.broadcast(cells), "cell").withColumn("block", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.col("blocks")).cast("int")).drop("blocks")
    offered = offered.withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))

    keys = ["cell", "block", "query_block"]
    found = asked.groupBy(*keys).cogroup(offered.groupBy(*keys)).applyInArrow(_search(tree, k), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_folder(spark: SparkSession, root: str) -> DataFrame:
    """Neighbours of every twentieth vector of the ``embeddings`` table among all its vectors."""
    vectors = usable_vectors(read_table(spark, root, "embeddings"))
    return nearest_neighbours(vectors.where(F.col("vec_id") % QUERY_EVERY == 0), vectors)
