"""Find the nearest vectors without comparing all pairs.

Some of the vectors serve as pivots, each with a cell. A query lies in the cell of its nearest pivot and is
compared with the vectors there. Every vector is in the cells of several near pivots; a sample of queries,
whose true neighbours are found by comparing them with all vectors, tells how many it takes.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from foldwise.session import materialize

# Pivots are collected and sent to every task, so their number has a bound.
MOST_PIVOTS = 4096
# Queries whose true neighbours are found, and the share of these that the cells must hold.
SAMPLE, HELD_SHARE = 400, 0.98
# Different vectors, and queries, that are compared in one task; fuller cells are cut into blocks.
BLOCK_ROWS = 50_000


def _matrix(vectors) -> np.ndarray:
    """The equally long vectors of an Arrow column as rows."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def _order(pivots: np.ndarray, values: np.ndarray, count: int) -> np.ndarray:
    """For every row of ``values`` the numbers of its ``count`` nearest pivots, nearest first."""
    away = (pivots ** 2).sum(axis=1) - 2 * values @ pivots.T
    if count < len(pivots):
        some = np.argpartition(away, count - 1, axis=1)[:, :count]
    else:
        some = np.broadcast_to(np.arange(len(pivots)), away.shape)
    return np.take_along_axis(some, np.argsort(np.take_along_axis(away, some, axis=1), axis=1, kind="stable"), axis=1)


def _cells_of(pivots: np.ndarray, count: int, k: int = 0):
    """A function that gives every vector the cells of its ``count`` nearest pivots.

    A pivot is also put into the cells of those that have it among their ``k`` nearest pivots, so that no cell
    holds fewer than ``k`` vectors.
    """
    hosts: dict[bytes, list[int]] = {}
    for start in range(0, len(pivots) if k else 0, 1000):
        for cell, near in enumerate(_order(pivots, pivots[start:start + 1000], min(k, len(pivots))), start):
            for pivot in near:
                hosts.setdefault(pivots[pivot].tobytes(), []).append(cell)

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def cells(vectors: pa.Array) -> pa.Array:
        found = []
        for start in range(0, len(vectors), 1000):
            values = _matrix(vectors.slice(start, 1000))
            near = list(_order(pivots, values, count).astype(np.int32))
            for i, value in enumerate(values if k else ()):
                if (also := hosts.get(value.tobytes())) is not None:
                    near[i] = np.union1d(near[i], also).astype(np.int32)
            found.append(pa.array(near, pa.list_(pa.int32())))
        return pa.concat_arrays(found) if found else pa.array([], pa.list_(pa.int32()))
    return cells


def _closest(points: np.ndarray, firsts: np.ndarray, queries: np.ndarray, k: int):
    """Yield (query, point, distance) arrays of the ``k`` points closest to each query; ties go by ``firsts``."""
    squares, step = (points ** 2).sum(axis=1, keepdims=True), 2048
    # One product of these gives the squared distance, less the query's own square.
    sides = np.hstack([points, squares])
    for start in range(0, len(queries) if len(points) else 0, 256):
        some = queries[start:start + 256]
        factors = np.hstack([-2 * some, np.ones((len(some), 1))])
        # Products round a little, so they only rule out points; distances are computed from differences.
        slack, limit, hits = 1e-12 * ((some ** 2).sum(axis=1) + squares.max()), np.full(len(some), np.inf), []
        for at in range(0, len(points), step):
            away = factors @ sides[at:at + step].T
            if at < 2 * step and away.shape[1] > k:
                limit = np.minimum(limit, np.partition(away, k - 1, axis=1)[:, k - 1] + slack)
            query, point = np.divmod(np.flatnonzero(away <= limit[:, None]), away.shape[1])
            hits.append((query, point + at))
        query, point = (np.concatenate(x) for x in zip(*hits))
        distance = np.sqrt(((points[point] - some[query]) ** 2).sum(axis=1))
        order = np.lexsort((firsts[point], distance, query))
        query, point, distance = query[order], point[order], distance[order]
        best = np.arange(len(query)) - np.searchsorted(query, query) < k
        yield query[best] + start, point[best], distance[best]


def _true_neighbours(points: DataFrame, queries: np.ndarray, k: int) -> list:
    """The ``k`` points closest to each of a few queries, from comparing them with all points."""
    def compare(batches):
        for batch in batches:
            values = _matrix(batch["vector"])
            for query, point, distance in _closest(values, np.arange(len(values)), queries, k):
                yield pa.RecordBatch.from_arrays([pa.array(query), batch["vector"].take(pa.array(point)), pa.array(distance)],
                                                 ["query", "vector", "distance"])

    met = points.select("vector").mapInArrow(compare, "query long, vector array<float>, distance double")
    place = F.row_number().over(Window.partitionBy("query").orderBy("distance", "vector"))
    return met.withColumn("place", place).filter(F.col("place") <= k).select("query", "vector").collect()


def _reach(points: DataFrame, queries: DataFrame, pivots: np.ndarray, k: int) -> int:
    """How many near pivots' cells must hold a vector, so that queries meet ``HELD_SHARE`` of their neighbours."""
    asked = queries.select("vector").orderBy(F.xxhash64("id"), "id").limit(SAMPLE).collect()
    if not asked:
        return 1
    asked = np.array([r.vector for r in asked], dtype=np.float64)
    found = _true_neighbours(points, asked, k)
    cell = _order(pivots, asked, 1)[[r["query"] for r in found]]
    ranked = _order(pivots, np.array([r["vector"] for r in found], dtype=np.float64), len(pivots))
    return 1 + int(np.quantile(np.argmax(ranked == cell, axis=1), HELD_SHARE, method="higher"))


def _compare(k: int):
    def compare(points: pa.Table, queries: pa.Table) -> pa.Table:
        ids = points["ids"].combine_chunks()
        sizes, starts = np.diff(ids.offsets.to_numpy()), ids.offsets.to_numpy()[:-1]
        ids, asked, parts = ids.values.to_numpy(), queries["query"].to_numpy(), []
        for query, point, distance in _closest(_matrix(points["vector"]), ids[starts], _matrix(queries["at"]), k):
            # A point stands for all ids with its vector.
            copies = sizes[point]
            nth = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
            parts.append((np.repeat(asked[query], copies), ids[np.repeat(starts[point], copies) + nth], np.repeat(distance, copies)))
        columns = [np.concatenate(x) for x in zip(*parts)] or [np.empty(0, t) for t in ("int64", "int64", "float64")]
        return pa.table(dict(zip(("query", "near", "distance"), columns)))
    return compare


def nearest(queries: DataFrame, points: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` nearest points of every query: query, near, distance and place (from 1).

    Both tables have id (whole numbers, distinct) and vector (equally long, finite). Distances are Euclidean
    and exact; equal ones go by the smaller id. Every query gets k points, or all if there are fewer. Some may
    be farther than a true neighbour, since only one cell is searched; about ``HELD_SHARE`` of the true ones are found.
    With up to six cells all are.
    """
    # Of points with equal vectors, the k smallest ids are enough.
    copies = Window.partitionBy("vector").orderBy("id")
    few = points.select("id", "vector").withColumn("n", F.row_number().over(copies)).filter(F.col("n") <= k)
    distinct = materialize(few.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")))
    cells = min(MOST_PIVOTS, math.isqrt(distinct.count()))
    drawn = distinct.select("vector").orderBy(F.xxhash64("vector"), "vector").limit(max(1, cells)).collect()
    schema = "query long, near long, distance double"
    if not drawn:
        return queries.sparkSession.createDataFrame([], schema + ", place int")
    pivots = np.array([r.vector for r in drawn], dtype=np.float64)
    reach = len(pivots) if len(pivots) <= 6 else _reach(distinct, queries, pivots, k)
    held = distinct.select("vector", "ids", F.explode(_cells_of(pivots, reach, k)("vector")).alias("cell"))
    asked = materialize(queries.select(F.col("id").alias("query"), F.col("vector").alias("at"),
                                       F.element_at(_cells_of(pivots, 1)("vector"), 1).alias("cell")))
    # Every block of a cell's points meets every block of its queries.
    blocks = lambda rows, name: rows.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias(name))
    sizes = materialize(blocks(held, "of_points").join(blocks(asked, "of_queries"), "cell"))

    def dealt(rows: DataFrame, key: Column, own: str, other: str) -> DataFrame:
        block: Column = F.pmod(F.xxhash64(key), F.col(own)).cast("int").alias(own)
        every = F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other)
        return rows.join(F.broadcast(sizes), "cell").select(*rows.columns, block, every)  # one row per pivot

    task = ["cell", "of_points", "of_queries"]
    met = dealt(held, F.element_at("ids", 1), "of_points", "of_queries").groupBy(*task).cogroup(
        dealt(asked, F.col("query"), "of_queries", "of_points").groupBy(*task)).applyInArrow(_compare(k), schema)
    ranked = met.withColumn("place", F.row_number().over(Window.partitionBy("query").orderBy("distance", "near")))
    return ranked.filter(F.col("place") <= k)
