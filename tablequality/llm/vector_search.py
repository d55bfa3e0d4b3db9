"""Exact top-k search by inner product with a pivot table.

The distances of a vector to a few pivots bound its distance to any query from
below: for each pivot the two known distances differ by no more than the distance
sought, and the greatest difference is the best bound. Since
``2 q.x = |q|^2 + |x|^2 - |q - x|^2``, that is an upper bound on the inner product.
A query looks at candidates in order of their bound and stops as soon as no bound
left can reach its k-th best score, so the result is exact.

Queries and candidates meet in cells of bounded size: every block of candidates
with every block of queries. A cell keeps only its best k for each query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablequality.sources.store import materialize

CANDIDATES_A_CELL = 8192
QUERIES_A_CELL = 2048


def scaled_vectors(vectors: DataFrame, scale: float, id_col: str, vector_col: str) -> DataFrame:
    """``vec_id, dims, vector``: each component as ``floor(scale * x)``, packed as doubles.

    Null vectors and vectors with a null or non-finite component are left out.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, dims, packed = [], [], []
            for vec_id, vector in zip(batch.column(0).to_pylist(), batch.column(1)):
                if not vector.is_valid or vector.values.null_count:
                    continue
                values = np.floor(scale * vector.values.to_numpy(zero_copy_only=False).astype(float))
                if np.isfinite(values).all():
                    ids.append(vec_id)
                    dims.append(len(values))
                    packed.append(values.tobytes())
            columns = [pa.array(ids, pa.int64()), pa.array(dims, pa.int32()), pa.array(packed, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "dims", "vector"])

    slim = vectors.select(F.col(f"`{id_col}`").cast("long"), F.col(f"`{vector_col}`").cast("array<double>"))
    return slim.mapInArrow(pack, "vec_id long, dims int, vector binary")


def distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Euclidean distance of every point to every pivot."""
    squares = (points**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * points @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def best_candidates(
    query: np.ndarray, own: np.ndarray, points: np.ndarray, ids: np.ndarray, bounds: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the ``k`` best points, ties to smaller ids; ``own`` flags the query's own row.

    ``bounds`` are upper bounds on the scores. Points are scored in their order, in growing steps.
    """
    order = np.argsort(-bounds, kind="stable")
    places, scores = np.zeros(0, np.int64), np.zeros(0)
    at, step = 0, max(4 * k, 64)
    while at < len(order) and (len(places) < k or bounds[order[at]] >= scores[-1]):
        batch = order[at: at + step]
        batch = batch[~own[batch]]
        places, scores = np.concatenate([places, batch]), np.concatenate([scores, points[batch] @ query])
        best = np.lexsort((ids[places], -scores))[:k]
        places, scores = places[best], scores[best]
        at, step = at + step, 2 * step
    return places, scores


def _search_cell(k: int, pivots: np.ndarray):
    def search(cell: pd.DataFrame) -> pd.DataFrame:
        asks = cell["asks"].to_numpy(bool)
        matrix = np.frombuffer(b"".join(cell["vector"]), float).reshape(len(cell), -1)
        points, queries = matrix[~asks], matrix[asks]
        ids, rows = cell["vec_id"].to_numpy()[~asks], cell["row"].to_numpy()[~asks]
        to_pivots, sizes = distances(points, pivots), (points**2).sum(1)
        found = []
        asking = cell[asks]
        for query, query_id, row, near in zip(queries, asking["vec_id"], asking["row"], distances(queries, pivots)):
            least = np.abs(to_pivots - near).max(1) if len(pivots) else np.zeros(len(points))
            total = sizes + query @ query
            bounds = (total - least**2) / 2 + 1e-9 * total + 0.5  # rounding never hides a candidate
            places, scores = best_candidates(query, rows == row, points, ids, bounds, k)
            found.append(pd.DataFrame({"query_row": row, "query_id": query_id, "vec_id": ids[places], "score": scores.astype(np.int64)}))
        return pd.concat(found) if found else pd.DataFrame({c: [] for c in ("query_row", "query_id", "vec_id", "score")})

    return search


def exact_top_k(
    vectors: DataFrame,
    query_every: int = 100,
    k: int = 10,
    scale: float = 1024.0,
    n_pivots: int = 32,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The ``k`` best partners of each row whose id is divisible by ``query_every``, among all other rows.

    Returns ``query_id, rank, vec_id, score``; scores are exact while they stay below 2**53. Vectors of different
    lengths are never compared. A repeated row is a candidate for its twin, and each twin asks for itself. A null id
    never asks and loses every tie. Other columns are not read.
    """
    packed = materialize(
        scaled_vectors(vectors, scale, id_col, vector_col).withColumn("row", F.monotonically_increasing_id()), "vectors"
    )
    asking = F.coalesce(F.col("vec_id") % query_every == 0, F.lit(False))
    found = []
    lengths = packed.groupBy("dims").agg(F.count("*").alias("n"), F.sum(asking.cast("long")).alias("asked")).where("asked > 0")
    for dims, n, asked in lengths.collect():
        own = packed.where(F.col("dims") == dims)
        chosen = own.orderBy(F.xxhash64("vector"), "row").limit(n_pivots).select("vector").collect()
        pivots = np.unique(np.array([np.frombuffer(r["vector"], float) for r in chosen]), axis=0)
        columns, lines = math.ceil(n / CANDIDATES_A_CELL), math.ceil(asked / QUERIES_A_CELL)
        place = lambda cells: F.pmod(F.xxhash64(F.lit(7), "row"), F.lit(cells))
        every = lambda cells: F.explode(F.sequence(F.lit(0), F.lit(cells - 1)).cast("array<long>"))
        points = own.select("*", F.lit(False).alias("asks"), place(columns).alias("column"), every(lines).alias("line"))
        queries = own.where(asking).select("*", F.lit(True).alias("asks"), every(columns).alias("column"), place(lines).alias("line"))
        cells = points.unionByName(queries).groupBy("column", "line")
        found.append(cells.applyInPandas(_search_cell(k, pivots), "query_row long, query_id long, vec_id long, score long"))
    if not found:
        return packed.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    best = found[0]
    for part in found[1:]:
        best = best.unionByName(part)
    ranked = F.row_number().over(Window.partitionBy("query_row").orderBy(F.desc("score"), F.asc_nulls_last("vec_id")))
    return best.withColumn("rank", ranked).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
