"""Nearest neighbours by a block matrix join of int8 tiles.

Queries and candidates are dealt into blocks and every pair of blocks meets once.
Within a tile, one product of int8 codes estimates all distances; the length of what
the codes leave out bounds the error, so no true neighbour can be missed.  Only pairs
that may still be among the nearest are computed again from the original vectors.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from tallyfx.llm.stored import stored

QUERY_ROWS = 2048
CANDIDATE_ROWS = 8192
PAIRS_AT_ONCE = 100_000
_EXACT_DIMENSIONS = 1024


def _codes(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """int8 codes of vectors, the scale of each, and the length of the part they leave out."""
    scale = np.abs(x).max(axis=1) / 127
    codes = np.rint(x / scale[:, None]).astype(np.int8)
    return codes, scale, np.linalg.norm(x - codes * scale[:, None], axis=1)


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Integer products of all rows; float32 holds each partial sum exactly."""
    parts = range(0, a.shape[1], _EXACT_DIMENSIONS)
    return sum(
        (a[:, i : i + _EXACT_DIMENSIONS].astype(np.float32) @ b[:, i : i + _EXACT_DIMENSIONS].astype(np.float32).T).astype(float)
        for i in parts
    )


def nearest_in_tile(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` nearest of a block for each query, ties to the smaller id; a query's own id is left out.

    Of equal vectors only the ``k`` + 1 smallest ids can matter, however many copies there are.
    """
    _, kind = np.unique(vectors, axis=0, return_inverse=True)
    order = np.lexsort((ids, kind.ravel()))
    sorted_kind = kind.ravel()[order]
    starts = np.flatnonzero(np.diff(sorted_kind, prepend=-1))
    place = np.arange(len(order)) - np.repeat(starts, np.diff(np.append(starts, len(order))))
    order = order[place <= k]
    ids, vectors = ids[order], vectors[order]
    (qc, qs, qe), (vc, vs, ve) = _codes(queries), _codes(vectors)
    squares = lambda c, s: (c.astype(float) ** 2).sum(axis=1) * s**2
    estimate = squares(qc, qs)[:, None] + squares(vc, vs) - 2 * qs[:, None] * vs * _product(qc, vc)
    size = np.linalg.norm(queries, axis=1)[:, None] + np.linalg.norm(vectors, axis=1)
    # Rounding in the estimate itself is far below this share of the vectors' lengths.
    estimate, error = np.sqrt(np.maximum(estimate, 0)), qe[:, None] + ve + 1e-6 * size
    own = query_ids[:, None] == ids
    most = np.where(own, np.inf, estimate + error)
    limit = np.partition(most, k - 1, axis=1)[:, k - 1] if len(ids) > k else np.full(len(queries), np.inf)
    q, v = np.nonzero((estimate - error <= limit[:, None]) & ~own)
    exact = np.zeros(len(q))
    for i in range(0, len(q), PAIRS_AT_ONCE):
        part = slice(i, i + PAIRS_AT_ONCE)
        exact[part] = np.sqrt(((queries[q[part]] - vectors[v[part]]) ** 2).sum(axis=1))
    order = np.lexsort((ids[v], exact, q))
    q, v, exact = q[order], v[order], exact[order]
    first = np.searchsorted(q, q)
    kept = np.arange(len(q)) - first < k
    return pd.DataFrame({"query_place": q[kept], "vec_id": ids[v[kept]], "score": exact[kept]})


def usable(vector: Column) -> Column:
    """True for vectors with finite components only, at least one of them not zero."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce(~F.exists(vector, bad) & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, vec_id: str, vector: str, is_query: Column, k: int = 10) -> DataFrame:
    """query_id, rank (from 1), vec_id, score: the ``k`` nearest rows by Euclidean distance for each query row.

    Ties go to the smaller id.  Unusable vectors and null ids take no part, and vectors meet
    only those of the same length.  Repeated rows count once; rows with a query's own id are
    never its neighbours.
    """
    rows = vectors.select(
        F.col(vec_id).cast("long").alias("vec_id"),
        F.transform(vector, lambda x: x.cast("double")).alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("is_query"),
    ).where(usable(F.col("vector")) & F.col("vec_id").isNotNull())
    rows = stored(rows.dropDuplicates(["vec_id", "vector"]), "vectors")
    n = rows.agg(F.count("*"), F.count_if("is_query")).first()
    query_blocks, blocks = -(-n[1] // QUERY_ROWS) or 1, -(-n[0] // CANDIDATE_ROWS) or 1
    dealt = F.xxhash64("vec_id", "vector")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    queries = rows.where("is_query").select(
        F.pmod(dealt, F.lit(query_blocks)).cast("int").alias("query_block"), every(blocks).alias("block"), F.size("vector").alias("width"), "vec_id", "vector"
    )
    candidates = rows.select(
        every(query_blocks).alias("query_block"), F.pmod(dealt, F.lit(blocks)).cast("int").alias("block"), F.size("vector").alias("width"), "vec_id", "vector"
    )

    def tile(rows: pd.DataFrame) -> pd.DataFrame:
        asked, held = rows[rows["asks"]], rows[~rows["asks"]]
        if asked.empty or held.empty:
            return pd.DataFrame({"query_id": [], "query_key": [], "vec_id": [], "score": []})
        ids, x = asked["vec_id"].to_numpy(), np.stack(asked["vector"])
        found = nearest_in_tile(ids, x, held["vec_id"].to_numpy(), np.stack(held["vector"]), k)
        keys = np.array([xxhash.xxh64_intdigest(v.tobytes()) >> 1 for v in x])  # queries may share an id
        place = found.pop("query_place")
        return found.assign(query_id=ids[place], query_key=keys[place])

    def merged(tiles: pd.DataFrame) -> pd.DataFrame:
        best = heapq.nsmallest(k, zip(tiles["score"], tiles["vec_id"]))
        query = int(tiles["query_id"].iloc[0])
        return pd.DataFrame([(query, i + 1, v, s) for i, (s, v) in enumerate(best)], columns=["query_id", "rank", "vec_id", "score"])

    keys = ["query_block", "block", "width"]
    tiles = queries.withColumn("asks", F.lit(True)).unionByName(candidates.withColumn("asks", F.lit(False)))
    near = tiles.groupBy(*keys).applyInPandas(tile, "query_id long, query_key long, vec_id long, score double")
    return near.groupBy("query_id", "query_key").applyInPandas(merged, "query_id long, rank int, vec_id long, score double")
