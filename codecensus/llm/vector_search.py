"""Exact search for the vectors with the largest inner products.

Vectors are cut into segments. From the means and deviations of two vectors'
segments follows a lower bound of their distance, and so an upper bound of their
inner product. Few long segments exclude most candidates cheaply, more short ones
exclude most of the rest, and only what is left is compared component by component.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEGMENTS = (4, 16)


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each segment, times the root of its length.

    The squared distance between two such rows is a lower bound of that between
    the vectors, and lengths stay equal: their inner product is an upper bound.
    """
    parts = np.array_split(vectors.astype(np.float64), min(segments, max(vectors.shape[1], 1)), axis=1)
    return np.column_stack([s * math.sqrt(p.shape[1]) for p in parts if p.shape[1]
                            for s in (p.mean(1), p.std(1))] or [np.zeros(len(vectors))])


def search_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                 k: int) -> list[tuple[int, int, int]]:
    """(query id, id, inner product): the k largest for each query, ties to the smaller id."""
    out, levels = [], [(segment_statistics(queries, s), segment_statistics(vectors, s)) for s in SEGMENTS]
    size = np.sqrt((vectors.astype(np.float64) ** 2).sum(1).max(initial=0))
    coarse = levels[0][0] @ levels[0][1].T
    for i, query_id in enumerate(query_ids):
        query = queries[i]
        slack = 1e-9 * size * math.sqrt((query.astype(np.float64) ** 2).sum()) + 1e-6
        left = np.flatnonzero(ids != query_id)
        if len(left) > 4 * k:
            bound = coarse[i, left]
            first = left[np.argpartition(-bound, 4 * k)[:4 * k]]
            reached = np.sort(vectors[first] @ query)[-k]
            left = left[bound + slack >= reached]
            for of_queries, of_vectors in levels[1:]:
                left = left[of_vectors[left] @ of_queries[i] + slack >= reached]
        scores = vectors[left] @ query
        best = np.lexsort((ids[left], -scores))[:k]
        out += [(int(query_id), int(a), int(b)) for a, b in zip(ids[left][best], scores[best], strict=True)]
    return out


def whole_numbers(vector: str, scale: int) -> Column:
    """floor(scale * x) for each component; null for a vector that is null or has a null or non-finite one."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def top_inner_products(rows: DataFrame, is_query: Column, vector: str = "embedding", key: str = "vec_id", k: int = 5,
                       scale: int = 256, query_block: int = 512, block: int = 8192) -> DataFrame:
    """(query_id, rank, key, score): for each query row, the `k` other rows with the largest inner products.

    Components count as floor(scale * x). Queries and rows are dealt into blocks,
    and every pair of blocks is a task of bounded size of its own. Rows with a
    null key or an unusable vector take no part, vectors of different lengths are
    not compared, and of rows that share a key one counts. A query without any
    other row has no result.
    """
    usable = (rows.select(F.col(key).cast("bigint").alias("id"), is_query.alias("asks"),
                          whole_numbers(vector, scale).alias("vector")).where("id is not null and vector is not null")
              .groupBy("id").agg(F.max("asks").alias("asks"), F.min("vector").alias("vector")))
    n, asking = usable.agg(F.count("*"), F.count(F.when(F.col("asks"), 1))).first()
    across, down = max(1, math.ceil(asking / query_block)), max(1, math.ceil(n / block))

    def dealt(own: str, parts: int, other: str, others: int) -> DataFrame:
        return usable.select("id", "vector", F.size("vector").alias("length"),
                             F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias(own),
                             F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other), "asks")

    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        sides = []
        for table in (queries, candidates):
            ids = table["id"].to_numpy()
            values = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
            sides += [ids, values.astype(np.int64).reshape(len(ids), len(values) // max(len(ids), 1))]
        found = search_block(*sides, k) if len(sides[0]) and len(sides[2]) else []
        return pa.table({name: pa.array([f[i] for f in found], pa.int64())
                         for i, name in enumerate(("query_id", "id", "score"))})

    cell = ("length", "across", "down")
    found = (dealt("across", across, "down", down).where("asks").groupBy(*cell)
             .cogroup(dealt("down", down, "across", across).groupBy(*cell))
             .applyInArrow(search, "query_id bigint, id bigint, score bigint"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(key), "score"))
