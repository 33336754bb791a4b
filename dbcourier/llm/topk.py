"""Exact top-k search by inner product in three phases with a uniform threshold.

Queries and candidates are dealt into tiles of bounded size, so every tile fits in a task.

1. Each tile lists its candidates with the best partial scores over slices of the dimensions
   and reports, per query, the k-th best total among them. The largest report is a safe cutoff:
   k candidates reach it.
2. The cutoffs go back to the tiles. A candidate whose total reaches the cutoff must reach its
   share in at least one slice, so only such candidates are collected.
3. The totals of the collected candidates are resolved exactly, and the best k per query stay.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dbcourier.llm.staging import stored
from dbcourier.sources.tables import read_table

K = 5
SLICES = 2
QUERY_BLOCK, CANDIDATE_BLOCK = 512, 8192
SCALE = 256
_EXACT = 2 ** 53
_LEAST = -2 ** 63


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """The scaled integer components as doubles; shorter vectors end in zeros."""
    rows = [np.floor(SCALE * np.asarray(v.values, np.float64)) for v in vectors]
    out = np.zeros((len(rows), max(map(len, rows), default=0)))
    for i, row in enumerate(rows):
        out[i, :len(row)] = row
    return out


def _products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Exact integer inner products; sums beyond 64 bits stop at the limit."""
    largest = np.abs(queries).max(initial=0) * np.abs(candidates).max(initial=0) * max(1, queries.shape[1])
    if largest < _EXACT:
        return (queries @ candidates.T).astype(np.int64)
    whole = [np.array([[int(x) for x in row] for row in m], object).reshape(m.shape) for m in (queries, candidates)]
    return np.array([[min(max(int(row @ other), _LEAST + 1), 2 ** 63 - 1) for other in whole[1]]
                     for row in whole[0]], np.int64).reshape(len(queries), len(candidates))


def _tile(table: pa.Table):
    is_query = table["is_query"].to_numpy()
    vectors = _matrix(table["vector"])
    ids = table["vec_id"].to_numpy()
    width = -(-max(1, vectors.shape[1]) // SLICES)
    queries, candidates = vectors[is_query], vectors[~is_query]
    parts = []
    for i in range(0, max(1, vectors.shape[1]), width):
        part = _products(queries[:, i:i + width], candidates[:, i:i + width])
        part[ids[is_query][:, None] == ids[~is_query][None, :]] = _LEAST  # not the query's own row
        parts.append(part)
    return ids[is_query], table["cutoff"].to_numpy()[is_query], ids[~is_query], queries, candidates, parts


def _best(total: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to smaller ids."""
    if len(total) > k:
        least = np.partition(total, len(total) - k)[len(total) - k]
        near = np.flatnonzero(total >= least)
    else:
        near = np.arange(len(total))
    return near[np.lexsort((ids[near], ~total[near]))][:k]


def _local_cutoffs(table: pa.Table, k: int) -> pa.Table:
    query_ids, _, ids, queries, candidates, parts = _tile(table)
    found, cutoffs = [], []
    for i, query in enumerate(query_ids):
        listed = np.unique(np.concatenate([_best(part[i], ids, k) for part in parts]))
        listed = listed[parts[0][i][listed] != _LEAST]
        if len(listed) >= k:
            total = _products(queries[i:i + 1], candidates[listed])[0]
            found.append(query)
            cutoffs.append(np.sort(total)[-k])
    return pa.table({"vec_id": pa.array(found, pa.int64()), "cutoff": pa.array(cutoffs, pa.int64())})


def _resolved(table: pa.Table, k: int) -> pa.Table:
    query_ids, cutoff, ids, queries, candidates, parts = _tile(table)
    out: list[tuple[int, int, int]] = []
    for i, query in enumerate(query_ids):
        share = cutoff[i] // len(parts)  # rounded down, so no candidate is missed
        enough = np.maximum.reduce([part[i] for part in parts]) >= max(share, _LEAST + 1)
        listed = np.flatnonzero(enough)
        total = _products(queries[i:i + 1], candidates[listed])[0]
        listed, total = listed[total >= cutoff[i]], total[total >= cutoff[i]]
        out += [(query, ids[listed[j]], total[j]) for j in _best(total, ids[listed], k)]
    columns = zip(*out) if out else ([], [], [])
    return pa.table([pa.array(list(c), pa.int64()) for c in columns], ["query_id", "vec_id", "score"])


def top_k(queries: DataFrame, vectors: DataFrame, k: int = K) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` best rows of ``vectors``.

    Both frames hold (vec_id, embedding). Components are scaled by 256 and rounded down, so
    scores are integers; ties go to the smaller id. A query's own row is no candidate. Vectors
    that are null or hold null, NaN or infinite components take no part, nor do null ids. Of
    rows that repeat an id, the least vector counts.
    """
    def finite(x: Column) -> Column:
        return x.isNotNull() & (F.abs(x) < float("inf"))

    def clean(frame: DataFrame) -> DataFrame:
        vector = F.col("embedding").cast("array<double>")
        return frame.where("vec_id is not null and embedding is not null").where(F.forall(vector, finite)) \
            .groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(vector).alias("vector"))

    queries, vectors = stored(clean(queries), "queries"), stored(clean(vectors), "vectors")
    query_blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    shards = max(1, -(-vectors.count() // CANDIDATE_BLOCK))

    def tiles(cutoffs: DataFrame) -> DataFrame:
        block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))
        every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
        asked = cutoffs.select("vec_id", "vector", "cutoff", F.lit(True).alias("is_query"),
                               block(query_blocks).alias("block"), every(shards).alias("shard"))
        given = vectors.select("vec_id", "vector", F.lit(None).cast("long").alias("cutoff"), F.lit(False).alias("is_query"),
                               every(query_blocks).alias("block"), block(shards).alias("shard"))
        return asked.union(given.select(asked.columns)).withColumn("cutoff", F.coalesce("cutoff", F.lit(_LEAST + 1)))

    def cutoffs_of(tile: pa.Table) -> pa.Table:
        return _local_cutoffs(tile, k)

    def resolve(tile: pa.Table) -> pa.Table:
        return _resolved(tile, k)

    first = tiles(queries.withColumn("cutoff", F.lit(None).cast("long")))
    cutoffs = first.groupBy("block", "shard").applyInArrow(cutoffs_of, "vec_id long, cutoff long") \
        .groupBy("vec_id").agg(F.max("cutoff").alias("cutoff"))
    with_cutoff = stored(queries.join(cutoffs, "vec_id", "left"), "cutoffs")
    found = tiles(with_cutoff).groupBy("block", "shard") \
        .applyInArrow(resolve, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")


def top_k_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 nearest rows of every fiftieth embedding."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return top_k(vectors.where("vec_id % 50 = 0"), vectors)
