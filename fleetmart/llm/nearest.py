"""Exact top-k search by inner product with one KD-tree per shard.

Vectors are dealt into shards of bounded size. A shard's tree splits at the median of the widest dimension and keeps
the tight bounding box of every node. A query walks the tree best first: the box gives the largest score any vector
inside can have, the node with the largest one is opened next, and the walk ends when no box can reach the query's
k-th best score. Each query first searches one shard; the k-th score found there goes with it to all other shards, so
their trees are cut from the start.

Queries travel in blocks of bounded size, so a task holds one shard and one block however many of either there are.
Components are compared as ``floor(scale * x)``, which makes scores whole numbers and results exact. Ties go to the
smaller vec_id, NULL ids last. Vectors that are NULL or hold a NULL or non-finite component take no part; vectors are
compared with those of the same length. A repeated row is a candidate for its twin.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetmart.llm.rows import stored

SHARD_VECTORS = 16_384
BLOCK_QUERIES = 1_024
LEAF_VECTORS = 128
_LAST = np.iinfo(np.int64).max
_FOUND = "query long, query_id long, vec_id long, score long"


class KdTree:
    """Median splits with tight bounding boxes over whole-number vectors."""

    def __init__(self, vectors: np.ndarray):
        self.order = np.arange(len(vectors))
        self.low, self.high, self.parts, self.children = [], [], [], []
        self._grow(vectors, 0, len(vectors))
        self.vectors = vectors[self.order]
        self.low, self.high = np.array(self.low), np.array(self.high)

    def _grow(self, vectors: np.ndarray, start: int, stop: int) -> int:
        node = len(self.parts)
        members = self.order[start:stop]
        inside = vectors[members]
        low, high = inside.min(axis=0), inside.max(axis=0)
        self.low.append(low)
        self.high.append(high)
        self.parts.append((start, stop))
        self.children.append(())
        if stop - start > LEAF_VECTORS and (high > low).any():
            middle = (stop - start) // 2
            self.order[start:stop] = members[np.argpartition(inside[:, (high - low).argmax()], middle)]
            self.children[node] = (self._grow(vectors, start, start + middle),
                                   self._grow(vectors, start + middle, stop))
        return node

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The largest score that a vector in each node's box can have with each query."""
        return np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T

    def search(self, query: np.ndarray, bounds: np.ndarray, k: int, reached: float, names: np.ndarray, own: int,
               rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Names and scores of the best k vectors that score at least ``reached``, without the row ``own``."""
        best_names, best_scores = np.zeros(0, dtype=np.int64), np.zeros(0)
        waiting = [(-bounds[0], 0)]
        while waiting and -waiting[0][0] >= reached:
            node = heapq.heappop(waiting)[1]
            if self.children[node]:
                for child in self.children[node]:
                    if bounds[child] >= reached:
                        heapq.heappush(waiting, (-bounds[child], child))
                continue
            start, stop = self.parts[node]
            scores = self.vectors[start:stop] @ query
            good = np.flatnonzero((scores >= reached) & (rows[start:stop] != own))
            if len(good):
                best_scores = np.concatenate((best_scores, scores[good]))
                best_names = np.concatenate((best_names, names[start:stop][good]))
                order = np.lexsort((best_names, -best_scores))[:k]
                best_names, best_scores = best_names[order], best_scores[order]
                if len(order) == k:
                    reached = max(reached, best_scores[-1])
        return best_names, best_scores


def _matrix(column: pa.ChunkedArray, scale: int) -> np.ndarray:
    flat = column.combine_chunks()
    return np.floor(scale * flat.flatten().to_numpy(zero_copy_only=False).astype(float)).reshape(len(flat), -1)


def _search(k: int, scale: int):
    def run(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        found = [[], [], [], []]
        if vectors.num_rows and queries.num_rows:
            tree = KdTree(_matrix(vectors["embedding"], scale))
            names = vectors["vec_id"].fill_null(_LAST).to_numpy()[tree.order]
            rows = vectors["row"].to_numpy()[tree.order]
            asked = _matrix(queries["embedding"], scale)
            bounds = tree.bounds(asked)
            reached = queries["reached"].to_numpy(zero_copy_only=False)
            for i, (row, name) in enumerate(zip(queries["row"].to_pylist(), queries["vec_id"].to_pylist())):
                near, scores = tree.search(asked[i], bounds[i], k, reached[i], names, row, rows)
                found[0].append(np.full(len(near), row))
                found[1].append(np.full(len(near), name))
                found[2].append(near)
                found[3].append(scores.astype(np.int64))
        columns = [pa.array(np.concatenate(part) if part else [], pa.int64()) for part in found]
        named = columns[2].to_numpy(zero_copy_only=False)
        columns[2] = pa.array(named, pa.int64(), mask=named == _LAST)
        return pa.table(columns, names=["query", "query_id", "vec_id", "score"])
    return run


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64) -> DataFrame:
    """For each row of ``vectors`` (vec_id, embedding) where ``is_query`` holds, its k best other rows.

    Returns query_id, rank (from 1), vec_id and score, the inner product of the whole-number vectors.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = stored(vectors.select(F.col("vec_id").cast("long"), "embedding",
                                  F.coalesce(is_query, F.lit(False)).alias("asks"))
                  .where(usable & (F.size("embedding") > 0)).withColumn("row", F.monotonically_increasing_id()))
    counts = rows.agg(F.count("*"), F.count_if("asks")).first()
    shards, blocks = (-(-counts[0] // SHARD_VECTORS) or 1), (-(-counts[1] // BLOCK_QUERIES) or 1)
    length = F.size("embedding").alias("length")
    home = F.pmod(F.xxhash64("row"), F.lit(shards))
    every_shard, every_block = (F.sequence(F.lit(0), F.lit(n - 1)) for n in (shards, blocks))
    cell = ["length", "shard", "block"]

    candidates = rows.select("row", "vec_id", "embedding", length, home.cast("int").alias("shard"),
                             F.explode(every_block).alias("block")).groupBy(*cell)
    queries = rows.toDF(*rows.columns).where("asks").select(
        "row", "vec_id", "embedding", length, home.cast("int").alias("home"),
        F.pmod(F.xxhash64("row", F.lit(1)), F.lit(blocks)).cast("int").alias("block"))
    first = queries.select("*", F.col("home").alias("shard"), F.lit(float("-inf")).alias("reached"))
    near = stored(candidates.cogroup(first.groupBy(*cell)).applyInArrow(_search(k, scale), _FOUND))
    if shards > 1:
        kth = (near.groupBy(F.col("query").alias("row")).agg(F.count("*").alias("n"), F.min("score").alias("least"))
               .where(F.col("n") == k).select("row", F.col("least").cast("double").alias("least")))
        others = (queries.join(kth, "row", "left").withColumn("reached", F.coalesce("least", F.lit(float("-inf"))))
                  .withColumn("shard", F.explode(every_shard)).where("shard != home"))
        near = near.unionByName(candidates.cogroup(others.groupBy(*cell)).applyInArrow(_search(k, scale), _FOUND))
    best = Window.partitionBy("query").orderBy(F.col("score").desc(), F.col("vec_id").asc_nulls_last())
    return (near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
