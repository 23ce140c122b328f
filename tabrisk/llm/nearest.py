"""Exact largest inner products by branch and bound in ball trees.

Each task splits its vectors into shards and each shard into a tree of balls.  For a query, no
vector in a ball scores above the inner product with the ball's centre plus the query's length
times the radius.  Balls are opened from the highest bound down, until the bound falls below the
query's current k-th score.  That score is carried on from shard to shard, and starts with the
k-th score among the other queries, which every task gets.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush, heapreplace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabrisk.session import scratch_path
from tabrisk.sources.tables import read_table

K = 10
#: Components become whole numbers of 1/1024.
SCALE = 1024
#: Vectors in a shard and in a leaf, and queries that are searched for at a time.
SHARD, LEAF, BLOCK = 1 << 16, 64, 4096
#: Whole numbers up to this fit a long.
LARGEST = 1 << 62


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector``, whole numbers; rows with null or non-finite components are left out.

    Components too large for a long are an error.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    scaled = lambda x: F.when(F.abs(SCALE * x.cast("double")) < LARGEST, F.floor(SCALE * x.cast("double"))).otherwise(F.raise_error(F.lit("a component is too large")))
    # The condition comes first in whatever order Spark filters.
    whole = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.when(finite, F.transform("embedding", scaled)).alias("vector"))
    return whole.filter("vec_id IS NOT NULL AND vector IS NOT NULL")


def _by_length(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and a matrix of the vectors of each length."""
    for batch in batches:
        ids, vectors = batch.column("vec_id").to_numpy(), batch.column("vector")
        lengths = vectors.value_lengths().to_numpy()
        for length in np.unique(lengths):
            chosen = np.flatnonzero(lengths == length)
            yield ids[chosen], vectors.take(pa.array(chosen)).flatten().to_numpy().reshape(len(chosen), length)


class BallTree:
    """Vectors in the order of a binary tree's leaves, with the centre and radius of each node."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.arange(len(ids))
        self.spans, self.children, centres, radii, open_nodes = [(0, len(ids))], [None], [], [], 0
        points = vectors.astype(np.float64)
        while open_nodes < len(self.spans):
            start, end = self.spans[open_nodes]
            inside = points[order[start:end]]
            centre = inside.mean(axis=0)
            away = inside - centre
            distance = np.sqrt((away * away).sum(axis=1))
            centres.append(centre)
            radii.append(distance.max())
            if end - start > LEAF and radii[-1] > 0:
                # Halve along the line from the farthest vector to the one farthest from that.
                one = inside[distance.argmax()]
                other = inside[((inside - one) ** 2).sum(axis=1).argmax()]
                order[start:end] = order[start:end][np.argsort(inside @ (other - one), kind="stable")]
                middle = (start + end) // 2
                self.children[open_nodes] = (len(self.spans), len(self.spans) + 1)
                self.spans += [(start, middle), (middle, end)]
                self.children += [None, None]
            open_nodes += 1
        self.ids, self.vectors, self.centres, self.radii = ids[order], vectors[order], np.array(centres), np.array(radii)
        self.largest = float(np.abs(vectors).max(initial=0))
        self.exact = np.float64 if self.largest < 2**16 else np.int64
        self.points = self.vectors.astype(self.exact)

    def search(self, query_id: int, query: np.ndarray, best: list, floor: float, k: int) -> None:
        """Update ``best``, a heap of up to ``k`` scores and negated ids; scores below ``floor`` can't be among them."""
        length = np.sqrt(float((query.astype(np.float64) ** 2).sum()))
        bounds = self.centres @ query + length * self.radii
        bounds += 1 + 1e-9 * np.abs(bounds)  # for rounding
        # Products that could exceed a long are worked out in Python's whole numbers; a match that really does is an error.
        wide = self.largest * float(np.abs(query.astype(np.float64)).sum()) >= 2**62
        points, query = (self.vectors, query.astype(object)) if wide else (self.points, query.astype(self.exact if np.abs(query).max(initial=0) < 2**16 else np.int64))
        heap = [(-bounds[0], 0)]
        while heap:
            bound, node = heappop(heap)
            kth = best[0][0] if len(best) == k else floor
            if -bound < kth:
                break
            if self.children[node]:
                for child in self.children[node]:
                    if bounds[child] >= kth:
                        heappush(heap, (-bounds[child], child))
                continue
            start, end = self.spans[node]
            inside = points[start:end]
            scores, ids = (inside.astype(query.dtype) if query.dtype != inside.dtype else inside) @ query, self.ids[start:end]
            near = np.flatnonzero((scores >= kth) & (ids != query_id))
            if len(near) > k:
                near = np.array(sorted(near, key=lambda i: (-scores[i], ids[i]))[:k]) if wide else near[np.lexsort((ids[near], -scores[near]))[:k]]
            for entry in zip(scores[near].astype(np.int64).tolist(), (-ids[near]).tolist()):
                if entry in best:  # a repeated row, seen in an earlier tree
                    continue
                if len(best) < k:
                    heappush(best, entry)
                elif entry > best[0]:
                    heapreplace(best, entry)


def _floors(ids: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
    """Each query's k-th score among the other queries, which its k-th score among all vectors can't fall below."""
    if len(ids) <= k:
        return np.full(len(ids), -np.inf)
    scores = queries.astype(np.float64) @ queries.T.astype(np.float64)
    scores[ids[:, None] == ids] = -np.inf
    kth = np.partition(scores, -k, axis=1)[:, -k]
    return kth - 1 - 1e-9 * np.abs(kth)


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = K) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query: ``query_id, rank, vec_id, score``.

    Both tables hold ``vec_id`` and ``vector``, an array of whole numbers.  The queries must be
    among the vectors.  A query's own id is no result, vectors of another length aren't either, and
    ties go to the smaller id.  Repeated rows count once.  Queries go out in blocks of bounded size.
    """
    spark = vectors.sparkSession
    queries = queries.dropDuplicates(["vec_id"])
    blocks = max(1, -(-queries.count() // BLOCK))
    path = scratch_path(spark, "nearest")
    for block in range(blocks):
        rows = queries.filter(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
        wanted = {m.shape[1]: (ids, m, _floors(ids, m, k)) for ids, m in _by_length(rows.combine_chunks().to_batches())}
        shared = spark.sparkContext.broadcast(wanted)

        def search(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            wanted = shared.value
            best = {length: [[] for _ in ids] for length, (ids, _, _) in wanted.items()}
            waiting = {length: [] for length in wanted}

            def finish(length: int) -> None:
                if waiting[length]:
                    ids, vectors = map(np.concatenate, zip(*waiting[length]))
                    ids, first = np.unique(ids, return_index=True)
                    tree = BallTree(ids, vectors[first])
                    for heap, *query in zip(best[length], *wanted[length]):
                        tree.search(int(query[0]), query[1], heap, query[2], k)
                    waiting[length].clear()

            for ids, vectors in _by_length(source):
                if (length := vectors.shape[1]) in wanted:
                    waiting[length].append((ids, vectors))
                    if sum(len(x) for x, _ in waiting[length]) >= SHARD:
                        finish(length)
            for length, (ids, _, _) in wanted.items():
                finish(length)
                found = [(int(q), -v, s) for q, heap in zip(ids, best[length]) for s, v in heap]
                yield pa.RecordBatch.from_pydict(dict(zip(("query_id", "vec_id", "score"), (pa.array(c, pa.int64()) for c in (zip(*found) if found else ([],) * 3)))))

        vectors.mapInArrow(search, "query_id long, vec_id long, score long").write.mode("append").parquet(path)
        shared.unpersist()
    found = spark.read.schema("query_id long, vec_id long, score long").parquet(path).distinct()
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    vectors = whole_vectors(read_table(spark, folder, "embeddings"))
    return top_inner_products(vectors, vectors.filter("vec_id % 100 = 0"))
