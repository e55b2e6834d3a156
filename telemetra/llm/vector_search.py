"""Exact search for the vectors with the greatest inner products.

Fagin's threshold algorithm: a block of vectors has one list for each dimension,
sorted by the component there. The lists are read from both ends at once, so that
positive and negative weights are served alike. Vectors met in any list are scored
exactly. After each round, the components at which the lists stand bound every
vector not met yet; a query is done with the block once that bound can't beat the
worst of its best results so far. In many dimensions the bound falls late; a
query then scores most of a block, but never misses a result.

Vectors are read where they lie. Queries are taken in batches of fixed size, each
of which is sent to all tasks; only the best results of each task are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telemetra.llm.tables import read_table

SCALE = 1024
# Every vector whose id this divides is a query of the search over a whole table.
QUERY_STEP = 100
# Queries sent to the tasks at once: 4 MB for 64 dimensions.
QUERY_BATCH = 8192
# Queries and vectors that are worked on together.
QUERIES, BLOCK = 256, 4096
# Products up to here are exact in floating point.
EXACT = 2.0**53
FIRST_DEPTH = 16
FIRST_VECTORS = 1024


def whole_components(vector: Column, scale: int = SCALE) -> Column:
    """The vector's components times ``scale``, rounded down to whole numbers.

    Null where the vector, or a component of it, is null, NaN or infinite.
    """
    wide = vector.cast("array<double>")
    fine = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(fine, F.transform(wide, lambda x: F.floor(x * scale).cast("long")))


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    """The lists as rows of ``width`` numbers, cut or filled up with zeros."""
    lengths = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    values = lists.flatten().to_numpy()
    place = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    rows, kept = np.repeat(np.arange(len(lengths)), lengths), place < width
    out = np.zeros((len(lengths), width), np.int64)
    out[rows[kept], place[kept]] = values[kept]
    return out


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of the rows of ``a`` and ``b``, exact as long integers."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * max(a.shape[1], 1)
    return (a.astype(float) @ b.T.astype(float)).astype(np.int64) if largest < EXACT else a @ b.T


class _Best:
    """The ``k`` best results of each query so far: greatest score, then least id."""

    def __init__(self, queries: np.ndarray, ids: np.ndarray, k: int) -> None:
        self.queries, self.ids, self.k = queries, ids, k
        self.query = self.vector = self.score = np.empty(0, np.int64)
        self.worst = np.full(len(ids), np.iinfo(np.int64).min)
        self.worst_id = np.full(len(ids), np.iinfo(np.int64).max)

    def offer(self, active: np.ndarray, vectors: np.ndarray, ids: np.ndarray) -> None:
        """Score ``vectors`` for the ``active`` queries and keep what is good enough.

        Rows that share an id count once, by their best score.
        """
        scores = _products(self.queries[active], vectors)
        worst, last = self.worst[active, None], self.worst_id[active, None]
        row, column = np.nonzero(((scores > worst) | ((scores == worst) & (ids < last))) & (ids != self.ids[active, None]))
        if not len(row):
            return
        query, vector = np.concatenate([self.query, active[row]]), np.concatenate([self.vector, ids[column]])
        score = np.concatenate([self.score, scores[row, column]])
        order = np.lexsort((~score, vector, query))
        first = np.ones(len(order), bool)
        first[1:] = (np.diff(query[order]) != 0) | (np.diff(vector[order]) != 0)
        order = order[first]
        order = order[np.lexsort((vector[order], ~score[order], query[order]))]
        place = np.arange(len(order)) - np.searchsorted(query[order], query[order])
        order, place = order[place < self.k], place[place < self.k]
        self.query, self.vector, self.score = query[order], vector[order], score[order]
        full = place == self.k - 1
        better = self.score[full] >= self.worst[self.query[full]]
        at = self.query[full][better]
        self.worst[at], self.worst_id[at] = self.score[full][better], self.vector[full][better]


def search_block(best: _Best, vectors: np.ndarray, ids: np.ndarray) -> None:
    """Bring ``best`` up to date with one block of vectors, by the threshold algorithm."""
    n = len(ids)
    order = np.argsort(vectors, axis=0, kind="stable")
    lists = np.take_along_axis(vectors, order, axis=0)
    # how far the lists must be read, from either end, until a vector is met
    depth_of = np.full(n, n)
    steps = np.minimum(np.arange(n), np.arange(n)[::-1])
    for column in order.T:
        depth_of[column] = np.minimum(depth_of[column], steps)
    if not vectors.shape[1]:
        depth_of[:] = 0
    positive, negative = np.maximum(best.queries, 0), np.minimum(best.queries, 0)
    active, depth = np.arange(len(best.ids)), 0
    while depth <= (n - 1) // 2:
        bound = (_products(positive[active], lists[n - 1 - depth][None]) + _products(negative[active], lists[depth][None]))[:, 0]
        active = active[bound >= best.worst[active]]
        if not len(active):
            return
        deeper = max(FIRST_DEPTH, 4 * depth)
        met = (depth_of >= depth) & (depth_of < deeper)
        best.offer(active, vectors[met], ids[met])
        depth = deeper


def _search(vectors: DataFrame, ids: np.ndarray, queries: np.ndarray, k: int) -> DataFrame:
    """Each task's best results for one batch of queries."""
    shared = vectors.sparkSession.sparkContext.broadcast((ids, queries))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, queries = shared.value
        parts = []
        for a in range(0, len(ids), QUERIES):
            part = _Best(queries[a:a + QUERIES], ids[a:a + QUERIES], k)
            # the queries are vectors of the table, too: some of them give a first idea of good scores
            part.offer(np.arange(len(part.ids)), queries[:FIRST_VECTORS], ids[:FIRST_VECTORS])
            part.query = part.vector = part.score = np.empty(0, np.int64)
            part.worst_id[:] = np.iinfo(np.int64).max
            parts.append(part)
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                rows = batch.slice(start, BLOCK)
                block = _matrix(rows.column("vector"), queries.shape[1])
                for part in parts:
                    search_block(part, block, rows.column("vec_id").to_numpy())
        for part in parts:
            yield pa.RecordBatch.from_arrays([pa.array(part.ids[part.query]), pa.array(part.vector), pa.array(part.score)],
                                             ["query_id", "vec_id", "score"])

    return vectors.mapInArrow(search, "query_id long, vec_id long, score long")


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = SCALE, batch: int = QUERY_BATCH) -> DataFrame:
    """For each query, the ``k`` other vectors with the greatest inner products.

    Both tables have vec_id and embedding; every query must be among the vectors.
    Returns query_id, rank (from 1), vec_id and score, ties to the smaller vec_id.

    Vectors that are null, or hold null, NaN or infinite components, take no part,
    nor do rows without vec_id. Shorter vectors count as ending in zeros. Of
    queries that share an id, the greatest counts; of other vectors that share
    one, the best for the query. A query with fewer than ``k`` others gets all.
    """
    def usable(df: DataFrame) -> DataFrame:
        return df.select(F.col("vec_id").cast("long"), whole_components(F.col("embedding"), scale).alias("vector")).where("vec_id is not null and vector is not null")

    rows, asked = usable(vectors), usable(queries).groupBy("vec_id").agg(F.max("vector").alias("vector"))
    found, last = [], None
    while page := (asked if last is None else asked.where(F.col("vec_id") > last)).orderBy("vec_id").limit(batch).collect():
        last, width = page[-1].vec_id, max(len(r.vector) for r in page)
        found.append(_search(rows, np.array([r.vec_id for r in page]), _matrix(pa.array([r.vector for r in page], pa.list_(pa.int64())), width), k))
    if not found:
        return rows.where("false").selectExpr("vec_id query_id", "0 rank", "vec_id", "vec_id score")
    best = reduce(DataFrame.union, found).groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector of the table."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))
