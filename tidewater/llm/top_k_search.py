"""Exact search for the vectors with the largest inner products, by columnar branch-and-bound.

Queries and candidates are laid out dimension by dimension.  Scores grow one block of dimensions at a time;
what is still to come can be at most the product of the two remaining lengths.  A candidate that cannot
reach the k-th best score of any query is dropped, and the survivors are compacted before the next block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.sources.tables import read_table

#: Queries compared in one pass over the candidates; with 64 dimensions they take 2 MB.
QUERIES_PER_PASS = 4_096
CANDIDATES_PER_TILE = 1_024
BLOCK_DIMENSIONS = 16


def finite_vectors(rows: DataFrame, vector: str) -> DataFrame:
    """Without the rows whose vector is null or holds null, NaN or an infinity."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    return rows.where(F.col(vector).isNotNull() & ~bad)


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """One row per vector; shorter vectors end in zeros, and dimensions that no query has are left out."""
    sizes = np.diff(vectors.offsets.to_numpy())
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if len(sizes) and (sizes == width).all():
        return values.reshape(-1, width)
    out = np.zeros((len(sizes), width))
    row = np.repeat(np.arange(len(sizes)), sizes)
    at = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[row[at < width], at[at < width]] = values[at < width]
    return out


def _rest(x: np.ndarray) -> np.ndarray:
    """For each block of dimensions, the length of what comes after it."""
    squares = np.cumsum((x * x)[:, ::-1], axis=1)[:, ::-1]
    after = np.column_stack([squares, np.zeros(len(x))])[:, BLOCK_DIMENSIONS::BLOCK_DIMENSIONS]
    return np.sqrt(after) * (1 + 1e-9)


class _Best:
    """The k best candidates so far of every query, ties to the smaller id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.k, self.rest = ids, k, _rest(vectors)
        self.columns = np.ascontiguousarray(vectors.T)
        self.least = np.full(len(ids), -np.inf)
        self.found = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        columns, rest = np.ascontiguousarray(vectors.T), _rest(vectors)
        scores = np.zeros((len(self.ids), len(ids)))
        for i, a in enumerate(range(0, len(columns), BLOCK_DIMENSIONS)):
            scores += self.columns[a : a + BLOCK_DIMENSIONS].T @ columns[a : a + BLOCK_DIMENSIONS]
            if i < rest.shape[1] and np.isfinite(self.least).all():
                alive = ((self.least - scores.max(axis=1))[:, None] <= self.rest[:, i][:, None] * rest[:, i].max()).any(axis=1)
                near = (scores[alive] + self.rest[alive, i][:, None] * rest[:, i] >= self.least[alive][:, None]).any(axis=0)
                if near.mean() < 0.9:
                    ids, columns, rest, scores = ids[near], columns[:, near], rest[near], scores[:, near]
        scores[self.ids[:, None] == ids] = -np.inf
        least = self.least
        if len(ids) >= self.k:
            least = np.maximum(least, np.partition(scores, len(ids) - self.k, axis=1)[:, len(ids) - self.k])
        query, which = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
        new = (query, ids[which], scores[query, which])
        query, ids, scores = (np.concatenate(x) for x in zip(self.found, new))
        order = np.lexsort((ids, -scores, query))
        query, ids, scores = query[order], ids[order], scores[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        full = place == self.k - 1
        self.least[query[full]] = scores[full]
        self.found = tuple(x[place < self.k] for x in (query, ids, scores))


def top_k(candidates: DataFrame, queries: DataFrame, k: int, queries_per_pass: int = QUERIES_PER_PASS) -> DataFrame:
    """The ``k`` candidates with the largest inner product for every query: query_id, rank, vec_id, score.

    Both sides have vec_id (long) and vector (array of double); rows with a null id take no part, nor do
    vectors that are null or hold null or non-finite values.  A query never finds rows with its own id.
    Ties go to the smaller id.  If a query id is repeated, its smallest vector counts; repeated
    candidates are all found.  A shorter vector counts as ending in zeros.
    """
    candidates = finite_vectors(candidates.select("vec_id", "vector").where("vec_id is not null"), "vector")
    queries = finite_vectors(queries.select("vec_id", "vector").where("vec_id is not null"), "vector")
    queries = queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    passes = -(-queries.count() // queries_per_pass) or 1
    found = None
    for i in range(passes):
        rows = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == i).toPandas()
        width = max((len(v) for v in rows.vector), default=0)
        matrix = _matrix(pa.array(rows.vector, pa.list_(pa.float64())), width)
        block = queries.sparkSession.sparkContext.broadcast((rows.vec_id.to_numpy(np.int64), matrix))

        def search(batches, block=block):
            best = _Best(*block.value, k)
            for batch in batches:
                for tile in (batch.slice(a, CANDIDATES_PER_TILE) for a in range(0, len(batch), CANDIDATES_PER_TILE)):
                    best.add(tile["vec_id"].to_numpy(), _matrix(tile["vector"], block.value[1].shape[1]))
            query, ids, scores = best.found
            yield pa.RecordBatch.from_arrays([pa.array(best.ids[query]), pa.array(ids), pa.array(scores)], ["query_id", "vec_id", "score"])

        one = candidates.mapInArrow(search, "query_id long, vec_id long, score double")
        found = one if found is None else found.union(one)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def whole_steps(vector: Column, steps: int = 64) -> Column:
    """Components as whole numbers of 1/``steps``, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * steps).cast("double"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others, by integer inner product."""
    rows = finite_vectors(read_table(spark, root, "embeddings"), "embedding").select("vec_id", whole_steps(F.col("embedding")).alias("vector"))
    return top_k(rows, rows.where("vec_id % 20 = 0"), 20).withColumn("score", F.col("score").cast("long"))
