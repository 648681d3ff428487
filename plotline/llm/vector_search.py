"""Exact top-k inner products, pruned by segment means and deviations.

For two vectors cut into segments of ``n`` components, the squared distance is at
least ``sum(n * ((mean_q - mean_x)**2 + (dev_q - dev_x)**2))``.  With the lengths
of both vectors this bounds their inner product from above.  Coarse segments give
a cheap, loose bound, fine ones a tight bound.  Candidates are tested coarse to
fine, and only survivors are multiplied out.  A bound is compared with the k-th
best product found so far, so no neighbour is ever lost.

Queries and candidates are dealt into blocks, and each pair of blocks is one
task's work.  A block's best ``k`` for each of its queries go on to a last ranking.
Components are whole numbers, so all products are exact and ties are real.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plotline.sources.tables import read_table

QUERY_BLOCK = 500
CANDIDATE_BLOCK = 10_000
SEGMENTS = (4, 16)


def whole_components(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id, x``: each component times ``scale``, rounded down.

    Vectors that are null or empty, or that hold null, infinite or undefined
    components, and rows without ``vec_id`` are left out.
    """
    values = F.transform("embedding", lambda v: v.cast("double"))
    bad = lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == math.inf)
    found = vectors.where("vec_id is not null and size(embedding) > 0").select("vec_id", values.alias("x"))
    found = found.where(~F.exists("x", bad))
    return found.select("vec_id", F.transform("x", lambda v: F.floor(scale * v)).alias("x"))


def _segment_statistics(x: np.ndarray, segments: int) -> np.ndarray:
    """Weighted means and deviations of the segments: the inner product of two rows is bounded by theirs."""
    size = -(-x.shape[1] // segments)
    columns = []
    for at in range(0, x.shape[1], size):
        part = x[:, at : at + size]
        root = math.sqrt(part.shape[1])
        columns += [part.mean(axis=1) * root, part.std(axis=1) * root]
    return np.column_stack(columns)


def _best_of_block(queries: pd.DataFrame, candidates: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best candidates of a block for each query, ties to the smaller ``vec_id``."""
    candidates = candidates.sort_values("vec_id", kind="stable")
    ids = candidates["vec_id"].to_numpy()
    x = np.stack(candidates["x"].to_numpy()).astype(np.float64)
    q = np.stack(queries["x"].to_numpy()).astype(np.float64)
    # Sums below 2**53 are exact in floating point; larger ones need whole numbers.
    exact = np.abs(x).max(initial=0) * np.abs(q).max(initial=0) * x.shape[1] < 2**53
    levels = [(_segment_statistics(q, s), _segment_statistics(x, s)) for s in SEGMENTS if s < x.shape[1]]
    slack = 1e-6 * (1 + np.abs(x).max(initial=0) * np.abs(q).max(initial=0))
    rows = []
    for i, query_id in enumerate(queries["vec_id"].to_numpy()):
        alive = np.flatnonzero(ids != query_id)
        floor = -math.inf
        for own, theirs in levels:
            bound = theirs[alive] @ own[i] + slack
            if floor == -math.inf and len(alive) > k:
                # The candidates that look best give a first k-th best product.
                first = alive[np.argpartition(-bound, k - 1)[:k]]
                floor = np.sort(x[first] @ q[i])[0]
            alive = alive[bound >= floor]
        if exact:
            score = (x[alive] @ q[i]).astype(np.int64)
        else:
            score = np.array([sum(int(a) * int(b) for a, b in zip(x[j], q[i], strict=True)) for j in alive], object)
        best = np.argsort(-score, kind="stable")[:k]
        rows += [(query_id, ids[alive[j]], score[j]) for j in best]
    return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"])


def top_products(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` largest inner products of each query.

    Both inputs have rows ``vec_id, x`` with whole components (see
    ``whole_components``).  A query is not its own candidate.  Only vectors of the
    same length are compared.  Ties go to the smaller ``vec_id``.  Rows that repeat a
    ``vec_id`` count once.
    """
    queries, candidates = (v.dropDuplicates(["vec_id"]) for v in (queries, candidates))
    blocks = lambda rows, size: max(1, -(-rows.count() // size))
    n_queries, n_candidates = blocks(queries, QUERY_BLOCK), blocks(candidates, CANDIDATE_BLOCK)
    # Both sides are dealt by a hash of the block numbers, which depends on their type.
    place = lambda n, salt: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.select("vec_id", "x", F.size("x").alias("n"), place(n_queries, 1).alias("a"), every(n_candidates).alias("b"))
    right = candidates.select(
        "vec_id", "x", F.size("x").alias("n"), every(n_queries).alias("a"), place(n_candidates, 2).alias("b")
    )

    def search(own: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        if own.empty or others.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        return _best_of_block(own, others, k)

    keys = ["n", "a", "b"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys))
    found = found.applyInPandas(search, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best partners among all ``embeddings`` for every 50th of them."""
    vectors = whole_components(read_table(spark, folder, "embeddings"))
    return top_products(vectors.where("vec_id % 50 = 0"), vectors, k=5)
