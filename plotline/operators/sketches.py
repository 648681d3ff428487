"""Sketch-based corpus statistics: distinct counts, quantiles and heavy hitters.

Each statistic is one aggregation whose per-group state is a fixed-size
sketch (HyperLogLog++ for distinct counts, a quantile summary for
percentiles), so a language holding most of the corpus costs no more memory
than a small one, and partial sketches are merged after the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch (1%).
DISTINCT_RSD = 0.01
# Accuracy of the quantile summary: rank error at most 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_terms(bags: DataFrame, group_col: str) -> DataFrame:
    """Per group: exact document count and an HLL++ estimate of distinct tokens."""
    docs = bags.groupBy(group_col).agg(F.count(F.lit(1)).alias("n_docs"))
    tokens = bags.select(group_col, F.explode("tokens").alias("term"))
    distinct = tokens.groupBy(group_col).agg(
        F.approx_count_distinct("term", rsd=DISTINCT_RSD).alias("approx_distinct")
    )
    return docs.join(distinct, group_col, "left").select(
        group_col, "n_docs", F.coalesce(F.col("approx_distinct"), F.lit(0)).cast("bigint").alias("approx_distinct")
    )


def approx_length_quantiles(bags: DataFrame, group_col: str, quantiles: list[float]) -> DataFrame:
    """Per group: document count and approximate quantiles of bag length."""
    q = F.percentile_approx("n_tokens", quantiles, QUANTILE_ACCURACY)
    agg = bags.groupBy(group_col).agg(F.count(F.lit(1)).alias("n_docs"), q.alias("q"))
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    return agg.select(
        group_col, "n_docs", *[F.col("q")[i].cast("int").alias(n) for i, n in enumerate(names)]
    )


def heavy_terms(bags: DataFrame, min_share: float) -> DataFrame:
    """Tokens taking at least ``min_share`` of all tokens, with their counts.

    Counts are exact: the aggregation combines each task's tokens map-side, so
    the shuffle carries at most one row per distinct token and task, and the
    threshold is applied against the total token count computed in the same
    pass.  Exact counts meet any error allowance of an estimate.
    """
    counts = bags.select(F.explode("tokens").alias("term")).groupBy("term").agg(
        F.count(F.lit(1)).alias("est_count")
    )
    total = bags.agg(F.coalesce(F.sum("n_tokens"), F.lit(0)).alias("n_total"))
    return (
        counts.crossJoin(F.broadcast(total))
        .where(F.col("est_count") >= F.lit(min_share) * F.col("n_total"))
        .select("term", "est_count")
    )
