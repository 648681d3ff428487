"""Similarity joins and sketches checked against brute force on the sf0.01 tables."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from plotline.operators import sketches
from plotline.operators.cooccurrence import cooccurrence_pmi
from plotline.plans import inputs


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_sketches_within_error(spark, folder):
    bags = inputs.bags(spark, folder).withColumn("g", F.substring("hit_id", 1, 1) < "M")
    exact = {
        r.g: r.n
        for r in bags.select("g", F.explode("tokens").alias("t")).groupBy("g").agg(F.countDistinct("t").alias("n")).collect()
    }
    for r in sketches.approx_distinct_terms(bags, "g").collect():
        assert abs(r.approx_distinct - exact[r.g]) <= 0.05 * exact[r.g]
    lengths = {}
    for r in bags.select("g", "n_tokens").collect():
        lengths.setdefault(r.g, []).append(r.n_tokens)
    for r in sketches.approx_length_quantiles(bags, "g", [0.5, 0.9, 0.99]).collect():
        values = lengths[r.g]
        n = len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert sum(x < v for x in values) <= (q + 0.01) * n
            assert sum(x <= v for x in values) >= (q - 0.01) * n
    tokens = [t for r in bags.select("tokens").collect() for t in r.tokens]
    counts: dict[str, int] = {}
    for t in tokens:
        counts[t] = counts.get(t, 0) + 1
    want = {t: c for t, c in counts.items() if c >= 0.005 * len(tokens)}
    got = {r.term: r.est_count for r in sketches.heavy_terms(bags, 0.005).collect()}
    assert got == want


def test_cooccurring_terms_are_named_in_order(spark):
    """Made-up bags; term numbers do not follow the alphabet."""
    bags = [["b", "a", "c", "b"], ["c", "b"], ["a", "b"], ["z", "a"], []]
    rows = [(f"h{i}", tokens, len(tokens)) for i, tokens in enumerate(bags)]
    bags_df = spark.createDataFrame(rows, "hit_id string, tokens array<string>, n_tokens int")
    vocab = spark.createDataFrame([(0, "c"), (1, "b"), (2, "a")], "term_id int, term string")
    found = {(r["term_a"], r["term_b"], r["n_ab"]): r["pmi"] for r in cooccurrence_pmi(bags_df, vocab, 2).collect()}
    assert found == pytest.approx({("a", "b", 2): math.log(2 * 5 / 9), ("b", "c", 2): math.log(2 * 5 / 6)})
