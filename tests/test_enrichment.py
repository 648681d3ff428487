"""Reconciliation, merged casts, revenue estimates and index updates against plain loops and their laws."""

import json
import os
import statistics
from collections import defaultdict
from math import log

import pytest
from pyspark.sql import functions as F

from plotline.operators.movies import decode_frame, decode_records
from plotline.operators.revenue import predict_revenue
from plotline.plans import enrichment_jobs, topic_jobs
from plotline.plans.weighting_jobs import top_keywords_per_movie
from plotline.sources import tables


def data(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def made_up_films(spark, revenues):
    """Made-up films whose budgets follow their place in the list."""
    rows = [(f"h{i:02}", json.dumps({"budget": 1000.0 * 2 ** (i % 9), "revenue": r})) for i, r in enumerate(revenues)]
    return decode_records(spark.createDataFrame([*rows, ("bad", "[")], "hit_id string, body string"))


def test_no_film_is_judged_by_its_own_revenue(spark):
    revenues = [3000 * 2 ** (i % 9) if i % 4 else 0 for i in range(40)]
    first = {r["hit_id"]: r for r in predict_revenue(made_up_films(spark, revenues)).collect()}
    assert set(first) == {f"h{i:02}" for i in range(40)}
    assert all((r["revenue"] or 0) == revenues[int(r["hit_id"][1:])] and r["predicted_revenue"] > 0 for r in first.values())
    other = predict_revenue(made_up_films(spark, [10**12 if i == 5 else r for i, r in enumerate(revenues)]))
    other = {r["hit_id"]: r["predicted_revenue"] for r in other.collect()}
    assert other["h05"] == pytest.approx(first["h05"]["predicted_revenue"])
    assert any(abs(other[h] / r["predicted_revenue"] - 1) > 0.01 for h, r in first.items())
    assert predict_revenue(made_up_films(spark, [0, 5])).count() == 0
    assert predict_revenue(made_up_films(spark, [7, 0, 5])).where("predicted_revenue > 0").count() == 3


def test_index_updates_hold_keywords_and_topics(spark, tmp_path):
    rows = enrichment_jobs.enrich_movie_index(spark, data("sf0.001"), str(tmp_path / "bulk")).collect()
    keywords, names = defaultdict(list), {}
    for r in top_keywords_per_movie(spark, data("sf0.001")).orderBy("hit_id", "rank").collect():
        keywords[r["hit_id"]].append(r["term"])
    for r in topic_jobs.dominant_topic_per_movie(spark, data("sf0.001")).collect():
        names[r["hit_id"]] = r["topic_id"]
    versions = dict(tables.read_movie_hits(spark, data("sf0.001")).groupBy("hit_id").agg(F.max("version")).collect())
    assert {r["hit_id"]: r["keywords"] for r in rows} == keywords and {r["hit_id"]: r["topic_id"] for r in rows} == names
    assert len({(r["topic_id"], *r["topic_terms"]) for r in rows}) == len({r["topic_id"] for r in rows})
    for r in rows:
        assert r["version"] == versions[r["hit_id"]] and len(r["topic_terms"]) == 10
        assert json.loads(r["body"]) == {n: r[n] for n in ("keywords", "topic_id", "topic_terms")}
    lines = [json.loads(r["value"]) for r in spark.read.text(str(tmp_path / "bulk")).collect()]
    assert sorted(x["update"]["_id"] for x in lines if "update" in x) == sorted(keywords)
    assert sum("doc" in x for x in lines) == len(rows)
