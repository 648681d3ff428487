"""Strict record conversion and film decoding on hand-made JSON rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from plotline.operators import export, movies
from plotline.operators.cast import CAST_RECORD_FIELDS
from plotline.operators.records import conform_records


def test_cast_records_all_or_nothing(spark):
    # Made-up cast payloads covering each rejection rule.
    rows = [
        (1, '{"role": "lead", "name": "Ann Lee", "facebookLikes": 12}'),
        (2, '{"name": " Bo ", "facebookLikes": -3, "role": "extra", "character": "x"}'),
        (3, '{"role": "lead", "name": "Cy"}'),
        (4, '{"role": "lead", "name": "Di", "facebookLikes": "259"}'),
        (5, '{"role": "lead", "name": "Ed", "facebookLikes": 12.5}'),
        (6, '{"role": "lead", "name": "Fa", "facebookLikes": true}'),
        (7, '{"role": 7, "name": "Gu", "facebookLikes": 1}'),
        (8, '{"role": "lead", "name": {"first": "Ha"}, "facebookLikes": 1}'),
        (9, '{"role": "lead", "name": null, "facebookLikes": 1}'),
        (10, '{"role": "lead", "name": "Io", "facebookLikes": 2787965087}'),
        (11, '[{"role": "lead", "name": "Jo", "facebookLikes": 1}]'),
        (12, '{"role": "lead", "name": "Ka", "facebookLikes": 1e3}'),
        (13, "{oops"),
        (14, '{"role": "", "name": "Lu", "facebookLikes": 2147483647}'),
    ]
    df = spark.createDataFrame([(i, f"h{i}", p) for i, p in rows], "record_id long, hit_id string, payload string")
    typed, rejected = conform_records(df, "payload", CAST_RECORD_FIELDS, keep=["record_id", "hit_id"])
    got = {r.record_id: (r.role, r.name, r.facebook_likes) for r in typed.collect()}
    assert got == {1: ("lead", "Ann Lee", 12), 2: ("extra", " Bo ", -3), 14: ("", "Lu", 2147483647)}
    reasons = {r.record_id: (r.reason, list(r.bad_fields)) for r in rejected.collect()}
    assert set(reasons) == set(range(3, 14))
    assert reasons[3] == ("bad_fields", ["facebookLikes"])
    assert reasons[11][0] == "not_an_object"
    assert reasons[13][0] == "not_an_object"


def _decode(spark, bodies):
    df = spark.createDataFrame([(f"h{i}", 1, b) for i, b in enumerate(bodies)], "hit_id string, version long, body string")
    return {r.hit_id: r for r in movies.decode_records(df).collect()}


def test_decoding_rules(spark):
    # Made-up film bodies, one rule per row.
    bodies = [
        '{"id": 1, "overview": "space pirate", "movieStats": {"casting": [{"role": "lead"}], "rating": {"score": 7.5}}}',
        '{"_id": "x", "_source": {"id": 2, "overview": ""}}',
        '{"id": 3, "unknown": true}',
        '{"id": 4, "revenue": 2787965087, "budget": 8026000}',
        '{"id": 5, "runtime": "95 min", "adult": "false", "genres": ["a", 1]}',
        "{oops",
        '{"id": 7, "movieStats": {"casting": [1, {"name": 5, "facebookLikes": "9"}], "rating": "high"}}',
    ]
    got = _decode(spark, bodies)
    m0 = got["h0"].movie
    assert m0.id == 1 and m0.overview == "space pirate"
    assert m0.movieStats.casting[0].role == "lead" and m0.movieStats.rating.score == 7.5
    assert list(m0.genres) == [] and got["h0"].status == "ok"
    assert got["h1"].movie.id == 2 and got["h1"].movie.overview == ""
    assert got["h2"].status == "ok" and got["h2"].movie.overview is None
    assert got["h3"].movie.revenue == 2787965087 and got["h3"].movie.budget == 8026000.0
    h4 = got["h4"]
    assert h4.status == "mistyped" and h4.movie.runtime is None and h4.movie.adult is None
    assert list(h4.bad_fields) == ["adult", "genres", "runtime"]
    assert got["h5"].status == "unparseable" and list(got["h5"].bad_fields) == []
    assert list(got["h6"].bad_fields) == [
        "movieStats.casting",
        "movieStats.casting.facebookLikes",
        "movieStats.casting.name",
        "movieStats.rating",
    ]


def test_current_hits_counts_copies_and_versions(spark):
    rows = [
        ("a", "films_v4", 2, "x2"),
        ("a", "films_v4", 2, "x2"),
        ("a", "films_v3", 1, "x1"),
        ("b", "films_v4", 5, "y"),
        ("A", "films_v4", 1, "z"),
    ]
    df = spark.createDataFrame(rows, "hit_id string, index_name string, version long, body string").withColumn(
        "exported_at", F.current_timestamp()
    )
    got = {r.hit_id: (r.version, r.body, r.n_copies, r.n_versions) for r in export.current_hits(df).collect()}
    assert got == {"a": (2, "x2", 2, 2), "b": (5, "y", 1, 1), "A": (1, "z", 1, 1)}
