"""Exports as JSON lines, word lists as CSV, and records with nested fields; all rows are made up for the tests."""

from __future__ import annotations

import datetime
import json

from plotline.operators.records import conform_records
from plotline.sources import tables, word_lists


def test_json_lines_export_keeps_bodies_exact(spark, tmp_path):
    bodies = ['{"title": "A"}', '{"cut off', "", 'say "hi"\nthere\r\n\u2028\u0085 \U0001f3ac\\', None]
    lines = [
        json.dumps({"body": b, "version": i, "hit_id": f"h{i}", "index_name": "f", "exported_at": "2025-06-30T23:59:59.000001Z"})
        for i, b in enumerate(bodies)
    ]
    path = tmp_path / "export.json"
    path.write_text("\n\n".join([*lines, lines[0]]) + "\n", encoding="utf-8")
    found = tables.read_export(spark, str(path), "json", {"mode": "FAILFAST"})
    assert sorted((r.hit_id, r.version, r.body) for r in found.collect() if r.body is not None) == sorted(
        [(f"h{i}", i, b) for i, b in enumerate(bodies) if b is not None] + [("h0", 0, bodies[0])]
    )
    times = {r.t for r in found.selectExpr("unix_micros(exported_at) as t").collect()}
    moment = datetime.datetime(2025, 6, 30, 23, 59, 59, 1, tzinfo=datetime.timezone.utc)
    assert times == {round(moment.timestamp()) * 10**6 + 1}


def test_word_lists_from_csv(spark, tmp_path):
    stop, names = tmp_path / "stop.csv", tmp_path / "names.csv"
    stop.write_text('rank,stopwords\n1, the \n2,"a,b"\n3,"say ""x"""\n4,"two\nlines"\n5,""\n6,\n7,été\n7,été\n', encoding="utf-8")
    names.write_text("firstname,usage_count\nÉVA,3\nBo,1\neva,2\n Al,1\n", encoding="utf-8")
    found = [tuple(r) for r in word_lists.read_word_lists(spark, str(stop), str(names)).collect()]
    words = [" the ", "a,b", 'say "x"', "two\nlines", "été"]
    expected = [("stopwords", w) for w in words] + [("firstnames", w) for w in ["éva", "eva", " al"]]
    assert sorted(found) == sorted(expected)


def test_records_with_nested_fields(spark):
    rows = [(1, '{"who": {"name": "Ann"}, "parts": [1, "x"]}'), (2, '{"who": [], "parts": []}')]
    df = spark.createDataFrame(rows, "id int, payload string")
    typed, rejected = conform_records(df, "payload", [("who", "object", "who"), ("parts", "array", "parts")], ["id"])
    found = typed.selectExpr("id", "cast(who['name'] as string) as name", "size(parts) as n").collect()
    assert [tuple(r) for r in found] == [(1, "Ann", 2)]
    assert [(r.id, r.bad_fields) for r in rejected.collect()] == [(2, ["who"])]
