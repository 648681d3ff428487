"""Line removal against a plain loop over the same lines."""

import random

from pyspark.sql import functions as F

from plotline.llm.line_dedup import drop_repeated_lines, id_ranges

SCHEMA = "doc_id bigint, text string, n_lines string, line_no int, first_id int"
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_loop(rows, min_chars=10):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(FOLD)
    first = {}
    for doc_id, text in sorted(rows):
        for line in (text or "").split("\n"):
            first.setdefault(key(line), doc_id)
    out = set()
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < min_chars or first[key(x)] == doc_id]
        out.add((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return out


def test_batches_equal_a_plain_loop(spark):
    rng = random.Random(2)
    pool = [f"line number {i} of many" for i in range(60)] + ["short", "", "été était à lyon", "ÉTÉ était à LYON"]
    rows = []
    for doc_id in rng.sample(range(1000), 120):
        lines = [rng.choice(["", " ", "\t"]) + rng.choice([str.title, str])(rng.choice(pool)) for _ in range(8)]
        rows.append((doc_id, "\n".join([*lines, "a line that all hold"])))
    rows += [(2000, None), (2001, ""), (2002, "\n\n"), (2003, "x" * 300000), (2004, "x" * 300000 + "\r")]
    docs = spark.createDataFrame([(i, t, "old", 1, 1) for i, t in rows], SCHEMA)
    for parts in (1, 7):
        found = drop_repeated_lines(docs, id_ranges(docs, parts), fanout=2)
        assert found.columns == ["doc_id", "text", "line_no", "first_id", "n_lines", "n_dropped"]
        got = found.select("doc_id", "text", "n_lines", "n_dropped").collect()
        assert len(got) == len(rows) and {tuple(r) for r in got} == plain_loop(rows)
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("line_run_")]


def test_repeated_rows_missing_ids_and_empty_table(spark):
    line = "a line held by several rows"
    docs = spark.createDataFrame([(5, line), (5, line), (None, line), (4, line)], "doc_id bigint, text string")
    found = drop_repeated_lines(docs).groupBy("doc_id", "text").agg(F.count("*")).collect()
    assert {tuple(r) for r in found} == {(5, "", 2), (None, line, 1), (4, line, 1)}
    assert drop_repeated_lines(docs.limit(0), id_ranges(docs.limit(0), 3)).count() == 0
