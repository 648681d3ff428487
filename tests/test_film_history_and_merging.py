"""Version history, merged films, predicted genres and matched topics against plain loops."""

import itertools
import json
import os
import random

import pytest
from pyspark.sql import functions as F

from plotline.operators import export, genres
from plotline.operators.history import version_history
from plotline.plans.topic_jobs import match_topics
from plotline.sources import tables
from tests.feed_model import replay


def plain_history(hits, edits):
    """Replay the feed up to each version in turn; a state begins wherever the film's version is that one."""
    states = {}
    for hit_id in {r["hit_id"] for r in [*hits, *edits]}:
        own = [h for h in hits if h["hit_id"] == hit_id]
        fed = [e for e in edits if e["hit_id"] == hit_id]
        newest = max([h["version"] for h in own], default=None)
        for version in sorted({r["version"] for r in own + fed}):
            if newest is not None and version <= newest:
                exported = [h for h in own if h["version"] == version]
                found = replay(exported, []) if exported else {}
            else:
                found = replay(own, [e for e in fed if e["version"] <= version])
            if found and found[hit_id][0] == version:
                states[hit_id, version] = found[hit_id][1]
    return states


def made_up_feed():
    """Made-up films and changes with many equal versions, skipped updates, deletes and repeated rows."""
    rng, hits, edits = random.Random(8), [], []
    body = lambda: rng.choice([json.dumps({"title": f"t{rng.randrange(99)}", "runtime": rng.randrange(200)})] * 4 + ["[1]", "{bad"])
    for film in range(60):
        hits += [{"hit_id": f"h{film}", "version": v, "body": body()} for v in rng.sample(range(1, 6), rng.randrange(3))]
        for _ in range(rng.randrange(12)):
            op = rng.choice(["index", "update", "update", "update", "delete"])
            text = None if op == "delete" else rng.choice([body(), json.dumps({"title": None}), "{}"])
            edits.append({"change_id": len(edits), "hit_id": f"h{film}", "op": op, "version": rng.randrange(3, 12), "body": text})
    return hits, edits + edits[::7]


def test_history_equals_a_replay_also_with_equal_versions(spark):
    hits, edits = made_up_feed()
    found = version_history(
        spark.createDataFrame(hits, "hit_id string, version bigint, body string"),
        spark.createDataFrame(edits, "change_id bigint, hit_id string, op string, version bigint, body string"),
    ).collect()
    expected = plain_history(hits, edits)
    record = lambda value: value if isinstance(value, dict) else {}
    assert {(r["hit_id"], r["version"]): (r["title"], r["runtime"]) for r in found} == {
        key: (record(value).get("title"), record(value).get("runtime")) for key, value in expected.items()
    }
    assert len(found) == len(expected)
    live = replay(hits, edits)
    assert {(r["hit_id"], r["version"]) for r in found if r["next_version"] is None} == {(k, v[0]) for k, v in live.items()}
    assert all(r["next_version"] is None or r["next_version"] > r["version"] for r in found)


def test_merged_films_equal_a_plain_loop(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    decoded = export.decode_movie_hits(tables.read_movie_hits(spark, folder))
    # Made up for the test: films share catalogue numbers far more often than in the data.
    shared = F.when(F.col("movie.id").isNotNull(), F.col("movie.id") % 40)
    decoded = decoded.withColumn("movie", F.col("movie").withField("id", shared))
    films = {}
    for row in decoded.where("status != 'unparseable'").select("hit_id", "version", "movie.*").collect():
        films.setdefault(row["hit_id"] if row["id"] is None else row["id"], []).append(row)
    expected = set()
    for rows in films.values():
        rows.sort(key=lambda r: (-r["version"], r["hit_id"]))
        first = lambda name, rows=rows: next((r[name] for r in rows if r[name] is not None), None)
        fields = [first(n) for n in ("title", "overview", "release_date", "runtime", "vote_count")]
        listed = next((tuple(r["genres"]) for r in rows if r["genres"]), ())
        expected.add((rows[0]["hit_id"], rows[0]["id"], tuple(sorted(r["hit_id"] for r in rows)), *fields, listed))
    found = export.merge_duplicate_movies(decoded).collect()
    assert {tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in found} == expected
    assert len(found) == len(expected)


def test_a_film_never_trains_the_model_that_judges_it(spark):
    """Made-up films: a word found in one film alone would give its genre away to a model that saw it."""
    rows = [(f"f{i}", [f"only{i}"] * 20, [f"g{i % 5}"]) for i in range(60)] + [("x", ["only3"] * 20, []), ("y", [], ["g1"]), ("z", ["new"], None)]
    films = spark.createDataFrame(rows, "hit_id string, tokens array<string>, genres array<string>")
    found = {r["hit_id"]: r for r in genres.predict_genres(films).collect()}
    assert set(found) == {r[0] for r in rows} - {"y"}
    assert found["x"]["genre"] == "g3" and not found["x"]["has_genres"]
    right = sum(found[i]["genre"] == g[0] for i, _, g in rows[:60])
    assert right < 30
    assert genres.predict_genres(films.where("hit_id = 'x'")).count() == 0
    assert [r["genre"] for r in genres.predict_genres(films.where("hit_id = 'f1'")).collect()] == [None]


def test_predicted_genres_beat_the_most_common_one(spark):
    """Made-up synopses in which three words of ten tell the genre."""
    rng = random.Random(6)
    words = {g: [f"{g}{k}" for k in range(30)] for g in ("war", "love", "space")}
    rows = []
    for i in range(600):
        own = rng.sample(sorted(words), rng.choice([1, 1, 2]))
        rows.append((f"m{i}", [rng.choice(words[rng.choice(own)]) if rng.random() < 0.3 else f"w{rng.randrange(200)}" for _ in range(25)], own))
    found = genres.predict_genres(spark.createDataFrame(rows, "hit_id string, tokens array<string>, genres array<string>"))
    own = {r[0]: r[2] for r in rows}
    assert sum(r["genre"] in own[r["hit_id"]] for r in found.collect()) > 0.9 * len(rows)


def test_topics_are_matched_by_their_labels(spark):
    """Made-up reports: the new model numbers the same three topics differently."""
    labels = {"0": "abc", "1": "bcd", "2": "xyz"}
    renamed = {"0": "xyw", "1": "abe", "2": "bcd"}
    report = lambda lists: spark.createDataFrame(
        [(t, i + 1, label) for t, text in lists.items() for i, label in enumerate(text)], "topic_id string, rank int, label string"
    )
    found = match_topics(report(labels), report(renamed)).collect()
    assert {(r["topic_id"], r["new_topic_id"]) for r in found if r["is_match"]} == {("0", "1"), ("1", "2"), ("2", "0")}
    assert len(found) == 9 and all("".join(r["terms"]) == labels[r["topic_id"]] for r in found)
