"""Periodic runs against a plain search over all periods."""

import hashlib
import random

from plotline.llm.periodic_runs import collapse_runs, run_report

SCHEMA = "doc_id bigint, text string, runs int, start string"


def plain_runs(words):
    runs, n = [], len(words)
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            if words[i] != words[i + q]:
                i += 1
                continue
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            shorter = any(all(words[x] == words[x + d] for x in range(i, j + q - d)) for d in range(1, q))
            if j + q - i >= max(6, 4 * q) and not shorter:
                runs.append((i, j + q - i, q))
            i = j
    return sorted(runs)


def corpus():
    """Made-up texts of few different words with repeated stretches, also stretches that repeat inside."""
    rng, texts = random.Random(4), []
    for _ in range(400):
        kinds = rng.choice([1, 2, 3, 5])
        words = [f"w{rng.randrange(kinds)}" for _ in range(rng.randrange(90))]
        unit = [f"w{rng.randrange(kinds)}" for _ in range(rng.randrange(1, 14))]
        if rng.random() < 0.5:
            unit = unit[:3] * rng.randrange(1, 6) + unit[3:]
        at = rng.randrange(len(words) + 1)
        words[at:at] = (unit * 8)[: rng.randrange(100)]
        texts.append(rng.choice([" ", "\n", " \t "]).join(words))
    return [*texts, None, "", " \n ", "a", "Übung " * 7, " ".join(f"w{i}" for i in range(50)) * 4]


def test_runs_and_collapsed_texts_equal_a_plain_search(spark):
    texts = corpus()
    rows = [(i, text, 1, "s") for i, text in enumerate(texts)] + [(None, "a a a a a a a", None, None)]
    found = {r["doc_id"]: r for r in collapse_runs(spark.createDataFrame(rows, SCHEMA)).collect()}
    report = {r["doc_id"]: r for r in run_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == len(rows) and found[None]["collapsed"] == "a"
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = plain_runs(words)
        gone = {x for start, length, period in runs for x in range(start + period, start + length)}
        kept = " ".join(w for x, w in enumerate(words) if x not in gone)
        assert [tuple(r) for r in found[i]["runs"]] == runs
        assert (found[i]["n_words"], found[i]["collapsed"]) == (len(words), kept)
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2])) if runs else (None, None, None)
        milli = 1000 * best[1] // best[2] if runs else None
        digest = hashlib.sha256("".join("%d,%d,%d\n" % r for r in runs).encode()).hexdigest()
        assert tuple(report[i])[1:7] == (len(runs), *best, milli, digest)


def test_very_long_text_and_empty_table(spark):
    words = [f"w{i % 70_001}" for i in range(300_000)]
    docs = spark.createDataFrame([(1, " ".join(words), None, None), (2, "x " * 500_000, None, None)], SCHEMA)
    found = {r["doc_id"]: r for r in collapse_runs(docs).collect()}
    assert [tuple(r) for r in found[1]["runs"]] == [(0, 300_000, 70_001)]
    assert [tuple(r) for r in found[2]["runs"]] == [(0, 500_000, 1)]
    assert found[1]["collapsed"] == " ".join(words[:70_001]) and found[2]["collapsed"] == "x"
    assert collapse_runs(spark.createDataFrame([], SCHEMA)).count() == 0
