"""Repeated passages and licence notices against plain loops over made-up texts."""

import random
import textwrap
from collections import defaultdict

import numpy as np

from plotline.llm.license_scan import align, scan_licenses
from plotline.llm.license_texts import NOTICES
from plotline.llm.repeated_passages import repeated_passages

SCHEMA = "doc_id bigint, text string, shared int, prefix int"


def test_passages_equal_all_stretches(spark):
    rng = random.Random(1)
    words = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    passages = [words(n) for n in (49, 50, 51, 80, 300)]
    rows = []
    for i in range(60):
        text = words(rng.randrange(80))
        for passage in rng.sample(passages, rng.randrange(3)):
            text += passage + words(rng.randrange(20))
        rows.append((i, " ".join(text).upper() if i % 5 == 0 else "\n".join(text)))
    rows += [(100, None), (101, ""), (102, "x " * 400), (103, "x " * 400), (104, " ".join(words(200)) + " y" * 300)]
    held = defaultdict(set)
    runs = lambda t: [tuple(t[i : i + 50]) for i in range(len(t) - 49)]
    for doc_id, text in rows:
        for run in runs((text or "").lower().split()):
            held[run].add(doc_id)
    expected = {
        (doc_id, i + j)
        for doc_id, text in rows
        for i, run in enumerate(runs((text or "").lower().split()))
        if len(held[run]) > 1
        for j in range(50)
    }
    docs = spark.createDataFrame([(i, t, 1, 1) for i, t in rows], SCHEMA)
    found = repeated_passages(docs).collect()
    assert {(r["doc_id"], r["first_word"] + j) for r in found for j in range(r["n_words"])} == expected
    assert all(r["first_doc_id"] <= r["doc_id"] and r["n_docs"] > 1 for r in found)
    assert repeated_passages(docs.limit(0)).count() == 0


def test_each_stretch_survives_in_its_first_document(spark):
    x, p, q = ([f"{name}{i}" for i in range(70)] for name in "xpq")
    texts = {1: p, 5: x + p, 9: x + p, 12: q + p, 15: q + p + x, 20: p + x, 21: p + x}
    docs = spark.createDataFrame([(i, " ".join(t), 1, 1) for i, t in texts.items()], SCHEMA)
    own, other = defaultdict(set), defaultdict(set)
    for r in repeated_passages(docs).collect():
        words = range(r["first_word"], r["first_word"] + r["n_words"])
        (own if r["first_doc_id"] == r["doc_id"] else other)[r["doc_id"]].update(words)
    runs = lambda t: {tuple(t[i : i + 50]): i for i in range(len(t) - 49)}
    first = {}
    for doc_id, text in texts.items():
        for run in runs(text):
            first.setdefault(run, doc_id)
    for doc_id, text in texts.items():
        gone = other[doc_id] - own[doc_id]
        kept = {run for run, i in runs(text).items() if gone.isdisjoint(range(i, i + 50))}
        assert kept == {run for run in runs(text) if first[run] == doc_id}


def test_notices_are_found_in_place(spark):
    rng = random.Random(2)
    noise = lambda n: " ".join(rng.choices(["data", "model", "this", "file", "the", "software"], k=n))
    changed = NOTICES["MIT"].split()
    changed[7:7] = ["#", "#"]
    del changed[30]
    changed[50] = "other"
    rows = [(i, f"{noise(30)} {text}\n{noise(9)}") for i, text in enumerate(NOTICES.values())]
    rows += [(100, f"{noise(5)} {' '.join(changed)}"), (101, noise(500)), (102, None), (103, "")]
    docs = spark.createDataFrame([(i, t, 1, 1) for i, t in rows], SCHEMA)
    found = {r["doc_id"]: r for r in scan_licenses(docs).collect()}
    assert set(found) == {*range(len(NOTICES)), 100}
    for i, (name, text) in enumerate(NOTICES.items()):
        assert (found[i]["template"], found[i]["coverage"]) == (name, 1.0)
        assert (found[i]["first_word"], found[i]["end_word"]) == (30, 30 + len(text.split()))
    assert found[100]["template"] == "MIT" and 0.95 < found[100]["coverage"] < 1
    assert found[100]["first_word"] == 5 and found[100]["end_word"] == 5 + len(changed)


def test_versions_and_changed_notices_are_told_apart(spark):
    gpl_2 = NOTICES["GPL-2.0-or-later"]
    texts = {
        "BSD-2-Clause": NOTICES["BSD-2-Clause"],
        "BSD-3-Clause": NOTICES["BSD-3-Clause"],
        "GPL-2.0-or-later": "\n".join(f" * {line}" for line in textwrap.wrap(gpl_2, 70)),
        "GPL-2.0-short": "It is licensed under the GNU General Public License, version 2",
        "AGPL-3.0-or-later": NOTICES["AGPL-3.0-or-later"],
        "MIT-short": "Released under an MIT License.",
        "CC-BY-NC-4.0-short": "Licenced under CC BY-NC 4.0!",
        "GPL-2.0-text": NOTICES["GPL-2.0-text"].replace("Franklin Street", "Temple Place"),
        None: "Released under the Foo License. Licensed under CC BY-NC 9.0.",
    }
    docs = spark.createDataFrame([(i, t, 1, 1) for i, t in enumerate(texts.values())], SCHEMA)
    found = [(r["doc_id"], r["template"]) for r in scan_licenses(docs).collect()]
    assert sorted(found) == [(i, name) for i, name in enumerate(texts) if name]


def test_documents_count_once_however_often_they_repeat_a_stretch(spark):
    """Made-up texts: two documents repeat one word, a third holds it too seldom."""
    rows = [(1, "word " * 400), (2, "word " * 400), (3, "word " * 40)]
    found = repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {tuple(r) for r in found} == {(1, 0, 400, 1, 2), (2, 0, 400, 1, 2)}


def test_alignment_equals_a_plain_search():
    rng = random.Random(3)
    for _ in range(300):
        template, text = ([rng.randrange(1, 6) for _ in range(rng.randrange(1, 12))] for _ in range(2))
        shift, band = rng.randrange(-4, 8), rng.randrange(1, 9)
        best = {(0, 0, 0)}
        for i, word in enumerate(template):
            near = [at for at in range(len(text)) if abs(at - i - shift) <= band and text[at] == word]
            best |= {
                (matched + 1, first if matched else at, -at - 1)
                for at in near
                for matched, first, end in best
                if not matched or at >= -end
            }
        matched, first, end = align(*(np.array(w, np.uint64) for w in (template, text)), shift, band)
        assert matched == max(best)[0]
        assert not matched or (matched, first, -end) in best


def test_complete_licence_is_found_with_a_tenth_of_its_words_changed(spark):
    words = NOTICES["GPL-3.0-text"].split()
    rng = random.Random(4)
    for i in rng.sample(range(100, len(words)), len(words) // 10):
        words[i] = "changed"
    found = scan_licenses(spark.createDataFrame([(1, " ".join(words), 1, 1)], SCHEMA)).collect()
    assert [r["template"] for r in found] == ["GPL-3.0-text"] and 0.88 < found[0]["coverage"] < 0.92
