"""Near-duplicate groups against all-pairs comparison of small corpora."""

import random
import re

from pyspark.sql import Row

from plotline.llm import similar_sets
from plotline.llm.components import component_ids
from plotline.llm.near_duplicates import near_duplicates
from plotline.llm.stages import keep_one_of_each_group

SCHEMA = "doc_id bigint, text string, hub string, component_id int, key string"


def brute_force(rows, words, pct):
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets, root = {}, {}
    for doc_id, text in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(fold))
        spans = range(max(1, len(found) - words + 1)) if found else ()
        sets[doc_id] = {tuple(found[i : i + words]) for i in spans}
        root[doc_id] = doc_id

    def top(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= pct * len(sets[a] | sets[b]):
                x, y = sorted((top(a), top(b)))
                root[y] = x
    return {(d, len(sets[d]), top(d), top(d) == d) for d in sets}


def corpus():
    """Made-up texts: a large group of near copies, small groups, odd texts."""
    rng = random.Random(5)
    lexicon = [f"w{i}" for i in range(3000)]
    rows = []
    base = rng.choices(lexicon, k=150)
    for _ in range(60):
        copy = list(base)
        for at in rng.sample(range(150), rng.randrange(0, 16)):
            copy[at] = rng.choice(lexicon)
        rows.append(" ".join(copy))
    rows += [" ".join(base[: 150 - 5 * i]) for i in range(16)]
    for _ in range(12):
        text = rng.choices(lexicon, k=rng.randrange(4, 90))
        rows += [" ".join(text), " ".join(text).upper(), "\n".join(text[:-1])]
    rows += [None, "", " \t ", "One two", "one TWO", "été Éa b", "ÉTÉ Éa b", "x " * 40000]
    order = list(range(len(rows)))
    rng.shuffle(order)
    return list(zip(order, rows, strict=True))


def test_groups_equal_all_pairs_comparison(spark):
    rows = corpus()
    docs = spark.createDataFrame([(i, t, "h", 1, "k") for i, t in rows], SCHEMA)
    for words, pct in ((3, 85), (5, 80)):
        found = {tuple(r) for r in near_duplicates(docs, words, pct).collect()}
        assert found == brute_force(rows, words, pct)


def test_a_group_with_few_links_is_not_compared_in_pairs(spark, monkeypatch):
    """Made-up texts that differ from one missing original in two of 100 words, so few of them are linked."""
    tested = []
    compare = similar_sets._tested

    def counted(members, threshold_pct):
        tested.append(members.count())
        return compare(members, threshold_pct)

    monkeypatch.setattr(similar_sets, "_tested", counted)
    rng, rows = random.Random(3), []
    for i in range(400):
        copy = [f"w{i}" for i in range(100)]
        for at in rng.sample(range(100), 2):
            copy[at] = f"v{rng.randrange(20)}"
        rows.append((i, " ".join(copy)))
    found = near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"), 3, 85)
    assert {tuple(r) for r in found.collect()} == brute_force(rows, 3, 85)
    assert sum(tested) < 400 * 399 / 2 / 10


def few_links():
    """Made-up texts that each lack some words of one missing original."""
    rng = random.Random(4)
    words = [f"w{i}" for i in range(120)]
    return [(i, " ".join(w for w in words if rng.random() > 0.02 * (1 + i % 3))) for i in range(150)]


def test_families_of_bounded_size_are_listed_once(spark, monkeypatch):
    tested = []
    compare = similar_sets._tested

    def counted(members, threshold_pct):
        tested.append(members.count())
        return compare(members, threshold_pct)

    monkeypatch.setattr(similar_sets, "_tested", counted)
    found = near_duplicates(spark.createDataFrame(few_links(), "doc_id bigint, text string"), 3, 85)
    assert {tuple(r) for r in found.collect()} == brute_force(few_links(), 3, 85)
    assert len(tested) == 1


def test_larger_families_are_split_until_they_are_small(spark, monkeypatch):
    monkeypatch.setattr(similar_sets, "WHOLE_FAMILY", 12)
    monkeypatch.setattr(similar_sets, "_COLUMNS", 7)
    rows = few_links()
    found = near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"), 3, 85)
    assert {tuple(r) for r in found.collect()} == brute_force(rows, 3, 85)


def test_repeated_rows_missing_ids_and_empty_table(spark):
    rows = [(3, "a b c d e f"), (3, "a b c d e f"), (None, "a b c d e f"), (1, "a b c d e f"), (2, None)]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in rows], SCHEMA)
    found = sorted(near_duplicates(docs).collect(), key=str)
    expected = [(3, 2, 1, False), (3, 2, 1, False), (None, 2, None, True), (1, 2, 1, True), (2, 0, 2, True)]
    assert [tuple(r) for r in found] == sorted(expected, key=lambda r: str(Row("doc_id", "n_shingles", "component_id", "kept")(*r)))
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(40)] + [(7, 7), (100, 99), (99, 100), (None, 5)]
    found = component_ids(spark.createDataFrame(edges, "a bigint, b bigint")).collect()
    assert {tuple(r) for r in found} == {(i, 0) for i in range(41)} | {(99, 99), (100, 99)}
    assert len(found) == 43


def test_different_texts_of_one_id_stay(spark):
    """Made-up texts: id 2 has three rows, one of them a copy of document 1 and two with the same other text."""
    text = lambda name: " ".join(f"{name}{i}" for i in range(40))
    rows = [(1, text("a")), (2, text("a")), (2, text("b")), (2, text("b")), (3, text("c")), (3, text("d")), (None, "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = keep_one_of_each_group(spark, docs, "").collect()
    assert sorted(r["text"] for r in kept) == sorted([*map(text, "abcd"), "x"])
