"""The exact n-gram join against all-pairs comparison of small corpora."""

import random

from plotline.llm import ngram_join
from plotline.llm.ngram_join import similar_documents
from tests.llm.test_near_duplicates import SCHEMA, brute_force, corpus


def test_groups_equal_all_pairs_comparison(spark, monkeypatch):
    rows = corpus()
    docs = spark.createDataFrame([(i, t, "h", 1, "k") for i, t in rows], SCHEMA)
    expected = {row[:3] for row in brute_force(rows, 3, 90)}
    assert {tuple(r) for r in similar_documents(docs, 3, 90).collect()} == expected
    # All tiles compared in pairs: the bitmaps and intersections alone find the same.
    monkeypatch.setattr(ngram_join, "PAIRED_TILE", 10_000)
    assert {tuple(r) for r in similar_documents(docs, 3, 90).collect()} == expected


def test_long_documents_in_tiles_of_medium_size(spark, monkeypatch):
    """Made-up texts of one long family: neighbours in the first row are linked; those of the second only share a passage."""
    words = [f"w{i}" for i in range(400)]
    rows = [(i, " ".join(words[4 * i : 4 * i + 200])) for i in range(20)]
    rows += [(100 + i, " ".join([*words[:150], *(f"v{i}-{j}" for j in range(50))])) for i in range(20)]
    docs = spark.createDataFrame([(i, t, "h", 1, "k") for i, t in rows], SCHEMA)
    expected = {row[:3] for row in brute_force(rows, 3, 90)}
    monkeypatch.setattr(ngram_join, "LONG_SET", 190)
    assert {tuple(r) for r in similar_documents(docs, 3, 90).collect()} == expected


def test_texts_at_the_threshold_and_odd_rows(spark):
    """Made-up texts: ten of eleven shingles shared is above 90 per cent, nine of ten is exactly at it."""
    words = [f"w{i}" for i in range(13)]
    rows = [(4, " ".join(words[:12])), (7, " ".join(words[:11])), (9, " ".join(words[:10]))]
    rows += [(20, None), (21, " \n"), (None, " ".join(words)), (30, "one two"), (31, "One TWO"), (31, "One TWO")]
    rng = random.Random(2)
    rows.append((40, " ".join(rng.choices(words, k=50_000))))
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in rows], SCHEMA)
    found = sorted((tuple(r) for r in similar_documents(docs, 3, 90).collect()), key=str)
    long_set = len({tuple(rows[-1][1].split()[i : i + 3]) for i in range(49_998)})
    expected = [(4, 10, 4), (7, 9, 4), (9, 8, 9), (20, 0, 20), (21, 0, 21), (None, 11, None)]
    expected += [(30, 1, 30), (31, 1, 30), (31, 1, 30), (40, long_set, 40)]
    assert found == sorted(expected, key=str)
    assert similar_documents(spark.createDataFrame([], SCHEMA)).count() == 0
