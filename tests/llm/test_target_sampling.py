"""Importance resampling against a plain count of all n-grams."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from plotline.llm.target_sampling import resample

SCHEMA = "doc_id bigint, text string, score string, rank int, n_words string"


def grams(text, longest):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return len(words), [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def plain_sampling(docs, target, percent, longest, buckets=10_000):
    bucket = lambda gram: zlib.crc32(gram.encode()) % buckets
    own = Counter(bucket(g) for _, text in docs for g in grams(text, longest)[1])
    aim = Counter(bucket(g) for text in target for g in grams(text, longest)[1])
    corpus, total, rows = sum(own.values()), sum(aim.values()), []
    for doc_id, text in docs:
        words, found = grams(text, longest)
        gain = lambda b: math.floor(
            1000 * math.log((aim[b] + 1) * (corpus + buckets) / ((own[b] + 1) * (total + buckets)))
        )
        weight = sum(gain(bucket(g)) for g in found) // max(1, len(found))
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        rows.append((doc_id, words, len(found), weight, score))
    fit = sorted((-score, doc_id) for doc_id, words, _, _, score in rows if words >= 20)
    rank = {doc_id: i + 1 for i, (_, doc_id) in enumerate(fit[: len(fit) * percent // 100])}
    return {(*row, rank.get(row[0])) for row in rows}


@pytest.mark.parametrize("longest", [1, 3])
def test_weights_scores_and_ranks_equal_a_plain_count(spark, longest):
    """Made-up texts, a third of them about the target's subject."""
    target = ["The ferry crosses the strait at dawn", "Straße und Fähre, 7 times a day", None]
    docs = [(i, " ".join(f"{'Ferry' if i % 3 else 'Corn'}-{(i * k) % 17} dawn_{k % i} ÉTÉ" for k in range(30))) for i in range(1, 90)]
    docs += [(100, None), (101, ""), (102, "-- __ [] @"), (103, "one two"), (104, "strait " * 30_000)]
    table = spark.createDataFrame([(i, text, "s", 1, "n") for i, text in docs], SCHEMA).repartition(5)
    aim = spark.createDataFrame([(text,) for text in target], "text string")
    found = resample(table, aim, percent=30, longest=longest)
    assert found.columns == ["doc_id", "n_words", "n_features", "weight", "score", "rank"]
    assert {tuple(r) for r in found.collect()} == plain_sampling(docs, target, 30, longest)


def test_rows_without_id_and_empty_tables(spark):
    text = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(None, text, None, None, None), (1, text, None, None, None)], SCHEMA)
    nothing = spark.createDataFrame([], SCHEMA)
    found = {r["doc_id"]: r for r in resample(docs, nothing, percent=100).collect()}
    assert (found[None]["score"], found[None]["rank"], found[1]["rank"]) == (None, None, 1)
    assert resample(nothing, docs, percent=10).count() == 0
