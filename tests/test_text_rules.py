"""Tokenizer, word lists, vocabulary and term weights on small hand-made corpora."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from plotline.operators import text, vocabulary
from plotline.operators.numbering import dense_index
from plotline.operators.vectors import binary_vectors, index_documents
from plotline.sources import word_lists

TOKEN_CASES = [
    ("Robot robot ROBOT ships", ["robot", "robot", "robot", "ships"]),
    ("ship, sci-fi r2d2 war", []),
    ("Café\tnoir\nÉTÉS", ["café", "noir", "étés"]),
    ("", []),
    ("alpha\x0bbeta", ["alpha", "beta"]),
    ("alpha\xa0beta", []),
    ("word\N{LINE SEPARATOR}", []),
    ("\U0001d400\U0001d401\U0001d402\U0001d403", []),
    ("  double  spaces\r\nand\fform", ["double", "spaces", "form"]),
]


def _docs(spark, rows):
    return spark.createDataFrame(rows, "hit_id string, overview string")


def test_tokenizer_cases(spark):
    rows = [(f"d{i}", t) for i, (t, _) in enumerate(TOKEN_CASES)]
    bags = {r.hit_id: r for r in text.tokenize_documents(_docs(spark, rows)).collect()}
    for i, (_, want) in enumerate(TOKEN_CASES):
        got = bags[f"d{i}"]
        assert list(got.tokens) == want
        assert got.n_tokens == len(want)


def test_tokenizer_matches_python_rule(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    alphabet = st.sampled_from(list("abcdeéÉXYZ ,-1\t\n\x0b\xa0 ") + ["\U0001d400"])

    def python_rule(s: str) -> list[str]:
        pieces = __import__("re").split("[ \t\n\x0b\f\r]", s.lower())
        return [p for p in pieces if len(p) > 3 and all(c.isalpha() and ord(c) <= 0xFFFF for c in p)]

    samples = []

    @settings(max_examples=60, deadline=None)
    @given(st.text(alphabet=alphabet, max_size=30))
    def collect(s):
        samples.append(s)

    collect()
    rows = [(f"h{i}", s) for i, s in enumerate(samples)]
    got = {r.hit_id: list(r.tokens) for r in text.tokenize_documents(_docs(spark, rows)).collect()}
    for i, s in enumerate(samples):
        assert got[f"h{i}"] == python_rule(s), repr(s)


def test_stopwords_kept_exactly(spark):
    # Made-up list lines: a tab-joined pair, case and space variants, a null.
    raw = spark.createDataFrame(
        [("with",), ("about",), ("keep\tkeeps",), ("The",), ("WITH ",), ("",), (None,), ("with",)], "stopwords string"
    )
    got = sorted(r.stopword for r in word_lists.load_stopwords(raw).collect())
    assert got == sorted(["with", "about", "keep\tkeeps", "The", "WITH ", ""])


def test_first_names_lowered_and_filtered(spark):
    raw = spark.createDataFrame(
        [("Alice",), ("ALICE",), ("Al",), ("Bob",), (" Al",), (None,), ("",), ("Élodie",)], "firstname string"
    )
    got = sorted(r.first_name for r in word_lists.load_first_names(raw).collect())
    assert got == sorted(["alice", "bob", " al", "élodie"])


GOLDEN = [
    ("1", "Robot robot ROBOT fights pirates with Alice"),
    ("2", "The pirate ship, a pirate ship about space"),
    ("4", ""),
    ("5", "Robots keep\tspace  café sci-fi r2d2 1999"),
    ("6", "Alice went with them"),
]


@pytest.fixture
def golden(spark):
    bags = text.tokenize_documents(_docs(spark, GOLDEN + [("3", None)]).where(F.col("overview").isNotNull()))
    lemmas = word_lists.load_lemma_table(
        spark.createDataFrame(
            [("fights", "fight"), ("pirates", "pirate"), ("robots", "robot"), ("went", "go"), ("went", "zz")],
            "term string, lemma string",
        )
    )
    stop = word_lists.load_stopwords(
        spark.createDataFrame([("with",), ("about",), ("them",), ("go",), ("keep\tkeeps",)], "stopwords string")
    )
    names = word_lists.load_first_names(spark.createDataFrame([("Alice",), ("Bob",)], "firstname string"))
    counts = vocabulary.lemma_counts(bags, lemmas)
    vocab = vocabulary.build_vocabulary(counts, stop, names)
    return bags, vocab


def test_golden_vocabulary(golden):
    _, vocab = golden
    got = [(r.term_id, r.term, r.n) for r in vocab.orderBy("term_id").collect()]
    assert got == [
        (0, "robot", 4),
        (1, "pirate", 3),
        (2, "space", 2),
        (3, "café", 1),
        (4, "fight", 1),
        (5, "keep", 1),
        (6, "ship", 1),
    ]


def test_golden_vectors(golden, spark):
    bags, vocab = golden
    doc_index = index_documents(bags.select("hit_id"))
    vec = binary_vectors(bags, vocab, doc_index)
    got = {}
    for r in vec.collect():
        got.setdefault(r.hit_id, []).append(r.term_id)
        assert r.value == 1.0 and r.n_terms == 7
    assert {k: sorted(v) for k, v in got.items()} == {"1": [0], "2": [1, 2, 6], "5": [2, 3, 5]}
    index = {r.hit_id: r.doc_index for r in doc_index.collect()}
    assert index == {"1": 0, "2": 1, "4": 2, "5": 3, "6": 4}


def test_dense_index_ignores_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).cast("string").alias("k"))
    want = sorted(r.k for r in df.collect())
    for parts in (1, 3, 17):
        numbered = dense_index(df.repartition(parts), [F.col("k").asc()], "i", partitions=parts + 2)
        got = sorted((r.i, r.k) for r in numbered.collect())
        assert got == list(enumerate(want))


def test_english_rules(spark):
    words = ["ships", "stories", "stopped", "hoped", "created", "running", "went", "boxes", "glass", "loved", "walked"]
    terms = spark.createDataFrame([(w,) for w in words], "term string")
    got = {r.term: r.lemma for r in vocabulary.lemmatize_by_rules(terms).collect()}
    assert got == {
        "ships": "ship",
        "stories": "story",
        "stopped": "stop",
        "hoped": "hope",
        "created": "create",
        "running": "run",
        "went": "go",
        "boxes": "box",
        "glass": "glass",
        "loved": "love",
        "walked": "walk",
    }
