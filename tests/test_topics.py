"""Topic model on planted themes: recovery, mixtures tied to their documents, save and reload."""

from __future__ import annotations

import math
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from plotline.operators import topics
from plotline.operators.topic_fit import document_blocks
from plotline.plans.topic_jobs import mixtures
from plotline.sources import model_store

THEMES = [
    ["rocket", "orbit", "planet", "alien", "galaxy", "comet"],
    ["castle", "knight", "sword", "dragon", "throne", "quest"],
]


@pytest.fixture(scope="module")
def planted(spark):
    rows = []
    for i in range(40):
        words = [w for j, w in enumerate(THEMES[i % 2]) if j != (i // 2) % 6]
        rows.append((str(1000 + i), words))
    rows.append(("999", []))
    bags = spark.createDataFrame(rows, "hit_id string, tokens array<string>").withColumn("n_tokens", F.size("tokens"))
    terms = sorted({w for t in THEMES for w in t})
    vocab = spark.createDataFrame([(i, t, 1) for i, t in enumerate(terms)], "term_id int, term string, n long")
    train = topics.training_frame(bags, vocab, partitions=3)
    fitted = topics.fit_topics(train, k=2, max_iter=30, doc_prior=1.1, seed=42)
    doc_index = bags.select("hit_id", F.monotonically_increasing_id().alias("doc_index"))
    home = tempfile.mkdtemp(prefix="planted-")
    path = model_store.save_topics(fitted.model, vocab, fitted.documents.join(doc_index, "hit_id"), home)
    return bags, vocab, path, rows


def test_topics_recover_themes(spark, planted):
    _, vocab, path, _ = planted
    saved = model_store.load_topics(spark, path)
    weights = topics.topic_term_weights(spark, saved.model_path)
    labelled = topics.label_terms(topics.top_terms(weights, 6), vocab).collect()
    by_topic: dict[int, set[str]] = {}
    for r in labelled:
        by_topic.setdefault(r.topic, set()).add(r.label)
    assert sorted(map(sorted, by_topic.values())) == sorted(map(sorted, THEMES))
    totals = weights.groupBy("topic").agg(F.sum("weight").alias("s")).collect()
    assert all(math.isclose(r.s, 1.0, rel_tol=1e-9) for r in totals)


def test_mixtures_belong_to_their_documents(spark, planted):
    _, _, path, rows = planted
    mix = mixtures(spark, path).collect()
    per_doc: dict[str, dict[str, float]] = {}
    for r in mix:
        per_doc.setdefault(r.hit_id, {})[r.topic_id] = r.weight
    assert "999" not in per_doc and len(per_doc) == 40
    for weights in per_doc.values():
        assert math.isclose(sum(weights.values()), 1.0, abs_tol=1e-9)
    theme_topic = {}
    for i in range(40):
        weights = per_doc[str(1000 + i)]
        best = max(weights, key=weights.get)
        theme_topic.setdefault(i % 2, set()).add(best)
    assert all(len(v) == 1 for v in theme_topic.values()) and theme_topic[0] != theme_topic[1]
    saved = model_store.load_topics(spark, path)
    counts = topics.saved_counts(spark, saved.model_path).where("vertex_id >= 0")
    sums = counts.select(
        F.col("vertex_id").alias("lda_id"), F.aggregate("counts", F.lit(0.0), lambda a, x: a + x).alias("s")
    ).join(saved.documents, "lda_id")
    for r in sums.collect():
        assert math.isclose(r.s, 5.0, rel_tol=1e-9)


def test_reload_changes_nothing(spark, planted):
    _, _, path, _ = planted
    other = spark.newSession()
    reloaded = model_store.load_topics(other, path)
    again = model_store.save_topics(
        reloaded.model, reloaded.vocabulary, reloaded.documents, tempfile.mkdtemp(prefix="resaved-")
    )
    w1 = {(r.topic, r.term_id): r.weight for r in topics.topic_term_weights(spark, f"{path}/model").collect()}
    w2 = {(r.topic, r.term_id): r.weight for r in topics.topic_term_weights(spark, f"{again}/model").collect()}
    assert w1 == w2
    m1 = sorted(tuple(r) for r in mixtures(spark, path).collect())
    m2 = sorted(tuple(r) for r in mixtures(spark, again).collect())
    assert m1 == m2


def test_fold_in_matches_training_mixture(spark, planted):
    bags, vocab, path, _ = planted
    saved = model_store.load_topics(spark, path)
    phi, unseen = topics.term_topic_phi(spark, saved.model_path, 12, topics.DEFAULT_TERM_PRIOR)
    doc_terms = (
        bags.select("hit_id", F.explode("tokens").alias("term")).join(vocab, "term").select("hit_id", "term_id")
    )
    inferred = {r.hit_id: r.mixture for r in topics.fold_in(doc_terms, phi, unseen, 1.1).collect()}
    trained = {}
    for r in mixtures(spark, path).collect():
        trained.setdefault(r.hit_id, {})[int(r.topic_id) - 1] = r.weight
    for hit_id, mixture in inferred.items():
        assert math.isclose(sum(mixture), 1.0, abs_tol=1e-9)
        heavy_inferred = max(range(2), key=lambda k: mixture[k])
        heavy_trained = max(trained[hit_id], key=trained[hit_id].get)
        assert heavy_inferred == heavy_trained


def test_training_vectors_hold_each_documents_terms(spark, planted):
    bags, vocab, _, rows = planted
    ids = {r.term: r.term_id for r in vocab.collect()}
    found = {r.hit_id: r.features for r in topics.training_frame(bags, vocab).collect()}
    assert set(found) == {hit for hit, words in rows if words}
    for hit, words in rows:
        if words:
            assert found[hit].size == len(ids)
            assert found[hit].indices.tolist() == sorted(ids[w] for w in words)
            assert set(found[hit].values.tolist()) == {1.0}


def test_an_iteration_shares_out_entries_by_the_last_counts(spark, planted):
    bags, vocab, _, _ = planted
    train = topics.training_frame(bags, vocab, partitions=3)

    def counts(iterations):
        model = topics.fit_topics(train, k=3, max_iter=iterations, doc_prior=1.5, term_prior=1.2, seed=7).model
        return {r.vertex_id: np.array(r.counts) for r in model.counts.collect()}

    last, found = counts(11), counts(12)
    total = sum(c for vertex, c in last.items() if vertex < 0)
    expected = {vertex: np.zeros(3) for vertex in last}
    for r in train.select("features", F.monotonically_increasing_id().alias("doc")).collect():
        for term in r.features.indices:
            shares = (last[-1 - term] + 0.2) * (last[r.doc] + 0.5) / (total + 12 * 0.2)
            expected[r.doc] += shares / shares.sum()
            expected[-1 - term] += shares / shares.sum()
    assert set(found) == set(expected)
    assert all(np.allclose(found[vertex], expected[vertex], rtol=1e-9) for vertex in expected)


def test_every_partition_has_documents_to_fit(spark, planted):
    bags, vocab, _, _ = planted
    train = topics.training_frame(bags, vocab, partitions=8).withColumn("lda_id", F.monotonically_increasing_id())
    parts = document_blocks(train, 4).glom().collect()
    assert len(parts) == 4 and all(parts)
    ids = [i for part in parts for _, block in part for i in block.doc_ids.tolist()]
    assert sorted(ids) == sorted(r.lda_id for r in train.select("lda_id").collect())
