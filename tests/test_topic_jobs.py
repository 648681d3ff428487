"""Jobs on a saved topic model: a stream that stops and goes on, and reports that must agree with the mixtures."""

import os
from collections import defaultdict

import pandas as pd
import pytest
from plotline.functions.text import tokenize
from plotline.plans import topic_jobs


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="module")
def model(spark, folder):
    return topic_jobs.saved_catalogue_model(spark, folder)


def test_dominant_topics_are_the_largest_of_each_mixture(spark, folder, model):
    mixtures = defaultdict(dict)
    for r in topic_jobs.read_document_topics(spark, folder).collect():
        mixtures[r["hit_id"]][r["topic_id"]] = r["weight"]
    found = {r["hit_id"]: r for r in topic_jobs.dominant_topic_per_movie(spark, folder).collect()}
    assert set(found) == set(mixtures)
    for hit_id, r in found.items():
        assert mixtures[hit_id][r["topic_id"]] == r["weight"] == max(mixtures[hit_id].values())
