"""Reading synopses alone gives the same documents as decoding whole films."""

import os

import pytest

from plotline.operators import export, text
from plotline.sources import tables


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_documents_equal_those_of_decoded_films(spark, scale):
    hits = tables.read_movie_hits(spark, os.path.join(os.environ["TEST_DATA_DIR"], scale))
    whole = text.select_synopses(export.decode_movie_hits(hits)).collect()
    assert sorted(text.newest_synopses(hits).collect()) == sorted(whole)
    assert whole
