"""Films with many copies of a synopsis, empty updates, and an interrupted first start of the film store."""

import random

from pyspark.sql import functions as F

from plotline.functions import json_types as J
from plotline.streaming import change_feed


def test_interrupted_start_is_finished(spark, tmp_path):
    base = spark.createDataFrame([("a", 5, '{"title": "x"}')], "hit_id string, version bigint, body string")
    base = base.select("hit_id", "version", J.parse(F.col("body")).alias("record"))
    store = change_feed.FilmStore(str(tmp_path))
    # As left by a run that stopped after its first table.
    base.write.parquet(store.path("base"))
    for _ in range(2):
        change_feed.prepare_store(spark, store, base, count_terms=True)
        assert change_feed.read_films(spark, store.root).count() == 1
