"""Jobs that give the search index what was learnt from its films."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plotline.plans import topic_jobs
from plotline.plans.outputs import write_table
from plotline.plans.weighting_jobs import top_keywords_per_movie
from plotline.session import fresh_path
from plotline.sources import tables


def _ranked(rows: DataFrame, key: str, value: str) -> DataFrame:
    """The few ``value`` entries of each ``key`` as one list in the order of their ``rank``."""
    listed = F.array_sort(F.collect_list(F.struct("rank", value)))
    return rows.groupBy(key).agg(listed.alias("listed")).select(key, F.col(f"listed.{value}").alias("listed"))


def bulk_lines(updates: DataFrame) -> DataFrame:
    """The updates (``index_name, hit_id, body``) as the two lines that a search index's bulk interface reads.

    The first names the film, the second holds the partial document.
    """
    target = F.struct(F.struct(F.col("index_name").alias("_index"), F.col("hit_id").alias("_id")).alias("update"))
    return updates.select(F.concat(F.to_json(target), F.lit('\n{"doc":'), F.col("body"), F.lit("}")).alias("value"))


def enrich_movie_index(spark: SparkSession, folder: str, bulk_path: str | None = None) -> DataFrame:
    """Each film's keywords and main topic, as partial updates for the search index.

    The updates are also written to ``bulk_path`` (default: a new folder) as text files for
    bulk loading.  ``version`` is that of the film's current hit, so that one changed since can be told.
    """
    model = topic_jobs.saved_catalogue_model(spark, folder)
    labels = _ranked(topic_jobs.report_rows(spark, model), "topic_id", "label").withColumnRenamed("listed", "topic_terms")
    main = topic_jobs.dominant_topics(topic_jobs.mixtures(spark, model)).select("hit_id", "topic_id")
    keywords = _ranked(top_keywords_per_movie(spark, folder), "hit_id", "term").withColumnRenamed("listed", "keywords")
    hits = tables.read_movie_hits(spark, folder).groupBy("hit_id").agg(
        F.max("version").alias("version"), F.max_by("index_name", "version").alias("index_name")
    )
    rows = keywords.join(hits, "hit_id").join(main, "hit_id").join(labels, "topic_id")
    body = F.to_json(F.struct("keywords", "topic_id", "topic_terms"))
    updates = rows.select("index_name", "hit_id", "version", "keywords", "topic_id", "topic_terms", body.alias("body"))
    updates = write_table(updates, "index_updates")
    bulk_lines(updates).write.mode("errorifexists").text(bulk_path or fresh_path(spark, "index_updates_bulk"))
    return updates.drop("index_name")
