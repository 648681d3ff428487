"""Streaming jobs over the change feed, run to the end of the available input.

Each function starts a Structured Streaming query with its own new state and
checkpoint folders under the shared work folder, processes everything the
feed holds (``availableNow``), and returns the job's output table.  The
library functions in ``plotline.streaming.change_feed`` take explicit folders,
so a long-running deployment can stop and resume from the same checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plotline.operators import changes
from plotline.plans.change_jobs import export_base
from plotline.session import fresh_path
from plotline.sources import tables
from plotline.streaming import change_feed as S


def _feed(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return S.read_feed(spark, tables.table_path(folder, tables.MOVIE_EDITS), max_files_per_trigger)


def apply_changes_store(spark: SparkSession, folder: str, count_terms: bool = False) -> str:
    """Run the upsert stream over the folder's feed; returns the film store's root."""
    root = fresh_path(spark, "film_store")
    query = S.start_apply_changes(spark, _feed(spark, folder), export_base(spark, folder), root, count_terms)
    S.run_to_end(query)
    return root


def apply_movie_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming upsert of the change feed into the film table; returns the final table."""
    root = apply_changes_store(spark, folder)
    return changes.film_table(S.read_films(spark, root))


def dedupe_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming de-duplication of the feed by change id."""
    output, checkpoint = fresh_path(spark, "deduped_changes"), fresh_path(spark, "deduped_changes_ckpt")
    S.run_to_end(S.start_dedupe(_feed(spark, folder), output, checkpoint))
    return spark.read.schema(S.EDIT_SCHEMA).parquet(output)


def hourly_change_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming event-time counts per hour and op, late changes included."""
    output, checkpoint = fresh_path(spark, "hourly_counts"), fresh_path(spark, "hourly_counts_ckpt")
    S.run_to_end(S.start_hourly_counts(_feed(spark, folder), output, checkpoint))
    return S.read_hourly_counts(spark, output)


def watermarked_hourly_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly counts with a one-hour lateness allowance.

    Windows the watermark closed were emitted once by the stream.  When the
    input ends, windows still open (the last hour or so, which no later change
    can close) are flushed with their counts over all their changes.
    """
    output, checkpoint = fresh_path(spark, "watermarked_counts"), fresh_path(spark, "watermarked_counts_ckpt")
    S.run_to_end(S.start_watermarked_counts(_feed(spark, folder), output, checkpoint))
    schema = "window_start timestamp, op string, n_changes bigint, n_hits bigint"
    emitted = spark.read.schema(schema).parquet(output)
    edits = changes.dedupe_changes(tables.read_movie_edits(spark, folder))
    remaining = changes.hourly_counts(edits).join(emitted, ["window_start", "op"], "left_anti")
    return emitted.unionByName(remaining.select("window_start", "op", "n_changes", "n_hits"))


def stream_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming word counts of the current synopses, retracting replaced and deleted text."""
    root = apply_changes_store(spark, folder, count_terms=True)
    return S.read_term_counts(spark, root)


def infer_topics_for_new_movies(
    spark: SparkSession, folder: str, store: str | None = None, model_path: str | None = None
) -> DataFrame:
    """Streaming topic mixtures for films first written through the change feed.

    The catalogue model saved over the same tables is loaded once; its smoothed
    topic-term probabilities stay fixed.  Each micro-batch re-infers the films
    it touched that are absent from the export: live films whose synopsis holds
    a vocabulary term get a mixture, others a tombstone, so the mixture table is
    upserted by ``hit_id`` and deleted films drop out.

    ``store`` is the folder of the stream's checkpoint and tables.  A later call with the
    same one, and the same ``model_path``, reads only changes that came since.  By default
    each call has a new store and takes the newest model saved over the tables.
    """
    from plotline.functions import json_types as J
    from plotline.functions.text import tokenize
    from plotline.operators import topics
    from plotline.plans.topic_jobs import saved_catalogue_model
    from plotline.sources import model_store

    saved = model_store.load_topics(spark, model_path or saved_catalogue_model(spark, folder))
    k = saved.model.getK()
    vocab = saved.vocabulary.select("term", "term_id").persist()
    vocab_size = vocab.count()
    phi, unseen = topics.term_topic_phi(spark, saved.model_path, vocab_size, topics.DEFAULT_TERM_PRIOR)
    phi = phi.persist()
    root = store or fresh_path(spark, "new_film_topics")
    mixtures_path = f"{root}/mixtures"

    def infer(delta: DataFrame, base: DataFrame, batch_id: int) -> None:
        new = delta.join(base.select("hit_id"), "hit_id", "left_anti")
        overview = J.typed(J.get(F.col("record"), "$.overview"), "string")
        bags = new.where("live").select("hit_id", tokenize(overview).alias("tokens")).where(F.col("tokens").isNotNull())
        doc_terms = (
            bags.select("hit_id", F.explode(F.array_distinct("tokens")).alias("term"))
            .join(vocab, "term")
            .select("hit_id", "term_id")
        )
        mixed = topics.fold_in(doc_terms, phi, unseen, 50.0 / k + 1.0)
        rows = new.select("hit_id").join(mixed, "hit_id", "left")
        rows.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(mixtures_path)

    query = S.start_apply_changes(
        spark, _feed(spark, folder), export_base(spark, folder), f"{root}/films", after_films=infer
    )
    S.run_to_end(query)
    schema = "hit_id string, mixture array<double>, batch_id long"
    latest = (
        spark.read.schema(schema).parquet(mixtures_path)
        .groupBy("hit_id")
        .agg(F.max_by("mixture", "batch_id").alias("mixture"))
        .where(F.col("mixture").isNotNull())
    )
    return latest.select("hit_id", F.posexplode("mixture").alias("topic", "weight")).select(
        "hit_id", topics.topic_id("topic").alias("topic_id"), "weight"
    )
