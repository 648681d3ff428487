"""Structured Streaming jobs over the index change feed.

The change feed lands as Parquet files.  Each job reads it with
``readStream``, processes micro-batches, and keeps its state either in Spark's
checkpointed state store (de-duplication, windowed counts) or in Parquet logs
under a root folder that ``foreachBatch`` appends to (the upserted film table
and the word counts that follow it).

Every log is written so that a replayed micro-batch (after a stop between the
write and the checkpoint commit) changes nothing: films are resolved from the log of
changes, in which repeats count once; film and count
deltas carry their batch id and are read back deduplicated.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plotline.functions import json_types as J
from plotline.functions.text import tokenize
from plotline.operators import changes
from plotline.operators.versions import one_change_per_version

EDIT_SCHEMA = (
    "change_id bigint, hit_id string, op string, version bigint, "
    "op_time timestamp, logged_at timestamp, body string"
)


def _stream_glob(path: str) -> str:
    """A glob naming exactly ``path``, so a single file can be streamed like a folder."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def read_feed(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The change feed at ``path`` (a Parquet file or folder of files) as a stream."""
    reader = spark.readStream.schema(EDIT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(_stream_glob(path))


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


# ---------------------------------------------------------------------------
# De-duplication and windowed counts (state in the state store)
# ---------------------------------------------------------------------------


def start_dedupe(feed: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Write each change id once to a Parquet table.

    ``dropDuplicates`` keeps every change id seen in the checkpointed state
    store, so a repeat is dropped however late it arrives; the file sink's
    commit log makes the output exactly-once across restarts.
    """
    writer = (
        changes.dedupe_changes(feed)
        .writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_hourly_counts(feed: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Event-time counts per hour, op and hit, kept as aggregation state.

    Every change counts however late it is logged, so no watermark limits the
    state.  Updated groups are appended with their batch id; the newest row per
    group is its final count (see ``read_hourly_counts``).
    """
    hour = F.date_trunc("hour", F.col("op_time")).alias("window_start")
    counts = changes.dedupe_changes(feed).groupBy(hour, "op", "hit_id").agg(F.count(F.lit(1)).alias("n"))

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(output)

    writer = counts.writeStream.outputMode("update").foreachBatch(append).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_hourly_counts(spark: SparkSession, output: str) -> DataFrame:
    """Final hourly counts from the appended group updates."""
    rows = spark.read.parquet(output)
    newest = rows.groupBy("window_start", "op", "hit_id").agg(F.max_by("n", "batch_id").alias("n"))
    return newest.groupBy("window_start", "op").agg(
        F.sum("n").cast("bigint").alias("n_changes"), F.count(F.lit(1)).alias("n_hits")
    )


def start_watermarked_counts(
    feed: DataFrame, output: str, checkpoint: str, lateness: str = "1 hour", available_now: bool = True
) -> StreamingQuery:
    """Hourly counts that tolerate ``lateness`` and emit each window once when it closes.

    The watermark trails the greatest op_time seen by ``lateness``; changes
    older than it are dropped and window state is released.  Repeats are
    dropped with state kept only up to the watermark.  Two chained
    aggregations (per hit, then per window and op) run in append mode, so each
    window reaches the sink once, after the watermark passes its end.
    """
    deduped = feed.withWatermark("op_time", lateness).dropDuplicates(["change_id", "op_time"])
    per_hit = deduped.groupBy(F.window("op_time", "1 hour").alias("w"), "op", "hit_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_window = per_hit.groupBy(F.window(F.window_time("w"), "1 hour").alias("w2"), "op").agg(
        F.sum("n").cast("bigint").alias("n_changes"), F.count(F.lit(1)).alias("n_hits")
    )
    rows = per_window.select(
        F.col("w2.start").alias("window_start"), "op", "n_changes", "n_hits"
    )
    writer = (
        rows.writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# ---------------------------------------------------------------------------
# Upserted film table and word counts (state in Parquet logs)
# ---------------------------------------------------------------------------


class FilmStore:
    """Folders of the upserted film table under one root.

    ``base``: the export's current hits (the starting state), written once.
    ``changes``: the feed's changes, appended per batch.
    ``films``: per-batch film deltas (live flag, version, record) of touched hits.
    ``skipped``: changes set aside as stale against the export, unparseable, or updates of absent films.
    ``term_deltas``: per-batch word-count changes of the current synopses.
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"


def _bag_counts(films: DataFrame) -> DataFrame:
    """(hit_id, term, n) for films whose record holds overview as text."""
    overview = J.typed(J.get(F.col("record"), "$.overview"), "string")
    return (
        films.select("hit_id", F.explode(tokenize(overview)).alias("term"))
        .groupBy("hit_id", "term")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def _term_deltas(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per term: change in documents holding it and in occurrences, from old to new films."""
    o = _bag_counts(old).withColumnRenamed("n", "n_old")
    n = _bag_counts(new).withColumnRenamed("n", "n_new")
    joined = o.join(n, ["hit_id", "term"], "full_outer").fillna(0, subset=["n_old", "n_new"])
    return (
        joined.groupBy("term")
        .agg(
            F.sum(F.signum("n_new") - F.signum("n_old")).cast("bigint").alias("d_docs"),
            F.sum(F.col("n_new") - F.col("n_old")).cast("bigint").alias("d_tokens"),
        )
        .where((F.col("d_docs") != 0) | (F.col("d_tokens") != 0))
    )


def _latest_films(spark: SparkSession, store: FilmStore, before_batch: int | None = None) -> DataFrame:
    films = spark.read.parquet(store.path("films"))
    if before_batch is not None:
        films = films.where(F.col("batch_id") < before_batch)
    newest = films.groupBy("hit_id").agg(
        F.max_by(F.struct("live", "version", "record"), F.col("batch_id")).alias("f")
    )
    return newest.select("hit_id", "f.live", "f.version", "f.record")


def _write_once(spark: SparkSession, rows: DataFrame, path: str) -> None:
    """Write ``rows`` unless ``path`` exists.  It appears complete or not at all, whenever a run stops."""
    if not _exists(spark, path):
        attempt = f"{path}-{uuid.uuid4().hex}"
        rows.write.parquet(attempt)
        jvm = spark.sparkContext._jvm
        source = jvm.org.apache.hadoop.fs.Path(attempt)
        fs = source.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        fs.rename(source, jvm.org.apache.hadoop.fs.Path(path))


def prepare_store(spark: SparkSession, store: FilmStore, base: DataFrame, count_terms: bool) -> None:
    """Write the starting state once: export base, and its word counts as batch -1."""
    first = F.lit(-1).cast("long").alias("batch_id")
    _write_once(spark, base.select("hit_id", "version", "record"), store.path("base"))
    stored = spark.read.parquet(store.path("base"))
    films = stored.select("hit_id", F.lit(True).alias("live"), "version", "record", first)
    _write_once(spark, films, store.path("films"))
    if count_terms:
        _write_once(spark, _term_deltas(stored.limit(0), stored).select("*", first), store.path("term_deltas"))


def _skipped(batch: DataFrame, base: DataFrame, latest: DataFrame) -> DataFrame:
    """The changes of a batch that cannot apply, with the ``reason``."""
    exported = base.select("hit_id", F.col("version").alias("base_version"))
    written = latest.where("key is null").select("hit_id", F.col("version").alias("full_version"), F.col("op").alias("full_op"))
    is_update = F.col("op") == changes.OP_UPDATE
    rewritten = F.col("full_version").isNotNull() & (F.col("base_version").isNull() | (F.col("full_version") > F.col("base_version")))
    absent = F.when(rewritten, (F.col("full_op") == changes.OP_DELETE) & (F.col("version") > F.col("full_version"))).otherwise(
        F.col("base_version").isNull()
    )
    reason = (
        F.when(F.col("version") <= F.col("base_version"), F.lit("stale"))
        .when(is_update & ~F.coalesce(J.is_object(J.parse(F.col("body"))), F.lit(False)), F.lit("unparseable"))
        .when(is_update & absent, F.lit("absent"))
    )
    joined = batch.join(exported, "hit_id", "left").join(written, "hit_id", "left").withColumn("reason", reason)
    return joined.where("reason is not null").drop("base_version", "full_version", "full_op")


FilmHook = Callable[[DataFrame, DataFrame, int], None]


def upsert_batch(
    spark: SparkSession, store: FilmStore, count_terms: bool, after_films: FilmHook | None = None
) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function that applies one micro-batch of changes.

    ``after_films``, when given, is called with the batch's film delta (hit_id,
    live, version, record, batch_id), the export base and the batch id, after
    the delta is computed; it keeps derived tables in step with the films.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = changes.dedupe_changes(batch).persist()
        try:
            base = spark.read.parquet(store.path("base"))
            log = batch.select("hit_id", "version", "change_id", "op", "body")
            log.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(store.path("changes"))
            touched = batch.select("hit_id").distinct()
            films = base.join(touched, "hit_id", "left_semi")
            history = spark.read.parquet(store.path("changes")).join(touched, "hit_id", "left_semi")
            latest = changes.latest_entries(changes.change_entries(one_change_per_version(films, history))).persist()
            skipped = _skipped(batch, base, latest).withColumn("batch_id", F.lit(batch_id).cast("long"))
            skipped.write.mode("append").parquet(store.path("skipped"))

            resolved = changes.resolve_films(films, latest)
            delta = touched.join(resolved, "hit_id", "left").select(
                "hit_id",
                F.col("version").isNotNull().alias("live"),
                "version",
                "record",
                F.lit(batch_id).cast("long").alias("batch_id"),
            )
            delta = delta.persist()
            if count_terms:
                old = _latest_films(spark, store, before_batch=batch_id).join(touched, "hit_id", "left_semi")
                old = old.where("live")
                new = delta.where("live")
                _term_deltas(old, new).withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode(
                    "append"
                ).parquet(store.path("term_deltas"))
            if after_films is not None:
                after_films(delta, base, batch_id)
            delta.write.mode("append").parquet(store.path("films"))
            delta.unpersist()
            latest.unpersist()
        finally:
            batch.unpersist()

    return apply


def start_apply_changes(
    spark: SparkSession,
    feed: DataFrame,
    base: DataFrame,
    root: str,
    count_terms: bool = False,
    available_now: bool = True,
    after_films: FilmHook | None = None,
) -> StreamingQuery:
    """Upsert the film table from the feed; optionally keep word counts of its synopses."""
    store = FilmStore(root)
    prepare_store(spark, store, base, count_terms)
    writer = feed.writeStream.foreachBatch(upsert_batch(spark, store, count_terms, after_films)).option(
        "checkpointLocation", store.path("checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_films(spark: SparkSession, root: str) -> DataFrame:
    """The current film table (hit_id, version, record) of a film store."""
    films = _latest_films(spark, FilmStore(root))
    return films.where("live").select("hit_id", "version", "record")


def read_skipped(spark: SparkSession, root: str) -> DataFrame:
    store = FilmStore(root)
    if not _exists(spark, store.path("skipped")):
        return spark.createDataFrame([], EDIT_SCHEMA + ", reason string, batch_id long")
    return spark.read.parquet(store.path("skipped")).dropDuplicates(["change_id"])


def read_term_counts(spark: SparkSession, root: str) -> DataFrame:
    """Word counts over the current synopses: term, n_docs, n_tokens."""
    deltas = spark.read.parquet(FilmStore(root).path("term_deltas")).distinct()
    totals = deltas.groupBy("term").agg(
        F.sum("d_docs").cast("bigint").alias("n_docs"), F.sum("d_tokens").cast("bigint").alias("n_tokens")
    )
    return totals.where(F.col("n_docs") > 0)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish and surface its failure."""
    _run(query)
