"""The index export: newest version per hit, decoding, and validation reports.

An export reads every hit of the film index.  Pages read twice repeat whole
rows and older versions of a hit can sit beside the newest, so the first step
keeps one row per ``hit_id``: the one with the greatest ``version``.

Both steps are aggregations, so Spark combines copies map-side before each
shuffle and a hit with many rows never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plotline.functions import json_types as J
from plotline.functions.text import release_year
from plotline.operators import movies as M

HIT_COLUMNS = ["hit_id", "index_name", "version", "exported_at", "body"]
MERGED_FIELDS = ["title", "overview", "release_date", "runtime", "vote_count"]


def newest_rows(rows: DataFrame, carry: list[str]) -> DataFrame:
    """One row per hit: the ``carry`` columns of its newest version, with copy counts.

    ``n_copies`` counts the rows of the newest version (exact copies of one
    another); ``n_versions`` counts the distinct versions seen for the hit.
    """
    per_version = rows.groupBy("hit_id", "version").agg(
        F.count(F.lit(1)).alias("n_copies"),
        F.any_value(F.struct(*carry)).alias("row"),
    )
    newest = per_version.groupBy("hit_id").agg(
        F.max_by(F.struct("version", "n_copies", "row"), F.col("version")).alias("newest"),
        F.count(F.lit(1)).alias("n_versions"),
    )
    return newest.select(
        "hit_id",
        F.col("newest.version").alias("version"),
        *[F.col(f"newest.row.{c}").alias(c) for c in carry],
        F.col("newest.n_copies").alias("n_copies"),
        "n_versions",
    )


def current_hits(hits: DataFrame) -> DataFrame:
    """One row per hit: its newest version, with ``n_copies`` and ``n_versions``."""
    return newest_rows(hits, ["index_name", "exported_at", "body"]).select(*HIT_COLUMNS, "n_copies", "n_versions")


def decode_movie_hits(hits: DataFrame) -> DataFrame:
    """Current hits with the decoded film: ``record``, ``movie``, ``status``, ``bad_fields``.

    Bodies are parsed before the de-duplication, so the newest record travels
    through the shuffle already parsed and every later step reads fields of the
    record instead of parsing the text again.
    """
    parsed = hits.select("hit_id", "version", "exported_at", M.record_from_body(F.col("body")).alias("record"))
    # Rows of one version are copies, so one aggregation per hit is enough.
    newest = parsed.groupBy("hit_id").agg(
        F.max_by(F.struct("version", "exported_at", "record"), F.col("version")).alias("newest")
    )
    current = newest.select("hit_id", "newest.version", "newest.exported_at", "newest.record")
    return M.decode_frame(current)


def quarantine_bad_hits(decoded: DataFrame) -> DataFrame:
    """Current hits whose body is unparseable or holds mistyped values."""
    return decoded.where(F.col("status") != M.STATUS_OK).select(
        "hit_id",
        "version",
        F.col("status").alias("reason"),
        "bad_fields",
    )


def box_office(decoded: DataFrame) -> DataFrame:
    """Films, budgets, revenues and revenue per budget by genre and release decade.

    A null genre stands for all films and a null decade for all years, so the
    totals sit beside the details.  Only films with a budget and a revenue above
    0 count (0 means unknown).  A film counts once under each distinct genre; one
    without genres or without a year counts in the totals only.
    """
    films = decoded.where("movie.budget > 0 and movie.revenue > 0")
    year = release_year(F.col("movie.release_date"))
    total = F.array(F.lit(None))
    genres = F.array_distinct(F.concat(F.coalesce("movie.genres", F.array().cast("array<string>")), total))
    decades = F.array_distinct(F.concat(F.array((year - year % 10).cast("int")), total))
    cells = films.select(F.explode(genres).alias("genre"), decades.alias("decades"), "movie.budget", "movie.revenue")
    sums = (
        cells.select("genre", F.explode("decades").alias("decade"), "budget", "revenue")
        .groupBy("genre", "decade")
        .agg(
            F.count("*").alias("n_movies"),
            F.sum("budget").alias("total_budget"),
            F.sum("revenue").alias("total_revenue"),
        )
    )
    return sums.withColumn("revenue_ratio", F.col("total_revenue") / F.col("total_budget"))


def movie_field_profile(decoded: DataFrame) -> DataFrame:
    """Per top-level field: hits with it well typed, JSON null, missing or mistyped.

    Only hits whose record is a JSON object count.  The per-field state is
    computed as one array per hit, exploded, and counted with a single
    aggregation, so the table is scanned once for all 21 fields.
    """
    record = F.col("record")
    states = []
    for name, kind in M.MOVIE_FIELDS:
        v = J.get(record, f"$.{name}")
        k = J.json_kind(v)
        state = (
            F.when(k == J.MISSING, F.lit("missing"))
            .when(k == J.NULL, F.lit("null"))
            .when(J.fits(v, kind), F.lit("ok"))
            .otherwise(F.lit("mistyped"))
        )
        states.append(F.struct(F.lit(name).alias("field"), state.alias("state")))
    exploded = decoded.where(J.is_object(record)).select(F.explode(F.array(*states)).alias("s"))
    counts = exploded.groupBy("s.field").agg(
        *[F.count_if(F.col("s.state") == s).alias(f"n_{s}") for s in ("ok", "null", "missing", "mistyped")]
    )
    return counts.select("field", "n_ok", "n_null", "n_missing", "n_mistyped")


def merge_duplicate_movies(decoded: DataFrame) -> DataFrame:
    """One record per film where several hits hold the same catalogue number.

    A film's hits count newest first, ties by ``hit_id``.  Each field takes the first value
    that is not null in that order, ``genres`` the first list that is not empty; empty text is a
    value.  Hits without a catalogue number are films of their own, and hits whose body
    is not a JSON object are left out.  ``hit_ids`` lists all hits of the film.
    """
    films = decoded.where(F.col("status") != M.STATUS_UNPARSEABLE).select("hit_id", "version", "movie.*")
    order = F.struct(F.negative("version"), "hit_id")

    def first(name: str, usable: Column) -> Column:
        return F.min_by(name, F.when(usable, order)).alias(name)

    alone = F.when(F.col("id").isNull(), F.col("hit_id"))
    merged = films.groupBy("id", alone.alias("alone")).agg(
        F.min_by("hit_id", order).alias("hit_id"),
        F.array_sort(F.collect_list("hit_id")).alias("hit_ids"),
        *[first(name, F.col(name).isNotNull()) for name in MERGED_FIELDS],
        first("genres", F.size("genres") > 0),
    )
    genres = F.coalesce("genres", F.array().cast("array<string>")).alias("genres")
    return merged.select("hit_id", "id", "hit_ids", *MERGED_FIELDS, genres)
