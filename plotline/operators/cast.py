"""Cast reports: credits of the catalogue's films and the typed cast records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plotline.functions.text import first_word
from plotline.session import stage

# Fields of a cast record: JSON key, field kind, output column.
CAST_RECORD_FIELDS = [
    ("role", "string", "role"),
    ("name", "string", "name"),
    ("facebookLikes", "int", "facebook_likes"),
]


def credits(decoded: DataFrame) -> DataFrame:
    """One row per cast element of the current hits with a non-null name."""
    return (
        decoded.select("hit_id", F.explode("movie.movieStats.casting").alias("c"))
        .select("hit_id", F.col("c.role").alias("role"), F.col("c.name").alias("name"))
        .where(F.col("name").isNotNull())
    )


def merged_credits(films: DataFrame, crawled: DataFrame) -> DataFrame:
    """The casts of ``films`` with the crawled records brought in: one row per film, name and role.

    ``films`` is decoded (``hit_id, movie``); ``crawled`` has ``hit_id, name, role,
    facebook_likes, captured_at, record_id``.  ``facebook_likes`` comes from the newest crawled
    record, else it is the greatest that the film itself gives.  ``in_record`` tells whether
    the film has the credit itself, ``n_crawled`` counts its crawled records.  Crawled records
    of other films are left out; a null role equals only a null role.
    """
    # Written, because it is read twice and films are costly to decode.
    casts = stage(films.select("hit_id", F.col("movie.movieStats.casting").alias("casting")), "film-casts")
    own = casts.select("hit_id", F.explode("casting").alias("c")).where("c.name is not null")
    own = own.select(
        "hit_id", "c.name", "c.role", F.col("c.facebookLikes").alias("facebook_likes"), F.lit(None).alias("crawl")
    )
    added = crawled.join(casts.select("hit_id"), "hit_id", "left_semi").select(
        "hit_id", "name", "role", "facebook_likes", F.struct("captured_at", "record_id").alias("crawl")
    )
    newest = F.max_by("facebook_likes", "crawl")
    stated = F.max(F.when(F.col("crawl").isNull(), F.col("facebook_likes")))
    return own.union(added).groupBy("hit_id", "name", "role").agg(
        F.coalesce(newest, stated).alias("facebook_likes"),
        F.bool_or(F.col("crawl").isNull()).alias("in_record"),
        F.count("crawl").alias("n_crawled"),
    )


def cast_appearances(credit_rows: DataFrame) -> DataFrame:
    """Per name: distinct films, credits and sorted distinct non-null roles.

    Roles are deduplicated by an aggregation on (name, role) before they are
    gathered, so a name's list holds each role once however many credits it has.
    """
    per_name = credit_rows.groupBy("name").agg(
        F.count_distinct("hit_id").alias("n_movies"), F.count(F.lit(1)).alias("n_credits")
    )
    roles = (
        credit_rows.where(F.col("role").isNotNull())
        .select("name", "role")
        .distinct()
        .groupBy("name")
        .agg(F.array_sort(F.collect_list("role")).alias("roles"))
    )
    return per_name.join(roles, "name", "left").select(
        "name",
        "n_movies",
        "n_credits",
        F.coalesce(F.col("roles"), F.array().cast("array<string>")).alias("roles"),
    )


def first_names_from_casting(credit_rows: DataFrame, first_names: DataFrame) -> DataFrame:
    """First names derived from cast names, with film counts and list membership."""
    names = credit_rows.select("hit_id", F.lower(first_word(F.col("name"))).alias("first_name")).where(
        F.length("first_name") > 2
    )
    counted = names.groupBy("first_name").agg(F.count_distinct("hit_id").alias("n_movies"))
    listed = first_names.select("first_name", F.lit(True).alias("in_list"))
    return counted.join(listed, "first_name", "left").select(
        "first_name", "n_movies", F.coalesce(F.col("in_list"), F.lit(False)).alias("in_list")
    )


def credit_likes_by_role(typed_cast: DataFrame) -> DataFrame:
    """Per role: records, distinct films, summed likes (64-bit) and the greatest likes."""
    return typed_cast.groupBy("role").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_distinct("hit_id").alias("n_hits"),
        F.sum(F.col("facebook_likes").cast("bigint")).alias("total_likes"),
        F.max("facebook_likes").alias("max_likes"),
    )
