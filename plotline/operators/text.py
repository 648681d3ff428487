"""Documents and bags of words.

A document is a current film whose record holds ``overview`` as a JSON string,
the empty string included; films without one are dropped.  Its bag is the
tokenized synopsis.  The bag table carries ``n_tokens`` so that every later
step can use the full bag length without re-reading the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plotline.functions import json_types as J
from plotline.functions import text as T
from plotline.operators.movies import record_from_body


def select_synopses(decoded: DataFrame, extra: dict[str, Column] | None = None) -> DataFrame:
    """Documents: ``hit_id``, ``movie_id`` and the exact ``overview`` text.

    ``extra`` adds more columns of the decoded film (name to expression), so a
    job that needs, say, the language reads the export once.
    """
    extra = extra or {}
    record = F.col("record")
    holds_text = J.is_object(record) & (J.json_kind(J.get(record, "$.overview")) == J.STRING)
    return decoded.where(holds_text).select(
        "hit_id",
        F.col("movie.id").alias("movie_id"),
        F.col("movie.overview").alias("overview"),
        *[c.alias(n) for n, c in extra.items()],
    )


def newest_synopses(hits: DataFrame) -> DataFrame:
    """The documents of an export, as ``select_synopses`` gives them, reading nothing else of the films.

    The two fields are taken out of each body before the newest version of a hit is
    chosen, so that no whole record is sorted or shuffled.
    """
    record = F.col("record")
    overview, movie_id = J.get(record, "$.overview"), J.get(record, "$.id")
    fields = F.struct(J.typed(movie_id, "int").alias("movie_id"), J.typed(overview, "string").alias("overview"))
    parsed = hits.select("hit_id", "version", record_from_body(F.col("body")).alias("record"))
    picked = parsed.select("hit_id", "version", F.when(J.is_object(record), fields).alias("fields"))
    newest = picked.groupBy("hit_id").agg(F.max_by("fields", "version").alias("fields"))
    return newest.select("hit_id", "fields.movie_id", "fields.overview").where("overview is not null")


def tokenize_documents(docs: DataFrame, text_col: str = "overview", keep: tuple[str, ...] = ()) -> DataFrame:
    """Bags of words: ``hit_id``, ``tokens`` (possibly empty) and ``n_tokens``."""
    return (
        docs.select("hit_id", *keep, T.tokenize(F.col(text_col)).alias("tokens"))
        .withColumn("n_tokens", F.size("tokens"))
    )


def explode_tokens(bags: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token occurrence: ``hit_id``, ``term`` (plus kept columns)."""
    return bags.select("hit_id", *keep, F.explode("tokens").alias("term"))


def explode_positions(bags: DataFrame) -> DataFrame:
    """One row per token occurrence with its 0-based place in the bag."""
    return bags.select("hit_id", F.posexplode("tokens").alias("position", "term"))


def distinct_terms(bags: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per document and distinct token of its bag (deduplicated before exploding)."""
    return bags.select("hit_id", *keep, F.explode(F.array_distinct("tokens")).alias("term"))


def corpus_size(bags: DataFrame) -> DataFrame:
    """One row: documents (empty bags included), empty bags and tokens."""
    return bags.agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.count_if(F.col("n_tokens") == 0).alias("n_empty"),
        F.coalesce(F.sum("n_tokens"), F.lit(0)).cast("bigint").alias("n_tokens"),
    )


def corpus_profile(bags: DataFrame, group_col: str) -> DataFrame:
    """Per group: documents, empty bags, tokens and distinct tokens.

    Distinct tokens are counted by deduplicating (group, token) pairs with an
    aggregation, which combines map-side, instead of a per-group set.
    """
    per_doc = bags.groupBy(group_col).agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.count_if(F.col("n_tokens") == 0).alias("n_empty"),
        F.coalesce(F.sum("n_tokens"), F.lit(0)).cast("bigint").alias("n_tokens"),
    )
    pairs = bags.select(group_col, F.explode(F.array_distinct("tokens")).alias("term")).distinct()
    distinct = pairs.groupBy(group_col).agg(F.count(F.lit(1)).alias("n_distinct"))
    return per_doc.join(distinct, on=per_doc[group_col].eqNullSafe(distinct[group_col]), how="left").select(
        per_doc[group_col],
        "n_docs",
        "n_empty",
        "n_tokens",
        F.coalesce(F.col("n_distinct"), F.lit(0)).cast("bigint").alias("n_distinct"),
    )
