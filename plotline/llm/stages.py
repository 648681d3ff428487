"""Stages of a corpus pipeline: operators applied to a table of documents.

Every stage takes ``(spark, docs, folder)``; ``folder`` holds further tables such
as ``labels``.  All but the last return the columns of ``docs``, with ``n_chars``
kept true where a stage changes texts.  Rows without ``doc_id`` pass through.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plotline.llm.line_dedup import drop_repeated_lines, id_ranges
from plotline.llm.near_duplicates import near_duplicates
from plotline.llm.packing import pack_documents
from plotline.llm.private_data import mask_private_data
from plotline.llm.quality_ranking import fit_quality, good_texts, is_held_out
from plotline.session import stage
from plotline.sources.tables import read_table


def _with_text(docs: DataFrame, text: Column) -> DataFrame:
    changed = docs.withColumn("text", text)
    return changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def _whole_rows(docs: DataFrame) -> DataFrame:
    """``doc_id, text`` and the row itself in ``whole``, so that no column of it clashes with an operator's own."""
    return docs.select("doc_id", "text", F.struct(*docs.columns).alias("whole"))


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality model rejects."""
    labels = read_table(spark, folder, "labels").where(~is_held_out())
    return good_texts(docs, fit_quality(docs, labels))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that a document with a smaller id holds."""
    kept = drop_repeated_lines(_whole_rows(docs), id_ranges(docs, 4)).select("text", "whole")
    changed = kept.select([F.col("text") if name == "text" else F.col("whole")[name].alias(name) for name in docs.columns])
    return _with_text(changed, F.col("text"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one text of each group of near duplicates; different texts that share a ``doc_id`` stay."""
    text_key = F.xxhash64("doc_id", "text")
    rows = _whole_rows(docs)
    repeated = rows.where("doc_id is not null").groupBy("doc_id")
    repeated = repeated.agg(F.count("*").alias("n"), F.min(text_key).alias("first")).where("n > 1").drop("n")
    repeated = stage(repeated, "repeated-ids")
    own_id = F.col("doc_id").cast("bigint")
    if repeated.isEmpty():
        keyed = rows.withColumns({"key": own_id, "first": F.lit(None).cast("bigint")})
    else:
        # One text of each id is known by the id, the others by their hash.
        key = F.when(F.col("first") != text_key, text_key).otherwise(own_id)
        keyed = stage(rows.join(repeated, "doc_id", "left").withColumn("key", key), "keyed-documents")
    groups = near_duplicates(keyed.select(F.col("key").alias("doc_id"), "text"))
    gone = stage(groups.where("not kept").select(F.col("doc_id").alias("key")).distinct(), "near-gone")
    kept = keyed.join(gone, "key", "left_anti")
    if not repeated.isEmpty():
        kept = kept.where("first is null").union(kept.where("first is not null").dropDuplicates(["key"]))
    return kept.select([F.col("whole")[name].alias(name) for name in docs.columns])


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put the kind of each piece of personal data in its place."""
    return _with_text(docs, mask_private_data(F.col("text")))


def pack_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the remaining texts and pack them into sequences of 1024 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
