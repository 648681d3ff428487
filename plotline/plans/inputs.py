"""Shared inputs of the jobs, built from one folder of catalogue tables.

Every job starts from the same chain: the export's current hits, decoded; the
documents (films with a synopsis); their bags of words; the word lists; and the
numbered vocabulary.  The functions here build that chain as DataFrames; the
bags are written once per job, since every later step reads them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plotline.operators import export, text, vocabulary
from plotline.session import stage
from plotline.sources import tables, word_lists


def decoded_hits(spark: SparkSession, folder: str) -> DataFrame:
    return export.decode_movie_hits(tables.read_movie_hits(spark, folder))


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return text.newest_synopses(tables.read_movie_hits(spark, folder))


def tokenized(spark: SparkSession, folder: str) -> DataFrame:
    """The bags of words of the folder's synopses, for jobs that read them once."""
    return text.tokenize_documents(documents(spark, folder))


def bags(spark: SparkSession, folder: str) -> DataFrame:
    """The bags of words of the folder's synopses, staged once per job."""
    return stage_bags(tokenized(spark, folder))


def stage_bags(bag_df: DataFrame) -> DataFrame:
    """Write a job's bags once; every later step (vocabulary, weights, vectors) reads them.

    Decoding and tokenizing the export is the costliest per-row work, and a
    job reads its bags several times (lemma counts, numbering, frequencies).
    """
    return stage(bag_df, "bags")


def stopwords(spark: SparkSession, folder: str) -> DataFrame:
    return word_lists.load_stopwords(tables.read_table(spark, folder, tables.STOPWORD_LIST))


def first_names(spark: SparkSession, folder: str) -> DataFrame:
    return word_lists.load_first_names(tables.read_table(spark, folder, tables.FIRST_NAME_LIST))


def lemma_table(spark: SparkSession, folder: str) -> DataFrame:
    return word_lists.load_lemma_table(tables.read_table(spark, folder, tables.LEMMA_FORMS))


def build_vocabulary(
    spark: SparkSession,
    folder: str,
    bag_df: DataFrame | None = None,
    min_count: int | None = None,
    max_terms: int | None = None,
) -> DataFrame:
    """The numbered vocabulary of the folder's synopses (or of ``bag_df``)."""
    bag_df = bags(spark, folder) if bag_df is None else bag_df
    counts = vocabulary.lemma_counts(bag_df, lemma_table(spark, folder))
    return vocabulary.build_vocabulary(
        counts, stopwords(spark, folder), first_names(spark, folder), min_count=min_count, max_terms=max_terms
    )
