"""Readers for the catalogue tables, stored as Parquet with one folder per data set, and for exports in other formats.

Each table lives at ``<folder>/<name>.parquet`` (a file or a folder of part
files).  Readers select only the columns the jobs use so that the Parquet scan
prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MOVIE_HITS = "movie_hits"
MOVIE_EDITS = "movie_edits"
CAST_MAPS = "cast_maps"
STOPWORD_LIST = "stopword_list"
FIRST_NAME_LIST = "first_name_list"
LEMMA_FORMS = "lemma_forms"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_movie_hits(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, MOVIE_HITS).select(
        "hit_id", "index_name", "version", "exported_at", "body"
    )


EXPORT_SCHEMA = "hit_id string, index_name string, version bigint, exported_at timestamp, body string"


def read_export(
    spark: SparkSession, path: str, file_format: str = "json", options: dict[str, str] | None = None
) -> DataFrame:
    """An index export in any format that Spark reads, with the reader's ``options``.

    The files hold the columns of ``movie_hits``; as JSON lines, one object per
    row with ``body`` as text.  Columns are found by name and nothing is inferred.
    """
    return spark.read.format(file_format).options(**(options or {})).schema(EXPORT_SCHEMA).load(path)


def read_movie_edits(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, MOVIE_EDITS).select(
        "change_id", "hit_id", "op", "version", "op_time", "logged_at", "body"
    )


def read_cast_maps(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CAST_MAPS).select("record_id", "hit_id", "captured_at", "payload")
