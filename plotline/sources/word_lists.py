"""Word lists: stopwords, first names and a caller's lemma table.

Lists come either as tables already read (a DataFrame with the CSV's header
names as columns) or as CSV files with a header.  Columns are selected by
header name and read as strings; nothing is inferred.

* Stopwords match exactly: no trimming, case folding or splitting, so a line
  holding two words joined by a tab is one entry and neither word is a stopword.
* First names are lower-cased by Unicode rules and kept when longer than two
  characters; a leading space is kept and counts toward the length.
* A lemma table maps an inflected ``term`` to its ``lemma``; terms compare
  exactly and a term with several lemmas takes the least in code-point order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_csv_list(spark: SparkSession, path: str) -> DataFrame:
    """A CSV word list with a header; every column as text, whitespace kept.

    Quoted values may hold commas, line breaks and doubled quotes.
    """
    return (
        spark.read.option("header", "true")
        .option("inferSchema", "false")
        .option("multiLine", "true")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def load_stopwords(raw: DataFrame, column: str = "stopwords") -> DataFrame:
    """Distinct non-null stopwords, exactly as stored: column ``stopword``."""
    return raw.select(F.col(column).alias("stopword")).where(F.col("stopword").isNotNull()).distinct()


def load_first_names(raw: DataFrame, column: str = "firstname") -> DataFrame:
    """Distinct lower-cased first names longer than two characters: column ``first_name``."""
    lowered = F.lower(F.col(column))
    return (
        raw.where(F.col(column).isNotNull())
        .select(lowered.alias("first_name"))
        .where(F.length("first_name") > 2)
        .distinct()
    )


def read_word_lists(spark: SparkSession, stopwords_path: str, first_names_path: str) -> DataFrame:
    """Both word lists from CSV files: ``list_name`` (``stopwords`` or ``firstnames``) and ``word``.

    Empty values are no words.
    """
    stopwords = load_stopwords(read_csv_list(spark, stopwords_path)).where("stopword != ''")
    names = load_first_names(read_csv_list(spark, first_names_path))
    return stopwords.select(F.lit("stopwords").alias("list_name"), F.col("stopword").alias("word")).union(
        names.select(F.lit("firstnames"), "first_name")
    )


def load_lemma_table(raw: DataFrame, term_col: str = "term", lemma_col: str = "lemma") -> DataFrame:
    """One row per term: the least non-null lemma given for it (``term``, ``lemma``)."""
    return (
        raw.where(F.col(term_col).isNotNull() & F.col(lemma_col).isNotNull())
        .groupBy(F.col(term_col).alias("term"))
        .agg(F.min(lemma_col).alias("lemma"))
    )
