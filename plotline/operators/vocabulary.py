"""Lemmas, lemma counts and the numbered vocabulary.

The vocabulary is built from lemmas: every token is mapped to its base form,
occurrences are counted per lemma, stopwords and first names are removed by
exact match, and the remaining lemmas are numbered densely by count
(descending), then term (code-point order).  Documents are later matched to
the vocabulary by their tokens' exact text, not by lemma, so a lemma seen only
inflected stays in the vocabulary although no bag holds it as written.

Lemma lookups run against the caller's lemma table.  Word lists and lemma tables
carry no broadcast hint: adaptive execution broadcasts them where they are small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plotline.functions.lemma_rules import english_lemma
from plotline.operators.numbering import dense_index
from plotline.operators.text import explode_tokens

def token_counts(bags: DataFrame) -> DataFrame:
    """Occurrences of each distinct token over all bags: ``term``, ``n``."""
    return explode_tokens(bags).groupBy("term").agg(F.count(F.lit(1)).alias("n"))


def lemmatize_terms(terms: DataFrame, lemma_table: DataFrame) -> DataFrame:
    """Map each ``term`` to the table's lemma for it, else to itself: ``term``, ``lemma``."""
    return terms.join(lemma_table, "term", "left").select(
        "term", F.coalesce(F.col("lemma"), F.col("term")).alias("lemma")
    )


def lemmatize_by_rules(terms: DataFrame) -> DataFrame:
    """Map each ``term`` to its base form by English inflection rules: ``term``, ``lemma``."""
    return terms.select("term", english_lemma(F.col("term")).alias("lemma"))


def corpus_lemmas(bags: DataFrame, lemma_table: DataFrame) -> DataFrame:
    """Every distinct corpus token with its lemma."""
    terms = explode_tokens(bags).select("term").distinct()
    return lemmatize_terms(terms, lemma_table)


def lemma_counts(bags: DataFrame, lemma_table: DataFrame) -> DataFrame:
    """Occurrences per lemma over all bags: ``lemma``, ``n`` (sums to the token count).

    Tokens are counted per distinct term first (combined map-side), and only
    the distinct terms are looked up, so the lemma join never sees individual
    occurrences.
    """
    counts = token_counts(bags)
    lemmas = lemmatize_terms(counts.select("term"), lemma_table)
    return (
        counts.join(lemmas, "term")
        .groupBy("lemma")
        .agg(F.sum("n").cast("bigint").alias("n"))
    )


def remove_words(candidates: DataFrame, words: DataFrame, on: str = "term") -> DataFrame:
    """Anti-join: drop candidate rows whose ``on`` equals a word exactly."""
    return candidates.join(words, on, "left_anti")


def build_vocabulary(
    counts: DataFrame,
    stopwords: DataFrame,
    first_names: DataFrame,
    min_count: int | None = None,
    max_terms: int | None = None,
) -> DataFrame:
    """Numbered vocabulary ``term_id``, ``term``, ``n`` from lemma counts.

    ``min_count`` and ``max_terms`` are an optional frequency floor and size
    cap for fits on large corpora; both are off by default.
    """
    candidates = counts.select(F.col("lemma").alias("term"), "n")
    candidates = remove_words(candidates, stopwords.select(F.col("stopword").alias("term")))
    candidates = remove_words(candidates, first_names.select(F.col("first_name").alias("term")))
    if min_count is not None:
        candidates = candidates.where(F.col("n") >= min_count)
    order = [F.col("n").desc(), F.col("term").asc()]
    numbered = dense_index(candidates, order, "term_id")
    if max_terms is not None:
        numbered = numbered.where(F.col("term_id") < max_terms)
    return numbered.select(F.col("term_id").cast("int"), "term", "n")
