"""Jobs that build word lists, lemmas, the vocabulary and document vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plotline.operators import vectors, vocabulary
from plotline.plans import inputs
from plotline.plans.outputs import write_table

# Frequency floor and size cap of the vocabulary used for fits on large corpora.
CAPPED_MIN_COUNT = 5
CAPPED_MAX_TERMS = 50_000


def load_stopwords(spark: SparkSession, folder: str) -> DataFrame:
    """The stopword list as a set of exact strings."""
    return inputs.stopwords(spark, folder)


def load_first_names(spark: SparkSession, folder: str) -> DataFrame:
    """The first-name list: distinct lower-case names longer than two characters."""
    return inputs.first_names(spark, folder)


def lemmatize_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct corpus token with its lemma from the lemma table (else itself)."""
    return vocabulary.corpus_lemmas(inputs.bags(spark, folder), inputs.lemma_table(spark, folder))


def english_lemmas(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct corpus token with its lemma by English inflection rules alone."""
    terms = inputs.tokenized(spark, folder).select(F.explode("tokens").alias("term")).distinct()
    return vocabulary.lemmatize_by_rules(terms)


def lemma_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences per lemma over all bags."""
    return vocabulary.lemma_counts(inputs.bags(spark, folder), inputs.lemma_table(spark, folder))


def build_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """The numbered vocabulary, written as a table."""
    return write_table(inputs.build_vocabulary(spark, folder), "vocabulary")


def capped_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """The vocabulary with a frequency floor of 5 and at most 50,000 terms."""
    return inputs.build_vocabulary(spark, folder, min_count=CAPPED_MIN_COUNT, max_terms=CAPPED_MAX_TERMS)


def index_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Dense document positions by ``hit_id``."""
    return vectors.index_documents(inputs.documents(spark, folder))


def _vector_inputs(spark: SparkSession, folder: str):
    bags = inputs.bags(spark, folder)
    vocab = inputs.build_vocabulary(spark, folder, bag_df=bags)
    doc_index = vectors.index_documents(bags.select("hit_id"))
    return bags, vocab, doc_index


def document_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Binary document vectors in long form."""
    return vectors.binary_vectors(*_vector_inputs(spark, folder))


def document_count_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Term-count document vectors in long form."""
    return vectors.count_vectors(*_vector_inputs(spark, folder))


def lemma_match_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Binary document vectors matched through lemmas, so inflected forms count."""
    bags, vocab, doc_index = _vector_inputs(spark, folder)
    lemmas = vocabulary.corpus_lemmas(bags, inputs.lemma_table(spark, folder))
    return vectors.lemma_vectors(bags, vocab, doc_index, lemmas)
