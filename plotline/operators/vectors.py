"""Document vectors over the vocabulary, in long form and as MLlib sparse vectors.

A document holds a vocabulary term when some token of its bag equals the term's
text.  Binary vectors put 1.0 there however often the term occurs; count
vectors put the number of occurrences.  The long form has one row per
(document, term) with ``n_terms``, the vocabulary size, on every row.
"""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from plotline.operators.numbering import dense_index
from plotline.operators.text import distinct_terms, explode_tokens
from plotline.session import fresh_path


def index_documents(docs: DataFrame) -> DataFrame:
    """``hit_id``, ``doc_index``: the number of documents with a smaller ``hit_id``."""
    return dense_index(docs.select("hit_id"), [F.col("hit_id").asc()], "doc_index")


def vocabulary_size(vocab: DataFrame) -> DataFrame:
    return vocab.agg(F.count(F.lit(1)).cast("int").alias("n_terms"))


def _with_index_and_width(entries: DataFrame, doc_index: DataFrame, vocab: DataFrame) -> DataFrame:
    return (
        entries.join(doc_index, "hit_id")
        .crossJoin(F.broadcast(vocabulary_size(vocab)))
        .select("hit_id", "doc_index", "term_id", "value", "n_terms")
    )


def binary_vectors(bags: DataFrame, vocab: DataFrame, doc_index: DataFrame) -> DataFrame:
    """Long-form binary vectors: 1.0 for each vocabulary term a bag holds by exact text."""
    entries = distinct_terms(bags).join(vocab.select("term", "term_id"), "term").select(
        "hit_id", "term_id", F.lit(1.0).alias("value")
    )
    return _with_index_and_width(entries, doc_index, vocab)


def count_vectors(bags: DataFrame, vocab: DataFrame, doc_index: DataFrame) -> DataFrame:
    """Long-form count vectors: occurrences of each vocabulary term in the bag."""
    entries = (
        explode_tokens(bags)
        .join(vocab.select("term", "term_id"), "term")
        .groupBy("hit_id", "term_id")
        .agg(F.count(F.lit(1)).cast("double").alias("value"))
    )
    return _with_index_and_width(entries, doc_index, vocab)


def lemma_vectors(bags: DataFrame, vocab: DataFrame, doc_index: DataFrame, lemmas: DataFrame) -> DataFrame:
    """Binary vectors matching tokens to vocabulary terms through their lemmas."""
    entries = (
        distinct_terms(bags)
        .join(lemmas, "term")
        .join(vocab.select(F.col("term").alias("lemma"), "term_id"), "lemma")
        .select("hit_id", "term_id")
        .distinct()
        .withColumn("value", F.lit(1.0))
    )
    return _with_index_and_width(entries, doc_index, vocab)


def sparse_features(bags: DataFrame, vocab: DataFrame) -> DataFrame:
    """``hit_id, features``: binary MLlib vectors of the documents that hold a vocabulary term.

    Terms are matched by a join, so the vocabulary stays distributed; only its
    size is needed as a number.  The vectors are written in the form in which
    Parquet files hold MLlib vectors and read back as such.
    """
    width = vocab.count()
    ids = distinct_terms(bags).join(vocab.select("term", "term_id"), "term")
    held = ids.groupBy("hit_id").agg(F.sort_array(F.collect_list(F.col("term_id").cast("int"))).alias("indices"))
    sparse = F.struct(
        F.lit(0).cast("tinyint").alias("type"),
        F.lit(width).cast("int").alias("size"),
        "indices",
        F.transform("indices", lambda _: F.lit(1.0)).alias("values"),
    )
    path = fresh_path(bags.sparkSession, "features")
    held.select("hit_id", sparse.alias("features")).write.parquet(path)
    schema = StructType([StructField("hit_id", StringType()), StructField("features", VectorUDT())])
    return bags.sparkSession.read.schema(schema).parquet(path)
