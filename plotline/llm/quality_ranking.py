"""Text quality learned from preferences (Bradley-Terry).

Labels say which texts are good, but a score should also order the good ones.
So the model is fitted on pairs: of a good and a poor text, the good one is
preferred, with probability ``sigmoid(w . (x_good - x_poor))``.  The fit is a
logistic regression without intercept on differences of feature vectors.  A
quantile of the scores of the labelled texts then separates good from poor: the
quantile that equals the share of poor texts.

The features describe how a text is written, not what it is about: the mix of
characters, word lengths, and repetition.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plotline.llm.text_hash import SLICE_BYTES, mixed, raw_texts, row_slices, words_of
from plotline.session import stage
from plotline.sources.tables import read_table

_MAX_GAP = 8.0


class QualityModel(NamedTuple):
    """Weights of the features, and the score that separates good from poor texts."""

    weights: np.ndarray
    threshold: float
    scale: float


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of features for each text; a text without characters has zeros only."""
    data, offsets = raw_texts(texts)
    rows = []
    # Short slices: the work below takes some dozen times the memory of its texts.
    for low, high in row_slices(offsets, SLICE_BYTES // 8):
        words = words_of(data, offsets[low : high + 1], fold_case=True)
        n = high - low
        size = np.maximum(np.diff(words.text_start), 1)
        text_no = np.repeat(np.arange(n), np.diff(words.text_start))
        # Roots of shares tell a rare sign from a missing one.
        counts = np.bincount(text_no * 128 + np.minimum(words.data, 127), minlength=n * 128).reshape(n, 128)
        mix = np.sqrt(counts[:, [10, *range(32, 128)]] / size[:, None])
        n_words = np.diff(words.first)
        word_no = np.repeat(np.arange(n), n_words)
        some = np.maximum(n_words, 1)
        length = np.bincount(word_no, words.end - words.start, n) / some
        same = np.zeros(len(word_no), dtype=bool)
        same[1:] = (words.hash[1:] == words.hash[:-1]) & (word_no[1:] == word_no[:-1])
        own = words.hash ^ mixed(word_no.astype(np.uint64))
        order = np.argsort(own)
        again = order[1:][own[order[1:]] == own[order[:-1]]]
        rows.append(
            np.column_stack(
                [
                    mix,
                    np.log1p(n_words) / 10,
                    np.log1p(length),
                    np.bincount(word_no[same], minlength=n) / some,
                    np.bincount(word_no[again], minlength=n) / some,
                ]
            )
        )
    return np.concatenate(rows) if rows else np.zeros((0, 101))


def _feature_lists(texts: pa.Array) -> pa.Array:
    found = text_features(texts)
    ends = np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(found.reshape(-1)))


def labelled_features(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, quality, features`` of every text of ``docs`` with a label."""
    known = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", F.col("quality").cast("int"))
    # Features are far smaller than texts, so the join moves them instead.  Labels grow with the documents,
    # so they are merged and never sent whole to every task.
    features = F.arrow_udf(_feature_lists, T.ArrayType(T.DoubleType()))(F.col("text").cast("string"))
    described = docs.where("doc_id is not null").select("doc_id", features.alias("features"))
    return described.join(known.hint("merge"), "doc_id").select("doc_id", "quality", "features")


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on the texts of ``docs`` that ``labels`` (``doc_id, quality`` 0 or 1) marks.

    Every labelled text counts; rows without id or label are ignored.  With one kind of label only there are
    no preferences: every text then scores 0.5.
    """
    marked = stage(labelled_features(docs, labels), "labelled-features")
    counts = {r["quality"]: r["count"] for r in marked.groupBy("quality").count().collect()}
    if len(counts) < 2:
        return QualityModel(np.zeros(101), 0.0, 1.0)
    # Groups of some dozen texts by hash: each poor text meets the good ones of its group.
    groups = max(1, sum(counts.values()) // 40)
    marked = marked.withColumn("g", F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(groups)))
    good = marked.where("quality = 1").select("g", F.col("features").alias("x"), "doc_id")
    poor = marked.where("quality = 0").select("g", F.col("features").alias("y"), F.col("doc_id").alias("other"))
    # Half of the pairs are turned round, so that both outcomes occur.
    sign = F.when(F.pmod(F.xxhash64("doc_id", "other"), F.lit(2)) == 0, 1.0).otherwise(-1.0)
    pairs = good.join(poor, "g").select(
        ((sign + 1) / 2).alias("label"),
        array_to_vector(F.zip_with("x", "y", lambda a, b: (a - b) * sign)).alias("features"),
    )
    if pairs.select("label").distinct().count() < 2:
        return QualityModel(np.zeros(101), 0.0, 1.0)
    fitted = LogisticRegression(fitIntercept=False, regParam=1e-4, maxIter=60).fit(pairs)
    weights = fitted.coefficients.toArray()
    score = sum_of_products(F.col("features"), weights)
    scores = marked.select(score.alias("s"))
    share = counts[0] / sum(counts.values())
    # The middle of a narrow band around the quantile lies in the gap between both kinds, if there is one.
    near = [max(0.0, share - 0.002), min(1.0, share + 0.002)]
    low, high = scores.agg(F.percentile_approx("s", near, 100_000)).first()[0]
    spread = scores.agg(F.stddev("s")).first()[0] or 1.0
    return QualityModel(weights, (low + high) / 2, max(spread / _MAX_GAP, 1e-9) * 2)


def sum_of_products(values: Column, weights: np.ndarray) -> Column:
    """The dot product of an array column with fixed weights."""
    products = F.zip_with(values, F.array(*[F.lit(float(w)) for w in weights]), lambda a, b: a * b)
    return F.aggregate(products, F.lit(0.0), lambda total, x: total + x)


def quality_score(text: Column, model: QualityModel) -> Column:
    """A number from 0 to 1 that grows with the quality of ``text``; from 0.5 on it counts as good.

    Null texts count as empty; both get a score as any other.
    """

    def score(texts: pa.Array) -> pa.Array:
        logit = (text_features(texts) @ model.weights - model.threshold) / model.scale
        return pa.array(1 / (1 + np.exp(-np.clip(logit, -500, 500))))

    return F.arrow_udf(score, T.DoubleType())(text.cast("string"))


def good_texts(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The rows of ``docs`` whose text counts as good."""
    return docs.where(quality_score(F.col("text"), model) >= 0.5)


def is_held_out(doc_id: str = "doc_id") -> Column:
    """True for the third of all documents whose labels are kept for measuring."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every text of ``documents``, learned from the labels of two thirds of them."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(~is_held_out())
    score = quality_score(F.col("text"), fit_quality(docs, labels))
    return docs.select(
        "doc_id", F.coalesce(is_held_out(), F.lit(False)).alias("held_out"), score.alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
