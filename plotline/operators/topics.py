"""Topic modelling with Latent Dirichlet Allocation, fitted by expectation-maximization.

The fitted model (see ``plotline.operators.topic_fit``) keeps, per document and
per term, the expected topic counts at the end of training.  Saving the model
writes those counts as Parquet, in the form in which ``pyspark.ml`` saves the
counts of its EM models, so models saved with that library are read as well: term
vertices (negative ids) hold each term's counts per topic, document vertices hold
each training document's counts.  Every table here is read from that saved form
with DataFrame operations, so topic weights and document mixtures never pass
through the driver:

* a topic's weight for a term is the term's count divided by the topic's total
  (weights sum to 1 over the vocabulary);
* a document's mixture is its final counts divided by their sum (the state at
  the end of training, not a fresh inference).

Document vertices are keyed by the id the fit assigns to each input row
(``monotonically_increasing_id`` over the training frame).  The training frame
is checkpointed before the fit, so the same ids are computed once more on the
same partitions and saved with each ``hit_id`` as the document id table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plotline.operators.topic_fit import topic_counts
from plotline.operators.vectors import sparse_features
from plotline.session import materialize

DEFAULT_TOPICS = 8
DEFAULT_ITERATIONS = 100
# EM defaults for 8 topics: document prior 50 / k + 1, term prior 0.1 + 1.
DEFAULT_DOC_PRIOR = 7.25
DEFAULT_TERM_PRIOR = 1.1
DEFAULT_SEED = 42


@dataclass
class TopicModel:
    """Topic counts of a model's terms and training documents: ``vertex_id``, ``counts`` (array of k doubles)."""

    counts: DataFrame
    k: int

    def getK(self) -> int:
        return self.k

    def save(self, path: str) -> None:
        """Write the counts and each topic's total over all terms to the new folder ``path``."""
        rows = self.counts.select(F.col("vertex_id").alias("id"), array_to_vector("counts").alias("topicWeights"))
        rows.write.parquet(_counts_path(path))
        terms = self.counts.where("vertex_id < 0")
        totals = terms.agg(*[F.sum(F.col("counts")[i]).alias(f"t{i}") for i in range(self.k)])
        totals.select(array_to_vector(F.array("*")).alias("globalTopicTotals")).write.parquet(_totals_path(path))


def load_model(spark: SparkSession, path: str) -> TopicModel:
    """The model saved at ``path``."""
    return TopicModel(saved_counts(spark, path), topic_totals(spark, path).count())


@dataclass
class FittedTopics:
    """A fitted model with its training document id table."""

    model: TopicModel
    documents: DataFrame  # hit_id, lda_id
    k: int


def training_frame(bags: DataFrame, vocab: DataFrame, partitions: int | None = None) -> DataFrame:
    """Binary vectors of the documents holding a vocabulary term, checkpointed for the fit.

    Documents are spread over ``partitions`` by ``hit_id`` first: the fit's
    graph inherits the partitioning of its input.
    """
    docs = sparse_features(bags, vocab)
    if partitions:
        docs = docs.repartition(partitions, "hit_id").sortWithinPartitions("hit_id")
    return materialize(docs)


def fit_topics(
    train: DataFrame,
    k: int = DEFAULT_TOPICS,
    max_iter: int = DEFAULT_ITERATIONS,
    doc_prior: float | None = None,
    term_prior: float = DEFAULT_TERM_PRIOR,
    seed: int = DEFAULT_SEED,
) -> FittedTopics:
    """Fit EM LDA on a checkpointed training frame (``hit_id``, ``features``)."""
    if not train.take(1):
        raise ValueError("no document holds a vocabulary term; there is nothing to fit")
    alpha = doc_prior if doc_prior is not None else 50.0 / k + 1.0
    numbered = train.withColumn("lda_id", F.monotonically_increasing_id())
    model = TopicModel(topic_counts(numbered, k, max_iter, alpha, term_prior, seed), k)
    documents = numbered.select("hit_id", "lda_id")
    return FittedTopics(model=model, documents=documents, k=k)


def _counts_path(model_path: str) -> str:
    return f"{model_path.rstrip('/')}/oldModel/data/topicCounts"


def _totals_path(model_path: str) -> str:
    return f"{model_path.rstrip('/')}/oldModel/data/globalTopicTotals"


def saved_counts(spark: SparkSession, model_path: str) -> DataFrame:
    """Vertex counts of a saved EM model: ``vertex_id``, ``counts`` (array of k doubles)."""
    raw = spark.read.parquet(_counts_path(model_path))
    return raw.select(F.col("id").alias("vertex_id"), vector_to_array("topicWeights", "float64").alias("counts"))


def topic_totals(spark: SparkSession, model_path: str) -> DataFrame:
    """Each topic's total count as saved with the model: ``topic``, ``total``.

    The saved totals are the sums of the term counts, so weights computed with
    them sum to 1 per topic and are the same on every read of the model.
    """
    raw = spark.read.parquet(_totals_path(model_path))
    return raw.select(F.posexplode(vector_to_array("globalTopicTotals", "float64")).alias("topic", "total"))


def topic_term_weights(spark: SparkSession, model_path: str) -> DataFrame:
    """``topic`` (0-based), ``term_id``, ``weight`` for every term the fit saw."""
    terms = saved_counts(spark, model_path).where(F.col("vertex_id") < 0)
    cells = terms.select(
        (-(F.col("vertex_id") + 1)).cast("int").alias("term_id"),
        F.posexplode("counts").alias("topic", "count"),
    )
    totals = topic_totals(spark, model_path)
    return cells.join(F.broadcast(totals), "topic").select(
        F.col("topic").cast("int"), "term_id", (F.col("count") / F.col("total")).alias("weight")
    )


def top_terms(weights: DataFrame, n: int) -> DataFrame:
    """The ``n`` heaviest terms of each topic: ``topic``, ``rank`` (1..n), ``term_id``, ``weight``."""
    w = Window.partitionBy("topic").orderBy(F.col("weight").desc(), F.col("term_id").asc())
    return weights.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n).select(
        "topic", F.col("rank").cast("int"), "term_id", "weight"
    )


def document_mixtures(spark: SparkSession, model_path: str, documents: DataFrame) -> DataFrame:
    """Each training document's final mixture: ``hit_id``, ``topic`` (0-based), ``weight``."""
    docs = saved_counts(spark, model_path).where(F.col("vertex_id") >= 0)
    total = F.aggregate("counts", F.lit(0.0), lambda a, x: a + x)
    normalized = docs.select(
        "vertex_id", F.transform("counts", lambda c: c / total).alias("mixture")
    )
    joined = normalized.join(documents.withColumnRenamed("lda_id", "vertex_id"), "vertex_id")
    return joined.select("hit_id", F.posexplode("mixture").alias("topic", "weight")).select(
        "hit_id", F.col("topic").cast("int"), "weight"
    )


def topic_id(topic_col: str = "topic") -> F.Column:
    """Report id of a 0-based topic: the topic number plus one, as text."""
    return (F.col(topic_col) + 1).cast("string")


def label_terms(weights: DataFrame, vocab: DataFrame) -> DataFrame:
    """Attach each term id's vocabulary word as ``label``."""
    return weights.join(vocab.select("term_id", F.col("term").alias("label")), "term_id")


def topic_report(labelled: DataFrame, score_col: str = "score") -> DataFrame:
    """One record per topic: ``id`` (text) and ``terms`` (id, label, score) in rank order.

    A topic holds at most a bounded number of ranked terms, so gathering them
    per topic is bounded too.
    """
    grouped = labelled.groupBy("topic").agg(
        F.array_sort(
            F.collect_list(F.struct("rank", F.col("term_id").cast("string").alias("id"), "label", score_col))
        ).alias("ranked")
    )
    return grouped.select(
        topic_id("topic").alias("id"),
        F.transform(
            "ranked",
            lambda r: F.struct(r["id"].alias("id"), r["label"].alias("label"), r[score_col].alias("score")),
        ).alias("terms"),
    )


def chart_series(report: DataFrame) -> DataFrame:
    """Flatten a report into chart series, the greatest numeric id first.

    A report has one row per topic, so numbering it in one window is bounded
    by the topic count.
    """
    order = F.row_number().over(Window.orderBy(F.col("id").cast("int").desc())) - 1
    return (
        report.withColumn("chart_order", order)
        .select(
            F.col("chart_order").cast("int"),
            F.concat(F.lit("Topic "), F.col("id")).alias("legend"),
            F.posexplode("terms").alias("position", "t"),
        )
        .select("chart_order", "legend", F.col("position").cast("int"), "t.label", "t.score")
    )


def standin_weights(bags: DataFrame, vocab: DataFrame, doc_index: DataFrame, k: int) -> DataFrame:
    """Topic-term weights without a fit: document i goes to topic i mod k.

    A topic's score for a term is the term's share of that topic's vocabulary
    tokens.  Terms with score 0 have no row.
    """
    tokens = (
        bags.join(doc_index, "hit_id")
        .select((F.col("doc_index") % k).cast("int").alias("topic"), F.explode("tokens").alias("term"))
        .join(vocab.select("term", "term_id"), "term")
    )
    counts = tokens.groupBy("topic", "term_id").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("topic").agg(F.sum("n").alias("total"))
    return counts.join(F.broadcast(totals), "topic").select(
        "topic", "term_id", (F.col("n") / F.col("total")).alias("score")
    )


def term_topic_phi(spark: SparkSession, model_path: str, vocab_size: int, term_prior: float) -> tuple[DataFrame, DataFrame]:
    """Smoothed topic-term probabilities of a saved EM model, for inference with the model fixed.

    ``phi[w, k] = (N[w, k] + beta - 1) / (N[k] + V (beta - 1))``, the EM
    estimate of the topic-term distributions.  Returns (``term_id``, ``phi``
    array over topics) for the terms the fit saw, and a one-row frame
    ``unseen_phi`` for vocabulary terms it never saw.
    """
    smooth = term_prior - 1.0
    totals = topic_totals(spark, model_path).orderBy("topic")
    denominators = totals.agg(
        F.array_sort(F.collect_list(F.struct("topic", "total"))).alias("t")
    ).select(F.transform("t", lambda x: x["total"] + F.lit(vocab_size * smooth)).alias("den"))
    terms = saved_counts(spark, model_path).where(F.col("vertex_id") < 0)
    phi = terms.crossJoin(F.broadcast(denominators)).select(
        (-(F.col("vertex_id") + 1)).cast("int").alias("term_id"),
        F.zip_with("counts", "den", lambda c, d: (c + F.lit(smooth)) / d).alias("phi"),
    )
    unseen = denominators.select(F.transform("den", lambda d: F.lit(smooth) / d).alias("unseen_phi"))
    return phi, unseen


FOLD_IN_ITERATIONS = 100


def fold_in(doc_terms: DataFrame, phi: DataFrame, unseen: DataFrame, doc_prior: float, iterations: int = FOLD_IN_ITERATIONS) -> DataFrame:
    """Topic mixtures of documents with the model held fixed (EM fold-in).

    ``doc_terms`` holds (hit_id, term_id), one row per distinct vocabulary term
    of a document (binary vectors).  Each document's term probabilities are
    gathered (bounded by its own length) and the EM updates for its topic
    counts alone are iterated in NumPy, one Arrow batch of documents at a time:
    ``gamma[w, k] ~ phi[w, k] (n[k] + alpha - 1)``, ``n[k] = sum_w gamma[w, k]``.
    Returns (hit_id, mixture array) with the normalized counts.
    """
    import numpy as np
    import pandas as pd

    rows = (
        doc_terms.join(phi, "term_id", "left")
        .crossJoin(F.broadcast(unseen))
        .select("hit_id", F.coalesce(F.col("phi"), F.col("unseen_phi")).alias("phi"))
        .groupBy("hit_id")
        .agg(F.collect_list("phi").alias("phis"))
    )
    alpha_term = doc_prior - 1.0

    def infer(batches):
        for pdf in batches:
            mixtures = []
            for phis in pdf["phis"]:
                p = np.array([np.asarray(x, dtype=float) for x in phis])
                k = p.shape[1]
                n = np.full(k, p.shape[0] / k)
                for _ in range(iterations):
                    g = p * (n + alpha_term)
                    g /= g.sum(axis=1, keepdims=True)
                    n = g.sum(axis=0)
                theta = n + alpha_term
                mixtures.append((theta / theta.sum()).tolist())
            yield pd.DataFrame({"hit_id": pdf["hit_id"], "mixture": mixtures})

    return rows.mapInPandas(infer, "hit_id string, mixture array<double>")


def completion_log_likelihood(
    doc_terms: DataFrame, phi: DataFrame, unseen: DataFrame, doc_prior: float
) -> DataFrame:
    """Document-completion log-likelihood of held-out documents.

    Each document's distinct terms are split in two by a hash of the term: the
    mixture is inferred from the first half and the second half is scored,
    ``sum_w log sum_k theta[k] phi[w, k]``.  Returns (hit_id, log_likelihood,
    n_scored).
    """
    half = F.pmod(F.xxhash64("hit_id", "term_id"), F.lit(2))
    observed = doc_terms.where(half == 0)
    scored = doc_terms.where(half == 1)
    theta = fold_in(observed, phi, unseen, doc_prior)
    # A document without observed terms has the prior's mixture: all topics alike.
    even = F.transform("unseen_phi", lambda _: F.lit(1.0) / F.size("unseen_phi"))
    probs = (
        scored.join(theta, "hit_id", "left")
        .join(phi, "term_id", "left")
        .crossJoin(F.broadcast(unseen))
        .select(
            "hit_id",
            F.aggregate(
                F.zip_with(F.coalesce("mixture", even), F.coalesce(F.col("phi"), F.col("unseen_phi")), lambda t, p: t * p),
                F.lit(0.0),
                lambda a, x: a + x,
            ).alias("p"),
        )
    )
    return probs.groupBy("hit_id").agg(
        F.sum(F.log("p")).alias("log_likelihood"), F.count(F.lit(1)).alias("n_scored")
    )
