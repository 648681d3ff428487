"""Topic-model jobs: training, reading mixtures, reports and their evaluations.

Models are saved under a home folder per tables folder (see
``plotline.sources.model_store``).  Jobs that read a model take the newest
finished save over the same tables and fit one first when there is none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plotline.functions import json_types as J
from plotline.functions.text import release_year
from plotline.operators import text, topics, vectors, vocabulary
from plotline.operators.cooccurrence import term_pairs
from plotline.operators.numbering import dense_index
from plotline.operators.pairing import best_pairing
from plotline.operators.text import distinct_terms
from plotline.plans import inputs
from plotline.plans.change_jobs import films_after
from plotline.plans.outputs import write_table
from plotline.session import fresh_path
from plotline.sources import model_store

REPORT_TERMS = 10
HELD_OUT_BUCKETS = 10
CANDIDATE_TOPIC_COUNTS = (4, 8, 12)


def _partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def fit_and_save(
    spark: SparkSession,
    bags: DataFrame,
    vocab: DataFrame,
    home: str,
    k: int = topics.DEFAULT_TOPICS,
    max_iter: int = topics.DEFAULT_ITERATIONS,
) -> str:
    """Fit EM LDA on binary vectors of ``bags`` over ``vocab`` and save it under ``home``."""
    vocab = vocab.persist()
    train = topics.training_frame(bags, vocab, _partitions(spark))
    fitted = topics.fit_topics(
        train, k=k, max_iter=max_iter, doc_prior=50.0 / k + 1.0, term_prior=topics.DEFAULT_TERM_PRIOR
    )
    doc_index = vectors.index_documents(bags.select("hit_id"))
    documents = fitted.documents.join(doc_index, "hit_id")
    path = model_store.save_topics(fitted.model, vocab, documents, home)
    vocab.unpersist()
    return path


def train_catalogue_model(spark: SparkSession, folder: str) -> str:
    """Fit and save the catalogue's 8-topic model; returns the saved folder."""
    bags = inputs.bags(spark, folder)
    vocab = inputs.build_vocabulary(spark, folder, bag_df=bags)
    return fit_and_save(spark, bags, vocab, model_store.model_home(spark, folder))


def saved_catalogue_model(spark: SparkSession, folder: str) -> str:
    """The newest saved catalogue model over ``folder``; fits one when none exists."""
    found = model_store.latest_saved(spark, model_store.model_home(spark, folder))
    return found or train_catalogue_model(spark, folder)


def report_rows(spark: SparkSession, path: str, n: int = REPORT_TERMS) -> DataFrame:
    """The labelled top terms of a saved model: topic_id, rank, term_id, label, score."""
    saved = model_store.load_topics(spark, path)
    weights = topics.topic_term_weights(spark, saved.model_path)
    labelled = topics.label_terms(topics.top_terms(weights, n), saved.vocabulary)
    return labelled.select(
        topics.topic_id("topic").alias("topic_id"),
        "rank",
        "term_id",
        "label",
        F.col("weight").alias("score"),
    )


def train_movie_topics(spark: SparkSession, folder: str) -> DataFrame:
    """The whole training job: fit, save with vocabulary and ids, write the topic report."""
    path = train_catalogue_model(spark, folder)
    return write_table(report_rows(spark, path), "topic_report")


def mixtures(spark: SparkSession, path: str) -> DataFrame:
    """Final training mixtures of a saved model: hit_id, topic_id, weight."""
    saved = model_store.load_topics(spark, path)
    rows = topics.document_mixtures(spark, saved.model_path, saved.documents)
    return rows.select("hit_id", topics.topic_id("topic").alias("topic_id"), "weight")


def read_document_topics(spark: SparkSession, folder: str) -> DataFrame:
    """The whole reading job: load the saved model and write each document's mixture."""
    return write_table(mixtures(spark, saved_catalogue_model(spark, folder)), "document_topics")


def _all_weights(spark: SparkSession, model_path: str, vocab: DataFrame, k: int) -> DataFrame:
    """Weights for every (topic, vocabulary term); terms the fit never saw weigh 0."""
    grid = vocab.select("term_id", F.col("term").alias("label")).crossJoin(
        F.broadcast(spark.range(k).select(F.col("id").cast("int").alias("topic")))
    )
    weights = topics.topic_term_weights(spark, model_path)
    return grid.join(weights, ["topic", "term_id"], "left").select(
        "topic", "term_id", "label", F.coalesce(F.col("weight"), F.lit(0.0)).alias("weight")
    )


def topic_term_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """The full topic-by-term weight table of the saved catalogue model."""
    saved = model_store.load_topics(spark, saved_catalogue_model(spark, folder))
    k = saved.model.getK()
    rows = _all_weights(spark, saved.model_path, saved.vocabulary, k)
    return rows.select(topics.topic_id("topic").alias("topic_id"), "term_id", "label", "weight")


def save_and_reload_topic_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit, save, reload in a new session, and show that weights and mixtures are unchanged.

    The reloaded model is saved again from the new session and both saves are
    read back as tables; weights are compared per (topic, term) and the
    document mixtures per hit, and a difference raises an error.
    """
    path = train_catalogue_model(spark, folder)
    saved = model_store.load_topics(spark, path)
    k = saved.model.getK()
    other = spark.newSession()
    reloaded = model_store.load_topics(other, path)
    resaved = model_store.save_topics(
        reloaded.model, reloaded.vocabulary, reloaded.documents, fresh_path(other, "reloaded_topics")
    )
    before = _all_weights(spark, saved.model_path, saved.vocabulary, k)
    after = _all_weights(spark, f"{resaved}/model", spark.read.parquet(f"{resaved}/vocabulary"), k)
    mix_before = mixtures(spark, path)
    mix_after = mixtures(spark, resaved)
    changed = mix_before.join(mix_after.withColumnRenamed("weight", "w2"), ["hit_id", "topic_id"], "full_outer").where(
        ~F.col("weight").eqNullSafe(F.col("w2"))
    )
    if changed.take(1):
        raise RuntimeError("document mixtures differ after reloading the topic model")
    joined = before.join(
        after.select("topic", "term_id", F.col("label").alias("label_loaded"), F.col("weight").alias("weight_loaded")),
        ["topic", "term_id"],
    )
    return joined.select(
        topics.topic_id("topic").alias("topic_id"),
        "term_id",
        "label",
        F.col("weight").alias("weight_saved"),
        "weight_loaded",
    )


def dominant_topic_per_movie(spark: SparkSession, folder: str) -> DataFrame:
    """The heaviest topic of each film's mixture (ties to the smallest id)."""
    return dominant_topics(mixtures(spark, saved_catalogue_model(spark, folder)))


def dominant_topics(mix: DataFrame) -> DataFrame:
    """The heaviest topic of each document's mixture (ties to the smallest id)."""
    order = F.struct(F.col("weight"), (-F.col("topic_id").cast("int")).alias("neg_topic"))
    best = mix.groupBy("hit_id").agg(F.max_by(F.struct("topic_id", "weight"), order).alias("b"))
    return best.select("hit_id", "b.topic_id", "b.weight")


def _prevalence(mix: DataFrame, groups: DataFrame, group_col: str) -> DataFrame:
    joined = mix.join(groups, "hit_id")
    counts = groups.join(mix.select("hit_id").distinct(), "hit_id").groupBy(group_col).agg(
        F.count(F.lit(1)).alias("n_docs")
    )
    sums = joined.groupBy(group_col, "topic_id").agg(F.sum("weight").alias("total"))
    return sums.join(counts, group_col).select(
        group_col, "topic_id", "n_docs", (F.col("total") / F.col("n_docs")).alias("mean_weight")
    )


def topic_prevalence_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Average topic mixture of the films of each genre."""
    mix = mixtures(spark, saved_catalogue_model(spark, folder))
    genres = inputs.decoded_hits(spark, folder).select(
        "hit_id", F.explode(F.array_distinct("movie.genres")).alias("genre")
    )
    return _prevalence(mix, genres, "genre")


def topic_prevalence_by_release_year(spark: SparkSession, folder: str) -> DataFrame:
    """Average topic mixture of films by release year."""
    mix = mixtures(spark, saved_catalogue_model(spark, folder))
    years = (
        inputs.decoded_hits(spark, folder)
        .select("hit_id", release_year(F.col("movie.release_date")).alias("year"))
        .where(F.col("year").isNotNull())
    )
    return _prevalence(mix, years, "year")


def topic_prevalence_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """Average topic mixture of films by original language."""
    mix = mixtures(spark, saved_catalogue_model(spark, folder))
    langs = (
        inputs.decoded_hits(spark, folder)
        .select("hit_id", F.col("movie.original_language").alias("original_language"))
        .where(F.col("original_language").isNotNull())
    )
    return _prevalence(mix, langs, "original_language")


def topic_coherence(spark: SparkSession, folder: str) -> DataFrame:
    """Co-occurrence coherence of each topic's top terms over the synopses.

    Only the report's labels (topics x 10 terms) are looked for in the bags, so
    the pairs formed per document are bounded by that small set.
    """
    report = report_rows(spark, saved_catalogue_model(spark, folder))
    labels = report.select(F.col("label").alias("term")).distinct()
    held = distinct_terms(inputs.bags(spark, folder)).join(F.broadcast(labels), "term", "left_semi")
    d1 = held.groupBy("term").agg(F.count(F.lit(1)).alias("d"))
    per_doc = held.groupBy("hit_id").agg(F.array_sort(F.collect_list("term")).alias("terms"))
    d2 = (
        per_doc.select(F.explode(term_pairs(F.col("terms"))).alias("p"))
        .groupBy(F.col("p.term_a").alias("a"), F.col("p.term_b").alias("b"))
        .agg(F.count(F.lit(1)).alias("d_ab"))
    )
    ranked = report.select("topic_id", "rank", F.col("label").alias("term"))
    pairs = (
        ranked.alias("i")
        .join(ranked.alias("j"), (F.col("i.topic_id") == F.col("j.topic_id")) & (F.col("i.rank") < F.col("j.rank")))
        .select(
            F.col("i.topic_id").alias("topic_id"),
            F.col("i.term").alias("wi"),
            F.col("j.term").alias("wj"),
        )
    )
    scored = (
        pairs.join(d1.withColumnRenamed("term", "wi").withColumnRenamed("d", "d_i"), "wi")
        .join(
            d2,
            (F.least("wi", "wj") == F.col("a")) & (F.greatest("wi", "wj") == F.col("b")),
            "left",
        )
        .select("topic_id", F.log((F.coalesce("d_ab", F.lit(0)) + 1) / F.col("d_i")).alias("s"))
    )
    totals = scored.groupBy("topic_id").agg(F.sum("s").alias("coherence"))
    terms = report.groupBy("topic_id").agg(F.array_sort(F.collect_list(F.struct("rank", "label"))).alias("r"))
    return terms.join(totals, "topic_id", "left").select(
        "topic_id",
        F.transform("r", lambda x: x["label"]).alias("terms"),
        F.coalesce(F.col("coherence"), F.lit(0.0)).alias("coherence"),
    )


def _split(bags: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(training bags, held-out bags): a tenth of the documents, chosen by a hash of ``hit_id``."""
    bucket = F.pmod(F.xxhash64("hit_id"), F.lit(HELD_OUT_BUCKETS))
    return bags.where(bucket != 0), bags.where(bucket == 0)


def evaluate_held_out(spark: SparkSession, path: str, train_bags: DataFrame, test_bags: DataFrame) -> DataFrame:
    """Document-completion perplexity of held-out bags under a saved model (one row).

    Half of each held-out document's vocabulary terms infer its mixture with the
    model fixed; the other half is scored.  ``perplexity`` is
    ``exp(-log_likelihood / n_scored_terms)``; lower is better.
    """
    saved = model_store.load_topics(spark, path)
    k = saved.model.getK()
    vocab_size = saved.vocabulary.count()
    phi, unseen = topics.term_topic_phi(spark, saved.model_path, vocab_size, topics.DEFAULT_TERM_PRIOR)
    doc_terms = (
        distinct_terms(test_bags)
        .join(saved.vocabulary.select("term", "term_id"), "term")
        .select("hit_id", "term_id")
    )
    per_doc = topics.completion_log_likelihood(doc_terms, phi, unseen, 50.0 / k + 1.0)
    scored = per_doc.agg(
        F.count(F.lit(1)).alias("n_scored_docs"),
        F.sum("n_scored").cast("bigint").alias("n_scored_terms"),
        F.sum("log_likelihood").alias("log_likelihood"),
    )
    sizes = train_bags.agg(F.count(F.lit(1)).alias("n_train_docs")).crossJoin(
        test_bags.agg(F.count(F.lit(1)).alias("n_heldout_docs"))
    )
    return sizes.crossJoin(scored).select(
        F.lit(k).alias("k"),
        "n_train_docs",
        "n_heldout_docs",
        "n_scored_docs",
        "n_scored_terms",
        "log_likelihood",
        F.exp(-F.col("log_likelihood") / F.col("n_scored_terms")).alias("perplexity"),
    )


def held_out_perplexity(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the 8-topic model on nine tenths of the synopses and score the held-out tenth.

    The vocabulary is built from the training part only; held-out terms are
    matched to it by exact text.
    """
    bags = inputs.bags(spark, folder)
    train_bags, test_bags = _split(bags)
    vocab = inputs.build_vocabulary(spark, folder, bag_df=train_bags)
    path = fit_and_save(spark, train_bags, vocab, fresh_path(spark, "held_out_topics"))
    return evaluate_held_out(spark, path, train_bags, test_bags)


def choose_topic_count(spark: SparkSession, folder: str) -> DataFrame:
    """Fit 4, 8 and 12 topics on nine tenths of the synopses; mark the best held-out perplexity.

    Each candidate is fitted like the catalogue model, on the same training part
    and vocabulary.
    """
    bags = inputs.bags(spark, folder)
    train_bags, test_bags = _split(bags)
    vocab = materialize_vocab(inputs.build_vocabulary(spark, folder, bag_df=train_bags))
    scores = None
    for k in CANDIDATE_TOPIC_COUNTS:
        path = fit_and_save(spark, train_bags, vocab, fresh_path(spark, f"candidate_topics_k{k}"), k=k)
        rows = write_table(evaluate_held_out(spark, path, train_bags, test_bags), f"candidate_k{k}")
        scores = rows if scores is None else scores.unionByName(rows)
    best = Window.orderBy(F.col("perplexity").asc(), F.col("k").asc())
    return scores.withColumn("chosen", F.row_number().over(best) == 1)


def materialize_vocab(vocab: DataFrame) -> DataFrame:
    return write_table(vocab, "vocabulary")


def retrain_topics_after_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Refit the topic model on the films live after the change feed; write the report."""
    films = films_after(spark, folder)
    overview = J.get(F.col("record"), "$.overview")
    documents = films.where(J.is_object(F.col("record")) & (J.json_kind(overview) == J.STRING)).select(
        "hit_id", J.typed(overview, "string").alias("overview")
    )
    bags = inputs.stage_bags(text.tokenize_documents(documents))
    counts = vocabulary.lemma_counts(bags, inputs.lemma_table(spark, folder))
    vocab = vocabulary.build_vocabulary(counts, inputs.stopwords(spark, folder), inputs.first_names(spark, folder))
    path = fit_and_save(spark, bags, vocab, model_store.model_home(spark, folder, "retrained"))
    return write_table(report_rows(spark, path), "retrained_topic_report")


def match_topics(old: DataFrame, new: DataFrame) -> DataFrame:
    """Every pair of an old and a new topic with their shared labels, and the best one-to-one pairing.

    Both reports have ``topic_id, rank, label``, for the same number of topics.  ``is_match`` marks the
    pairing whose shared labels add up to the greatest sum.  Only the counts of the pairs, one
    for each pair of topics, come to the driver.
    """

    def lists(report: DataFrame, topic: str, terms: str) -> DataFrame:
        ranked = report.groupBy(F.col("topic_id").alias(topic)).agg(F.array_sort(F.collect_list(F.struct("rank", "label"))).alias("r"))
        return ranked.select(topic, F.col("r.label").alias(terms))

    pairs = lists(old, "topic_id", "terms").crossJoin(F.broadcast(lists(new, "new_topic_id", "new_terms")))
    pairs = write_table(pairs.withColumn("n_shared", F.size(F.array_intersect("terms", "new_terms"))), "topic_pairs")
    shared = {(r["topic_id"], r["new_topic_id"]): r["n_shared"] for r in pairs.collect()}
    olds, news = sorted({a for a, _ in shared}), sorted({b for _, b in shared})
    chosen = best_pairing([[shared[a, b] for b in news] for a in olds])
    matched = F.array(*[F.lit(f"{a} {news[j]}") for a, j in zip(olds, chosen, strict=True)])
    return pairs.withColumn("is_match", F.array_contains(matched, F.concat_ws(" ", "topic_id", "new_topic_id")))


def match_retrained_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Which topic of the model retrained after the change feed continues which topic of the saved one."""
    old = write_table(report_rows(spark, saved_catalogue_model(spark, folder)), "topic_report")
    return match_topics(old, retrain_topics_after_changes(spark, folder))


def _standin(spark: SparkSession, folder: str):
    bags = inputs.bags(spark, folder)
    vocab = inputs.build_vocabulary(spark, folder, bag_df=bags)
    doc_index = vectors.index_documents(bags.select("hit_id"))
    weights = topics.standin_weights(bags, vocab, doc_index, topics.DEFAULT_TOPICS)
    return weights, vocab


def _standin_top(weights: DataFrame) -> DataFrame:
    w = Window.partitionBy("topic").orderBy(F.col("score").desc(), F.col("term_id").asc())
    return weights.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= REPORT_TERMS).select(
        "topic", F.col("rank").cast("int"), "term_id", "score"
    )


def top_topic_terms(spark: SparkSession, folder: str) -> DataFrame:
    """The ten heaviest terms per topic of the stand-in topic-term weights."""
    weights, _ = _standin(spark, folder)
    return _standin_top(weights)


def label_topic_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Stand-in top terms with their vocabulary words."""
    weights, vocab = _standin(spark, folder)
    return topics.label_terms(_standin_top(weights), vocab).select("topic", "rank", "term_id", "label", "score")


def topic_report(spark: SparkSession, folder: str) -> DataFrame:
    """One nested record per topic of the stand-in weights."""
    weights, vocab = _standin(spark, folder)
    return topics.topic_report(topics.label_terms(_standin_top(weights), vocab))


def topic_chart_series(spark: SparkSession, folder: str) -> DataFrame:
    """Chart series of the stand-in topic report, last topic first."""
    return topics.chart_series(topic_report(spark, folder))
