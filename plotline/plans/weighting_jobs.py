"""Term-weighting jobs: frequencies, TF-IDF and the reports built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plotline.functions.text import release_year
from plotline.operators import cooccurrence, text, weighting
from plotline.operators.text import distinct_terms, explode_positions
from plotline.plans import inputs
from plotline.plans.outputs import write_table

# Keyword query of the synopsis search.
SEARCH_TERMS = ["dragon", "castle", "knight", "sword"]
SEARCH_LIMIT = 20
TOP_KEYWORDS = 5
GENRE_TERMS = 10
KEYWORD_TOP_TERMS = 10
STOPWORD_MIN_SHARE = 0.2
PMI_MIN_PAIR_DOCS = 20


def _bags_and_vocab(spark: SparkSession, folder: str):
    bags = inputs.bags(spark, folder)
    return bags, inputs.build_vocabulary(spark, folder, bag_df=bags)


def document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Bags holding each vocabulary term."""
    return weighting.document_frequency(*_bags_and_vocab(spark, folder))


def inverse_document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Unsmoothed IDF of each vocabulary term found in the corpus."""
    return weighting.inverse_document_frequency(*_bags_and_vocab(spark, folder))


def term_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each document's full bag taken by each vocabulary term."""
    return weighting.term_frequency(*_bags_and_vocab(spark, folder))


def term_weights(spark: SparkSession, folder: str) -> DataFrame:
    """TF-IDF rows of every document and vocabulary term it holds (not written)."""
    return weighting.tf_idf(*_bags_and_vocab(spark, folder))


def movie_term_weights(spark: SparkSession, folder: str) -> DataFrame:
    """The whole term-weighting job; the weight table is written and read back."""
    return write_table(term_weights(spark, folder), "movie_term_weights")


def rank_terms_by_idf(spark: SparkSession, folder: str) -> DataFrame:
    """All corpus terms by IDF, rarest first, ranked from 1."""
    return weighting.rank_terms_by_idf(inverse_document_frequency(spark, folder))


def top_keywords_per_movie(spark: SparkSession, folder: str) -> DataFrame:
    """The five terms with the greatest TF-IDF of each synopsis."""
    weights = term_weights(spark, folder)
    top = weighting.top_per_group(
        weights, ["hit_id"], [F.col("tf_idf").desc(), F.col("term").asc()], TOP_KEYWORDS
    )
    return top.select("hit_id", F.col("rank").cast("int"), "term", "tf_idf")


def genre_signature_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Per genre, the ten terms with the highest average TF-IDF over its films."""
    decoded = inputs.decoded_hits(spark, folder)
    docs = text.select_synopses(decoded, {"genres": F.array_distinct(F.col("movie.genres"))})
    bags = inputs.stage_bags(text.tokenize_documents(docs, keep=("genres",)))
    vocab = inputs.build_vocabulary(spark, folder, bag_df=bags)
    weights = weighting.tf_idf(bags, vocab)
    doc_genres = bags.select("hit_id", F.explode("genres").alias("genre"))
    n_docs = doc_genres.groupBy("genre").agg(F.count(F.lit(1)).alias("n_docs"))
    sums = (
        weights.join(doc_genres, "hit_id")
        .groupBy("genre", "term")
        .agg(F.sum("tf_idf").alias("total"))
        .join(n_docs, "genre")
        .withColumn("score", F.col("total") / F.col("n_docs"))
    )
    top = weighting.top_per_group(sums, ["genre"], [F.col("score").desc(), F.col("term").asc()], GENRE_TERMS)
    return top.select("genre", F.col("rank").cast("int"), "term", "score", "n_docs")


def search_synopses(spark: SparkSession, folder: str, terms: list[str] | None = None) -> DataFrame:
    """Films ranked by the summed TF-IDF of the query terms in their synopses (top 20)."""
    query = terms or SEARCH_TERMS
    weights = term_weights(spark, folder).where(F.col("term").isin(*query))
    scored = (
        weights.groupBy("hit_id")
        .agg(F.sum("tf_idf").alias("score"), F.count(F.lit(1)).cast("int").alias("n_matched"))
        .where(F.col("score") > 0)
    )
    top = scored.orderBy(F.col("score").desc(), F.col("hit_id").asc()).limit(SEARCH_LIMIT)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("score").desc(), F.col("hit_id").asc()))
    )
    return ranked.select(F.col("rank").cast("int"), "hit_id", "score", "n_matched")


def stopword_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens held by at least a fifth of all synopses that the stopword list lacks."""
    bags = inputs.bags(spark, folder)
    df = distinct_terms(bags).groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    n_docs = text.corpus_size(bags).select("n_docs")
    frequent = (
        df.crossJoin(F.broadcast(n_docs))
        .where(F.col("df") >= F.lit(STOPWORD_MIN_SHARE) * F.col("n_docs"))
        .select("term", "df", (F.col("df") / F.col("n_docs")).alias("share"))
    )
    stop = inputs.stopwords(spark, folder).select(F.col("stopword").alias("term"))
    return frequent.join(stop, "term", "left_anti")


def term_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Positional inverted index of vocabulary terms over the bags."""
    bags, vocab = _bags_and_vocab(spark, folder)
    occurrences = explode_positions(bags).join(vocab.select("term"), "term", "left_semi")
    return occurrences.groupBy("term", "hit_id").agg(
        F.array_sort(F.collect_list(F.col("position").cast("int"))).alias("positions"),
        F.count(F.lit(1)).cast("int").alias("n"),
    )


def term_cooccurrence_pmi(spark: SparkSession, folder: str) -> DataFrame:
    """Vocabulary term pairs held together by at least 20 bags, with their PMI."""
    bags, vocab = _bags_and_vocab(spark, folder)
    return cooccurrence.cooccurrence_pmi(bags, vocab, PMI_MIN_PAIR_DOCS)


def keyword_tag_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """How many of each film's curated plot keywords are among its top TF-IDF terms."""
    decoded = inputs.decoded_hits(spark, folder)
    keywords = F.array_distinct(F.transform(F.col("movie.movieStats.plotKeywords"), lambda k: F.lower(k)))
    docs = text.select_synopses(decoded, {"keywords": keywords})
    bags = inputs.stage_bags(text.tokenize_documents(docs, keep=("keywords",)))
    vocab = inputs.build_vocabulary(spark, folder, bag_df=bags)
    top = weighting.top_per_group(
        weighting.tf_idf(bags, vocab), ["hit_id"], [F.col("tf_idf").desc(), F.col("term").asc()], KEYWORD_TOP_TERMS
    )
    top_terms = top.groupBy("hit_id").agg(F.collect_list("term").alias("top_terms"))
    joined = bags.select("hit_id", "keywords").where(F.size("keywords") > 0).join(top_terms, "hit_id")
    return joined.select(
        "hit_id",
        F.size("keywords").alias("n_keywords"),
        F.size("top_terms").alias("n_top"),
        F.size(F.array_intersect("keywords", "top_terms")).alias("n_agree"),
        (F.size(F.array_intersect("keywords", "top_terms")) / F.size("top_terms")).alias("precision"),
    )


def vocabulary_by_release_decade(spark: SparkSession, folder: str) -> DataFrame:
    """Per release decade: documents, tokens, vocabulary terms used and terms first used."""
    decoded = inputs.decoded_hits(spark, folder)
    year = release_year(F.col("movie.release_date"))
    docs = text.select_synopses(decoded, {"decade": (year - year % 10).cast("int")})
    bags = inputs.stage_bags(text.tokenize_documents(docs, keep=("decade",)))
    vocab = inputs.build_vocabulary(spark, folder, bag_df=bags)
    dated = bags.where(F.col("decade").isNotNull())
    per_decade = dated.groupBy("decade").agg(
        F.count(F.lit(1)).alias("n_docs"), F.sum("n_tokens").cast("bigint").alias("n_tokens")
    )
    used = (
        distinct_terms(dated, keep=("decade",))
        .join(vocab.select("term"), "term", "left_semi")
        .select("decade", "term")
        .distinct()
    )
    first_used = used.groupBy("term").agg(F.min("decade").alias("first_decade"))
    terms = (
        used.join(first_used, "term")
        .groupBy("decade")
        .agg(
            F.count(F.lit(1)).alias("n_terms"),
            F.count_if(F.col("decade") == F.col("first_decade")).alias("n_new_terms"),
        )
    )
    return per_decade.join(terms, "decade", "left").select(
        "decade",
        "n_docs",
        "n_tokens",
        F.coalesce("n_terms", F.lit(0)).cast("bigint").alias("n_terms"),
        F.coalesce("n_new_terms", F.lit(0)).cast("bigint").alias("n_new_terms"),
    )
