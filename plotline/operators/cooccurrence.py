"""Term co-occurrence counts and pointwise mutual information.

Two terms co-occur when one bag holds both.  A pair can only reach a minimum
co-occurrence count when each of its terms is held by at least that many bags,
so terms below the floor are dropped before any pair is formed (an exact
pruning step).  Each document then gives one row per remaining term with the
terms after it, and each of these rows its pairs, so that no row holds all pairs
of a document.  Pair counts are combined map-side before the shuffle on the pair key,
which holds the numbers of the terms; their names are joined to the counted pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plotline.operators.text import corpus_size, distinct_terms


def term_pairs(terms: F.Column) -> F.Column:
    """All pairs (a, b) with a < b of a sorted array of distinct terms."""
    n = F.size(terms)
    return F.flatten(
        F.transform(
            F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
            lambda i: F.transform(
                F.slice(terms, i + 1, F.greatest(n - i, F.lit(1))),
                lambda b: F.struct(F.element_at(terms, i).alias("term_a"), b.alias("term_b")),
            ),
        )
    )


def cooccurrence_pmi(bags: DataFrame, vocab: DataFrame, min_pair_docs: int) -> DataFrame:
    """``term_a``, ``term_b``, ``n_ab`` and ``pmi`` for vocabulary pairs held together by enough bags."""
    held = distinct_terms(bags).join(vocab.select("term", "term_id"), "term").select("hit_id", "term_id")
    df = held.groupBy("term_id").agg(F.count(F.lit(1)).alias("df"))
    frequent = df.where(F.col("df") >= min_pair_docs)
    kept = held.join(frequent.select("term_id"), "term_id", "left_semi")
    per_doc = kept.groupBy("hit_id").agg(F.array_sort(F.collect_list("term_id")).alias("terms"))
    places = per_doc.select("terms", F.posexplode("terms").alias("place", "id_a"))
    later_terms = F.slice("terms", F.col("place") + 2, F.size("terms"))
    pairs = places.select("id_a", F.explode(later_terms).alias("id_b"))
    counted = (
        pairs.groupBy("id_a", "id_b")
        .agg(F.count(F.lit(1)).alias("n_ab"))
        .where(F.col("n_ab") >= min_pair_docs)
    )
    n_docs = corpus_size(bags).select("n_docs")
    named = frequent.join(vocab.select("term", "term_id"), "term_id")
    dfa = named.select(F.col("term_id").alias("id_a"), F.col("term").alias("a"), F.col("df").alias("df_a"))
    dfb = named.select(F.col("term_id").alias("id_b"), F.col("term").alias("b"), F.col("df").alias("df_b"))
    return (
        counted.join(dfa, "id_a")
        .join(dfb, "id_b")
        .crossJoin(F.broadcast(n_docs))
        .select(
            F.least("a", "b").alias("term_a"),
            F.greatest("a", "b").alias("term_b"),
            "n_ab",
            F.log(F.col("n_ab") * F.col("n_docs") / (F.col("df_a") * F.col("df_b"))).alias("pmi"),
        )
    )
