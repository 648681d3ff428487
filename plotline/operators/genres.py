"""Learn genres from synopses and name the likeliest genre of each film.

A multinomial naive Bayes model is fitted on hashed word counts.  Films that have genres
are dealt into folds; each fold is judged by a model that was fitted on the others, so the
predictions for these films show how good the model is.  Films without genres are
judged by a model of all films that have some.
"""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plotline.session import stage

WORD_FEATURES = 1 << 16
FOLDS = 3


def fold_of(hit_id: str, folds: int) -> Column:
    """The fold of a film that has genres: a hash of its id, alike in every run."""
    return F.pmod(F.xxhash64(hit_id), F.lit(folds)).cast("int")


def _judged(train: DataFrame, films: DataFrame, names: list[str], smoothing: float) -> DataFrame:
    """Likeliest genre and its probability for ``films``, from a model fitted on ``train`` alone."""
    model = NaiveBayes(featuresCol="features", labelCol="label", weightCol="weight", smoothing=smoothing).fit(train)
    chances = vector_to_array("probability")
    scored = model.transform(films).select("hit_id", "has_genres", "prediction", F.array_max(chances).alias("score"))
    genre = F.element_at(F.array(*map(F.lit, names)), F.col("prediction").cast("int") + 1)
    return scored.select("hit_id", "has_genres", genre.alias("genre"), "score")


def predict_genres(films: DataFrame, folds: int = FOLDS, smoothing: float = 1.0) -> DataFrame:
    """``hit_id, has_genres, genre, score`` for every film with a word in its synopsis.

    ``films`` has ``hit_id, tokens, genres``.  A film with several genres counts for each of
    them in equal parts.  Without any film that has genres there are no rows.  Where all films with
    genres fall into one fold, nothing is left to judge them by: their genre and score are null.
    """
    words = films.where(F.size("tokens") > 0).select("hit_id", "tokens", F.array_distinct("genres").alias("genres"))
    counted = HashingTF(numFeatures=WORD_FEATURES, inputCol="tokens", outputCol="features").transform(words)
    counted = counted.withColumn("has_genres", F.coalesce(F.size("genres") > 0, F.lit(False)))
    fold = F.when(F.col("has_genres"), fold_of("hit_id", folds)).otherwise(folds)
    counted = stage(counted.drop("tokens").withColumn("fold", fold), "genre-features")
    # Genres are a short closed list, unlike the films.
    named = counted.select(F.explode("genres").alias("genre")).distinct().orderBy("genre").collect()
    names = [row["genre"] for row in named]
    if not names:
        return counted.limit(0).select("hit_id", "has_genres", F.lit("").alias("genre"), F.lit(0.0).alias("score"))
    examples = counted.where("has_genres").withColumn("weight", 1 / F.size("genres"))
    label = F.array_position(F.array(*map(F.lit, names)), F.col("genre")) - 1
    examples = examples.select("fold", "features", "weight", F.explode("genres").alias("genre"))
    examples = stage(examples.withColumn("label", label.cast("double")), "genre-examples")
    judged = None
    for part in range(folds + 1):
        train, asked = examples.where(F.col("fold") != part), counted.where(F.col("fold") == part)
        if train.isEmpty():
            rows = asked.select("hit_id", "has_genres", F.lit(None).cast("string").alias("genre"), F.lit(None).cast("double").alias("score"))
        else:
            rows = _judged(train, asked, names, smoothing)
        judged = rows if judged is None else judged.union(rows)
    return judged
