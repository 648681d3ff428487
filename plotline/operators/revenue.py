"""Learn box-office revenue from the films where it is known, and estimate it for all.

A random forest predicts the logarithm of the revenue from the film's other numbers.
Films with known revenue are dealt into folds, and each fold is judged by a forest that was
grown on the others, so the rows of these films show how good the estimates are.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plotline.functions.text import release_year
from plotline.operators.movies import STATUS_UNPARSEABLE
from plotline.operators.numbering import dense_index
from plotline.session import stage

FOLDS = 3
EVIDENCE = [
    "budget",
    "popularity",
    "runtime",
    "vote_count",
    "vote_average",
    "movieStats.castTotalFacebookLikes",
    "movieStats.rating.numberOfVotes",
]


def predict_revenue(decoded: DataFrame, folds: int = FOLDS, trees: int = 30, depth: int = 6) -> DataFrame:
    """``hit_id, revenue, predicted_revenue`` of every film whose record is a JSON object.

    A revenue or budget of 0 or less counts as unknown; ``revenue`` is then null.  Missing
    evidence has a value of its own, which the trees can tell apart.  With fewer than two
    known revenues there are no rows, because nothing is left to judge a film by.
    """
    # Every number is above 0 where it is known, so -1 stands for one that is missing.
    evidence = [F.when(F.col(f"movie.{n}") > 0, F.log1p(f"movie.{n}")).otherwise(-1.0) for n in EVIDENCE]
    evidence.append(F.coalesce(release_year(F.col("movie.release_date")).cast("double"), F.lit(-1.0)))
    names = [f"x{i}" for i in range(len(evidence))]
    films = decoded.where(F.col("status") != STATUS_UNPARSEABLE).select(
        "hit_id",
        F.when(F.col("movie.revenue") > 0, F.col("movie.revenue")).alias("revenue"),
        *[x.alias(n) for x, n in zip(evidence, names, strict=True)],
    )
    films = VectorAssembler(inputCols=names, outputCol="features").transform(films).select("hit_id", "revenue", "features")
    films = stage(films, "revenue-films")
    # Numbered, so that two known revenues never fall into one fold.
    known = dense_index(films.where("revenue is not null"), [F.col("hit_id")], "place")
    known = stage(known.withColumn("fold", F.col("place") % folds).withColumn("label", F.log("revenue")), "revenue-known")
    if len(known.take(2)) < 2:
        return films.limit(0).select("hit_id", "revenue", F.lit(0.0).alias("predicted_revenue"))
    forest = RandomForestRegressor(numTrees=trees, maxDepth=depth, featureSubsetStrategy="all", seed=1)

    def judged(train: DataFrame, asked: DataFrame) -> DataFrame:
        return forest.fit(train).transform(asked).select("hit_id", "revenue", F.exp("prediction").alias("predicted_revenue"))

    rows = judged(known, films.where("revenue is null"))
    for fold in range(folds):
        rows = rows.union(judged(known.where(F.col("fold") != fold), known.where(F.col("fold") == fold)))
    return rows
