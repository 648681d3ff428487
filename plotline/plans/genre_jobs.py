"""Jobs that learn from the films' own genres."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plotline.operators import genres, text
from plotline.plans import inputs


def predict_missing_genres(spark: SparkSession, folder: str) -> DataFrame:
    """The likeliest genre of each film judging by its synopsis alone, also for films that have genres."""
    films = text.select_synopses(inputs.decoded_hits(spark, folder), {"genres": F.col("movie.genres")})
    return genres.predict_genres(text.tokenize_documents(films, keep=("genres",)))
