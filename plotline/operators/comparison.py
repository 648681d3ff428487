"""Which films differ between two states of the catalogue, and in which fields."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plotline.operators.movies import MOVIE_FIELDS, decode_frame

ADDED, REMOVED, CHANGED = "added", "removed", "changed"


def film_differences(before: DataFrame, after: DataFrame) -> DataFrame:
    """``hit_id, change, old_version, new_version, fields`` of each film that is not the same in both states.

    Both have ``hit_id, version, record``, one row per film.  Records are compared as decoded:
    nulls equal each other, and lists compare in order.  ``fields`` names the differing
    top-level fields in alphabetical order; it is empty for films that were added or removed.
    Films with equal values have no row, whatever their versions.
    """
    old = decode_frame(before).select("hit_id", F.col("version").alias("old_version"), F.col("movie").alias("old"))
    new = decode_frame(after).select("hit_id", F.col("version").alias("new_version"), F.col("movie").alias("new"))
    both = old.join(new, "hit_id", "full_outer")
    names = sorted(name for name, _ in MOVIE_FIELDS)
    differing = [F.when(~F.col(f"old.{n}").eqNullSafe(F.col(f"new.{n}")), F.lit(n)) for n in names]
    change = F.when(F.col("old_version").isNull(), ADDED).when(F.col("new_version").isNull(), REMOVED).otherwise(CHANGED)
    none = F.array().cast("array<string>")
    fields = F.when(change == CHANGED, F.array_compact(F.array(*differing))).otherwise(none)
    rows = both.select("hit_id", change.alias("change"), "old_version", "new_version", fields.alias("fields"))
    return rows.where((F.col("change") != CHANGED) | (F.size("fields") > 0))
