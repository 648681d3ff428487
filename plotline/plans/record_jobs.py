"""Record-conversion and cast jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from plotline.operators import cast
from plotline.operators.records import conform_records
from plotline.operators.movies import decode_frame
from plotline.plans import inputs
from plotline.plans.change_jobs import films_after
from plotline.plans.outputs import write_table
from plotline.sources import tables


def typed_cast_records(
    spark: SparkSession, folder: str, keep: Sequence[str] = ("record_id", "hit_id")
) -> tuple[DataFrame, DataFrame]:
    """(typed cast records, rejected records) of the untyped cast maps; ``keep`` lists their own columns to keep."""
    raw = tables.read_cast_maps(spark, folder)
    return conform_records(raw, "payload", cast.CAST_RECORD_FIELDS, keep=list(keep))


def conform_cast_maps(spark: SparkSession, folder: str) -> DataFrame:
    """The whole conversion job: writes the quarantine and the typed cast table."""
    typed, rejected = typed_cast_records(spark, folder)
    write_table(rejected, "cast_maps_quarantine")
    return write_table(typed, "typed_cast_records")


def credit_likes_by_role(spark: SparkSession, folder: str) -> DataFrame:
    """Typed cast records summarized by role."""
    typed, _ = typed_cast_records(spark, folder)
    return cast.credit_likes_by_role(typed)


def merge_crawled_casts(spark: SparkSession, folder: str) -> DataFrame:
    """The casts of the films live after the change feed, with the crawled cast records merged in."""
    crawled, _ = typed_cast_records(spark, folder, ("record_id", "hit_id", "captured_at"))
    return write_table(cast.merged_credits(decode_frame(films_after(spark, folder)), crawled), "merged_casts")


def cast_appearances(spark: SparkSession, folder: str) -> DataFrame:
    """Per cast member name: films, credits and roles."""
    return cast.cast_appearances(cast.credits(inputs.decoded_hits(spark, folder)))


def first_names_from_casting(spark: SparkSession, folder: str) -> DataFrame:
    """A first-name list derived from the catalogue's cast names."""
    credit_rows = cast.credits(inputs.decoded_hits(spark, folder))
    return cast.first_names_from_casting(credit_rows, inputs.first_names(spark, folder))
