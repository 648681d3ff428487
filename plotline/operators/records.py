"""Untyped records to typed rows, all fields or none.

A record is JSON text meant to be an object with some named fields.  It
converts only when it is a JSON object and every field's key is present with a
value of the field's JSON type; a missing key, a JSON null or a value of another
type rejects the whole record, and nothing is coerced (a string of digits is
not a number, a number is not a string).  Extra keys and key order do not
matter.  Rejected records keep their ids and the list of failing fields so they
can be quarantined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plotline.functions import json_types as J


def conform_records(
    df: DataFrame,
    json_col: str,
    fields: list[tuple[str, str, str]],
    keep: list[str],
) -> tuple[DataFrame, DataFrame]:
    """Split records into (typed rows, rejected rows).

    ``fields`` lists (JSON key, field kind, output column); kinds are those of
    ``plotline.functions.json_types.fits``.  Typed rows hold ``keep`` plus one
    column per field.  Rejected rows hold ``keep``, ``reason``
    (``not_an_object`` or ``bad_fields``) and ``bad_fields``, the keys that are
    missing, null or mistyped.
    """
    parsed = df.withColumn("_v", J.parse(F.col(json_col)))
    v = F.col("_v")
    is_obj = J.is_object(v)
    failing = F.filter(
        F.array(*[F.when(~F.coalesce(J.fits(J.get(v, f"$.{key}"), kind), F.lit(False)), F.lit(key)) for key, kind, _ in fields]),
        lambda k: k.isNotNull(),
    )
    checked = parsed.withColumn("_bad", F.when(is_obj, failing)).withColumn("_ok", is_obj & (F.size("_bad") == 0))
    typed = checked.where(F.col("_ok")).select(
        *keep, *[J.typed(J.get(v, f"$.{key}"), kind).alias(out) for key, kind, out in fields]
    )
    rejected = checked.where(~F.col("_ok")).select(
        *keep,
        F.when(F.col("_bad").isNull(), F.lit("not_an_object")).otherwise(F.lit("bad_fields")).alias("reason"),
        F.coalesce(F.col("_bad"), F.array().cast("array<string>")).alias("bad_fields"),
    )
    return typed, rejected
