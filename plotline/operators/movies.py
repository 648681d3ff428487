"""The film record: its typed schema and the strict decoder for JSON bodies.

A film arrives as JSON text, sometimes wrapped in a search-hit envelope
(``{"_index", "_type", "_id", "_source": {...}}``).  Decoding parses the text
once into a VARIANT, removes the envelope, and reads every field of the film
schema with a strict JSON type check.  A value of the wrong JSON type decodes to
null and its dotted path is reported in ``bad_fields``; lists that are missing,
null or mistyped decode to empty lists, and a missing ``movieStats`` decodes to
a record of nulls, so list and nested fields are never null.

Decoding is one projection: the typed struct and the validation columns share
their field extractions and type checks, which Spark's common-subexpression
elimination evaluates once per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plotline.functions import json_types as J

# Top-level fields of the film record and their JSON field kinds.
MOVIE_FIELDS = [
    ("id", "int"),
    ("adult", "boolean"),
    ("budget", "double"),
    ("genres", "strings"),
    ("imdb_id", "string"),
    ("original_language", "string"),
    ("original_title", "string"),
    ("overview", "string"),
    ("popularity", "double"),
    ("poster_path", "string"),
    ("production_companies", "strings"),
    ("production_countries", "strings"),
    ("release_date", "string"),
    ("revenue", "long"),
    ("runtime", "int"),
    ("spoken_languages", "strings"),
    ("status", "string"),
    ("title", "string"),
    ("vote_average", "double"),
    ("vote_count", "int"),
    ("movieStats", "object"),
]

# Fields of movieStats; casting and rating are nested and listed below.
STATS_FIELDS = [
    ("color", "string"),
    ("contentRating", "string"),
    ("faceNumbersInPoster", "int"),
    ("aspectRatio", "string"),
    ("castTotalFacebookLikes", "int"),
    ("plotKeywords", "strings"),
]
CASTING_FIELDS = [("role", "string"), ("name", "string"), ("facebookLikes", "int")]
RATING_FIELDS = [
    ("score", "double"),
    ("numberOfReviews", "int"),
    ("numberOfVotes", "int"),
    ("numberOfCriticForReviews", "int"),
]

STATUS_OK = "ok"
STATUS_MISTYPED = "mistyped"
STATUS_UNPARSEABLE = "unparseable"

# Every checked value: (dotted path, JSON path from the record root, field kind).
_CHECKED = (
    [(n, f"$.{n}", k) for n, k in MOVIE_FIELDS]
    + [(f"movieStats.{n}", f"$.movieStats.{n}", k) for n, k in STATS_FIELDS]
    + [("movieStats.rating", "$.movieStats.rating", "object")]
    + [(f"movieStats.rating.{n}", f"$.movieStats.rating.{n}", k) for n, k in RATING_FIELDS]
)
_CASTING_PATH = "movieStats.casting"


def record_from_body(body: Column) -> Column:
    """Parse JSON text and unwrap a hit envelope: the value of ``_source`` when present."""
    v = J.parse(body)
    source = J.get(v, "$._source")
    return F.when(J.is_object(v) & source.isNotNull(), source).otherwise(v)


def _head(schema: Column) -> Column:
    return F.substring_index(F.substring_index(schema, "<", 1), "(", 1)


def _fits(v: Column, schema: Column, kind: str) -> Column:
    head = _head(schema)
    if kind == "int":
        return (head == J.INTEGER) & F.try_variant_get(v, "$", "int").isNotNull()
    if kind == "long":
        return head == J.INTEGER
    if kind == "double":
        return head.isin(*J.NUMBER_KINDS)
    if kind == "boolean":
        return head == J.BOOLEAN
    if kind == "string":
        return head == J.STRING
    if kind == "strings":
        return J.strings_fit(v, schema)
    raise ValueError(kind)


def _typed(v: Column, ok: Column, kind: str) -> Column:
    value = F.when(ok, F.try_variant_get(v, "$", J.SPARK_TYPES[kind]))
    if kind == "strings":
        return F.coalesce(value, F.array().cast("array<string>"))
    return value


def _casting_element(e: Column) -> Column:
    return F.struct(*[J.typed(J.get(e, f"$.{n}"), k).alias(n) for n, k in CASTING_FIELDS])


def _element_mistyped(name: str, kind: str):
    def check(e: Column) -> Column:
        return J.is_object(e) & J.is_present_mistyped(J.get(e, f"$.{name}"), kind)

    return check


def decode_frame(df: DataFrame, record_col: str = "record") -> DataFrame:
    """Add ``movie`` (typed struct), ``bad_fields`` and ``status`` for a VARIANT record column.

    ``status`` is ``unparseable`` when the record is null or not a JSON object,
    ``mistyped`` when some value has the wrong JSON type, else ``ok``.  All
    three columns come from one projection, where Spark's common-subexpression
    elimination evaluates each field extraction and type check once per row.
    """
    record = F.col(record_col)
    value, ok, bad = {}, {}, {}
    for p, jp, kind in _CHECKED:
        v = J.get(record, jp)
        value[p] = v
        if kind == "object":
            present = v.isNotNull() & ~F.is_variant_null(v)
            fit = J.is_object(v)
        else:
            schema = F.schema_of_variant(v)
            present = v.isNotNull() & (schema != "VOID")
            fit = present & _fits(v, schema, kind)
        ok[p] = F.coalesce(fit, F.lit(False))
        bad[p] = F.coalesce(present & ~fit, F.lit(False))
    casting_value = J.get(record, f"$.{_CASTING_PATH}")
    casting = J.as_array(casting_value)
    casting_present = casting_value.isNotNull() & ~F.coalesce(F.is_variant_null(casting_value), F.lit(False))
    bad[_CASTING_PATH] = casting_present & (
        casting.isNull() | F.coalesce(F.exists(casting, lambda e: ~J.is_object(e)), F.lit(False))
    )
    for n, k in CASTING_FIELDS:
        bad[f"{_CASTING_PATH}.{n}"] = F.coalesce(F.exists(casting, _element_mistyped(n, k)), F.lit(False))
    decoded_casting = F.transform(
        F.filter(F.coalesce(casting, F.array().cast("array<variant>")), J.is_object), _casting_element
    )

    def typed(p: str, kind: str) -> Column:
        return _typed(value[p], ok[p], kind)

    stats = F.struct(
        *[typed(f"movieStats.{n}", k).alias(n) for n, k in STATS_FIELDS],
        decoded_casting.alias("casting"),
        F.struct(*[typed(f"movieStats.rating.{n}", k).alias(n) for n, k in RATING_FIELDS]).alias("rating"),
    )
    fields = [stats.alias(n) if n == "movieStats" else typed(n, k).alias(n) for n, k in MOVIE_FIELDS]
    paths = sorted(bad)
    bad_list = F.filter(F.array(*[F.when(bad[p], F.lit(p)) for p in paths]), lambda x: x.isNotNull())
    parsed = J.is_object(record)
    bad_fields = F.when(parsed, bad_list).otherwise(F.array().cast("array<string>"))
    status = (
        F.when(~parsed, F.lit(STATUS_UNPARSEABLE))
        .when(F.size(bad_list) > 0, F.lit(STATUS_MISTYPED))
        .otherwise(F.lit(STATUS_OK))
    )
    return df.select(
        "*",
        F.when(parsed, F.struct(*fields)).otherwise(_empty_movie()).alias("movie"),
        bad_fields.alias("bad_fields"),
        status.alias("status"),
    )


def _empty_movie() -> Column:
    """The typed struct of a record that is not a JSON object: all nulls, empty lists."""
    null = F.lit(None)

    def empty(kind: str) -> Column:
        return F.array().cast("array<string>") if kind == "strings" else null.cast(J.SPARK_TYPES[kind])

    stats = F.struct(
        *[empty(k).alias(n) for n, k in STATS_FIELDS],
        F.array().cast(
            "array<struct<role:string,name:string,facebookLikes:int>>"
        ).alias("casting"),
        F.struct(*[empty(k).alias(n) for n, k in RATING_FIELDS]).alias("rating"),
    )
    return F.struct(*[stats.alias(n) if n == "movieStats" else empty(k).alias(n) for n, k in MOVIE_FIELDS])


def decode_records(df: DataFrame, body_col: str = "body") -> DataFrame:
    """Add ``record`` (VARIANT), ``movie``, ``status`` and ``bad_fields`` for JSON text bodies."""
    return decode_frame(df.withColumn("record", record_from_body(F.col(body_col))))
