"""Column expressions that classify JSON values held in Spark VARIANT columns.

Records arrive as JSON text.  ``try_parse_json`` turns each one into a VARIANT
once, inside the JVM; the helpers here then read fields by path and check their
JSON type strictly: a string of digits is not a number, a number is not a
string, and a JSON null is told apart from a missing key.  Nothing is coerced.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Kinds reported by ``json_kind``.
MISSING = "MISSING"
NULL = "NULL"
OBJECT = "OBJECT"
ARRAY = "ARRAY"
STRING = "STRING"
BOOLEAN = "BOOLEAN"
INTEGER = "BIGINT"
DECIMAL = "DECIMAL"
DOUBLE = "DOUBLE"

NUMBER_KINDS = (INTEGER, DECIMAL, DOUBLE)


def parse(text: Column) -> Column:
    """JSON text to VARIANT; null when the text is not valid JSON."""
    return F.try_parse_json(text)


def get(v: Column, path: str) -> Column:
    """The value at ``path`` as a VARIANT; SQL null when the key is absent."""
    return F.try_variant_get(v, path, "variant")


def json_kind(v: Column) -> Column:
    """The JSON type of a VARIANT value.

    ``MISSING`` for SQL null (absent key), ``NULL`` for JSON null, else one of
    OBJECT, ARRAY, STRING, BOOLEAN, BIGINT (a whole number written without
    fraction or exponent that fits 64 bits), DECIMAL (a number with a fraction,
    or a whole number beyond 64 bits) or DOUBLE (a number with an exponent).
    """
    schema = F.schema_of_variant(v)
    head = F.substring_index(F.substring_index(schema, "<", 1), "(", 1)
    return (
        F.when(v.isNull(), F.lit(MISSING))
        .when(F.is_variant_null(v), F.lit(NULL))
        .otherwise(head)
    )


def is_object(v: Column) -> Column:
    """True for a JSON object (a cast to an empty-field struct succeeds only for objects)."""
    return F.coalesce(F.try_variant_get(v, "$", "struct<>").isNotNull(), F.lit(False))


def as_object(v: Column) -> Column:
    """A JSON object as ``map<string, variant>``; null for anything else."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def as_array(v: Column) -> Column:
    """A JSON array as ``array<variant>``; null for anything else."""
    return F.try_variant_get(v, "$", "array<variant>")


def fits(v: Column, kind: str) -> Column:
    """True when a present, non-null value has the JSON type of a field kind.

    Field kinds: ``int`` (32-bit whole number), ``long`` (64-bit whole number),
    ``double`` (any number), ``boolean``, ``string``, ``strings`` (array of
    strings), ``object`` and ``array``.
    """
    k = json_kind(v)
    if kind == "int":
        return (k == INTEGER) & F.try_variant_get(v, "$", "int").isNotNull()
    if kind == "long":
        return k == INTEGER
    if kind == "double":
        return k.isin(*NUMBER_KINDS)
    if kind == "boolean":
        return k == BOOLEAN
    if kind == "string":
        return k == STRING
    if kind == "strings":
        return strings_fit(v, F.schema_of_variant(v))
    if kind == "object":
        return k == OBJECT
    if kind == "array":
        return k == ARRAY
    raise ValueError(f"unknown field kind {kind!r}")


SPARK_TYPES = {
    "int": "int",
    "long": "bigint",
    "double": "double",
    "boolean": "boolean",
    "string": "string",
    "strings": "array<string>",
    "object": "map<string,variant>",
    "array": "array<variant>",
}


def typed(v: Column, kind: str) -> Column:
    """The value cast to its field's Spark type when it fits, else null."""
    return F.when(fits(v, kind), F.try_variant_get(v, "$", SPARK_TYPES[kind]))


def strings_fit(v: Column, schema: Column) -> Column:
    """True for an array whose elements are all JSON strings (an empty array included).

    ``schema`` is the value's ``schema_of_variant``; JSON nulls merge into the
    element type there, so non-null elements are checked on the typed array.
    """
    listed = schema.isin("ARRAY<STRING>", "ARRAY<VOID>")
    typed_list = F.try_variant_get(v, "$", "array<string>")
    return F.coalesce(listed & F.forall(typed_list, lambda e: e.isNotNull()), F.lit(False))


def is_present_mistyped(v: Column, kind: str) -> Column:
    """True for a present, non-null value that does not fit the field kind."""
    k = json_kind(v)
    return (k != MISSING) & (k != NULL) & ~fits(v, kind)
