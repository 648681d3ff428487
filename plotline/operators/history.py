"""Every state that each film has had, from the export and the change feed.

Changes take effect in version order; ``versions`` tells which one does where several share
a version.  A running value gives every field of the record as it stood after each change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plotline.functions import json_types as J
from plotline.operators.changes import FILM_COLUMNS, OP_DELETE, OP_UPDATE, film_table
from plotline.operators.movies import record_from_body
from plotline.operators.ordered import PART, last_values, next_order
from plotline.operators.versions import OP_EXPORT, effective_changes, first_changes

_FIELDS = [source for source, _ in FILM_COLUMNS]


def _changes_by_version(hits: DataFrame, edits: DataFrame) -> DataFrame:
    """Per hit and version, from the export and newer changes: its first full write and its first usable update."""
    exported = hits.select(
        "hit_id", "version", F.lit(-1).cast("bigint").alias("change_id"), F.lit(OP_EXPORT).alias("op"),
        record_from_body(F.col("body")).alias("record"),
    )
    newest = hits.groupBy("hit_id").agg(F.max("version").alias("exported"))
    fresh = edits.join(newest, "hit_id", "left").where("exported is null or version > exported")
    changed = fresh.select("hit_id", "version", "change_id", "op", J.parse(F.col("body")).alias("record"))
    every = exported.union(changed)
    return first_changes(
        every.select("hit_id", "version", "change_id", "op", J.is_object(F.col("record")).alias("is_object"), F.col("record").alias("value"))
    )


def version_history(hits: DataFrame, edits: DataFrame) -> DataFrame:
    """One row per state: ``hit_id, version, next_version, source`` and the film table's fields.

    A state holds from ``version`` up to ``next_version``, which is null for the films as they
    are now.  ``source`` is ``export``, ``index`` or ``update``.  A delete ends a state and
    begins none.  Repeated rows count once; stale and unusable changes leave no trace.
    """
    events = effective_changes(_changes_by_version(hits, edits))
    events = events.select("hit_id", PART, "version", "change.op", J.as_object(F.col("change.value")).alias("keys"))
    whole = F.col("op") != OP_UPDATE
    # A field is a struct, so that a key that is missing or null still replaces an older value.
    fields = {
        f"f_{name}": F.when(
            whole | F.map_contains_key("keys", F.lit(name)), F.struct(F.try_element_at("keys", F.lit(name)).alias("value"))
        )
        for name in _FIELDS
    }
    events = last_values(events.withColumns(fields).drop("keys"), "hit_id", "version", list(fields), own=True)
    events = next_order(events, "hit_id", "version", "next_version").where(F.col("op") != OP_DELETE)
    entries = F.array(*[F.struct(F.lit(name).alias("key"), F.col(f"f_{name}.value").alias("value")) for name in _FIELDS])
    held = F.map_from_entries(F.filter(entries, lambda e: e["value"].isNotNull()))
    states = events.select("hit_id", "version", "next_version", "op", F.to_variant_object(held).alias("record"))
    return film_table(states, ["next_version", F.col("op").alias("source")])
