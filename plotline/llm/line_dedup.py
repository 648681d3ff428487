"""Removal of lines that other documents already hold, batch after batch.

The hashes of all lines seen so far are kept in *runs*: tables bucketed and
sorted by hash, one row per line with the document that holds it first.  A new
batch is hashed, merge-joined with the runs (which are read in order and never
shuffled again), and adds its unseen lines as a new run.  Whenever a level has
``fanout`` runs they are merged into one run of the next level, so a corpus that
arrived in ``n`` batches has only about ``log(n)`` runs to read.

A line's key is the line without white space at its ends and with A-Z in lower
case.  It is stored as two 64-bit hashes, so that keys stay apart even among
trillions of lines.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plotline.session import checkpoint_dir, stage
from plotline.sources.tables import read_table

KEY = ["key_a", "key_b"]
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class LineRuns:
    """The runs of one corpus; ``add`` takes the lines of the next batch."""

    def __init__(self, spark: SparkSession, fanout: int = 3, buckets: int | None = None) -> None:
        self.spark = spark
        self.fanout = fanout
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = []

    def _write(self, run: DataFrame) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        dealt = run.select(*KEY, "first_id").repartition(self.buckets, *KEY)
        dealt.write.bucketBy(self.buckets, *KEY).sortBy(*KEY).format("parquet").saveAsTable(name)
        return name

    def _push(self, name: str, level: int = 0) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(name)
        if len(self.levels[level]) == self.fanout:
            full, self.levels[level] = self.levels[level], []
            # Runs share no keys: a line is added only when no run holds it.
            merged = self.spark.table(full[0])
            for other in full[1:]:
                merged = merged.union(self.spark.table(other))
            self._push(self._write(merged), level + 1)
            for old in full:
                self.spark.sql(f"DROP TABLE {old}")

    def add(self, lines: DataFrame) -> DataFrame:
        """Record a batch of ``doc_id, key_a, key_b``; return ``key_a, key_b, first_id`` of its repeated lines.

        ``first_id`` is the document that keeps the line: the holder in an earlier
        batch, or else the smallest ``doc_id`` of this batch.
        """
        found = lines.groupBy(*KEY).agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
        seen = F.lit(None).cast("bigint")
        for i, name in enumerate(name for level in self.levels for name in level):
            run = self.spark.table(name).withColumnRenamed("first_id", f"held_{i}")
            found = found.join(run, KEY, "left")
            seen = F.coalesce(seen, F.col(f"held_{i}"))
        found = stage(found.select(*KEY, "low", "high", seen.alias("held")), "line-batch")
        self._push(self._write(found.where("held is null").withColumnRenamed("low", "first_id")))
        return found.where("held is not null or low != high").select(
            *KEY, F.coalesce("held", "low").alias("first_id")
        )

    def drop(self) -> None:
        """Delete the runs, when no further batch will come."""
        for name in (name for level in self.levels for name in level):
            self.spark.sql(f"DROP TABLE {name}")
        self.levels = []


def line_keys(docs: DataFrame, min_chars: int) -> DataFrame:
    """``doc_id, line_no, key_a, key_b`` of every line whose key has ``min_chars`` code points or more."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n", -1)).alias("line_no", "line"))
    key = F.translate(F.btrim("line", F.lit(" \t\n\x0b\x0c\r")), _UPPER, _LOWER)
    keys = lines.select("doc_id", "line_no", key.alias("key")).where(F.length("key") >= min_chars)
    return keys.select("doc_id", "line_no", F.xxhash64("key").alias("key_a"), F.xxhash64(F.lit(1), "key").alias("key_b"))


@F.arrow_udf(T.StringType())
def _without_lines(texts: pa.Array, dropped: pa.Array) -> pa.Array:
    kept = []
    for text, numbers in zip(texts.to_pylist(), dropped, strict=True):
        if numbers.is_valid:
            lines = np.array(text.split("\n"), dtype=object)
            stays = np.ones(len(lines), dtype=bool)
            stays[numbers.values.to_numpy()] = False
            text = "\n".join(lines[stays])
        kept.append(text)
    return pa.array(kept, pa.string())


def drop_repeated_lines(
    docs: DataFrame, batches: Iterable[Column] | None = None, min_chars: int = 10, fanout: int = 3
) -> DataFrame:
    """Remove every line that a document with a smaller ``doc_id`` already holds.

    Lines are split at ``\\n``.  Only lines whose key has at least ``min_chars``
    code points can go; the document with the smallest ``doc_id`` keeps all its
    copies.  ``batches`` are conditions that part the rows in ascending order of
    ``doc_id``; without them all rows are one batch.

    Returns the columns of ``docs`` with the remaining ``text``, and ``n_lines``
    (before removal) and ``n_dropped``.  Null and empty texts are one empty line.
    Rows that repeat a ``doc_id`` lose the same lines each.  Rows without
    ``doc_id`` neither lose lines nor cause others to.  Columns named like the two
    added ones are replaced.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    docs = docs.drop("n_lines", "n_dropped").withColumn("text", F.coalesce(F.col("text").cast("string"), F.lit("")))
    runs, dropped = LineRuns(spark, fanout), None
    for batch in batches or [F.lit(True)]:
        part = docs.where(F.col("doc_id").isNotNull() & batch)
        lines = stage(line_keys(part, min_chars), "line-keys")
        repeated = stage(runs.add(lines), "line-repeated")
        gone = lines.join(repeated, KEY).where("doc_id > first_id").select("doc_id", "line_no")
        dropped = gone if dropped is None else dropped.union(gone)
    numbers = stage(
        dropped.groupBy(F.col("doc_id").alias("_of")).agg(F.collect_set("line_no").alias("_gone")), "line-dropped"
    )
    runs.drop()
    joined = docs.join(numbers.hint("merge"), docs["doc_id"] == numbers["_of"], "left")
    n_lines = F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1
    return joined.withColumns(
        {
            "n_lines": n_lines.cast("bigint"),
            "n_dropped": F.coalesce(F.size("_gone"), F.lit(0)).cast("bigint"),
            "text": _without_lines("text", "_gone"),
        }
    ).drop("_of", "_gone")


def id_ranges(docs: DataFrame, parts: int) -> list[Column]:
    """Conditions that part ``docs`` into about ``parts`` equal ranges of ascending ``doc_id``."""
    shares = [i / parts for i in range(1, parts)]
    cuts = docs.agg(F.percentile_approx("doc_id", shares, F.lit(1000))).first()[0] or []
    cuts = sorted(set(cuts))
    low = [F.lit(True), *[F.col("doc_id") > cut for cut in cuts]]
    high = [*[F.col("doc_id") <= cut for cut in cuts], F.lit(True)]
    return [a & b for a, b in zip(low, high, strict=True)]


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line removal over the whole ``documents`` table in four batches; texts are returned as SHA-256."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    kept = drop_repeated_lines(docs, id_ranges(docs, 4))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
