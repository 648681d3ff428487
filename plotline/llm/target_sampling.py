"""Draw the documents that look most like a target collection (importance resampling).

Each text is a bag of hashed word n-grams.  A bucket's gain says how much more
often it occurs in the target than in the corpus; a document's weight is its mean
gain.  Adding Gumbel noise to the weights and taking the highest sums draws documents
without replacement, with chances in proportion to the exponential of their weights.

Texts are counted a slice at a time: they are joined with a separator that no word can
hold, one pass of a regular expression finds all words, and the place of each word among
the offsets of the texts tells which text it belongs to, so that n-grams that would reach
from one text into the next are left out before the counts are made.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plotline.llm.text_hash import raw_texts, row_slices
from plotline.operators.numbering import dense_index
from plotline.session import stage
from plotline.sources.tables import read_table

# ASCII letters and digits, and every character outside ASCII; A-Z are lower-cased first.
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_SEPARATOR = b"\n"


class _Buckets(dict):
    """The hash bucket of each n-gram, computed once for each different n-gram."""

    def __init__(self, buckets: int):
        self.buckets = buckets

    def __missing__(self, gram: bytes) -> int:
        self[gram] = bucket = crc32(gram) % self.buckets
        return bucket


def _features(texts: pa.Array, longest: int, buckets: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Per slice: its rows ``low, high``, words per text, and the text and bucket of every n-gram."""
    data, offsets = raw_texts(texts)
    for low, high in row_slices(offsets):
        ends = offsets[low : high + 1]
        joined = _SEPARATOR.join(data[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)).lower()
        starts = ends - ends[0] + np.arange(high - low + 1)
        words, at = [], []
        for found in _WORD.finditer(joined):
            words.append(found.group())
            at.append(found.start())
        text = np.searchsorted(starts, np.array(at, dtype=np.int64), side="right") - 1
        bucket_of = _Buckets(buckets).__getitem__
        owners, found = [], []
        grams = words
        for n in range(1, longest + 1):
            if n > 1:
                grams = [b"%b %b" % pair for pair in zip(grams, words[n - 1 :], strict=False)]
            codes = np.fromiter(map(bucket_of, grams), np.int64, len(grams))
            whole = text[: len(grams)] == text[n - 1 :] if grams else np.zeros(0, dtype=bool)
            owners.append(text[: len(grams)][whole])
            found.append(codes[whole])
        yield low, high, np.bincount(text, minlength=high - low), np.concatenate(owners), np.concatenate(found)


def _bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How often each bucket occurs in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for *_, found in _features(batch.column(0), longest, buckets):
                total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    text = texts.select(F.col("text").cast("string"))
    counts = text.mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(buckets, dtype=np.int64)
    for row in counts.collect():  # one row for each bucket at most
        total[row["bucket"]] = row["n"]
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target and in the corpus, floored."""
    buckets = len(corpus)
    more = (target + 1.0) * (corpus.sum() + float(buckets))
    less = (corpus + 1.0) * (target.sum() + float(buckets))
    return np.floor(1000 * np.log(more / less)).astype(np.int64)


def _weigher(gains: np.ndarray, longest: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, words, owners, found in _features(batch.column(1), longest, len(gains)):
                n = np.bincount(owners, minlength=high - low)
                # Whole numbers far below 2 ** 53, so the sums are exact.
                total = np.bincount(owners, weights=gains[found], minlength=high - low).astype(np.int64)
                arrays = [batch.column(0).slice(low, high - low), words, n, total // np.maximum(n, 1)]
                names = ["doc_id", "n_words", "n_features", "weight"]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in arrays], names)

    return weigh


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int,
    longest: int = 2,
    buckets: int = 10_000,
    least_words: int = 20,
    seed: int = 2024,
) -> DataFrame:
    """Draw ``percent`` per cent of the documents of at least ``least_words`` words, those like ``target`` likeliest.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z
    lower-cased; features are all runs of 1 to ``longest`` words.  Returns one row per
    row of ``docs``: ``doc_id, n_words, n_features, weight, score, rank``.  ``rank`` counts
    the drawn documents from 1 by falling ``score``, ties to the smaller ``doc_id``; it is
    null for the others.  The noise depends on ``seed`` and ``doc_id`` alone.

    Null, empty and wordless texts have weight 0 and are not drawn.  Rows that repeat a
    ``doc_id`` are drawn on their own.  Rows without ``doc_id`` have no score and are never
    drawn nor counted.  Other columns of both tables are ignored.
    """
    gains = bucket_gains(_bucket_counts(docs, longest, buckets), _bucket_counts(target, longest, buckets))
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    schema = "doc_id bigint, n_words bigint, n_features bigint, weight bigint"
    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10)
    even = (noise.cast("double") + 0.5) / 4294967296
    scored = texts.mapInArrow(_weigher(gains, longest), schema)
    scored = stage(scored.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(even)))), "sampling-scores")
    fits = F.col("doc_id").isNotNull() & (F.col("n_words") >= least_words)
    drawn = scored.where(fits).count() * percent // 100
    order = [F.col("score").desc(), F.col("doc_id"), F.col("n_features"), F.col("weight")]
    ranked = dense_index(scored.where(fits), order, "rank", start=1)
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return ranked.unionByName(scored.where(~fits), allowMissingColumns=True)


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a tenth of the ``documents`` table by likeness to the ``benchmark`` texts, on single words."""
    docs, target = read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    drawn = resample(docs, target, percent=10, longest=1)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
