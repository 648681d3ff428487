"""Passages that repeat across documents, from a sparse array of sorted suffixes.

A suffix array of every word would hold one entry for each word.  Here only suffixes at
*minimisers* are kept: in every run of ``GAP`` consecutive short word windows, the one
with the smallest hash.  The choice depends on the words alone, so two copies of a
passage keep the same places, and a passage of ``min_words`` words always holds at
least one.

The kept suffixes are sorted by the hash of their first words, and each is compared with
its neighbours.  The order also runs over documents, so suffixes that begin alike may
fill many partitions; what a partition finds at its edges is joined up afterwards.
Neighbours from different documents are matches.  Every match is then extended to the
left and right: each stretch of ``min_words`` words around it is compared, by its hash,
with all others.  This gives exactly the words that lie in a repeated passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plotline.llm.text_hash import raw_texts, row_slices, window_hashes, words_of
from plotline.session import stage
from plotline.sources.tables import read_table

#: Words by which the kept suffixes are sorted.
PREFIX_WORDS = 12


def minimisers(windows: np.ndarray, gap: int) -> np.ndarray:
    """Places of the smallest hash in each run of ``gap`` hashes, the first of equal ones."""
    if len(windows) <= gap:
        return np.array([int(np.argmin(windows))]) if len(windows) else np.zeros(0, np.int64)
    runs = np.lib.stride_tricks.sliding_window_view(windows, gap)
    return np.unique(np.argmin(runs, axis=1) + np.arange(len(runs)))


def _sampled_places(docs: DataFrame, min_words: int) -> DataFrame:
    """``doc_id, prefix``: a hash of the first words at each sampled place, once per document."""
    gap = min_words - PREFIX_WORDS + 1

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = raw_texts(batch.column(1))
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for low, high in row_slices(offsets):
                words = words_of(data, offsets[low : high + 1], fold_case=True)
                found, owner = [], []
                for i in np.flatnonzero(np.diff(words.first) >= min_words).tolist():
                    windows = window_hashes(words.hash[words.first[i] : words.first[i + 1]], PREFIX_WORDS)
                    places = np.unique(windows[minimisers(windows, gap)])
                    found.append(places)
                    owner.append(np.full(len(places), ids[low + i]))
                if found:
                    columns = [pa.array(np.concatenate(owner)), pa.array(np.concatenate(found).view(np.int64))]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "prefix"])

    return docs.mapInArrow(keep, "doc_id bigint, prefix bigint")


def _shared_prefixes(sampled: DataFrame) -> DataFrame:
    """``prefix``: how suffixes of two or more documents begin, found by sorting and comparing neighbours."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            doc_id, prefix = (column.to_numpy() for column in batch.columns)
            changes = np.flatnonzero(prefix[1:] != prefix[:-1])
            low, high = np.append(0, changes + 1), np.append(changes, len(prefix) - 1)
            kept = doc_id[low] != doc_id[high]
            # The first and last run may go on in another batch or partition.
            kept[[0, -1]] = True
            columns = [prefix[low[kept]], doc_id[low[kept]], doc_id[high[kept]]]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["prefix", "low", "high"])

    order = ["prefix", "doc_id"]
    runs = sampled.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "prefix")
    runs = runs.mapInArrow(compare, "prefix bigint, low bigint, high bigint")
    return runs.groupBy("prefix").agg(F.min("low").alias("low"), F.max("high").alias("high")).where("low != high").select("prefix")


def _stretches(docs: DataFrame, min_words: int) -> DataFrame:
    """``doc_id, word, stretch, fresh``: each run of ``min_words`` words that holds one of the document's ``shared`` places.

    ``fresh`` marks the first of equal runs in a text.
    """

    def list_them(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = raw_texts(batch.column(1))
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for low, high in row_slices(offsets):
                words = words_of(data, offsets[low : high + 1], fold_case=True)
                for i in range(high - low):
                    hashes = words.hash[words.first[i] : words.first[i + 1]]
                    shared = batch.column(2)[low + i].values.to_numpy().view(np.uint64)
                    at = np.flatnonzero(np.isin(window_hashes(hashes, PREFIX_WORDS), shared))
                    steps = np.zeros(len(hashes) + 1, dtype=np.int64)
                    np.add.at(steps, np.maximum(at + PREFIX_WORDS - min_words, 0), 1)
                    np.add.at(steps, at + 1, -1)
                    runs = window_hashes(hashes, min_words)
                    near = np.flatnonzero(np.cumsum(steps)[: len(runs)] > 0)
                    fresh = np.zeros(len(near), dtype=bool)
                    fresh[np.unique(runs[near], return_index=True)[1]] = True
                    columns = [np.full(len(near), ids[low + i]), near.astype(np.int32), runs[near].view(np.int64), fresh]
                    names = ["doc_id", "word", "stretch", "fresh"]
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names)

    return docs.mapInArrow(list_them, "doc_id bigint, word int, stretch bigint, fresh boolean")


def repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Passages of at least ``min_words`` words that two or more documents hold.

    Returns one row per passage of each document: ``doc_id, first_word, n_words,
    first_doc_id, n_docs``.  ``first_word`` counts words from 0; ``first_doc_id`` is the
    smallest document that holds each stretch of ``min_words`` words in the passage, and
    ``n_docs`` the most documents that share one of them.  Where that document changes, a
    new passage begins, so passages of a document can overlap.  To keep one copy of
    everything, a document drops the words that lie in its passages, except those in
    passages of which it is the ``first_doc_id``.  Words are runs of non-space characters
    with A-Z lower-cased.

    Repetition within one document does not count.  Null, empty and short texts have no
    passages.  Rows without ``doc_id`` are left out; rows that repeat one are one
    document, but count each in ``n_docs``.
    """
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    sampled = stage(_sampled_places(texts, min_words), "passage-sampled")
    shared = stage(_shared_prefixes(sampled), "passage-prefixes")
    places = stage(
        sampled.join(shared, "prefix").groupBy("doc_id").agg(F.collect_set("prefix").alias("shared")),
        "passage-places",
    )
    marked = texts.join(places.hint("merge"), "doc_id").select("doc_id", "text", "shared")
    stretches = stage(_stretches(marked, min_words), "passage-stretches")
    held = stretches.groupBy("stretch").agg(
        F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last"), F.count_if("fresh").alias("n_docs")
    )
    held = stage(held.where("first_doc_id != last").drop("last"), "passage-held")
    found = stretches.join(held, "stretch").groupBy("doc_id").agg(
        F.array_sort(F.collect_set(F.struct("word", "first_doc_id", "n_docs"))).alias("found")
    )

    def join_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, hits in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                word, first, n_docs = (hits.values.field(i).to_numpy() for i in range(3))
                # Stretches that touch or overlap are one passage if the same document holds them first.
                apart = np.diff(word, prepend=word[0] - min_words - 1) > min_words
                starts = np.flatnonzero(apart | (np.diff(first, prepend=first[0]) != 0))
                for a, b in zip(starts, np.append(starts[1:], len(word)), strict=True):
                    rows.append((doc_id, word[a], word[b - 1] - word[a] + min_words, first[a], n_docs[a:b].max()))
            columns = np.array(rows, dtype=np.int64).reshape(-1, 5).T
            names = ["doc_id", "first_word", "n_words", "first_doc_id", "n_docs"]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    schema = "doc_id bigint, first_word bigint, n_words bigint, first_doc_id bigint, n_docs bigint"
    return found.mapInArrow(join_up, schema)


def passages_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that repeat across the whole ``documents`` table."""
    return repeated_passages(read_table(spark, folder, "documents"))
