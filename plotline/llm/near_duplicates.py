"""Near-duplicate documents by MinHash with tensored banding.

A document is the set of its word shingles.  Two documents are linked when the
Jaccard similarity of their sets reaches a threshold; documents that links
connect form a group, named by its smallest ``doc_id``.

*Tensored banding.*  Plain banding needs one hash of several MinHash values for
each of its tables.  Here two collections of only ``m`` codes (of three MinHash
values each) are computed, and every pair of a left and a right code is the key
of one table.  That gives ``m * m`` tables for the price of ``2 * m`` codes.

*Verification.*  Documents that share a table entry are compared by their full
shingle sets.  ``similar_sets`` does so without listing all pairs of an entry, which
would grow with the square of a group of near copies.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plotline.llm.similar_sets import copied_sets, entries_met, first_copies, grouped_documents, set_links
from plotline.llm.text_hash import mixed, raw_texts, row_slices, window_hashes, words_of
from plotline.session import stage
from plotline.sources.tables import read_table

CODE_VALUES = 3
_BLOCK = 4096


def codes_needed(threshold_pct: int, miss: float) -> int:
    """Codes per collection so that a pair at the threshold shares no table with probability ``miss``."""
    same = (threshold_pct / 100) ** CODE_VALUES
    return math.ceil(math.log(miss / 2) / math.log(1 - same))


def shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text of fewer words is one shingle."""
    data, offsets = raw_texts(texts)
    for low, high in row_slices(offsets):
        words = words_of(data, offsets[low : high + 1], fold_case=True)
        windows = window_hashes(words.hash, shingle_words)
        for first, stop in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
            if stop - first >= shingle_words:
                found = np.sort(windows[first : stop - shingle_words + 1])
                fresh = np.ones(len(found), dtype=bool)
                np.not_equal(found[1:], found[:-1], out=fresh[1:])
                yield found[fresh]
            else:
                yield window_hashes(words.hash[first:stop], stop - first) if stop > first else words.hash[:0]


def set_key(shingles: np.ndarray) -> tuple[np.uint64, np.uint64]:
    """128 bits that are equal for equal sets."""
    return shingles.sum(dtype=np.uint64), mixed(shingles).sum(dtype=np.uint64)


def long_lists(rows: list[np.ndarray]) -> pa.Array:
    """An Arrow column with one list of 64-bit hashes for each array."""
    ends = np.cumsum([0, *map(len, rows)])
    values = np.concatenate(rows) if rows else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values.view(np.int64)))


def sketch_documents(docs: DataFrame, shingle_words: int, codes: int) -> DataFrame:
    """Per document: ``doc_id, n_shingles``, a 128-bit key of its set, and the codes of both collections."""
    rng = np.random.default_rng(7)
    values = 2 * codes * CODE_VALUES
    factors = (rng.integers(1, 2**63, values, dtype=np.uint64) * np.uint64(2) + np.uint64(1))[:, None]
    shifts = rng.integers(1, 2**63, values, dtype=np.uint64)[:, None]

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, left, right = [], [], [], []
            for shingles in shingle_sets(batch.column(1), shingle_words):
                least = np.full(values, np.iinfo(np.uint64).max, dtype=np.uint64)
                for at in range(0, len(shingles), _BLOCK):
                    np.minimum(least, (shingles[at : at + _BLOCK] * factors + shifts).min(axis=1), out=least)
                code = window_hashes(mixed(least), CODE_VALUES)[::CODE_VALUES]
                sizes.append(len(shingles))
                keys.append(set_key(shingles))
                left.append(code[:codes])
                right.append(code[codes:])
            key = np.array(keys, dtype=np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes, pa.int64()),
                    pa.array(key[:, 0]),
                    pa.array(key[:, 1]),
                    long_lists(left),
                    long_lists(right),
                ],
                ["doc_id", "n_shingles", "set_a", "set_b", "left_codes", "right_codes"],
            )

    schema = (
        "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, "
        "left_codes array<bigint>, right_codes array<bigint>"
    )
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(sketch, schema)


def full_sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id, elements``: the sorted shingle hashes of each row of ``doc_id, text``."""

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = long_lists(list(shingle_sets(batch.column(1), shingle_words)))
            yield pa.RecordBatch.from_arrays([batch.column(0), sets], ["doc_id", "elements"])

    return docs.mapInArrow(full, "doc_id bigint, elements array<bigint>")


def _links(docs: DataFrame, sketches: DataFrame, shingle_words: int, threshold_pct: int) -> DataFrame:
    """Edges ``a, b`` that connect the same documents as all links between documents that met in a table."""
    key = "xxhash64(l, r, i * size(left_codes) + j)"
    keys = F.expr(f"flatten(transform(left_codes, (l, i) -> transform(right_codes, (r, j) -> {key})))")
    met = entries_met(sketches.select("doc_id", F.explode(keys).alias("key")))
    ids = stage(met.select("doc_id").distinct(), "near-ids")
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    sets = full_sets(texts.join(ids.hint("merge"), "doc_id", "left_semi"), shingle_words)
    return set_links(met, stage(sets.dropDuplicates(["doc_id"]), "near-sets"), threshold_pct)


def near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold_pct: int = 80, miss: float = 5e-4
) -> DataFrame:
    """Group near-duplicate documents; one row per row of ``docs``.

    Words are runs of non-space characters with A-Z lower-cased.  Two documents
    are linked when ``100 * |A & B| >= threshold_pct * |A | B|`` over their full
    sets of ``shingle_words``-word shingles.  A linked pair at the threshold is
    missed with probability ``miss`` at most; more similar pairs less often.

    Returns ``doc_id, n_shingles, component_id, kept``: ``component_id`` is the
    smallest ``doc_id`` of the group, ``kept`` marks that document.

    Null, empty and blank texts have no shingles and are groups of their own.  A
    text of fewer than ``shingle_words`` words is one shingle.  Rows that repeat
    a ``doc_id`` get the same answer each.  A row without ``doc_id`` joins no
    group: its ``component_id`` is null and it is kept.  Columns other than
    ``doc_id`` and ``text`` are ignored.
    """
    codes = codes_needed(threshold_pct, miss)
    sketches = stage(sketch_documents(docs, shingle_words, codes), "near-sketches")
    copies = copied_sets(sketches)
    edges = _links(docs, first_copies(sketches, copies), shingle_words, threshold_pct)
    grouped = grouped_documents(sketches, copies, edges)
    return grouped.withColumn("kept", F.coalesce(F.expr("doc_id = component_id"), F.lit(True)))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table: 3-word shingles, similarity 0.85 or more."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle_words=3, threshold_pct=85)
