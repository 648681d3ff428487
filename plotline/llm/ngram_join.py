"""Exact Jaccard join of documents by their word n-grams.

Every pair of documents whose n-gram sets are similar enough is found; nothing is
estimated.  The steps get more exact as they get more costly:

* *Tiles.*  Two linked sets share one of the rarest few elements of each, and their
  sizes are close.  Each document is therefore put into one tile for each of these
  elements and each of the two size bands it borders on; linked documents meet in a tile.
* *Bitmaps.*  Each bit of a set's bitmap tells whether an odd number of elements is
  hashed to it.  Where two bitmaps differ, one set has an element that the other lacks, so
  bit counts bound the overlap from above.  Short bitmaps of 512 bits end most pairs
  within a tile; bitmaps that grow with the documents end those of long ones.
* *Intersection.*  The remaining pairs are compared by their sorted hash arrays.

A tile of many documents, such as a group of near copies, is not compared in pairs but
split by ``similar_sets``, which finds the same groups with work that grows with the tile.
It moves whole sets, which for long documents takes more than many bitmaps; so long
documents are compared in pairs also in tiles of medium size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plotline.llm.near_duplicates import full_sets, long_lists, set_key, shingle_sets
from plotline.llm.similar_sets import copied_sets, entries_met, first_copies, grouped_documents, set_links
from plotline.llm.text_hash import mixed
from plotline.session import stage
from plotline.sources.tables import read_table

BITMAP_BYTES = 64
PAIRED_TILE = 12
PAIRED_LONG_TILE = 64
LONG_SET = 1024
_COUNTERS = 1 << 17


def _element_counts(docs: DataFrame, shingle_words: int) -> np.ndarray:
    """How many sets hold an element of each of ``_COUNTERS`` hash classes: a fixed-size guide to rarity."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(_COUNTERS, dtype=np.int64)
        for batch in batches:
            for shingles in shingle_sets(batch.column(1), shingle_words):
                np.add.at(held, shingles % np.uint64(_COUNTERS), 1)
        used = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(held[used])], ["class", "held"])

    counts = docs.mapInArrow(count, "class bigint, held bigint").groupBy("class").agg(F.sum("held").alias("held"))
    held = np.zeros(_COUNTERS, dtype=np.uint64)
    for row in counts.collect():
        held[row["class"]] = row["held"]
    return held


def _bitmap(shingles: np.ndarray, size: int) -> bytes:
    """``size`` bytes of bits; each tells whether the elements hashed to it are odd in number."""
    counts = np.bincount((mixed(shingles) % np.uint64(8 * size)).astype(np.int64), minlength=8 * size)
    return np.packbits(counts.astype(np.uint8) & 1).tobytes()


def _fine_size(n: int) -> int:
    """Bytes of a bitmap with a bit for every three elements at least, a power of two."""
    return max(BITMAP_BYTES, 1 << (n // 24).bit_length())


def _tiles(docs: DataFrame, shingle_words: int, threshold_pct: int, held: np.ndarray) -> DataFrame:
    """Per document: ``doc_id, n_shingles, set_a, set_b``, two bitmaps and the keys of its ``tiles``."""
    width = math.log(100 / threshold_pct) + 1e-9

    def tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, maps, fine, tiles = [], [], [], [], []
            for shingles in shingle_sets(batch.column(1), shingle_words):
                size = len(shingles)
                sizes.append(size)
                keys.append(set_key(shingles))
                maps.append(_bitmap(shingles, BITMAP_BYTES))
                fine.append(_bitmap(shingles, _fine_size(size)))
                # All but this many elements are shared with any linked set.
                spare = size - -(-threshold_pct * size // 100) + 1 if size else 0
                rarest = shingles[np.lexsort((shingles, held[shingles % np.uint64(_COUNTERS)]))[:spare]]
                band = np.uint64(math.log(size) / width) if size else np.uint64(0)
                tiles.append(np.concatenate([mixed(rarest + band), mixed(rarest + band + np.uint64(1))]))
            key = np.array(keys, dtype=np.uint64).reshape(-1, 2).view(np.int64)
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(key[:, 0]), pa.array(key[:, 1])]
            names = ["doc_id", "n_shingles", "set_a", "set_b", "bitmap", "fine", "tiles"]
            maps, fine = pa.array(maps, pa.binary()), pa.array(fine, pa.binary())
            yield pa.RecordBatch.from_arrays([*columns, maps, fine, long_lists(tiles)], names)

    schema = "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, bitmap binary, fine binary, tiles array<bigint>"
    return docs.mapInArrow(tile, schema)


def _dealt_tiles(met: DataFrame, documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Tiles to compare in pairs, as lists of ``members``, and the rows of all others, as in ``met``."""
    limit = max(PAIRED_TILE, PAIRED_LONG_TILE)
    listed = met.where(F.col("members") <= limit).join(documents.select("doc_id", "n_shingles", "bitmap"), "doc_id")
    listed = listed.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("doc_id", "n_shingles", "bitmap"))).alias("members"))
    paired = (F.size("members") <= PAIRED_TILE) | (F.array_min("members.n_shingles") >= LONG_SET)
    listed = stage(listed.withColumn("paired", paired), "join-listed-tiles")
    others = listed.where("not paired").select("key", F.explode("members.doc_id").alias("doc_id"), F.size("members").alias("members"))
    small = listed.where("paired").select("members").distinct()
    return small, met.where(F.col("members") > limit).union(others.select("key", "doc_id", F.col("members").cast("bigint")))


def _possible_pairs(tiles: DataFrame, threshold_pct: int) -> DataFrame:
    """Pairs ``a, b`` of each tile's ``members`` whose sizes and bitmaps allow a link."""

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(0)
            ids, sizes, maps = (lists.values.field(i) for i in range(3))
            ids, sizes = ids.to_numpy(), sizes.to_numpy()
            bits = np.frombuffer(b"".join(maps.to_pylist()), np.uint64).reshape(-1, BITMAP_BYTES // 8)
            left, right = [], []
            for low, high in zip(lists.offsets[:-1].to_pylist(), lists.offsets[1:].to_pylist(), strict=True):
                own, size = bits[low:high], sizes[low:high]
                differing = np.bitwise_count(own[:, None] ^ own[None]).sum(axis=2, dtype=np.int64)
                both = size[:, None] + size[None]
                differing = np.maximum(differing, np.abs(size[:, None] - size[None]))
                a, b = np.nonzero(np.triu(100 * (both - differing) >= threshold_pct * (both + differing), 1))
                left.append(ids[low:high][a])
                right.append(ids[low:high][b])
            columns = [pa.array(np.concatenate(x) if x else np.zeros(0, np.int64), pa.int64()) for x in (left, right)]
            yield pa.RecordBatch.from_arrays(columns, ["a", "b"])

    return tiles.select("members").mapInArrow(pairs, "a bigint, b bigint").distinct()


def _closer_pairs(pairs: DataFrame, documents: DataFrame, threshold_pct: int) -> DataFrame:
    """The pairs that bitmaps in proportion to the documents' sizes still allow."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            close = []
            for size_x, x, size_y, y in zip(*[column.to_pylist() for column in batch.columns[2:]], strict=True):
                x, y = np.frombuffer(x, np.uint8), np.frombuffer(y, np.uint8)
                # The first half of a bitmap XOR its second half is the bitmap of half the length.
                least = min(len(x), len(y))
                x, y = (np.bitwise_xor.reduce(z.reshape(-1, least), axis=0) for z in (x, y))
                both, differing = size_x + size_y, int(np.bitwise_count(x ^ y).sum())
                close.append(100 * (both - differing) >= threshold_pct * (both + differing))
            yield batch.select([0, 1]).filter(pa.array(close, pa.bool_()))

    first = documents.select(F.col("doc_id").alias("a"), F.col("n_shingles").alias("size_x"), F.col("fine").alias("x"))
    second = documents.select(F.col("doc_id").alias("b"), F.col("n_shingles").alias("size_y"), F.col("fine").alias("y"))
    both = pairs.join(first, "a").join(second, "b").select("a", "b", "size_x", "x", "size_y", "y")
    return both.mapInArrow(compare, "a bigint, b bigint").distinct()


def _linked_pairs(pairs: DataFrame, sets: DataFrame, threshold_pct: int) -> DataFrame:
    """The pairs whose sorted element arrays overlap enough."""

    def intersect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                x, y = x.values.to_numpy(), y.values.to_numpy()
                at = np.searchsorted(y, x)
                shared = int((y[np.minimum(at, len(y) - 1)] == x).sum())
                linked.append(100 * shared >= threshold_pct * (len(x) + len(y) - shared))
            yield batch.select([0, 1]).filter(pa.array(linked, pa.bool_()))

    ordered = sets.select("doc_id", F.array_sort("elements").alias("elements"))
    first = ordered.select(F.col("doc_id").alias("a"), F.col("elements").alias("x"))
    second = ordered.select(F.col("doc_id").alias("b"), F.col("elements").alias("y"))
    both = pairs.join(first, "a").join(second, "b").select("a", "b", "x", "y")
    return both.mapInArrow(intersect, "a bigint, b bigint")


def similar_documents(docs: DataFrame, shingle_words: int = 5, threshold_pct: int = 80) -> DataFrame:
    """Join all documents with ``100 * |A & B| >= threshold_pct * |A | B|`` over their word shingles.

    Returns one row per row of ``docs``: ``doc_id, n_shingles, component_id``, where
    ``component_id`` is the smallest ``doc_id`` that links lead to.  Words are runs of
    non-space characters with A-Z lower-cased.

    Null, empty and blank texts have no shingles and are linked with nothing.  A text of
    fewer than ``shingle_words`` words is one shingle.  Rows that repeat a ``doc_id`` with the
    same text get the same answer each; a row without ``doc_id`` is linked with nothing and its
    ``component_id`` is null.  Columns other than ``doc_id`` and ``text`` are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    held = _element_counts(texts, shingle_words)
    sketches = stage(_tiles(texts, shingle_words, threshold_pct, held), "join-tiles")
    copies = copied_sets(sketches)
    firsts = first_copies(sketches, copies)
    met = entries_met(firsts.select("doc_id", F.explode("tiles").alias("key")))
    small, large = _dealt_tiles(met, firsts)
    pairs = stage(_possible_pairs(small, threshold_pct), "join-pairs")
    pairs = stage(_closer_pairs(pairs, firsts, threshold_pct), "join-close-pairs")
    large = stage(large, "join-large-tiles")
    # Whole sets are only read for documents that may still be linked.
    ids = pairs.select("a").union(pairs.select("b")).union(large.select("doc_id")).distinct()
    ids = stage(ids.withColumnRenamed("a", "doc_id"), "join-ids")
    sets = full_sets(texts.join(ids.hint("merge"), "doc_id", "left_semi"), shingle_words)
    sets = stage(sets.dropDuplicates(["doc_id"]), "join-sets")
    edges = stage(_linked_pairs(pairs, sets, threshold_pct), "join-links")
    edges = edges.union(set_links(large, sets, threshold_pct))
    return grouped_documents(sketches, copies, edges)


def joined_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of the whole ``documents`` table that share 90 per cent of their 3-word shingles."""
    return similar_documents(read_table(spark, folder, "documents"), shingle_words=3, threshold_pct=90)
