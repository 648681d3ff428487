"""Packing of tokenised documents into training sequences of fixed length.

Only lengths matter for a packing, and there are at most ``capacity`` different
ones.  So the plan is made from the count of pieces of each length: a table that
has the same size for a thousand and for a trillion documents.  The plan fills
sequences exactly where it can.  It indexes which single length, pair or triple
of lengths has a given sum, takes the longest piece left, and consumes a
combination that fills the gap exactly, as often as the counts of its lengths
allow.  What finds no exact partner is packed by best fit.

The plan is a short list of patterns, each with the number of its repetitions.
Pieces of one length are interchangeable, so each piece only needs its number
among the pieces of its length to find its place.
"""

from __future__ import annotations

import itertools
import os
from bisect import bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plotline.llm.byte_tokens import loaded_ranks, ranks_of_tokenizer
from plotline.session import stage
from plotline.sources.tables import read_table


class Pattern(NamedTuple):
    """A sequence's lengths in order, and how many sequences are filled this way."""

    lengths: tuple[int, ...]
    times: int


def _exact_partner(counts: np.ndarray, gap: int) -> tuple[int, ...] | None:
    """One, two or three available lengths that sum to ``gap``; long ones are taken first."""
    if counts[gap]:
        return (gap,)
    have = np.flatnonzero(counts[:gap])
    pair = _exact_pair(counts, have, gap)
    if pair:
        return pair
    for first in have[::-1].tolist():
        counts[first] -= 1
        pair = _exact_pair(counts, have, gap - first)
        counts[first] += 1
        if pair:
            return (first, *pair)
    return None


def _exact_pair(counts: np.ndarray, have: np.ndarray, total: int) -> tuple[int, int] | None:
    first = have[have < total]
    other = total - first
    fits = (counts[first] > 0) & (counts[other] > (other == first))
    if not fits.any():
        return None
    at = int(np.flatnonzero(fits)[-1])
    return int(first[at]), int(other[at])


def plan_packing(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Patterns that place every piece; ``counts`` has the number of pieces of each length up to ``capacity``."""
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, count in counts.items():
        left[length] = count
    plan, open_bins = [], []
    if left[capacity]:
        plan.append(Pattern((capacity,), int(left[capacity])))
    for length in range(capacity - 1, 0, -1):
        while left[length]:
            left[length] -= 1
            partner = _exact_partner(left, capacity - length)
            left[length] += 1
            if partner is None:
                # No combination fills the rest of these sequences, so they are left for best fit.
                open_bins.append((length, int(left[length])))
                left[length] = 0
                continue
            lengths = (length, *partner)
            each = {x: lengths.count(x) for x in lengths}
            times = min(int(left[x]) // n for x, n in each.items())
            plan.append(Pattern(lengths, times))
            for x, n in each.items():
                left[x] -= n * times
    return plan + _best_fit(open_bins, capacity)


def _best_fit(pieces: list[tuple[int, int]], capacity: int) -> list[Pattern]:
    """Best fit for ``(length, count)`` in descending order, whole groups of equal sequences at a time."""
    bins: dict[int, list[list]] = {}  # free space: [lengths, times]
    free: list[int] = []
    for length, count in pieces:
        while count:
            at = bisect_right(free, length - 1)
            if at == len(free):
                per_bin = capacity // length
                groups = [(per_bin, count // per_bin), (count % per_bin, 1)]
                for n, times in groups:
                    if n and times:
                        _put(bins, free, capacity - n * length, [(length,) * n, times])
                break
            space = free[at]
            lengths, times = bins[space].pop()
            used = min(times, count)
            if not bins[space]:
                del bins[space]
                free.pop(at)
            if times > used:
                _put(bins, free, space, [lengths, times - used])
            _put(bins, free, space - length, [(*lengths, length), used])
            count -= used
    return [Pattern(lengths, times) for groups in bins.values() for lengths, times in groups]


def _put(bins: dict[int, list[list]], free: list[int], space: int, group: list) -> None:
    if space not in bins:
        bins[space] = []
        free.insert(bisect_right(free, space), space)
    bins[space].append(group)


def _numbered(pieces: DataFrame, capacity: int) -> DataFrame:
    """Number the pieces of each length from 0 (column ``n``); the pieces are written once and never shuffled.

    Each task numbers its own pieces.  Only the counts of each task are then added up.
    """

    def count_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            length = batch.column("length").to_numpy()
            order = np.argsort(length, kind="stable")
            ordered = length[order]
            own = np.empty(len(length), np.int64)
            own[order] = np.arange(len(length)) - np.searchsorted(ordered, ordered) + seen[ordered]
            seen += np.bincount(length, minlength=capacity + 1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(len(length), part, np.int32)), pa.array(own)],
                [*batch.schema.names, "_part", "_own"],
            )

    numbered = stage(pieces.mapInArrow(count_up, f"{_fields(pieces)}, _part int, _own bigint"), "numbered-pieces")
    sizes = numbered.groupBy("_part", "length").count()
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.struct("length", F.coalesce(F.sum("count").over(before), F.lit(0))).alias("entry"))
    # One row for each task, with at most ``capacity`` lengths.
    offsets = offsets.groupBy("_part").agg(F.map_from_entries(F.collect_list("entry")).alias("_before"))
    placed = numbered.join(F.broadcast(offsets), "_part")
    return placed.select(*pieces.columns, (F.col("_before")[F.col("length")] + F.col("_own")).alias("n"))


def _fields(rows: DataFrame) -> str:
    return ", ".join(f"`{name}` {kind}" for name, kind in rows.dtypes)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows ``doc_id, piece, length, ...``.

    Lengths are from 1 to ``capacity``.  Sequences are filled from offset 0 without
    gaps.
    """
    numbered = _numbered(pieces, capacity)
    counts = {r["length"]: r["count"] for r in numbered.groupBy("length").count().collect()}
    slots: dict[int, list[tuple[int, int, int, int]]] = {}
    taken: dict[int, int] = {}
    first_sequence = 0
    for lengths, times in plan_packing(counts, capacity):
        offset = 0
        for length in lengths:
            start = taken.get(length, 0)
            slots.setdefault(length, []).append((start, first_sequence, offset, times))
            taken[length] = start + times
            offset += length
        first_sequence += times
    places = {length: np.array(rows, dtype=np.int64) for length, rows in slots.items()}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, n = batch.column("length").to_numpy(), batch.column("n").to_numpy()
            sequence, offset = np.zeros(len(n), np.int64), np.zeros(len(n), np.int64)
            for one in np.unique(length).tolist():
                rows, table = np.flatnonzero(length == one), places[one]
                at = np.searchsorted(table[:, 0], n[rows], side="right") - 1
                sequence[rows] = table[at, 1] + n[rows] - table[at, 0]
                offset[rows] = table[at, 2]
            kept = batch.drop_columns(["n"])
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array(sequence), pa.array(offset)],
                [*kept.schema.names, "sequence_id", "offset"],
            )

    return numbered.mapInArrow(place, f"{_fields(pieces)}, sequence_id bigint, offset bigint")


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Tokenise texts and cut them into pieces of at most ``capacity`` tokens.

    ``tokenizer_path`` is a ``tokenizers`` file with a byte-level BPE; it is read here and
    sent along with the code.  Special tokens in a text are ordinary text.

    Returns ``doc_id, piece, start, length, ids``: ``ids`` are little-endian 32-bit
    numbers, ``start`` is the place of the first one in its document.  Each document
    ends with ``end_id``.  Of a document that is too long only the first piece may be
    shorter than ``capacity``.  Null texts count as empty: one piece with ``end_id``.
    """

    with open(tokenizer_path, "rb") as file:
        lines = file.read()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = loaded_ranks(lines, ranks_of_tokenizer).encode
        for whole in batches:
            for low in range(0, len(whole), 256):
                batch = whole.slice(low, 256)
                rows = []
                for doc_id, text in zip(*[column.to_pylist() for column in batch.columns], strict=True):
                    ids = np.append(encode(text or ""), np.array([end_id], dtype="<u4"))
                    first = len(ids) % capacity or capacity
                    starts = [0, *range(first, len(ids), capacity)]
                    for piece, (a, b) in enumerate(itertools.pairwise([*starts, len(ids)])):
                        rows.append((doc_id, piece, a, b - a, ids[a:b].tobytes()))
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _PIECE.types, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, schema=_PIECE)

    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return texts.mapInArrow(cut, "doc_id bigint, piece int, start bigint, length bigint, ids binary")


_PIECE = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("piece", pa.int32()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("ids", pa.binary()),
    ]
)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 1024, keep_ids: bool = True) -> DataFrame:
    """Tokenise ``docs`` and place every piece in a sequence of at most ``capacity`` tokens.

    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``, with
    ``keep_ids`` also the ``ids``.  Joining the ids of a ``sequence_id`` in the order of
    ``offset`` gives the training sequence.  Rows that repeat a ``doc_id`` are packed
    each; rows without ``doc_id`` are packed like all others.
    """
    pieces = token_pieces(docs, tokenizer_path, capacity).withColumn("ids_crc32", F.crc32("ids"))
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * keep_ids]
    return pack_pieces(pieces.select(columns), capacity)


def packed_documents(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """The whole ``documents`` table in sequences of 1024 tokens.

    ``tokenizer_path`` defaults to ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(read_table(spark, folder, "documents"), path, keep_ids=False)
