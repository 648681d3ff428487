"""Periodic runs: stretches of words that repeat with a fixed period at least four times.

Boilerplate loops, broken generators and copied menus repeat the same few words over
and over.  The search finds every such run of a text, whatever its period, with work
that grows as ``n log n``:

* *Synchronising positions.*  At each scale ``s = 1, 2, 4, ...`` a position is chosen when
  the hash of the ``s`` words at it, or at ``s`` words further, is the least of all between.
  Whether it is chosen depends only on the ``2 s`` words that follow, its context, so
  equal contexts are chosen alike, and every stretch of ``s`` words has a chosen position.
* *Proposed periods.*  In a run of period ``q`` with ``s <= q < 2 s`` a chosen position and
  the next one with an equal context are exactly ``q`` words apart.  Each such pair is
  extended to both sides as far as the period holds.
* *Highly periodic regions.*  Where a run of a period of ``s / 4`` or less is already known,
  all positions would be chosen.  Their hashes are left out at larger scales; the known
  run supplies the small period.

All texts of a slice are searched together, with a unique word between them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plotline.llm.text_hash import mixed, raw_texts, row_slices, words_of

LEAST_WORDS = 6
REPEATS = 4
_NEVER = np.uint64(2**64 - 1)


def _least_ahead(values: np.ndarray, size: int) -> np.ndarray:
    """Least of each ``size`` consecutive values, from running minima of blocks of that size."""
    n = len(values)
    blocks = np.full(-(-n // size) * size, _NEVER)
    blocks[:n] = values
    blocks = blocks.reshape(-1, size)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: n - size + 1], ahead[size - 1 : n])


def _spans(levels: list[np.ndarray], at: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the longest stretch around each position that keeps its period."""
    back, ahead = at.copy(), at + period
    for k in range(len(levels) - 1, -1, -1):
        level, step = levels[k], 1 << k
        fits = np.flatnonzero(ahead + step <= len(levels[0]))
        fits = fits[level[ahead[fits]] == level[(ahead - period)[fits]]]
        ahead[fits] += step
        fits = np.flatnonzero(back >= step)
        fits = fits[level[back[fits] - step] == level[(back + period)[fits] - step]]
        back[fits] -= step
    return back, ahead


def runs_of(words: np.ndarray, longest: int) -> np.ndarray:
    """Rows ``start, end, period`` of all runs in a sequence of word hashes, by start, then period.

    ``longest`` is the length of the longest text in it; no run may be longer.
    """
    levels = [words]
    while 2 << (len(levels) - 1) <= longest:
        step, last = 1 << (len(levels) - 1), levels[-1]
        levels.append(mixed(last[:-step] * np.uint64(0xD6E8FEB86659FD93) + last[step:] + np.uint64(step)))
    runs = np.zeros((0, 3), dtype=np.int64)
    for k in range(len(levels) - 1):
        size = 1 << k
        if REPEATS * size > longest:
            break
        ids = levels[k].copy()
        known = runs[(runs[:, 2] * REPEATS <= size) & (runs[:, 1] - runs[:, 0] >= size)]
        if len(known):
            inside = np.zeros(len(words) + 1, dtype=np.int64)
            np.add.at(inside, known[:, 0], 1)
            np.add.at(inside, known[:, 1] - size + 1, -1)
            ids[np.cumsum(inside)[: len(ids)] > 0] = _NEVER
        least = _least_ahead(ids, size + 1)
        chosen = (least != _NEVER) & ((least == ids[: len(least)]) | (least == ids[size:]))
        at = np.flatnonzero(chosen[: len(levels[k + 1])])
        context = levels[k + 1][at]
        order = np.argsort(context, kind="stable")
        first, second = at[order[:-1]], at[order[1:]]
        period = second - first
        near = (context[order[1:]] == context[order[:-1]]) & (period >= size) & (period < 2 * size)
        first, period = first[near], period[near]
        start, end = _spans(levels, first, period)
        found = np.stack([start, end, period], axis=1)[end - start >= REPEATS * period]
        runs = np.unique(np.concatenate([runs, found]), axis=0)
    # By period last, so the first of equal stretches has the smallest.
    fresh = np.ones(len(runs), dtype=bool)
    fresh[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    return runs[fresh & (runs[:, 1] - runs[:, 0] >= LEAST_WORDS)]


def _with_gaps(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with a unique word before each text, and where each text then begins."""
    texts = len(first) - 1
    gaps = mixed(np.arange(1, texts + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return np.insert(hashes, first[:-1], gaps), first + np.arange(1, texts + 2)


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Find all periodic runs of each text and keep each run's first period only.

    A run is a stretch of words that repeats with a smallest period of ``q`` words, has at
    least ``max(6, 4 * q)`` words, and cannot be made longer.  Words are runs of non-space characters.

    Returns one row per row of ``docs``: ``doc_id, n_words``, ``runs`` as an array of
    ``start, length, period`` in words, by start, then period, and ``collapsed``, the
    words that stay, joined by one space.  A word goes if any run holds it after that
    run's first ``q`` words.  Null, empty and blank texts have no words, no runs and an
    empty ``collapsed``.  Repeated rows and rows without ``doc_id`` are treated alike;
    columns other than ``doc_id`` and ``text`` are ignored.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = raw_texts(batch.column(1))
            for low, high in row_slices(offsets):
                words = words_of(data, offsets[low : high + 1], fold_case=False)
                sequence, begin = _with_gaps(words.hash, words.first)
                counts = np.diff(words.first)
                found = runs_of(sequence, int(counts.max()))
                text_of = np.searchsorted(begin, found[:, 0], side="right") - 1
                gone = np.zeros(len(sequence) + 1, dtype=np.int64)
                np.add.at(gone, found[:, 0] + found[:, 2], 1)
                np.add.at(gone, found[:, 1], -1)
                stays = np.cumsum(gone) == 0
                kept = []
                for row in range(high - low):
                    text = words.data[words.text_start[row] : words.text_start[row + 1]].tobytes().split()
                    stay = stays[begin[row] : begin[row] + counts[row]]
                    if not stay.all():
                        text = [text[i] for i in np.flatnonzero(stay)]
                    kept.append(b" ".join(text))
                parts = [found[:, 0] - begin[text_of], found[:, 1] - found[:, 0], found[:, 2]]
                ends = np.searchsorted(text_of, np.arange(high - low + 1))
                runs = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in parts], ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(low, high - low),
                        pa.array(counts, pa.int64()),
                        pa.ListArray.from_arrays(pa.array(ends, pa.int32()), runs),
                        pa.array(kept, pa.binary()).cast(pa.string()),
                    ],
                    ["doc_id", "n_words", "runs", "collapsed"],
                )

    schema = (
        "doc_id bigint, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
    )
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(collapse, schema)


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: how many runs it has, its most repetitive one, and fingerprints of the results.

    Columns: ``doc_id, n_runs``; ``start, length, period, exponent_milli`` of the run with the
    greatest length per period (ties: smallest start, then period), null without runs;
    ``runs_sha256`` of all runs as lines ``start,length,period``; ``collapsed_sha256``.
    """
    best = F.expr(
        "aggregate(runs, get(runs, 0), (a, b) -> if(b.length * a.period > a.length * b.period, b, a))"
    )
    lines = F.expr("array_join(transform(runs, r -> concat_ws(',', r.start, r.length, r.period) || '\\n'), '')")
    found = collapse_runs(docs).withColumn("best", F.when(F.size("runs") > 0, best))
    return found.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
