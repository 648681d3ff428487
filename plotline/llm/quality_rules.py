"""Quality rules whose limits adapt to each language and source.

A fixed limit on, say, the share of symbols fits one kind of text and not the
next.  Here each rule compares a text with the texts of the same language and
source.  Mergeable quantile sketches (KLL) summarise every measure per group, so
one pass with map-side merging is enough however large a group is.  A text fails
a rule when it lies far outside the middle half of its group.

Most texts have no symbols and no repetition at all, so the middle half of these
shares is often a single point, zero, and one stray sign would fail a text.  The margin
above the middle half is therefore at least what a few events make in a text of the
group's median length: wide where texts are too short to tell, close where they are
long.  A single event never fails a text.

Sketches of small groups say little.  Each limit is therefore a blend of the group's own
and that of its whole language.  The weight of the group's own grows smoothly with its
texts, so no text is judged by another standard because its group passed some size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plotline.llm.text_hash import Words, mixed, raw_texts, row_slices, window_hashes, words_of
from plotline.session import stage
from plotline.sources.tables import read_table

WINDOW = 8
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
MEASURED = [*COUNTS, "n_lines"]
#: Measures of a text, each bounded from above: a count, what it is divided by, and
#: how much of it a single event makes (a repeated run counts in both its places).
RULES = {
    "symbol_share": ("n_symbols", "word_chars", 1),
    "dup_line_share": ("n_dup_lines", "n_lines", 1),
    "repeat_share": ("n_repeat_words", "n_words", 2 * WINDOW),
    "word_length": ("word_chars", "n_words", 0),
}
LENGTHS = sorted({whole for _, whole, _ in RULES.values()})


def text_counts(texts: pa.Array) -> list[np.ndarray]:
    """The ``MEASURED`` counts of each text."""
    data, offsets = raw_texts(texts)
    out = np.zeros((6, len(offsets) - 1), dtype=np.int64)
    for low, high in row_slices(offsets):
        words = words_of(data, offsets[low : high + 1], fold_case=False)
        n = high - low
        rows = slice(low, high)
        out[0, rows] = np.diff(words.first)
        inside = np.zeros(len(words.data) + 1, dtype=np.int64)
        # Continuation bytes of UTF-8 are not characters of their own.
        np.cumsum((words.data & 0xC0) != 0x80, out=inside[1:])
        word_no = np.repeat(np.arange(n), np.diff(words.first))
        out[1, rows] = np.bincount(word_no, inside[words.end] - inside[words.start], n)
        signs = np.concatenate([[0], np.cumsum(_SYMBOLS[words.data])])
        out[2, rows] = np.diff(signs[words.text_start])
        out[3, rows], out[5, rows] = _repeated_lines(words, n)
        out[4, rows] = _repeated_windows(words.hash, word_no, n)
    return list(out)


def _repeated_lines(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Lines with a word that equal an earlier line of their text, and all lines with a word."""
    # Lines are told apart by their bytes: all of them, so spaces count too.
    breaks = np.flatnonzero(words.data == 10)
    start = np.unique(np.concatenate([words.text_start[:-1], breaks + 1]))
    start = start[start < len(words.data)]
    text_no = np.searchsorted(words.text_start, start, side="right") - 1
    end = np.searchsorted(breaks, start)
    stop = np.append(breaks, len(words.data))[end]
    stop = np.minimum(stop, words.text_start[text_no + 1])
    filled = np.searchsorted(words.start, stop) > np.searchsorted(words.start, start)
    start, stop, text_no = start[filled], stop[filled], text_no[filled]
    own = words.span_hashes(start, stop) ^ mixed(text_no.astype(np.uint64))
    order = np.argsort(own, kind="stable")
    again = order[1:][own[order[1:]] == own[order[:-1]]]
    return np.bincount(text_no[again], minlength=n), np.bincount(text_no, minlength=n)


def _repeated_windows(hashes: np.ndarray, word_no: np.ndarray, n: int) -> np.ndarray:
    """Words that lie in a run of ``WINDOW`` words found twice or more in their text."""
    windows = window_hashes(hashes, WINDOW)
    first = np.flatnonzero(word_no[: len(windows)] == word_no[WINDOW - 1 :]) if len(windows) else windows
    if not len(first):
        return np.zeros(n, dtype=np.int64)
    own = windows[first] ^ mixed(word_no[first].astype(np.uint64))
    order = np.argsort(own)
    same = own[order[1:]] == own[order[:-1]]
    twice = np.zeros(len(own), dtype=bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    steps = np.zeros(len(hashes) + 1, dtype=np.int64)
    np.add.at(steps, first[twice], 1)
    np.add.at(steps, first[twice] + WINDOW, -1)
    return np.bincount(word_no[np.cumsum(steps[:-1]) > 0], minlength=n)


def count_texts(docs: DataFrame) -> DataFrame:
    """``doc_id, lang, source`` and the ``MEASURED`` counts of every row of ``docs``; null texts count as empty."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [pa.array(c) for c in text_counts(batch.column(3))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *found], ["doc_id", "lang", "source", *MEASURED])

    texts = docs.select(
        F.col("doc_id").cast("bigint"), *[F.col(c).cast("string") for c in ("lang", "source", "text")]
    )
    fields = ", ".join(f"{c} bigint" for c in MEASURED)
    return texts.mapInArrow(count, f"doc_id bigint, lang string, source string, {fields}")


def _limits(sketches: dict[str, Column], reach: float) -> list[Column]:
    """The upper limit of each rule: the middle half's upper end and a margin of ``reach`` steps.

    A step is the width of the middle half, or half an event in a text of median length.
    """
    quantile = lambda name, q: F.kll_sketch_get_quantile_double(sketches[name], F.lit(q))
    out = []
    for name, (_, whole, event) in RULES.items():
        quarter, three = quantile(name, 0.25), quantile(name, 0.75)
        events = reach * event / 2
        few = events / (quantile(whole, 0.5) + events)
        out.append((three + F.greatest(reach * (three - quarter), few)).alias(f"max_{name}"))
    return out


def adaptive_limits(counts: DataFrame, reach: float, blend_texts: int) -> DataFrame:
    """``lang, source`` and the limit ``max_<rule>`` of each rule in ``RULES``."""
    shares = [F.expr(f"double({count} / {whole})").alias(name) for name, (count, whole, _) in RULES.items()]
    lengths = [F.col(name).cast("double").alias(name) for name in LENGTHS]
    sketched = [*RULES, *LENGTHS]
    groups = stage(
        counts.where("n_words > 0")
        .select("lang", "source", *shares, *lengths)
        .groupBy("lang", "source")
        .agg(F.count("*").alias("texts"), *[F.kll_sketch_agg_double(name).alias(name) for name in sketched]),
        "quality-sketches",
    )
    columns = {name: F.col(name) for name in sketched}
    own = groups.select("lang", "source", "texts", *_limits(columns, reach))
    merged = groups.groupBy("lang").agg(*[F.kll_merge_agg_double(name).alias(name) for name in sketched])
    whole = merged.select(
        F.col("lang").alias("of_lang"),
        *[c.alias(f"all_{name}") for c, name in zip(_limits(columns, reach), RULES, strict=True)],
    )
    joined = own.join(whole, F.col("lang").eqNullSafe(F.col("of_lang")))
    weight = F.col("texts") / (F.col("texts") + blend_texts)
    return joined.select(
        "lang",
        "source",
        *[(weight * F.col(f"max_{n}") + (1 - weight) * F.col(f"all_{n}")).alias(f"max_{n}") for n in RULES],
    )


def apply_quality_rules(docs: DataFrame, reach: float = 6.0, blend_texts: int = 200) -> DataFrame:
    """Count and judge every text of ``docs``.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept``.  ``base_failed``: fewer than 20 words, or more than 30 per
    cent of them in repeated runs of eight words.  ``kept``: neither that nor beyond a
    limit of its language and source.  A limit lies ``reach`` times the width of the
    group's middle half above that half, or as far as ``reach / 2`` signs, lines or
    repeats would take a text of median length.  The first of them in a text is not counted.
    A group of ``blend_texts`` texts has limits halfway between its own and its language's.

    Null and empty texts have no words and fail.  Null languages and sources form
    groups of their own.  Rows that repeat a ``doc_id`` are judged each.
    """
    counts = stage(count_texts(docs), "quality-counts")
    limits = adaptive_limits(counts, reach, blend_texts)
    # One row for each language and source; the groups of a text are joined null-safe.
    limits = limits.withColumnsRenamed({"lang": "_lang", "source": "_source"})
    judged = counts.join(
        limits,
        F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")),
        "left",
    )
    failed = F.expr("n_words < 20 or 100 * n_repeat_words > 30 * n_words")
    within = F.lit(True)
    for name, (count, whole, event) in RULES.items():
        within &= F.coalesce(F.expr(f"({count} - {event}) / {whole} <= max_{name}"), F.lit(False))
    return judged.select("doc_id", *COUNTS, failed.alias("base_failed"), (~failed & within).alias("kept"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality rules over every text of the ``documents`` table."""
    return apply_quality_rules(read_table(spark, folder, "documents"))
