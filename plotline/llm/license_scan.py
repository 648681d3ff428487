"""Licence notices in texts, found by word fingerprints and aligned word by word.

The templates are cut into short word windows.  An inverted index from these
fingerprints to the templates tells, for each text, which templates may stand in it
and where.  Complete licences are winnowed: of every two neighbouring windows only the one
with the smaller hash is a fingerprint.  Notices of a few words keep all windows.  The
number of fingerprints tells how many must be left when the least share of the template
is matched.  Places with fewer cannot hold the notice; only the others are aligned with
the words around them.  The alignment allows changed, missing and added words within a band, and
reports how much of the template is matched, and where.  Versions of a licence differ
in a word or two, so a notice also needs the phrases that name its licence and version.

Signs around words are ignored, and so are words of signs only, such as those at the
start of comment lines.  The index is as large as the list of templates, whatever the
size of the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plotline.llm.license_texts import NOTICES, TELLING
from plotline.llm.repeated_passages import minimisers
from plotline.llm.text_hash import Words, raw_texts, row_slices, window_hashes, words_of
from plotline.sources.tables import read_table

#: Words in a fingerprint, and neighbouring windows of which one is kept, by the least words of a template.
#: Shorter templates keep all windows: in winnowed ones too few would be sure to outlast the changes allowed.
KINDS = {0: (2, 1), 15: (3, 1), 1500: (3, 2)}
BAND = 12

_PLACE_BITS = 21

_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", *range(128, 256)]] = True


class Span(NamedTuple):
    """A notice in a text: words ``first_word:end_word`` hold ``matched`` of the template's words."""

    template: str
    first_word: int
    end_word: int
    matched: int
    coverage: float


def bare_words(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words without the signs around them, and their numbers; words of signs only are left out."""
    letters = np.flatnonzero(_LETTER[words.data])
    first = np.searchsorted(letters, words.start)
    stop = np.searchsorted(letters, words.end)
    number = np.flatnonzero(stop > first)
    return words.span_hashes(letters[first[number]], letters[stop[number] - 1] + 1), number


def _hashes(text: str) -> np.ndarray:
    data, offsets = raw_texts(pa.array([text]))
    return bare_words(words_of(data, offsets, fold_case=True))[0]


def align(template: np.ndarray, text: np.ndarray, shift: int, band: int) -> tuple[int, int, int]:
    """Longest common subsequence near the diagonal ``shift``: ``matched, first, end`` in ``text``.

    Word ``i`` of the template may match the words ``i + shift - band`` to
    ``i + shift + band`` of the text.
    """
    width, low = 2 * band + 1, shift - band
    at = np.arange(low, low + len(template) + width - 1)
    inside = (at >= 0) & (at < len(text))
    words = np.zeros(len(at), dtype=np.uint64)
    words[inside] = text[at[inside]]
    # An alignment is one number, by which they are ranked: matched, first, and end counted down.
    one, last = 1 << 2 * _PLACE_BITS, (1 << _PLACE_BITS) - 1
    begun, ended = at << _PLACE_BITS, one + last - at - 1
    best = np.full(width + 1, last)  # by place in the band, never falling; the last one stands twice
    for i, word in enumerate(template):
        row = best[1:].copy()  # leaving out a word of the template shifts the band by one word of the text
        here = np.flatnonzero(words[i : i + width] == word)
        here = here[inside[i + here]]
        if len(here):
            before = best[here]
            longer = np.where(before >= one, before & ~last, begun[i + here]) + ended[i + here]
            row[here] = np.maximum(row[here], longer)
            np.maximum.accumulate(row, out=row)
        best[:-1], best[-1] = row, row[-1]
    # Of equally good alignments the shortest is taken: it begins last and ends first.
    found = int(best[-1])
    return found >> 2 * _PLACE_BITS, found >> _PLACE_BITS & last, last - (found & last)


class Fingerprints:
    """Windows of ``size`` words, one kept of every ``gap``, and the templates and places where they stand."""

    def __init__(self, size: int, gap: int, templates: Mapping[int, np.ndarray]) -> None:
        self.size = size
        windows = {number: window_hashes(words, size) for number, words in templates.items()}
        places = {number: minimisers(found, gap) for number, found in windows.items()}
        self.kept = {number: len(found) for number, found in places.items()}
        hashes = np.concatenate([np.zeros(0, np.uint64), *(windows[n][found] for n, found in places.items())])
        order = np.argsort(hashes, kind="stable")
        self.template = np.repeat(np.array(list(places), np.int64), list(self.kept.values()))[order]
        self.place = np.concatenate([np.zeros(0, np.int64), *places.values()])[order]
        self.known, self.first = np.unique(hashes[order], return_index=True)
        self.stop = np.append(self.first[1:], len(hashes))
        # Most windows of a text are in no template; their upper bits tell so at once.
        self.maybe = np.zeros(1 << 20, dtype=bool)
        self.maybe[self.known >> np.uint64(44)] = True

    def hits(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``at, template, place`` of every window of ``hashes`` that stands in a template."""
        windows = window_hashes(hashes, self.size)
        at = np.flatnonzero(self.maybe[windows >> np.uint64(44)])
        entry = np.searchsorted(self.known, windows[at])
        found = np.append(self.known, np.uint64(0))[entry] == windows[at]
        at, entry = at[found], entry[found]
        n = self.stop[entry] - self.first[entry]
        row = np.repeat(self.first[entry] - np.cumsum(n) + n, n) + np.arange(n.sum())
        return np.repeat(at, n), self.template[row], self.place[row]


class TemplateIndex:
    """Fingerprints of templates, and the search for them in the words of texts."""

    def __init__(
        self, templates: Mapping[str, str], min_coverage: float, telling: Mapping[str, Sequence[str]]
    ) -> None:
        self.names = list(templates)
        self.words = [_hashes(text) for text in templates.values()]
        self.least = [max(1, math.ceil(min_coverage * len(words) - 1e-9)) for words in self.words]
        self.telling = [[_hashes(phrase) for phrase in telling.get(name, ())] for name in self.names]
        # Long texts drift further: each added or missing word shifts all that follow.
        self.band = [BAND + len(words) // 50 for words in self.words]
        starts = sorted(KINDS)
        kind = np.searchsorted(starts, [len(words) for words in self.words], side="right") - 1
        self.prints = [
            Fingerprints(*KINDS[start], {i: words for i, words in enumerate(self.words) if kind[i] == number})
            for number, start in enumerate(starts)
        ]
        # A missing word breaks as many windows as it has words, an added one breaks one fewer.
        self.needed = np.ones(len(self.words), dtype=np.int64)
        for prints in self.prints:
            for i, kept in prints.kept.items():
                broken = prints.size * (len(self.words[i]) - self.least[i]) + (prints.size - 1) * self.band[i]
                self.needed[i] = max(1, kept - broken)

    def find(self, hashes: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, list[Span]]]:
        """The notices of each text that has any; text ``i`` has the words ``first[i]:first[i + 1]``."""
        likely: dict[int, list[tuple[int, int, int]]] = {}
        for prints in self.prints:
            at, template, place = prints.hits(hashes)
            owner = np.searchsorted(first, at, side="right") - 1
            inside = at + prints.size <= first[owner + 1]
            at, template, place, owner = at[inside], template[inside], place[inside], owner[inside]
            shift = at - first[owner] - place
            order = np.lexsort((shift, template, owner))
            owner, template, shift, place = owner[order], template[order], shift[order], place[order]
            starts = np.flatnonzero(np.diff(owner, prepend=-1) | np.diff(template, prepend=-1))
            stops = np.append(starts[1:], len(owner))
            for a in np.flatnonzero(stops - starts >= self.needed[template[starts]]).tolist():
                i, number = int(owner[starts[a]]), int(template[starts[a]])
                shared = self._likely(number, shift[starts[a] : stops[a]], place[starts[a] : stops[a]])
                likely.setdefault(i, []).extend(shared)
        for i, places in sorted(likely.items()):
            # Of notices that overlap, the one with most matched words stays.
            kept: list[Span] = []
            found = self._aligned(hashes[first[i] : first[i + 1]], sorted(places, reverse=True))
            for span in sorted(found, key=lambda s: (-s.matched, -s.coverage, s.first_word, s.template)):
                if all(span.end_word <= k.first_word or span.first_word >= k.end_word for k in kept):
                    kept.append(span)
            yield i, sorted(kept, key=lambda s: s.first_word)

    def _likely(self, number: int, shifts: np.ndarray, places: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """``fingerprints, number, shift`` where a text, of sorted ``shifts``, shares enough with a template."""
        band, done = self.band[number], None
        lows = np.flatnonzero(np.diff(shifts, prepend=shifts[0] - 1))
        highs = np.searchsorted(shifts, shifts[lows] + band + band // 2, side="right")
        for i in np.flatnonzero(highs - lows >= self.needed[number]).tolist():
            shift = int(shifts[lows[i]])
            if done is None or shift > done:
                # A common phrase stands in a text many times, but is one fingerprint of the template.
                shared = np.count_nonzero(np.bincount(places[lows[i] : highs[i]]))
                if shared >= self.needed[number]:
                    done = shift + band
                    yield shared, number, shift

    def _aligned(self, text: np.ndarray, likely: Sequence[tuple[int, int, int]]) -> list[Span]:
        """Notices at the ``likely`` places of a text; a smaller one within the words of another is part of it."""
        spans: list[Span] = []
        for _, number, shift in likely:
            template, band = self.words[number], self.band[number]
            low = max(0, shift - band)
            part = text[low : max(low, shift + len(template) + 2 * band)]
            most = min(len(template), len(part))
            if most < self.least[number] or any(
                s.first_word <= low and low + len(part) <= s.end_word and most < s.matched + (s.template == self.names[number])
                for s in spans
            ):
                continue
            matched, first, end = align(template, part, shift - low + band // 2, band)
            if matched >= self.least[number] and all(
                (window_hashes(part[first:end], len(phrase)) == window_hashes(phrase, len(phrase))).any()
                for phrase in self.telling[number]
            ):
                spans.append(Span(self.names[number], low + first, low + end, matched, matched / len(template)))
        within = lambda s, k: k.first_word <= s.first_word and s.end_word <= k.end_word and s.matched < k.matched
        return [s for s in spans if not any(within(s, k) for k in spans)]


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, str] = NOTICES,
    min_coverage: float = 0.8,
    telling: Mapping[str, Sequence[str]] = TELLING,
) -> DataFrame:
    """Licence notices in every text of ``docs``.

    Returns one row per notice: ``doc_id, template, first_word, end_word, matched,
    coverage``.  Words are runs of non-space characters with A-Z lower-cased, counted
    from 0; ``end_word`` is exclusive.  ``coverage`` is the share of the template's words
    found in order, ``min_coverage`` at least; signs around words do not count.  A notice
    also holds every phrase that ``telling`` lists for its template.

    Null, empty and clean texts give no row.  Rows that repeat a ``doc_id`` are scanned
    each; rows without one are reported with a null id.
    """
    index = TemplateIndex(templates, min_coverage, telling)
    names = ["doc_id", "template", "first_word", "end_word", "matched", "coverage"]
    schema = pa.schema(
        list(zip(names, [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.float64()], strict=True))
    )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = raw_texts(batch.column(1))
            rows = []
            for low, high in row_slices(offsets):
                words = words_of(data, offsets[low : high + 1], fold_case=True)
                hashes, number = bare_words(words)
                first = np.searchsorted(number, words.first)
                for i, spans in index.find(hashes, first):
                    doc_id, own = batch.column(0)[low + i].as_py(), number[first[i] : first[i + 1]] - words.first[i]
                    for span in spans:
                        start, end = int(own[span.first_word]), int(own[span.end_word - 1]) + 1
                        rows.append((doc_id, span.template, start, end, span.matched, span.coverage))
            columns = list(zip(*rows, strict=True)) or [[]] * len(names)
            arrays = [pa.array(c, t) for c, t in zip(columns, schema.types, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, schema=schema)

    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return texts.mapInArrow(
        scan, "doc_id bigint, template string, first_word bigint, end_word bigint, matched bigint, coverage double"
    )


def licenses_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every text of the ``documents`` table."""
    return scan_licenses(read_table(spark, folder, "documents"))
