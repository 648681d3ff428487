"""Personal data in texts, plain or disguised, with exact positions in the source.

Plain e-mail addresses, IP addresses, card and phone numbers are found by their
patterns.  Disguised ones are found by the same patterns in a normalised copy of
the text.  A chain of small transducers makes that copy: look-alike characters
become ASCII, invisible ones vanish, "at" and "dot" become ``@`` and ``.``, and
spelled digits become digits.  Each transducer keeps, for every character it
writes, the span of source characters it came from, so whatever is found is
reported and masked where it stands in the original text.

"at" and "dot" without brackets are rewritten where the words that they join end in
the code of a country or a common generic ending; all of an address together.

Every scan is linear in the length of the text.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from itertools import repeat
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plotline.sources.tables import read_table

KINDS = ["email", "ip", "card", "phone"]
SPAN = T.StructType(
    [
        T.StructField("start", T.IntegerType()),
        T.StructField("kind_no", T.IntegerType()),
        T.StructField("end", T.IntegerType()),
        T.StructField("disguised", T.BooleanType()),
    ]
)

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGIT = re.compile(r"[0-9]")
# No address starts inside a run of digits: what follows the run is the same from any of them.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def _passes_luhn(digits: str) -> bool:
    total = 0
    for i, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + i % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def _is_ip(match: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match.split("."))


def _is_card(match: str) -> bool:
    digits = _NOT_DIGIT.sub("", match) if len(match) < 40 else ""
    return 14 <= len(digits) <= 19 and _passes_luhn(digits)


def _is_phone(match: str) -> bool:
    return 10 <= len(_NOT_DIGIT.sub("", match)) <= 15


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """``start, kind number, end`` of personal data that is written plainly, in order."""
    found = [(start, 0, end) for start, end in _emails(text)] if "@" in text else []
    if _DIGIT.search(text):
        for kind, (pattern, fits) in enumerate(((_IP, _is_ip), (_CARD, _is_card), (_PHONE, _is_phone)), 1):
            found += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if fits(m[0])]
    return sorted(found)


class Traced(NamedTuple):
    """A rewritten text; character ``i`` came from the source characters ``start[i]:end[i]``."""

    text: str
    start: list[int] | range
    end: list[int] | range


def replaced(traced: Traced, edits: Iterable[tuple[int, int, str]]) -> Traced:
    """Put new text in place of each ``low, high``, in order; it stands for all characters that it replaces."""
    parts, start, end, done = [], [], [], 0
    for low, high, new in edits:
        parts += [traced.text[done:low], new]
        start += [*traced.start[done:low], *[traced.start[low]] * len(new)]
        end += [*traced.end[done:low], *[traced.end[high - 1]] * len(new)]
        done = high
    if not parts:
        return traced
    return Traced(
        "".join([*parts, traced.text[done:]]), [*start, *traced.start[done:]], [*end, *traced.end[done:]]
    )


def rewrite(traced: Traced, pattern: re.Pattern[str], write: Callable[[re.Match[str]], str]) -> Traced:
    """Replace each match of ``pattern``; what is written stands for all characters of the match."""
    return replaced(traced, ((*match.span(), write(match)) for match in pattern.finditer(traced.text)))


# Letters of other scripts that look like the ASCII letter below them.
_LOOK_ALIKES = dict(
    zip(
        "АВЕКМНОРСТХаеосрхуіјѕԁɡΑΒΕΖΗΙΚΜΝΟΡΤΥΧοһӏкԛԝҮЅІЈУανικρυγıɑօսհ",
        "ABEKMHOPCTXaeocpxyijsdgABEZHIKMNOPTYXohlkqwYSIJYavikpuyiaouh",
        strict=True,
    )
)
_INVISIBLE = "­​‌‍⁠﻿"
_SIGNS = {"﹫": "@", "＠": "@", "。": ".", "．": ".", "․": ".", "‐": "-", "‑": "-", "–": "-", "−": "-", " ": " "}
# Digits of other scripts, raised, lowered and circled ones, and mathematical ones.
_OTHER_DIGITS = "\u0660-\u0669\u06f0-\u06f9\u0966-\u096f²³¹\u2070-\u2079\u2080-\u2089①-⑨\U0001d7ce-\U0001d7ff"
_STRANGE = re.compile(f"[{''.join(_LOOK_ALIKES)}{_INVISIBLE}{''.join(_SIGNS)}！-～{_OTHER_DIGITS}]")


def _plain_character(match: re.Match[str]) -> str:
    char = match[0]
    if char in _INVISIBLE:
        return ""
    known = _LOOK_ALIKES.get(char) or _SIGNS.get(char)
    if known:
        return known
    digit = unicodedata.digit(char, None)
    return str(digit) if digit is not None else unicodedata.normalize("NFKC", char)


_OPEN, _CLOSE = r"\s*[\[({<]\s*", r"\s*[\])}>]\s*"
_GAP = r"\s{1,3}"
_NAME = r"[a-z0-9._%+@-]"
_JOINT = rf"(?:{_OPEN}(?:at|@|dot){_CLOSE}|{_GAP}(?:at|dot){_GAP})(?={_NAME})"
# Names joined by "at" and "dot".  A chain is taken whole and never given back, so the scan is linear.
_CHAIN = re.compile(rf"(?<!{_NAME}){_NAME}++(?:{_JOINT}{_NAME}++)++", re.IGNORECASE)
_JOINTS = re.compile(_JOINT, re.IGNORECASE)
# A bare "at" or "dot" is a word like any other unless the names around it end like an address:
# in the code of a country, or in a common generic ending.
_ENDINGS = frozenset(
    "ac ad ae af ag ai al am ao aq ar as at au aw ax az ba bb bd be bf bg bh bi bj bm bn bo br bs bt bw by bz ca cc cd "
    "cf cg ch ci ck cl cm cn co cr cu cv cw cx cy cz de dj dk dm do dz ec ee eg er es et eu fi fj fk fm fo fr ga gd ge "
    "gf gg gh gi gl gm gn gp gq gr gs gt gu gw gy hk hm hn hr ht hu id ie il im in io iq ir is it je jm jo jp ke kg kh "
    "ki km kn kp kr kw ky kz la lb lc li lk lr ls lt lu lv ly ma mc md me mg mh mk ml mm mn mo mp mq mr ms mt mu mv mw "
    "mx my mz na nc ne nf ng ni nl no np nr nu nz om pa pe pf pg ph pk pl pm pn pr ps pt pw py qa re ro rs ru rw sa sb "
    "sc sd se sg sh si sk sl sm sn so sr ss st su sv sx sy sz tc td tf tg th tj tk tl tm tn to tr tt tv tw tz ua ug uk "
    "us uy uz va vc ve vg vi vn vu wf ws ye yt za zm zw "
    "com org net edu gov mil int info biz name pro mobi jobs travel museum aero coop asia cat tel app dev xyz online "
    "site website shop store tech cloud blog email news agency academy page".split()
)
_NUMBERS = re.compile(r"[0-9.]+")
# "Look at the dot in the middle" names no host.
_NO_HOST = frozenset("a an the this that these those each every any some one my your his her its our their".split())


def _spelled_joints(match: re.Match[str]) -> list[tuple[int, int, str]]:
    """``low, high, sign`` for each "at" and "dot" of a chain that belongs to an address or stands in brackets."""
    chain, low = match[0], match.start()
    joints = list(_JOINTS.finditer(chain))
    edges = [0, *(edge for joint in joints for edge in joint.span()), len(chain)]
    names = [chain[a:b].lower() for a, b in zip(edges[::2], edges[1::2], strict=True)]
    signs = ["." if "dot" in joint[0].lower() else "@" for joint in joints]
    bare = [joint[0].strip().isalpha() for joint in joints]
    written = [not b for b in bare]
    done = 0  # joints before this one belong to an earlier address
    for i in range(len(names)):
        # The host begins after an "at", or in a name that holds the sign itself.
        spelled = i > done and signs[i - 1] == "@"
        if i < done or not (spelled or "@" in names[i]):
            continue
        last, at = None, i
        while at < len(joints) and signs[at] == ".":
            at += 1
            if not bare[at - 1] or names[at].partition(".")[0] in _ENDINGS:
                last = at
        if last is None or (spelled and bare[i - 1] and bare[i] and names[i] in _NO_HOST):
            continue
        first = i - 1 if spelled else i
        while first > done and signs[first - 1] == ".":
            first -= 1
        written[first:last] = [True] * (last - first)
        done = last
    # Four numbers joined by dots, some or all of them spelled, are an IP address.
    i = 0
    while i < len(joints):
        end = i
        while end < len(joints) and signs[end] == "." and _NUMBERS.fullmatch(names[end]) and _NUMBERS.fullmatch(names[end + 1]):
            end += 1
        if len(".".join(names[i : end + 1]).strip(".").split(".")) == 4:
            written[i:end] = [True] * (end - i)
        i = max(end, i + 1)
    return [
        (low + joint.start(), low + joint.end(), sign)
        for joint, sign, use in zip(joints, signs, written, strict=True)
        if use
    ]


_AT_IN_BRACKETS = re.compile(r"[\[({<]\s*(?:at|@)\s*[\])}>]")

# The digits zero to nine in English, German, French and Spanish.
_DIGIT_WORDS = {
    word: str(value)
    for words in (
        "zero one two three four five six seven eight nine",
        "null eins zwei drei vier fünf sechs sieben acht neun",
        "zéro un deux trois quatre cinq six sept huit neuf",
        "cero uno dos tres cuatro cinco seis siete ocho nueve",
    )
    for value, word in enumerate(words.split())
}
_ANY_DIGIT = "|".join(_DIGIT_WORDS)
_SPELLED = re.compile(
    rf"(?:\bplus\s{{1,3}})?\b(?:{_ANY_DIGIT})\b(?:[\s,-]{{1,3}}(?:{_ANY_DIGIT})\b){{2,}}", re.IGNORECASE
)
_WORD = re.compile(r"\w+")
_IS_DIGIT_WORD = dict.fromkeys(_DIGIT_WORDS, "1")


def _digits(match: re.Match[str]) -> str:
    words = _WORD.findall(match[0].lower())
    return "".join("+" if word == "plus" else _DIGIT_WORDS[word] for word in words)


def normalised(text: str) -> Traced:
    """The text without disguises, with the source span of each character."""
    traced = Traced(text, range(len(text)), range(1, len(text) + 1))
    if not text.isascii():
        traced = rewrite(traced, _STRANGE, _plain_character)
    lower = traced.text.lower()
    if "dot" in lower or _AT_IN_BRACKETS.search(lower):
        traced = replaced(traced, (edit for chain in _CHAIN.finditer(traced.text) for edit in _spelled_joints(chain)))
    # Looking words up is much faster than searching for them; three in a row are rare.
    if "111" in "".join(map(_IS_DIGIT_WORD.get, lower.replace(",", " ").replace("-", " ").split(), repeat("0"))):
        traced = rewrite(traced, _SPELLED, _digits)
    return traced


def private_spans(text: str) -> list[tuple[int, int, int, bool]]:
    """All personal data of a text: ``start, kind number, end, disguised`` in order.

    Disguised data within plain data is left out, for it is reported already.  Where plain
    data is only a part of it, both are reported.
    """
    plain = plain_spans(text)
    traced = normalised(text)
    found = [(*span, False) for span in plain]
    if traced.text is not text:
        at, reach = 0, 0
        for low, kind, high in plain_spans(traced.text):
            start, end = traced.start[low], traced.end[high - 1]
            while at < len(plain) and plain[at][0] <= start:
                reach = max(reach, plain[at][2])
                at += 1
            if reach < end:
                found.append((start, kind, end, True))
    return sorted(found)


def _find(texts: pa.Array) -> pa.Array:
    spans = [[dict(zip(SPAN.names, s, strict=True)) for s in private_spans(t or "")] for t in texts.to_pylist()]
    kind = pa.struct([("start", pa.int32()), ("kind_no", pa.int32()), ("end", pa.int32()), ("disguised", pa.bool_())])
    return pa.array(spans, pa.list_(kind))


def _mask(texts: pa.Array) -> pa.Array:
    masked = []
    for text in texts.to_pylist():
        if text is not None:
            parts, done = [], 0
            for start, kind, end, _ in private_spans(text):
                if start >= done:
                    parts += [text[done:start], f"[{KINDS[kind].upper()}]"]
                done = max(done, end)
            text = "".join([*parts, text[done:]]) if parts else text
        masked.append(text)
    return pa.array(masked, pa.string())


def find_private_data(text: Column) -> Column:
    """An array of spans ``start, kind_no, end, disguised`` for each text, in order.

    Positions count code points; ``end`` is exclusive; ``kind_no`` is a place in
    ``KINDS``.  Null and empty texts have no spans.
    """
    return F.arrow_udf(_find, T.ArrayType(SPAN))(text.cast("string"))


def mask_private_data(text: Column) -> Column:
    """The text with each span replaced by its kind, such as ``[EMAIL]``; null stays null.

    Of overlapping spans the first gives the label, and all of them are covered.
    """
    return F.arrow_udf(_mask, T.StringType())(text.cast("string"))


def _listed(spans: Column) -> Column:
    kind = lambda s: F.element_at(F.array(*map(F.lit, KINDS)), s["kind_no"] + 1)
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kind(s), s["start"], s["end"])), ",")


def private_data_report(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, counts of plain data by kind, ``base_sha256`` and ``spans``.

    ``spans`` lists everything found as ``kind:start:end``; ``base_sha256`` is the
    SHA-256 of the same list of plain data only.
    """
    found = docs.select("doc_id", find_private_data(F.col("text")).alias("found"))
    plain = F.filter("found", lambda s: ~s["disguised"])
    # A second parameter of the function would be the place in the array.
    of_kind = lambda i: F.filter(plain, lambda s: s["kind_no"] == i)
    counts = {f"n_{kind}": F.size(of_kind(i)).cast("bigint") for i, kind in enumerate(KINDS)}
    report = found.withColumns(counts | {"base_sha256": F.sha2(_listed(plain), 256), "spans": _listed(F.col("found"))})
    return report.drop("found")


def private_data_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every text of the ``documents`` table."""
    return private_data_report(read_table(spark, folder, "documents"))
