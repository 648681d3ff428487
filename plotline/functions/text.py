"""Tokenizer expressions for synopsis text.

A bag of words is the synopsis lower-cased by Unicode rules and split at every
space, tab, line feed, vertical tab, form feed and carriage return.  A piece is
kept, in order and with repeats, when it is longer than three characters and
made only of letters (Unicode general category L) at or below U+FFFF.  Nothing
is stripped: a piece holding punctuation, a digit, a no-break space or a line
separator is dropped whole.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six characters that split a synopsis into pieces.
SPLIT_PATTERN = "[ \\t\\n\\x0B\\f\\r]"

# A whole piece of letters from the Basic Multilingual Plane (Java regex).
LETTER_WORD = "\\A[\\p{L}&&[\\x{0}-\\x{FFFF}]]+\\z"

MIN_TOKEN_LENGTH = 4


def is_word(token: Column) -> Column:
    """True for a piece longer than three characters made only of BMP letters."""
    return (F.length(token) >= MIN_TOKEN_LENGTH) & token.rlike(LETTER_WORD)


def tokenize(text: Column) -> Column:
    """The bag of words of a text column, as ``array<string>`` (empty for empty text)."""
    pieces = F.split(F.lower(text), SPLIT_PATTERN)
    return F.filter(pieces, is_word)


def first_word(name: Column) -> Column:
    """A name's text before its first space (all of it when it has none)."""
    return F.substring_index(name, " ", 1)


def release_year(release_date: Column) -> Column:
    """The year of a ``YYYY...`` date text when its first four characters are ASCII digits."""
    head = F.substring(release_date, 1, 4)
    return F.when(head.rlike("^[0-9]{4}$"), head.cast("int"))
