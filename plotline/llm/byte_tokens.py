"""Byte-level BPE encoding and decoding with a local rank file.

The rank file and the split pattern define the encoding; ``tiktoken`` applies
them.  Long texts are cut first, so that no call holds a worker for long or builds
one huge list of ids.  A cut is safe before a single space between two visible
characters: the split pattern starts a new match there in any case, and no token
reaches over a match.  A long run of white space is one match of the pattern, but for the
last character where a word follows; it is encoded as such without the pattern.

Ids are stored as little-endian 32-bit numbers.  Decoding joins the bytes of the
tokens, which gives back the text's own bytes.
"""

from __future__ import annotations

import base64
import functools
import json
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plotline.sources.tables import read_table

#: Splits a text into the pieces that are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PART_CHARS = 100_000
_SAFE_CUT = re.compile(r"(?<=\S)(?= \S)")
# White space as the split pattern knows it.  A run of a million overflows the pattern's stack.
_LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")


def ranks_of_lines(lines: bytes) -> dict[bytes, int]:
    """The ranks of a ``.tiktoken`` file: each line holds a token in base 64 and its id."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}


def ranks_of_tokenizer(lines: bytes) -> dict[bytes, int]:
    """The ranks in a ``tokenizers`` JSON file with a byte-level BPE whose ids follow its merges.

    Such a file writes visible Latin-1 characters for their own bytes, and the characters
    from U+0100 on for the other bytes in order.  Special tokens have no rank.
    """
    spec = json.loads(lines)
    split, model = spec["pre_tokenizer"] or {}, spec["model"]
    if split.get("type") != "ByteLevel" or split["add_prefix_space"] or spec["normalizer"] or model["type"] != "BPE":
        raise ValueError("not a plain byte-level BPE tokenizer")
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(b): b for b in visible}
    byte_of |= {chr(0x100 + i): b for i, b in enumerate(sorted({*range(256)} - {*visible}))}
    special = {token["content"] for token in spec["added_tokens"]}
    return {bytes(map(byte_of.__getitem__, t)): i for t, i in model["vocab"].items() if t not in special}


class Ranks:
    """An encoding made of ranks; ``encode`` takes whole texts."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.encoding = tiktoken.Encoding(
            "local-ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self.unsplit = tiktoken.Encoding("unsplit", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str, part_chars: int = PART_CHARS) -> np.ndarray:
        parts, start = [], 0
        for space in _LONG_SPACE.finditer(text) if len(text) >= 1000 else ():
            end = space.end() - (space.end() < len(text))
            parts += map(self.encoding.encode_ordinary, safe_parts(text[start : space.start()], part_chars))
            parts.append(self.unsplit.encode_ordinary(text[space.start() : end]))
            start = end
        parts += map(self.encoding.encode_ordinary, safe_parts(text[start:], part_chars))
        return np.concatenate([np.array(part, dtype="<u4") for part in parts])

    def decode(self, ids: np.ndarray) -> bytes:
        return self.encoding.decode_bytes(ids.tolist())


def safe_parts(text: str, part_chars: int) -> Iterator[str]:
    """Cut ``text`` at the first safe place after every ``part_chars`` characters."""
    start = 0
    while len(text) - start > part_chars:
        cut = _SAFE_CUT.search(text, start + part_chars)
        if not cut:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


@functools.lru_cache(maxsize=4)
def loaded_ranks(lines: bytes, read: Callable[[bytes], dict[bytes, int]]) -> Ranks:
    """The encoding that a file's content gives; each worker process builds it once."""
    return Ranks(read(lines))


def _with_ranks(lines: bytes, apply: Callable[[Ranks, pa.Array], pa.Array]) -> Callable[[pa.Array], pa.Array]:
    def run(values: pa.Array) -> pa.Array:
        return apply(loaded_ranks(lines, ranks_of_lines), values)

    return run


def encode_text(text: Column, rank_lines: bytes) -> Column:
    """Token ids of each text as little-endian 32-bit numbers; null counts as empty."""

    def apply(ranks: Ranks, texts: pa.Array) -> pa.Array:
        return pa.array([ranks.encode(t or "").tobytes() for t in texts.to_pylist()], pa.binary())

    return F.arrow_udf(_with_ranks(rank_lines, apply), T.BinaryType())(text.cast("string"))


def decode_ids(ids: Column, rank_lines: bytes) -> Column:
    """The bytes that token ids stand for; null stays null."""

    def apply(ranks: Ranks, values: pa.Array) -> pa.Array:
        decoded = [v if v is None else ranks.decode(np.frombuffer(v, "<u4")) for v in values.to_pylist()]
        return pa.array(decoded, pa.binary())

    return F.arrow_udf(_with_ranks(rank_lines, apply), T.BinaryType())(ids)


def tokenised_documents(spark: SparkSession, folder: str, rank_file: str | None = None) -> DataFrame:
    """Encode every text of ``documents``, decode the ids again, and return digests of both.

    ``rank_file`` defaults to ``byte_bpe_multi_50k.tiktoken`` in the folder TOKENIZER_DIR.
    The file is read where this is called and sent along with the code (under 1 MB).
    """
    path = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        lines = file.read()
    docs = read_table(spark, folder, "documents")
    encoded = docs.select("doc_id", encode_text(F.col("text"), lines).alias("ids"))
    decoded = encoded.withColumn("decoded", decode_ids(F.col("ids"), lines))
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
