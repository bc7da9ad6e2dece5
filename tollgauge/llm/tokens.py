"""Byte-level BPE tokens of whole texts, and the bytes they stand for.

The tiktoken library does the encoding from a local rank file.  Its pattern
cuts a text into matches that are encoded one by one, so a long text may be
encoded in pieces wherever a match must begin: before white space that follows
something else.  Very long runs of white space are encoded as the one match
that they are, since the pattern's look-ahead would exhaust its stack there.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WHOLE = r"(?s:.+)"  # takes all of a piece as one match
PIECE = 1 << 16  # characters after which a long text is cut
LONG_SPACE = 1 << 10  # characters of white space that are taken out as one match
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"  # what \s matches
BOUNDARY = re.compile(f"(?<=[^{SPACE}])[{SPACE}]")
SPACES = re.compile(f"[{SPACE}]{{{LONG_SPACE},}}")


def read_ranks(path: str) -> bytes:
    """The rank file's content: a line for each token with its bytes in base 64 and its rank."""
    with open(path, "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def encoding(ranks: bytes, pattern: str = PATTERN) -> tiktoken.Encoding:
    """The encoding that cuts texts by pattern."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("local", pat_str=pattern, mergeable_ranks=table, special_tokens={})


def pieces(text: str) -> Iterator[tuple[str, bool]]:
    """The text in pieces that can be encoded apart, each with whether it is a single match of white space."""
    start = 0
    for run in SPACES.finditer(text) if len(text) > LONG_SPACE else ():
        end = run.end() if run.end() == len(text) else run.end() - 1  # the last one may belong to the next word
        yield from ((piece, False) for piece in _cut(text[start : run.start()]))
        yield text[run.start() : end], True
        start = end
    yield from ((piece, False) for piece in _cut(text[start:]))


def _cut(text: str) -> Iterator[str]:
    start = 0
    while len(text) - start > PIECE and (found := BOUNDARY.search(text, start + PIECE)):
        yield text[start : found.start()]
        start = found.start()
    if start < len(text):
        yield text[start:]


def encode(text: str, ranks: bytes) -> np.ndarray:
    """The token ids of a text, without special tokens."""
    ids = [encoding(ranks, WHOLE if single else PATTERN).encode_ordinary(piece) for piece, single in pieces(text)]
    return np.concatenate([np.array(part, "<u4") for part in ids]) if ids else np.empty(0, "<u4")


def decode(ids: np.ndarray, ranks: bytes) -> bytes:
    """The bytes that the ids stand for, also where they end within a character."""
    return encoding(ranks, PATTERN).decode_bytes(ids.tolist())


def encode_column(text: Column, ranks: bytes) -> Column:
    """struct(n_tokens, ids) of a text; ids are little-endian unsigned 32-bit integers. A null text counts as empty."""

    @F.pandas_udf("n_tokens long, ids binary")
    def encoded(texts: pd.Series) -> pd.DataFrame:
        ids = [encode(text, ranks) for text in texts]
        return pd.DataFrame({"n_tokens": [len(x) for x in ids], "ids": [x.tobytes() for x in ids]})

    return encoded(F.coalesce(text, F.lit("")))


def decode_column(ids: Column, ranks: bytes) -> Column:
    """The bytes that packed ids stand for; null for null."""

    @F.pandas_udf("binary")
    def decoded(packed: pd.Series) -> pd.Series:
        return pd.Series([None if x is None else decode(np.frombuffer(x, "<u4"), ranks) for x in packed], dtype=object)

    return decoded(ids)


def tokenize(documents: DataFrame, ranks_path: str, text_column: str = "text") -> DataFrame:
    """documents with the columns n_tokens and ids; existing ones of these names are replaced.

    The rank file is read where the job is started and travels with its tasks
    (a vocabulary has about a megabyte), so executors need not see the path.
    """
    token = encode_column(F.col(text_column), read_ranks(ranks_path))
    return documents.withColumn("_tokens", token).withColumns({"n_tokens": F.col("_tokens.n_tokens"), "ids": F.col("_tokens.ids")}).drop("_tokens")


def default_ranks() -> str:
    """The multilingual rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
