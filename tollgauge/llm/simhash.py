"""Near-duplicate documents by SimHash fingerprints and Golay-code keys.

A fingerprint has 64 bits, each the majority vote of the hashes of a text's
word shingles, so texts that share most shingles differ in few bits.  To find
fingerprints at up to three differing bits without comparing all of them, each
is cut into four blocks of 16 bits.  Three errors leave one block without
errors whose next block has at most one.  The key joins the first block's bits
to the index of a codeword of the binary Golay code near the second.  That code
has exactly one codeword within three bits of any 23-bit word; two words that
differ in one bit therefore share a codeword within four bits.  A block has one
such codeword or six, so a fingerprint has 4 to 24 keys.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgauge.llm.components import connected_components, stored
from tollgauge.llm.groups import cells, whole_cells

MAX_BITS = 3  # the keys find all pairs up to here
GENERATOR = 0b101011100011  # of the binary Golay code of length 23
BLOCK = 2000  # fingerprints with one key that a task compares at once
SMALL = 32  # groups up to this size are compared together, larger ones one by one


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """The unsigned 64-bit fingerprint of a UTF-8 text; 0 without words.

    Words are runs of bytes other than ASCII white space, with A-Z in lower
    case.  A text of fewer than shingle_words words is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64)
    votes = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        votes += np.unpackbits(hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprint_column(text: Column, shingle_words: int = 3) -> Column:
    """The fingerprint as a signed long; a null text counts as empty."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        found = (fingerprint(t.encode("utf-8", "replace"), shingle_words) for t in texts)
        return pd.Series(np.fromiter(found, np.uint64, len(texts)).view(np.int64))

    return fingerprints(F.coalesce(text, F.lit("")))


def _parity(words: np.ndarray) -> np.ndarray:
    """The eleven check bits of 12-bit words: the rest after division by the generator."""
    rest = words.astype(np.int64) << 11
    for bit in range(22, 10, -1):
        rest ^= ((rest >> bit) & 1) * (GENERATOR << (bit - 11))
    return rest


@cache
def codewords_near() -> tuple[np.ndarray, np.ndarray]:
    """For every 16-bit word, the indices of the codewords within four bits, and how many there are."""
    patterns = np.array([sum(1 << i for i in bits) for n in range(5) for bits in combinations(range(23), n)])
    syndromes = _parity(patterns >> 11) ^ (patterns & 0x7FF)
    order = np.argsort(syndromes, kind="stable")
    starts = np.searchsorted(syndromes[order], np.arange(2049))
    words = np.arange(1 << 16)
    mine = _parity(words >> 11) ^ (words & 0x7FF)
    counts = (starts[1:] - starts[:-1])[mine]
    slots = np.minimum(np.arange(6), counts[:, None] - 1)
    errors = patterns[order][starts[mine][:, None] + slots]
    return (words[:, None] ^ errors) >> 11, counts


def golay_keys(fingerprints: np.ndarray) -> list[np.ndarray]:
    """For each unsigned fingerprint its keys; any two at up to three differing bits share one."""
    near, counts = codewords_near()
    blocks = [(fingerprints >> np.uint64(16 * i)).astype(np.int64) & 0xFFFF for i in range(4)]
    keys = [(near[blocks[(i + 1) % 4]] << 18) | (i << 16) | blocks[i][:, None] for i in range(4)]
    used = [np.arange(6) < counts[blocks[(i + 1) % 4]][:, None] for i in range(4)]
    table, mask = np.concatenate(keys, axis=1), np.concatenate(used, axis=1)
    return [row[m] for row, m in zip(table, mask)]


def connecting_pairs(values: np.ndarray, begins: np.ndarray, max_bits: int) -> np.ndarray:
    """Pairs of positions at up to max_bits differing bits that connect all such pairs within each cell."""
    ends = np.r_[begins[1:], len(values)]
    sizes = ends - begins
    cell = np.repeat(np.arange(len(begins)), sizes)
    small = np.repeat(sizes <= SMALL, sizes)
    found = [np.empty((0, 2), np.int64)]
    for shift in range(1, int(sizes[sizes <= SMALL].max(initial=1))):
        left = np.flatnonzero(small[:-shift] & (cell[:-shift] == cell[shift:]))
        near = np.bitwise_count(values[left] ^ values[left + shift]) <= max_bits
        found.append(np.stack([left[near], left[near] + shift], axis=1))
    for begin, end in zip(begins[sizes > SMALL], ends[sizes > SMALL]):
        unseen, reached = np.arange(begin, end), []
        while len(unseen):
            if not reached:
                reached, unseen = [unseen[0]], unseen[1:]
            at = reached.pop()
            near = np.bitwise_count(values[unseen] ^ values[at]) <= max_bits
            if near.any():
                found.append(np.stack([np.full(near.sum(), at), unseen[near]], axis=1))
                reached.extend(unseen[near])
                unseen = unseen[~near]
    return np.concatenate(found)


def fingerprint_links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs (a, b) of the distinct values in the column fingerprint that connect all pairs within max_bits."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"the keys find pairs at up to {MAX_BITS} differing bits")

    @F.pandas_udf("array<long>")
    def keys(values: pd.Series) -> pd.Series:
        return pd.Series(golay_keys(values.to_numpy(np.int64).view(np.uint64)))

    keyed = fingerprints.select("fingerprint", F.explode(keys("fingerprint")).alias("key"))

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame, begins in whole_cells(frames, "key"):
            values = frame["fingerprint"].to_numpy(np.int64)
            pairs = connecting_pairs(values.view(np.uint64), begins, max_bits)
            yield pd.DataFrame({"a": values[pairs[:, 0]], "b": values[pairs[:, 1]]})

    return cells(keyed, "key", "fingerprint", BLOCK).mapInPandas(compare, "a long, b long")


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """(id, fingerprint, component_id) of every row: which documents are near copies of each other.

    fingerprint is a signed long.  component_id is the smallest id that can be
    reached over links of up to max_bits differing bits, the row's own
    included.  Ids can be of any type that Spark can order.  Null texts count
    as empty; all empty texts have the fingerprint 0 and link like any others.
    Repeated rows stay; rows with a null id take part and get their group's
    smallest id, which is null if the group has no other.  Other columns are
    ignored, and an empty table gives an empty result.
    """
    rows = stored(documents.select(F.col(id_column).alias("id"), fingerprint_column(F.col(text_column), shingle_words).alias("fingerprint")))
    distinct = stored(rows.groupBy("fingerprint").agg(F.min("id").alias("first")))
    linked = connected_components(fingerprint_links(distinct.select("fingerprint"), max_bits))
    group = F.coalesce("component", "fingerprint").alias("group")
    members = distinct.join(linked, distinct["fingerprint"] == linked["node"], "left").select("fingerprint", "first", group)
    smallest = members.groupBy("group").agg(F.min("first").alias("component_id"))
    found = members.join(smallest, "group").select("fingerprint", "component_id")
    return rows.join(found, "fingerprint").select(F.col("id").alias(id_column), "fingerprint", "component_id")
