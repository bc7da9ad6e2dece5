"""Search for benchmark passages in documents, also with small changes.

A passage of m characters at up to k edits keeps at least m + 1 - q(k + 1) of
its q-grams, and their positions in the text less those in the passage differ
by at most k.  Shared q-grams are therefore counted in diagonal bands that are
twice as wide and overlap by half; only regions that reach the count are
aligned with the passage, within the band.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Q = 12
EDITS = 0.05  # edits allowed for each character of a passage
BLOCK_CHARACTERS = 1_000_000  # of passages that a task searches for at once
FACTOR = 0x9E3779B97F4A7C15
FILTER_BITS = 20
WHITE = "\t\n\r\x0b\x0c\xa0"


def plain(text: str | None) -> str:
    """The text in lower case with spaces for other white space, of the same length."""
    text = text or ""
    for character in WHITE:
        text = text.replace(character, " ")
    low = text.lower()
    return low if len(low) == len(text) else "".join(c if len(c.lower()) > 1 else c.lower() for c in text)


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def _qgrams(codes: np.ndarray) -> np.ndarray:
    """A hash of each run of Q = 12 characters, put together from runs of 2, 4 and 8."""
    powers = [pow(FACTOR, n, 1 << 64) for n in range(5)]
    if len(codes) < Q:
        return np.empty(0, np.uint64)
    one = codes.astype(np.uint64)
    two = one[:-1] * np.uint64(powers[1]) + one[1:]
    four = two[:-2] * np.uint64(powers[2]) + two[2:]
    eight = four[:-4] * np.uint64(powers[4]) + four[4:]
    return eight[:-4] * np.uint64(powers[4]) + four[8:]


@dataclass(frozen=True)
class Passages:
    """Passages with an index of their q-grams."""

    ids: list
    texts: list[str]
    edits: np.ndarray
    needed: np.ndarray
    grams: np.ndarray
    starts: np.ndarray
    owners: np.ndarray
    offsets: np.ndarray
    seen: np.ndarray
    short: dict[str, list]


def index(ids: list, texts: list[str | None], rate: float = EDITS) -> Passages:
    """The index of passages; those of under Q characters have no q-grams and are kept by their text."""
    every = [(i, plain(text).strip()) for i, text in zip(ids, texts)]
    short: dict[str, list] = {}
    for i, text in every:
        if 0 < len(text) < Q:
            short.setdefault(text, []).append(i)
    kept = [(i, text) for i, text in every if len(text) >= Q]
    lengths = np.array([len(text) for _, text in kept], np.int64)
    edits = np.minimum((lengths * rate).astype(np.int64), lengths // Q - 1)
    hashes = [_qgrams(_codes(text)) for _, text in kept]
    every = np.concatenate([np.empty(0, np.uint64), *hashes])
    order = np.argsort(every, kind="stable")
    grams, starts = np.unique(every[order], return_index=True)
    seen = np.zeros(1 << FILTER_BITS, bool)
    seen[(grams >> np.uint64(64 - FILTER_BITS)).astype(np.int64)] = True
    owners = np.repeat(np.arange(len(kept)), [len(h) for h in hashes])[order]
    offsets = np.concatenate([np.empty(0, np.int64), *[np.arange(len(h)) for h in hashes]])[order]
    return Passages([i for i, _ in kept], [text for _, text in kept], edits, lengths + 1 - Q * (edits + 1), grams, np.r_[starts, len(every)], owners, offsets, seen, short)


def aligned(passage: np.ndarray, text: np.ndarray, low: int, width: int, anchored: bool = False) -> tuple[int, int]:
    """Fewest edits that turn the passage into text[s:e], and e, for an alignment on the diagonals low to low + width.

    anchored: s is 0.
    """
    diagonals = np.arange(width + 1)
    padded = np.concatenate([np.full(max(0, -low), -1), text[max(0, low) : low + len(passage) + width].astype(np.int64)])
    padded = np.concatenate([padded, np.full(max(0, len(passage) + width - len(padded)), -1)])
    cost = np.where(diagonals + low < 0, len(passage), diagonals + low) if anchored else np.zeros(width + 1, np.int64)
    for i, character in enumerate(passage):
        step = cost + (padded[i : i + width + 1] != character)
        step[:-1] = np.minimum(step[:-1], cost[1:] + 1)
        cost = np.minimum.accumulate(step - diagonals) + diagonals
    best = int(cost.argmin())
    return int(cost[best]), min(max(low + len(passage) + best, 0), len(text))


def find(text: str | None, passages: Passages) -> list[dict]:
    """Where passages occur: passage (its id), begin, end and edits, in the text's order."""
    whole = plain(text)
    codes = _codes(whole)
    hashes = _qgrams(codes)
    places = np.flatnonzero(passages.seen[(hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)])
    if not len(passages.ids) or len(places) < passages.needed.min():
        return [{"passage": i, "begin": b, "end": e, "edits": n} for b, e, n, i in sorted(_short(whole, passages.short))]
    at = np.searchsorted(passages.grams, hashes[places])
    at[at == len(passages.grams)] = 0
    real = passages.grams[at] == hashes[places]
    places, at = places[real], at[real]
    counts = passages.starts[at + 1] - passages.starts[at]
    entry = np.repeat(passages.starts[at] - np.r_[0, counts.cumsum()[:-1]], counts) + np.arange(counts.sum())
    owner = passages.owners[entry]
    diagonal = np.repeat(places, counts) - passages.offsets[entry]
    half = passages.edits[owner] + 1
    span = 1 << 34
    found: dict[int, set] = {}
    for shift in (0, 1):
        bands, shared = np.unique(owner * span + (diagonal + shift * half) // (2 * half) + span // 2, return_counts=True)
        owners = bands // span
        for band, who in zip(bands[full := shared >= passages.needed[owners]], owners[full]):
            room = int(passages.edits[who]) + 1
            low = (int(band) - int(who) * span - span // 2) * 2 * room - shift * room
            hit = _verify(whole, codes, passages.texts[who], low, room)
            if hit:
                found.setdefault(who, set()).add(hit)
    hits = [(*hit, passages.ids[who]) for who, places in found.items() for hit in apart(places)]
    return [{"passage": i, "begin": b, "end": e, "edits": n} for b, e, n, i in sorted(hits + _short(whole, passages.short))]


def apart(places: set[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Of the places (begin, end, edits) that overlap, the one with the fewest edits, and of equal ones the first."""
    kept = []
    for begin, end, edits in sorted(places, key=lambda place: (place[2], place)):
        if all(end <= b or e <= begin for b, e, _ in kept):
            kept.append((begin, end, edits))
    return kept


def _joined(one: str, other: str) -> bool:
    """Whether two characters in a row can belong to one word; scripts with wide characters don't part words."""
    return one.isalnum() and other.isalnum() and not {unicodedata.east_asian_width(one), unicodedata.east_asian_width(other)} & {"W", "F"}


def _short(whole: str, short: dict[str, list]) -> list[tuple]:
    """Begin, end, 0 and id for each place where a short passage stands as whole words."""
    found = []
    for passage, ids in short.items():
        at = whole.find(passage)
        while at >= 0:
            end = at + len(passage)
            if not (at and _joined(whole[at - 1], passage[0])) and not (end < len(whole) and _joined(passage[-1], whole[end])):
                found += [(at, end, 0, i) for i in ids]
            at = whole.find(passage, at + 1)
    return found


def _verify(whole: str, codes: np.ndarray, passage: str, low: int, room: int) -> tuple[int, int, int] | None:
    """Begin, end and edits of the passage on the band's diagonals, if it stays within the budget."""
    exact = whole.find(passage, max(0, low), max(0, low + 2 * room) + len(passage))
    if exact >= 0:
        return exact, exact + len(passage), 0
    letters = _codes(passage).astype(np.int64)
    edits, end = aligned(letters, codes, low - room, 4 * room)
    if edits >= room:
        return None
    _, back = aligned(letters[::-1], codes[:end][::-1], -room, 2 * room, anchored=True)
    return end - back, end, edits


def leaks(text: Column, benchmark: DataFrame, id_column: str = "item_id", text_column: str = "text", rate: float = EDITS) -> Column:
    """array<struct(passage, begin, end, edits)> of the benchmark texts that occur in a text.

    Case and the kind of white space don't matter.  begin and end count
    characters.  A null or empty text has none.  Benchmark texts under 12
    characters are found where they stand unchanged as whole words; null and
    empty ones never.  Repeated ones are each reported, and so is every place of
    one; only where places of the same text overlap, the best one counts.
    The benchmark goes to the tasks through the driver, indexed in blocks of
    about a million characters, and must fit into memory there; ids are longs.
    """
    items = benchmark.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("id is not null and text is not null")
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARACTERS

    def search(passages: Passages) -> Column:
        @F.pandas_udf("array<struct<passage: long, begin: int, end: int, edits: int>>")
        def searched(texts: pd.Series) -> pd.Series:
            return pd.Series([find(t, passages) for t in texts], dtype=object)

        return searched(text)

    parts = (items.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toPandas() for block in range(blocks))
    return F.concat(*[search(index(part["id"].tolist(), part["text"].tolist(), rate)) for part in parts])
