"""Passages that documents share, by a sparse suffix array.

Not every word begins a suffix here, but only those that a window of words
selects by content: its smallest word-group hash.  Two texts that share a
passage select the same words in it.  A passage of the least length holds the
whole head of such a suffix, and the words that are still missing lie before
the head, after it, or on both sides.  Suffixes that begin alike are therefore
sorted once for each way to divide the missing words, by the words before and
after, and each is compared with its neighbours.  The widest agreement on both
sides extends the match.  As a next suffix begins within the window, matches
that continue each other are joined to whole passages.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollgauge.llm.groups import whole_cells
from tollgauge.sources.warehouse import settled

WINDOW = 16  # words of which at least one begins a suffix
COMMON = 2_000  # documents with suffixes that begin alike, which one task can sort
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)


@cache
def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def _run_hashes(values: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each values[begin:end] that doesn't depend on where it stands."""
    size = 1 << max(10, len(values).bit_length())
    sums = np.r_[np.uint64(0), np.cumsum(values * _powers(FACTOR, size)[: len(values)], dtype=np.uint64)]
    found = (sums[ends] - sums[begins]) * _powers(INVERSE, size)[begins]
    found ^= found >> np.uint64(32)
    found *= np.uint64(0xD6E8FEB86659FD93)
    return found ^ (found >> np.uint64(32))


def word_places(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text's UTF-8 bytes, and where its words begin and end; ASCII white space parts words."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    inside = np.r_[False, (data != 32) & ((data < 9) | (data > 13)), False]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return data, edges[::2], edges[1::2]


def word_hashes(text: str | None) -> np.ndarray:
    data, begins, ends = word_places(text)
    return _run_hashes(data.astype(np.uint64) + np.uint64(1), begins, ends) if len(begins) else np.empty(0, np.uint64)


def suffixes(text: str | None, head: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the words that begin a suffix of at least head words, and the hashes of those words."""
    words = word_hashes(text)
    if len(words) < head:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    starts = np.arange(len(words) - head + 1)
    rank = _run_hashes(words, starts, starts + min(3, head))
    width = min(WINDOW, len(rank))
    chosen = np.unique(np.lib.stride_tricks.sliding_window_view(rank, width).argmin(axis=1) + np.arange(len(rank) - width + 1))
    return chosen, _run_hashes(words, chosen, chosen + head)


def surroundings(text: str | None, heads: np.ndarray, head: int, sides: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The suffixes that begin with one of the heads: head, first and last word at which it begins, and the words around it.

    These are 16-bit hashes of the words before, the nearest first, and then of
    those after the head; 0 stands for a word that the text doesn't have.  A
    suffix that comes again with the same words around it before it has ended
    counts as one that begins at several words, so text that repeats a line over
    and over gives few.
    """
    at, found = suffixes(text, head)
    shared = np.isin(found, heads)
    at, found = at[shared], found[shared]
    edge = np.zeros(sides, np.uint16)
    words = np.r_[edge, (word_hashes(text) >> np.uint64(48)).astype(np.uint16) | np.uint16(1), edge]
    steps = np.arange(sides)
    around = np.hstack([words[at[:, None] + sides - 1 - steps], words[at[:, None] + sides + head + steps]])
    alike = found + (around * _powers(FACTOR, 2 * sides + 1)[1:]).sum(axis=1, dtype=np.uint64)
    order = np.lexsort((at, alike))
    at, found, around, alike = at[order], found[order], around[order], alike[order]
    new = np.r_[True, (alike[1:] != alike[:-1]) | (np.diff(at) > head)][: len(at)]
    return found[new], at[new], at[np.r_[new[1:], True][: len(at)]], around[new]


def divisions(heads: np.ndarray, around: np.ndarray) -> np.ndarray:
    """For each suffix and each number of words before it, a hash of these, the head and the rest of the missing words after it.

    Suffixes with equal hashes share a passage of the least length.  0 stands for words that the text doesn't have.
    """
    sides = around.shape[1] // 2
    parts = np.zeros((2, len(heads), sides + 1), np.uint64)
    for part, words in zip(parts, (around[:, :sides], around[:, sides:])):
        np.cumsum(words * _powers(FACTOR, sides + 1)[1:], axis=1, dtype=np.uint64, out=part[:, 1:])
    there = np.stack([np.count_nonzero(words, axis=1) for words in (around[:, :sides], around[:, sides:])])
    before = np.arange(sides + 1)
    found = (heads[:, None] + before.astype(np.uint64)) * np.uint64(FACTOR) + parts[0] * np.uint64(0xD6E8FEB86659FD93) + parts[1][:, ::-1]
    found ^= found >> np.uint64(29)
    return np.where((before <= there[0][:, None]) & (sides - before <= there[1][:, None]), found | np.uint64(1), np.uint64(0))


def _around(frame: pd.DataFrame) -> np.ndarray:
    return np.frombuffer(b"".join(frame["around"]), np.uint16).reshape(len(frame), -1)


def neighbours(frame: pd.DataFrame) -> pd.DataFrame:
    """Each suffix beside the first one, by key, that shares a passage with it; frame holds whole groups of equal heads."""
    frame = frame.sort_values(["key", "at"], ignore_index=True)
    key, hashes = frame["key"].to_numpy(), divisions(frame["head"].to_numpy().view(np.uint64), _around(frame))
    pairs = []
    for before in range(hashes.shape[1]):
        order = np.argsort(hashes[:, before], kind="stable")
        sorted_ = hashes[order, before]
        begins = np.r_[True, sorted_[1:] != sorted_[:-1]]
        first = order[np.maximum.accumulate(np.where(begins, np.arange(len(order)), 0))]
        linked = (sorted_ != 0) & (key[order] != key[first])
        pairs.append(np.c_[order[linked], first[linked], np.full(np.count_nonzero(linked), before)])
    found = pd.DataFrame(np.concatenate(pairs), columns=["one", "first", "before"]).groupby(["one", "first"])["before"].agg(["min", "max"]).reset_index()
    one, first = (frame.iloc[found[name]].reset_index(drop=True) for name in ("one", "first"))
    most, least = found["max"].astype("int32"), found["min"].astype("int32")
    return pd.DataFrame({"key": one["key"], "at": one["at"] - most, "until": one["until"] - least, "other": first["key"], "other_at": first["at"] - most, "other_until": first["until"] - least})


def document_key(id_column: str, text_column: str) -> Column:
    """What stands for a row: repeated rows count as one document."""
    return F.xxhash64(F.col(id_column), F.col(text_column))


def shared_passages(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_words: int = 50, common: int = COMMON) -> DataFrame:
    """(key, begin, end, other, other_begin, other_end): passages of min_words or more that also stand in another document.

    key and other are keys as document_key makes them; begin and end count
    words.  Of the documents with a passage, the one with the smallest key is
    the other of the rest, so that a passage in n documents gives n - 1 rows
    and taking it out of each key leaves it in one place.  Where a text repeats
    a few words over and over, both sides are whole runs of them and can differ
    in length.  Null and empty texts share nothing, and repeated rows are one
    document.

    Suffixes that begin alike are sorted in one task.  Where more than common
    documents have the same beginning, they are grouped by all of the words that
    a passage needs instead, which Spark combines before it moves them; the
    result is the same.
    """
    head = min_words - WINDOW + 1
    if head < 3:
        raise ValueError(f"passages need {WINDOW + 2} words or more")

    @F.pandas_udf("array<long>")
    def heads(texts: pd.Series) -> pd.Series:
        return pd.Series([np.unique(suffixes(text, head)[1]).view(np.int64) for text in texts], dtype=object)

    @F.pandas_udf("head array<long>, at array<int>, until array<int>, around array<binary>")
    def around(texts: pd.Series, heads: pd.Series) -> pd.DataFrame:
        found = [surroundings(text, np.asarray(shared, np.int64).view(np.uint64), head, WINDOW - 1) for text, shared in zip(texts, heads)]
        columns = [[x.view(np.int64), at.astype(np.int32), until.astype(np.int32), [row.tobytes() for row in words]] for x, at, until, words in found]
        return pd.DataFrame(columns, columns=["head", "at", "until", "around"])

    @F.pandas_udf("array<long>")
    def needed(heads: pd.Series, around: pd.Series) -> pd.Series:
        return pd.Series(list(divisions(heads.to_numpy().view(np.uint64), _around(pd.DataFrame({"around": around}))).view(np.int64)), dtype=object)

    def compared(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame, _ in whole_cells(frames, "head"):
            yield neighbours(frame)

    texts = documents.select(document_key(id_column, text_column).alias("key"), F.col(text_column).alias("text"))
    marks = texts.select("key", F.explode(heads("text")).alias("head"))
    # what several documents hold is stored, so that the joins deal their rows anew and can split those of a passage that very many share
    counts = marks.groupBy("head").agg(F.min("key").alias("first"), F.max("key").alias("last"), F.count("*").alias("n"))
    shared = settled(counts.where("first < last").select("head", "n"), "shared_heads")
    wanted = marks.join(shared, "head").groupBy("key").agg(F.collect_set("head").alias("heads"))
    found = texts.join(wanted, "key").dropDuplicates(["key"]).select("key", around("text", "heads").alias("found"))
    array = settled(found.select("key", F.inline(F.arrays_zip("found.head", "found.at", "found.until", "found.around"))), "suffixes")

    very_common = settled(shared.where(F.col("n") > common).select("head"), "common_heads")
    rest = array.join(very_common, "head", "left_anti").withColumn("cell", F.lit(0))
    links = rest.repartition("head").sortWithinPartitions("head").mapInPandas(compared, "key long, at int, until int, other long, other_at int, other_until int")

    many = array.join(very_common, "head", "left_semi").select("key", "at", "until", F.posexplode(needed("head", "around")).alias("before", "passage")).where("passage <> 0")
    many = many.select("key", (F.col("at") - F.col("before")).alias("at"), (F.col("until") - F.col("before")).alias("until"), "passage")
    firsts = many.groupBy("passage").agg(F.min(F.struct("key", "at", "until")).alias("first"), F.max("key").alias("last")).where("first.key < last")
    firsts = settled(firsts.select("passage", F.col("first.key").alias("other"), F.col("first.at").alias("other_at"), F.col("first.until").alias("other_until")), "first_passages")
    alike = links.unionByName(many.join(firsts, "passage").where("key <> other").drop("passage")).withColumn("shift", F.col("other_at") - F.col("at"))

    along = Window.partitionBy("key", "other", "shift").orderBy("at")
    reached = F.max("until").over(along.rowsBetween(Window.unboundedPreceding, -1))
    gap = F.coalesce(F.col("at") - reached > min_words, F.lit(True)).cast("int")
    parts = alike.withColumn("gap", gap).withColumn("part", F.sum("gap").over(along.rowsBetween(Window.unboundedPreceding, 0)))
    whole = parts.groupBy("key", "other", "shift", "part").agg(
        F.min("at").alias("begin"), (F.max("until") + min_words).alias("end"), F.min("other_at").alias("other_begin"), (F.max("other_until") + min_words).alias("other_end")
    )
    return whole.select("key", "begin", "end", "other", "other_begin", "other_end")


def without_passages(text: str, spans: list) -> str:
    """The text without the words from begin to end of each span, and without the white space after them."""
    data, begins, _ = word_places(text)
    begins = np.r_[begins, len(data)]
    kept = np.ones(len(data), bool)
    for span in spans:
        kept[begins[min(span["begin"], len(begins) - 1)] : begins[min(span["end"], len(begins) - 1)]] = False
    return data[kept].tobytes().decode("utf-8", "replace")


def keep_one_copy(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_words: int = 50) -> DataFrame:
    """documents with each shared passage left in one place; a text that was nothing else becomes empty.

    All rows and columns stay, and texts without shared passages as they are.
    """
    spans = shared_passages(documents, id_column, text_column, min_words).groupBy("key").agg(F.collect_set(F.struct("begin", "end")).alias("_spans"))

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([text if cuts is None else without_passages(text, cuts) for text, cuts in zip(texts, spans)], dtype=object)

    found = documents.withColumn("_key", document_key(id_column, text_column)).join(spans.withColumnRenamed("key", "_key"), "_key", "left")
    return found.withColumn(text_column, cut(text_column, "_spans")).select(*documents.columns)
