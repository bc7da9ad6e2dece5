"""Language identification by the nearest centroid of character n-gram vectors.

A text becomes a vector of its letter n-grams, hashed into a fixed number of
buckets, weighted by TF-IDF and scaled to length one.  The training texts of a
language are clustered, so that different kinds of text get centroids of their
own.  A text takes the language of the centroid at the largest cosine.  It is
rejected where even that is far below what training texts reach, or where most
of its three-letter n-grams are strange to the language: between languages of
one script, cosines alone don't tell an unknown one from an unusual text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgauge.llm.components import stored

BUCKETS = 1 << 12
SAMPLE = 1500  # training texts of each language that are clustered, about
CENTROIDS = 4
UNKNOWN = "und"
FARTHEST = 0.5  # of the smallest cosine among the clustered texts; below it, a text is rejected
TRIGRAM_BITS = 18  # three-letter n-grams are told apart by hashes of that length
BATCH = 100  # texts that a task holds vectors of at once
COMMON = 0.002  # share of a language's texts that hold an n-gram, from which on it is familiar
FAMILIAR = 0.5  # share of a text's three-letter n-grams that must be familiar, or else it is rejected


@dataclass(frozen=True)
class LanguageModel:
    """Centroids (rows of length one), their languages, the weight of each bucket and the cosine below which texts are rejected.

    familiar tells for each language which hashes of three letters are familiar.
    """

    languages: tuple[str, ...]
    centroids: np.ndarray
    weights: np.ndarray
    least: float
    familiar: dict[str, np.ndarray]


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray] | None:
    """How often the n-grams of one to three letters fall in each bucket, and hashes of those of three; None without a letter.

    Words are set off by spaces.
    """
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    codes = np.where(_letters()[codes], codes, 32).astype(np.uint64)
    codes = np.concatenate([[np.uint64(32)], codes, [np.uint64(32)]])
    codes = codes[np.r_[True, (codes[1:] != 32) | (codes[:-1] != 32)]]
    if len(codes) < 3:
        return None
    pairs = (codes[:-1] << np.uint64(21)) | codes[1:]
    triples = (pairs[:-1] << np.uint64(21)) | codes[2:]
    hashes = np.concatenate([codes[1:-1], pairs, triples]) * np.uint64(0x9E3779B97F4A7C15)
    return np.bincount(hashes >> np.uint64(52), minlength=BUCKETS), (hashes[-len(triples) :] >> np.uint64(64 - TRIGRAM_BITS)).astype(np.int32)


def _vectors(texts: pd.Series, weights: np.ndarray) -> tuple[np.ndarray, list[np.ndarray | None]]:
    """TF-IDF vectors of length one, and the hashes of each text's three-letter n-grams; None for texts without a letter."""
    found, trigrams = np.zeros((len(texts), BUCKETS), np.float32), []
    for i, text in enumerate(texts):
        counts, hashes = ngram_counts(text) or (None, None)
        trigrams.append(hashes)
        if counts is not None:
            vector = np.log1p(counts) * weights
            found[i] = vector / (np.linalg.norm(vector) or 1)
    return found, trigrams


def _clusters(vectors: np.ndarray, count: int, rounds: int = 10) -> np.ndarray:
    """Centroids of spherical k-means that starts from texts far from each other."""
    chosen = vectors[:1]
    while len(chosen) < min(count, len(vectors)):
        chosen = np.concatenate([chosen, vectors[[(vectors @ chosen.T).max(axis=1).argmin()]]])
    for _ in range(rounds):
        nearest = (vectors @ chosen.T).argmax(axis=1)
        sums = np.stack([vectors[nearest == i].sum(axis=0) for i in np.unique(nearest)])
        chosen = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return chosen


def train(labelled: DataFrame, text_column: str = "text", language_column: str = "lang", sample: int = SAMPLE, centroids: int = CENTROIDS) -> LanguageModel:
    """A model from rows that have a text and a language.

    All rows count for the weights of the buckets and for what is familiar.
    About sample texts of each language, chosen by their hash, are clustered,
    equal ones once.  Rows without a language or
    a letter are left out; without any others the model knows no language.
    """
    rows = labelled.select(F.col(text_column).alias("text"), F.col(language_column).alias("lang")).where("text is not null and lang is not null")

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with_bucket, texts, with_trigram = np.zeros(BUCKETS, np.int64), {}, {}
        for frame in frames:
            for text, language in zip(frame["text"], frame["lang"]):
                counts, hashes = ngram_counts(text) or (None, None)
                if counts is not None:
                    with_bucket += counts > 0
                    texts[language] = texts.get(language, 0) + 1
                    with_trigram.setdefault(language, np.zeros(1 << TRIGRAM_BITS, np.int64))[np.unique(hashes)] += 1
        yield pd.DataFrame({"lang": None, "bucket": np.arange(BUCKETS), "n": with_bucket})
        for language, n in texts.items():
            held = np.flatnonzero(with_trigram[language])
            yield pd.DataFrame({"lang": language, "bucket": np.r_[-1, held], "n": np.r_[n, with_trigram[language][held]]})

    counted = stored(rows.mapInPandas(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")))
    texts = counted.where("bucket < 0").toPandas().set_index("lang")["n"]
    buckets = counted.where("lang is null").toPandas().set_index("bucket")["n"].reindex(range(BUCKETS), fill_value=0)
    weights = np.log((1 + texts.sum()) / (1 + buckets.to_numpy())) + 0.1
    if texts.empty:
        return LanguageModel((), np.zeros((0, BUCKETS), np.float32), weights, 0.0, {})
    enough = F.create_map(*[F.lit(x) for language, n in texts.items() for x in (language, float(COMMON * n))])
    common = counted.where("bucket >= 0 and lang is not null").where(F.col("n") > enough[F.col("lang")]).toPandas()
    familiar = {language: np.zeros(1 << TRIGRAM_BITS, bool) for language in texts.index}
    for language, held in common.groupby("lang")["bucket"]:
        familiar[language][held] = True

    def cluster(frame: pd.DataFrame) -> pd.DataFrame:
        vectors, trigrams = _vectors(frame["text"].sort_values(), weights)
        vectors = vectors[[found is not None for found in trigrams]]
        if not len(vectors):
            return pd.DataFrame({"lang": [], "centroid": [], "least": []})
        found = _clusters(vectors, centroids)
        least = float((vectors @ found.T).max(axis=1).min())
        return pd.DataFrame({"lang": frame["lang"].iloc[0], "centroid": list(found), "least": least})

    share = F.create_map(*[F.lit(x) for language, n in texts.items() for x in (language, min(1.0, sample / n))])
    drawn = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30) < share[F.col("lang")]).distinct()
    found = drawn.groupBy("lang").applyInPandas(cluster, "lang string, centroid array<float>, least double").toPandas().sort_values("lang", kind="stable")
    return LanguageModel(tuple(found["lang"]), np.stack(found["centroid"]).astype(np.float32), weights, FARTHEST * float(found["least"].min()), familiar)


def predict(text: Column, model: LanguageModel) -> Column:
    """struct(language, score, rejected) of a text.

    score is the largest cosine, from 0 to 1.  A null text or one without a
    letter has the language 'und' and the score 0, and is rejected.
    """

    @F.pandas_udf("language string, score double, rejected boolean")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        parts = []
        for start in range(0, len(texts), BATCH):
            vectors, trigrams = _vectors(texts.iloc[start : start + BATCH], model.weights)
            has = np.array([found is not None and len(model.languages) > 0 for found in trigrams], bool)
            cosines = vectors @ model.centroids.T if model.languages else np.zeros((len(vectors), 1))
            score = np.where(has, np.clip(cosines.max(axis=1), 0, 1), 0.0).astype(float)
            names = np.array([*model.languages, UNKNOWN], object)[np.where(has, cosines.argmax(axis=1), len(model.languages))]
            known = [ok and model.familiar[name][found].mean() >= FAMILIAR for ok, name, found in zip(has, names, trigrams)]
            parts.append(pd.DataFrame({"language": pd.Series(names, dtype=object), "score": score, "rejected": ~np.array(known, bool) | (score < model.least)}))
        return pd.concat(parts, ignore_index=True) if parts else pd.DataFrame({"language": [], "score": [], "rejected": []})

    return predicted(text)
