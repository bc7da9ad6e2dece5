"""Clusters, nearest neighbours and spelling variants against brute force, on small rows made up here."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from tollgauge.llm import centroids, neighbours, spellings

VECTORS = "vec_id long, embedding array<double>, cluster string, distance int, id string, vector int, block int, query string"  # names that the operators use themselves
ODD = [None, [], [0.0] * 6, [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] + [0.0] * 5, [1.0, 2.0]]


def table(spark, rows):
    return spark.createDataFrame([(*row, "x", 1, "x", 1, 1, "x") for row in rows], VECTORS).repartition(3)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(5, 6))
    found = [(i, (centres[i % 5] + rng.normal(size=6) * rng.choice([0.01, 0.4])).tolist()) for i in range(600)]
    found += [(600 + i, found[0][1]) for i in range(40)]  # many equal vectors
    return found + [(700 + i, vector) for i, vector in enumerate(ODD)] + [(None, found[3][1]), found[7], found[7]]


def lloyd(rows, size, scale, clusters, rounds, seed):
    kept = [(i, [int(np.floor(x * scale)) for x in v]) for i, v in rows if v is not None and len(v) == size and all(x is not None and np.isfinite(x) for x in v)]
    kept.sort(key=lambda row: (row[0] is None, hashlib.sha256(f"{seed}:{row[0]}".encode()).hexdigest(), row[1]))
    vectors = np.array([v for _, v in kept])
    middles = vectors[:clusters]
    for turn in range(rounds + 1):
        apart = ((vectors[:, None] - middles[None]) ** 2).sum(axis=2)
        nearest = apart.argmin(axis=1)
        if turn < rounds:
            middles = np.array([vectors[nearest == i].sum(axis=0) // (nearest == i).sum() if (nearest == i).any() else middles[i] for i in range(len(middles))])
    return [(i, int(c), int(d)) for (i, _), c, d in zip(kept, nearest, apart.min(axis=1))], middles.tolist()


@pytest.mark.parametrize("bits", [1, 6])
@pytest.mark.parametrize("rounds", [0, 7])
def test_clusters_equal_lloyds(spark, rows, bits, rounds):
    setting = {"size": 6, "scale": 100, "clusters": 7, "rounds": rounds, "seed": 1}
    members, centres = centroids.cluster(table(spark, rows), bits=bits, **setting)
    wanted, middles = lloyd(rows, **setting)
    assert sorted(map(tuple, members.collect()), key=str) == sorted(wanted, key=str)
    assert [row.centroid for row in centres.orderBy("cluster").collect()] == middles
    assert [row.inertia for row in centres.orderBy("cluster").collect()] == [sum(d for _, c, d in wanted if c == i) for i in range(7)]


def test_clusters_of_few_or_no_vectors(spark):
    for few in ([], [(1, None)], [(1, [1.0, 2.0])]):
        members, centres = centroids.cluster(table(spark, few), size=2)
        kept = [row for row in few if row[1]]
        assert [row.distance for row in members.collect()] == [0] * len(kept) and centres.count() == len(kept)
    huge, _ = centroids.cluster(table(spark, [(1, [1e300, -1e300]), (2, [0.0, 0.0])]), size=2, clusters=1, rounds=3)
    assert {row.vec_id: row.distance for row in huge.collect()} == {1: 1 << 53, 2: 1 << 53}


def test_nearest_neighbours_equal_brute_force(spark, rows):
    k = 12
    whole = {(i, tuple(v)) for i, v in rows if i is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v)}
    wanted = {}
    for i, v in whole:
        if i % 10 == 0:
            apart = sorted((float(np.linalg.norm(np.subtract(v, w))), j) for j, w in whole if j != i and len(w) == len(v))
            wanted[i] = apart[:k]
    vectors = table(spark, rows)
    found = {i: [] for i in wanted}
    for row in neighbours.nearest(vectors, vectors.where("vec_id % 10 = 0"), k=k).orderBy("query_id", "rank").collect():
        found[row.query_id].append((row.score, row.vec_id))
        assert row.rank == len(found[row.query_id])
    assert set(found) == set(wanted)
    hits = sum(len({j for _, j in found[i]} & {j for _, j in wanted[i]}) for i in wanted)
    assert hits >= 0.98 * sum(map(len, wanted.values()))
    exact = [i for i in wanted if [j for _, j in found[i]] == [j for _, j in wanted[i]]]
    assert len(exact) > 0.9 * len(wanted)
    for i in exact:
        assert np.allclose([d for d, _ in found[i]], [d for d, _ in wanted[i]], rtol=1e-12)


def test_few_or_no_neighbours(spark):
    few = table(spark, [(1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [4.0, 4.0]), (4, [1.0])])
    assert sorted((r.query_id, r.rank, r.vec_id, r.score) for r in neighbours.nearest(few, few.where("vec_id in (1, 4)")).collect()) == [(1, 1, 2, 0.0), (1, 2, 3, 5.0)]
    assert neighbours.nearest(few, few.limit(0)).count() == 0
    assert neighbours.nearest(few.limit(0), few).count() == 0


def one_edit(a, b):
    """Whether a becomes b by one inserted, deleted or replaced letter."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_variants_equal_all_pairs(spark):
    rng = np.random.default_rng(8)
    words = {}
    for _ in range(60):
        word = "".join(rng.choice(list("abé𝒳"), rng.integers(4, 12)))
        words[word] = int(rng.integers(1, 2000))
        for _ in range(12):
            at, letter = rng.integers(0, len(word) + 1), rng.choice(list("abé𝒳"))
            word = word[:at] + rng.choice([letter, ""]) + word[at + rng.integers(0, 2) :]
            if len(word) >= spellings.SHORTEST:
                words[word] = int(rng.choice([1, 3, 9, 60, 400]))
    words |= {"common" + a + b: 5 for a in "abcdefghijk" for b in "lmnopqrs"}  # one beginning in many words
    near = {w: sorted((v for v in words if one_edit(w, v)), key=lambda v: (-words[v], v)) for w in words}
    form = {w: next((v for v in near[w][:1] if words[v] >= 5 * words[w]), None) for w in words}

    def root(word):
        return root(form[word]) if form[word] else word

    given = spark.createDataFrame([*((w, n, "x", "x") for w, n in words.items()), (None, 3, "x", "x")], "word string, n long, near string, form string")
    found = {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in spellings.variants(given).collect()}
    assert found == {w: (n, len(near[w]), form[w], words.get(form[w]), root(w)) for w, n in words.items()}
    assert any(form[w] and form[form[w]] for w in words)
    assert spellings.variants(given.limit(0)).count() == 0


def test_words_of_texts(spark):
    texts = [(1, "Café CAFÉ, don't stop"), (2, None), (3, ""), (4, "a" * 100_000), (1, "Café")]
    runs = spellings.letter_runs(spark.createDataFrame([(*t, 7) for t in texts], "doc_id long, text string, word int"))
    assert sorted(map(tuple, runs.collect())) == sorted([(1, "café"), (1, "cafÉ"), (1, "don"), (1, "t"), (1, "stop"), (4, "a" * 100_000), (1, "café")])
    counts = spellings.word_counts(runs, least_letters=4, least_count=2)
    assert [tuple(r) for r in counts.collect()] == [("café", 2)]
