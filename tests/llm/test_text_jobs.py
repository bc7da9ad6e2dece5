"""Text operators against brute force, exact round trips or held-out rows, on small rows made up here."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from tollgauge.llm import decontamination, language, main_text, quality, repeats, sharding, simhash, tokens, url_filters, vectors

WORDS = {"en": "the of and thing ring song wash other that with".split(), "de": "der und ich sch ein zwei über straße nicht auch".split()}
DOCUMENTS = "doc_id long, text string, lang string, key string, node int"  # two names that the operators use themselves


def sentence(rng, lang, count):
    return " ".join(rng.choice(WORDS[lang]) + rng.choice(["", "a", "er", "ly", str(rng.randrange(99))]) for _ in range(count))


@pytest.fixture(scope="module")
def rows():
    """Documents with copies, near copies, a shared passage, a long text, and odd rows."""
    rng = random.Random(5)
    found = [(i, sentence(rng, lang := ["en", "de"][i % 2], rng.randrange(20, 200)), lang, "x", 1) for i in range(60)]
    passage = sentence(rng, "en", 70)
    found += [(100 + i, sentence(rng, "en", 30) + " " + passage + " " + sentence(rng, "en", 30), "en", "x", 1) for i in range(4)]
    found += [(200 + i, found[i][1], "en", "x", 1) for i in range(5)] + [(300 + i, found[i][1] + " more", "de", "x", 1) for i in range(5)]
    found += [(400, None, None, "x", 1), (401, "", "en", "x", 1), (402, " \n ", None, "x", 1), (403, "ab " * 9000, "en", "x", 1), (404, "!!! 123", "de", "x", 1)]
    return found + [found[0], (None, "no id at all", "en", None, None)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, DOCUMENTS).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCUMENTS)


def reference_fingerprint(text):
    words = "".join(c.lower() if c < "\x80" else c for c in text or "").split()
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_all_pairs(documents, nothing, rows):
    found = simhash.near_duplicates(documents).collect()
    prints = {r[1]: reference_fingerprint(r[1]) for r in rows}
    group = {p: {p} for p in prints.values()}
    for p in group:
        for q in group:
            if (p ^ q).bit_count() <= 3 and group[p] is not group[q]:
                group[p] |= group[q]
                for member in group[p]:
                    group[member] = group[p]
    first = {p: min((r[0] for r in rows if r[0] is not None and prints[r[1]] in group[p]), default=None) for p in group}
    wanted = sorted(((r[0] or -1, prints[r[1]], first[prints[r[1]]]) for r in rows), key=str)
    assert sorted(((r.doc_id or -1, r.fingerprint % 2**64, r.component_id) for r in found), key=str) == wanted
    assert simhash.near_duplicates(nothing).count() == 0


def test_golay_keys_meet_at_three_bits():
    rng = random.Random(2)
    for _ in range(3000):
        one = rng.getrandbits(64)
        other = one
        for bit in rng.sample(range(64), 3):
            other ^= 1 << bit
        keys = simhash.golay_keys(np.array([one, other], np.uint64))
        assert set(keys[0]) & set(keys[1])


def test_large_groups_connect_like_small_ones():
    rng = np.random.default_rng(1)
    values = np.uint64(1 << 40) ^ (np.uint64(1) << rng.integers(0, 12, 200).astype(np.uint64)) ^ (np.uint64(1) << rng.integers(0, 12, 200).astype(np.uint64))
    pairs = simhash.connecting_pairs(values, np.array([0]), 3)
    assert len(pairs) == 199 and (np.bitwise_count(values[pairs[:, 0]] ^ values[pairs[:, 1]]) <= 3).all()


def test_url_rules_and_aliases(spark):
    rules = spark.createDataFrame([("com", "/", "allow"), ("bad.com", "/x", "block"), ("net", "/", "block")], "host string, path string, verdict string")
    urls = ["http://A.com/", "https://www.bad.com/xy?q#f", "http://bad.com", "ftp://u.net/#a", "http://alias.org/p", "http://free.org/", None, "mailto:x", "https://notbad.com/x", "http://u.net/"]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id int, url string, rule string")
    links = spark.createDataFrame([("http://alias.org/p#top", "http://u.net/"), ("http://free.org/", "http://a.com/"), ("http://free.org/", "http://u.net/z")], "url string, target string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filters.judge(pages, rules, links).collect()}
    assert found == {
        0: ("a.com", "/", "com/", "allow"), 1: ("www.bad.com", "/xy", "bad.com/x", "block"), 2: ("bad.com", "", None, "allow"), 3: ("u.net", "/", "net/", "block"),
        4: ("alias.org", "/p", None, "block"), 5: ("free.org", "/", None, "allow"), 6: ("", "", None, "allow"), 7: ("", "", None, "allow"),
        8: ("notbad.com", "/x", "com/", "allow"), 9: ("u.net", "/", "net/", "block"),
    }
    html = '<link href="/c" rel=canonical><meta http-equiv="refresh" content="0; url=http://t.org/">'
    assert {r.target for r in url_filters.page_links(spark.createDataFrame([("http://S.org/a", html), (None, None)], "url string, html string")).collect()} == {"http://s.org/c", "http://t.org/"}


def test_targets_of_links(spark):
    targets = {"c.html": "http://s.org/a/c.html", "/c?x=1&amp;y=2": "http://s.org/c?x=1&y=2", "../d": "http://s.org/d", "?q=1": "http://s.org/a/b?q=1", "//T.org/x": "http://T.org/x", "mailto:x": None, "http://[x": None}
    pages = [("http://S.org/a/b", f'<link rel=canonical href="{target}">') for target in targets]
    hidden = [("http://u.org/", "<!-- <link rel=canonical href='/x'> --><script>'<link rel=canonical href=/y>'</script>")]
    found = url_filters.page_links(spark.createDataFrame(pages + hidden, "url string, html string"))
    assert [r.target for r in found.collect()] == [target for target in targets.values() if target]


def test_verdicts_equal_a_search_of_the_graph(spark):
    rng = random.Random(9)
    urls = [f"http://{rng.choice(['bad', 'good', 'x', 'y', 'z', 'sub.bad'])}.org/{i}" for i in range(300)]
    links = [(rng.choice(urls), rng.choice(urls)) for _ in range(170)]
    beside = defaultdict(set)
    for a, b in links:
        beside[a].add(b), beside[b].add(a)

    def verdict(url):
        reached, rest = {url}, [url]
        while rest:
            new = beside[rest.pop()] - reached
            reached |= new
            rest += new
        own = [name for name in ("good", "bad") if f"{name}.org" in url]
        return {"good": "allow", "bad": "block"}[own[0]] if own else "block" if any("bad.org" in u for u in reached) and not any("good.org" in u for u in reached) else "allow"

    pages = spark.createDataFrame([(u,) for u in urls] + [(urls[0],)], "url string")
    rules = spark.createDataFrame([("bad.org", "/", "block"), ("good.org", "/", "allow")], "host string, path string, verdict string")
    found = url_filters.judge(pages, rules, spark.createDataFrame(links, "url string, target string")).collect()
    assert len(found) == 301 and {r.url: r.verdict for r in found} == {u: verdict(u) for u in urls}
    assert url_filters.judge(pages.where("false"), rules, spark.createDataFrame(links, "url string, target string")).count() == 0


def test_main_text_leaves_out_everything_else(spark):
    page = (
        "<html><head><title>T</title></head><body><header><p>Site name</p></header><nav><ul><li><a href=a>Menu</a></ul></nav>{open}<h1>Head &amp; line</h1>"
        "<p>One  <b>bo</b>ld\n word<br>after.<div class='ad-box'>Buy now</div><script>x('</p>')</script><p>Two &lt;p&gt;.</p>{close}"
        "<div id=comments><p>First comment of a reader</p></div><form>Mail <input></form><footer>End</footer>"
    )
    wanted = "Head & line\nOne bold word after.\nTwo <p>."
    marked, bare = page.format(open="<article>", close="</article>"), page.format(open="<div>", close="</div>")
    pages = spark.createDataFrame([(0, marked), (1, bare), (2, None), (3, ""), (4, "<nav>x</nav>"), (5, "a < b")], "i int, html string")
    found = pages.select("i", main_text.main_text(F.col("html"), main_text.train(pages)).alias("text"))
    assert {r.i: r.text for r in found.collect()} == {0: wanted, 1: wanted, 2: "", 3: "", 4: "", 5: "a < b"}


def test_main_text_within_a_wrapper_with_a_telling_class():
    text = "\n".join(" ".join(f"word{i}x{k}" for k in range(30)) for i in range(3))
    inner = "".join(f"<p>{line}</p>" for line in text.split("\n"))
    side = "<div class=sidebar><p>Other news of today</p></div>"
    for name in ("content with-sidebar", "post no-sidebar comments-open", "elementor-widget-container"):
        for body in (inner, f"<article>{inner}</article>"):
            assert main_text.extract(f"<body><nav>Menu</nav><div class='{name}'>{body}</div>{side}</body>", {"p word": 2.0}) == text
    assert main_text.extract(f"<body><form id=page><nav>Menu</nav>{inner}</form></body>", {}) == text


def test_main_text_beside_teasers_that_are_articles():
    text = "\n".join(" ".join(f"word{i}x{k}" for k in range(30)) for i in range(3))
    inner = "".join(f"<p>{line}</p>" for line in text.split("\n"))
    teasers = "<article><h3>Other news</h3><p>Read on</p></article>" * 3
    weights = {"p word": 13.0, "<p>": -0.1}
    assert main_text.extract(f"<body><div>{inner}</div><div>{teasers}</div></body>", weights) == text
    assert main_text.extract(f"<body><p>Our town</p><article>{inner}</article><p>All rights reserved</p></body>", weights) == text


def test_leaks_are_found_within_the_edit_budget(spark, documents):
    rng = random.Random(4)
    items = [sentence(rng, "en", 30) for _ in range(20)]
    index = decontamination.index(list(range(20)), items)
    for _ in range(200):
        which, text = rng.randrange(20), list(items[rng.randrange(20)])
        text = list(items[which])
        for _ in range(rng.randrange(len(text) // 20 + 1)):
            text[rng.randrange(len(text))] = rng.choice(["", "q", "zz"[:1]])
        before = sentence(rng, "de", rng.randrange(50))
        assert which in {x["passage"] for x in decontamination.find(before + "".join(text) + before, index)}
    benchmark = spark.createDataFrame([(1, "  ".join(["THE Song", items[0]])), (2, None), (3, "short"), (1, items[1])], "item_id long, text string")
    texts = spark.createDataFrame([(1, "xx " + items[1].upper()), (2, None), (3, ""), (4, "short")], "i int, text string")
    found = texts.select("i", F.inline(decontamination.leaks(F.col("text"), benchmark))).collect()
    assert [tuple(r) for r in found] == [(1, 1, 3, 3 + len(items[1]), 0), (4, 3, 0, 5, 0)]
    assert documents.select(F.inline(decontamination.leaks(F.col("text"), benchmark))).count() == 0


def test_languages_of_unseen_texts(spark, documents, nothing):
    rng = random.Random(8)
    model = language.train(documents.where("doc_id < 60"))
    unseen = spark.createDataFrame([(lang, sentence(rng, lang, 15)) for lang in ("en", "de") for _ in range(40)] + [("und", None), ("und", ""), ("und", "12 !?")], "lang string, text string")
    found = unseen.select("lang", language.predict(F.col("text"), model).alias("p")).collect()
    assert sum(r.lang == r.p.language for r in found) >= 80
    assert all(0 <= r.p.score <= 1 for r in found) and sum(r.p.rejected for r in found) == 3
    assert {r.p.language for r in unseen.select(language.predict(F.col("text"), language.train(nothing)).alias("p")).collect()} == {"und"}


def test_unknown_languages_are_rejected(spark, data_dir):
    """Other languages in the same script and random letters are, short clean texts aren't."""
    documents = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language.train(documents.where(~held_out))
    rng = random.Random(3)
    unknown = [
        "Komisja spotka się ponownie w czwartek, aby omówić nowy budżet i jego skutki dla szkół.",
        "A bizottság csütörtökön ismét összeül, hogy megvitassa az új költségvetést.",
        "Komite, yeni bütçeyi görüşmek üzere perşembe günü yeniden toplanacak.",
        *(" ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(20)) for _ in range(5)),
    ]
    strange = spark.createDataFrame([(text,) for text in unknown], "text string")
    assert all(row.rejected for row in strange.select(language.predict(F.col("text"), model).alias("p")).select("p.*").collect())
    clean = documents.where(held_out & F.col("text").rlike(r"\p{L}")).select(F.substring("text", 1, 120).alias("text"))
    rejected = [row.rejected for row in clean.select(language.predict(F.col("text"), model).alias("p")).select("p.*").collect()]
    assert sum(rejected) <= 0.01 * len(rejected)


def test_quality_of_unseen_texts(spark):
    rng = random.Random(9)
    texts = [(i, sentence(rng, "en", 40) if i % 2 else sentence(rng, "en", 40).upper().replace(" ", "!! "), i % 2) for i in range(200)] + [(200, None, None), (201, "", 1)]
    described = quality.described(spark.createDataFrame(texts, "i int, text string, quality int"))
    model = quality.train(described.where("i < 100"))
    found = quality.score(described, model).where("i >= 100").collect()
    assert all((r.score > 0.7) == bool(r.quality) for r in found if r.i < 200) and all(0 <= r.score <= 1 for r in found)
    assert quality.train(described.where("quality = 5")).rules == ()


def test_tokens_equal_the_library_and_decode(documents, rows, monkeypatch):
    ranks = tokens.read_ranks(tokens.default_ranks())
    plain = tiktoken.Encoding("own", pat_str=tokens.PATTERN, mergeable_ranks=tokens.encoding(ranks)._mergeable_ranks, special_tokens={})
    found = {(r.text, r.n_tokens, bytes(r.ids), bytes(r.back)) for r in tokens.tokenize(documents, tokens.default_ranks()).withColumn("back", tokens.decode_column(F.col("ids"), ranks)).collect()}
    for text, count, ids, back in found:
        wanted = plain.encode_ordinary(text or "")
        assert (count, ids, back) == (len(wanted), np.array(wanted, "<u4").tobytes(), (text or "").encode())
    monkeypatch.setattr(tokens, "PIECE", 40)
    rng = random.Random(3)
    for _ in range(500):
        text = "".join(rng.choice(["the", " ", "  ", "\n", "é", "'s", "12", "!!", "　", "<|endoftext|>"]) for _ in range(rng.randrange(120)))
        assert tokens.encode(text, ranks).tolist() == plain.encode_ordinary(text)
    assert tokens.decode(tokens.encode("a" + " " * 300_000 + "b", ranks), ranks) == b"a" + b" " * 300_000 + b"b"


def test_shards_are_level_and_gapless(documents, nothing, rows):
    found = sharding.balanced_shards(documents, 5).collect()
    texts = defaultdict(list)
    for row in rows:
        texts[row[0]].append((len((row[1] or "").encode()) + 8, zlib.crc32((row[1] or "").encode())))
    assert len(found) == len(rows) and all((r.size, r.text_crc32) in texts[r.doc_id] for r in found)
    sizes, slots = defaultdict(int), defaultdict(list)
    for r in found:
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - sum(sizes.values()) / 5 <= max(r.size for r in found)
    assert sharding.balanced_shards(nothing, 5).count() == 0


def test_shared_passages_equal_all_windows(documents, nothing, rows):
    texts = {(r[0], r[1]): (r[1] or "").split() for r in rows}
    owners = defaultdict(set)
    for key, words in texts.items():
        for i in range(len(words) - 49):
            owners[tuple(words[i : i + 50])].add(key)
    wanted = {(key[0], at) for key, words in texts.items() for i in range(len(words) - 49) if len(owners[tuple(words[i : i + 50])]) > 1 for at in range(i, i + 50)}
    shared = repeats.shared_passages(documents).select(F.inline(F.expr("array(struct(key as k, begin, end), struct(other as k, other_begin as begin, other_end as end))")))
    names = documents.select("doc_id", repeats.document_key("doc_id", "text").alias("k")).distinct()
    assert {(r.doc_id, at) for r in shared.join(names, "k").collect() for at in range(r.begin, r.end)} == wanted

    once = repeats.keep_one_copy(documents)
    assert once.columns == documents.columns and once.count() == len(rows)
    left = [(r.text or "").split() for r in once.where("doc_id between 100 and 103").collect()]
    assert sorted(map(len, left)) == [60, 60, 60, 130]
    assert repeats.keep_one_copy(nothing).count() == 0


def test_passages_are_found_beside_a_shorter_match(spark):
    rng = random.Random(11)
    made = []
    for i in range(40):
        passage = sentence(rng, "en", 55).split()
        for j, part in enumerate((passage, passage, passage[4:52])):
            own = [f"own{i}x{j}x{k}" for k in range(40)]
            made.append((3 * i + j, " ".join(own[:20] + part + own[20:])))
    once = repeats.keep_one_copy(spark.createDataFrame(made, "doc_id long, text string")).collect()
    sizes = {r.doc_id: len(r.text.split()) for r in once}
    assert [sorted((sizes[3 * i], sizes[3 * i + 1], sizes[3 * i + 2])) for i in range(40)] == [[40, 88, 95]] * 40


def test_every_place_of_a_leak_is_found():
    """Also short items, neighbours of each other, and whole words only."""
    rng = random.Random(6)
    item = sentence(rng, "en", 20)
    index = decontamination.index([7, 8, 9], [item, "the song", "中文问题"])
    text = item[:40] + item[43:] + item + " resting the songs; the song 这是中文问题吗 " + item
    places = [(x["passage"], text[x["begin"] : x["end"]], x["edits"]) for x in decontamination.find(text, index)]
    assert places == [(7, item[:40] + item[43:], 3), (7, item, 0), (8, "the song", 0), (9, "中文问题", 0), (7, item, 0)]


def passages_by_brute_force(texts, size):
    """The words of each text, by number, that lie in a stretch of size words that another text holds too."""
    stretches = defaultdict(set)
    for i, words in enumerate(texts):
        for at in range(len(words) - size + 1):
            stretches[tuple(words[at : at + size])].add(i)
    return [{k for at in range(len(words) - size + 1) if stretches[tuple(words[at : at + size])] != {i} for k in range(at, at + size)} for i, words in enumerate(texts)]


@pytest.mark.parametrize("common", [0, 5, 10_000])
def test_passages_equal_brute_force(spark, common):
    """However common a beginning is, whether its suffixes are sorted or grouped."""
    rng = random.Random(3)
    sources = [[f"s{i}w{rng.randrange(400)}" for _ in range(150)] for i in range(6)]
    texts = []
    for i in range(150):
        words = [f"own{i}x{k}" for k in range(rng.randrange(20))]
        for source in rng.sample(sources, rng.randrange(1, 4)):
            begin = rng.randrange(100)
            words += source[begin : begin + rng.randrange(30, 90)] + [f"own{i}y{k}" for k in range(rng.randrange(3))]
        texts.append(words)
    documents = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc_id long, text string")
    keys = {r.key: r.doc_id for r in documents.select("doc_id", repeats.document_key("doc_id", "text").alias("key")).collect()}
    found = [set() for _ in texts]
    for r in repeats.shared_passages(documents, common=common).collect():
        one, other = texts[keys[r.key]][r.begin : r.end], texts[keys[r.other]][r.other_begin : r.other_end]
        assert one == other and len(one) >= 50 and r.other < r.key
        found[keys[r.key]] |= set(range(r.begin, r.end))
        found[keys[r.other]] |= set(range(r.other_begin, r.other_end))
    assert found == passages_by_brute_force(texts, 50)


def test_passages_that_repeat_a_line_are_found_whole(spark):
    made = []
    for size in (1, 2, 9, 13, 15, 16, 40):
        line = [f"line{size}x{k}" for k in range(size)]
        for j in range(2):
            own = [f"own{size}x{j}x{k}" for k in range(40)]
            repeated = (line * 1500)[j * 5 :][:1500]
            made.append((2 * size + j, " ".join(own[:20] + repeated + own[20:])))
    once = repeats.keep_one_copy(spark.createDataFrame(made, "doc_id long, text string")).collect()
    sizes = {r.doc_id: len(r.text.split()) for r in once}
    found = {size: (max(sizes[2 * size], sizes[2 * size + 1]), min(sizes[2 * size], sizes[2 * size + 1])) for size in (1, 2, 9, 13, 15, 16, 40)}
    assert all(most == 1540 and 40 <= least <= 45 for most, least in found.values()), found


def test_vector_links_equal_all_pairs(spark):
    rng = np.random.default_rng(6)
    base = rng.normal(size=(300, 16))
    made = np.concatenate([base, base[:80] + rng.normal(size=(80, 16)) * 0.05, base[:10], base[:10] * 3]).tolist()
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] + [0.0] * 15, [1.0, 2.0]]
    table = spark.createDataFrame(list(enumerate(made + odd)), "vec_id long, embedding array<double>")
    units = np.array(made) / np.linalg.norm(made, axis=1, keepdims=True)
    links = (units @ units.T >= 0.95).sum(axis=1) - 1
    found = {r.vec_id: r for r in vectors.near_duplicates(table, leaf=40).collect()}
    assert np.mean([found[i].n_links == n for i, n in enumerate(links)]) > 0.98
    assert all(found[i].component_id == found[i].vec_id and found[i].n_links == 0 and found[i].kept for i in range(len(made), len(made) + len(odd)))
    assert all(found[380 + i].component_id == i and not found[380 + i].kept for i in range(10))
    assert vectors.near_duplicates(table.where("false")).count() == 0


def test_vectors_of_every_length_are_compared(spark):
    rng = np.random.default_rng(9)
    made = {size: rng.normal(size=(count, size)) for size, count in ((16, 400), (24, 300), (8, 1))}
    rows = [(vector * scale).tolist() for vectors_ in made.values() for scale in (1, 2) for vector in vectors_]
    table = spark.createDataFrame([(i, row, 0, "x") for i, row in enumerate(rows)], "vec_id long, embedding array<double>, home int, node string")
    found = {row.vec_id: row for row in vectors.near_duplicates(table, leaf=40, sample=300).collect()}
    first = {i + start: i % count + start for start, count in ((0, 400), (800, 300), (1400, 1)) for i in range(2 * count)}
    assert {i: row.component_id for i, row in found.items()} == first
    assert np.mean([row.n_links == 1 for i, row in found.items() if i < 1400]) > 0.98


def test_vector_links_within_a_large_group_of_near_copies(spark):
    rng = np.random.default_rng(7)
    centre = rng.normal(size=32)
    centre /= np.linalg.norm(centre)
    around = centre + rng.normal(size=(4000, 32)) * 0.25 / np.sqrt(32)
    made = np.concatenate([around, rng.normal(size=(4000, 32))])
    made /= np.linalg.norm(made, axis=1, keepdims=True)
    links = (made @ made.T >= 0.95).sum(axis=1) - 1
    assert links[:4000].mean() > 500
    table = spark.createDataFrame(pd.DataFrame({"vec_id": range(len(made)), "embedding": made.tolist()}))
    found = vectors.near_duplicates(table).toPandas().set_index("vec_id")["n_links"]
    assert found.sum() > 0.999 * links.sum() and (found.sort_index().to_numpy() <= links).all()
