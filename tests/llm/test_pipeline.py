"""The stages from documents to token ids, each on small tables with odd rows; all texts are made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pytest

import corpus_pipeline
from tollgauge.sources.warehouse import default_root

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, language string, component_id long, places string"
WORDS = {"en": "the and of water house river morning people little under green letter".split(), "de": "der und das wasser haus fluss morgen leute kleine unter brief schön".split()}
ITEM = "which of these seven planets was first described by the astronomer who lived beside the northern harbour"


def prose(rng, lang, count):
    return " ".join(rng.choice(WORDS[lang]) for _ in range(count))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    found = {i: (prose(rng, lang := ["en", "de"][i % 2], 60), lang) for i in range(30)}
    shared = prose(rng, "en", 60)
    found |= {40 + i: (f"{prose(rng, 'en', 40)} {shared} {prose(rng, 'en', 40)}", None) for i in range(2)}
    found |= {50: found[0], 51: (found[1][0] + " und", "de"), 60: (f"{prose(rng, 'en', 30)} {ITEM} {prose(rng, 'en', 30)}", "en")}
    return found | {70: (None, None), 71: ("", "en"), 72: ("12 !?", None), 73: (prose(rng, "de", 30_000), "de")}


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, text, lang, "x", len(text or ""), "other", -1, None) for i, (text, lang) in texts.items()]
    return spark.createDataFrame([*rows, rows[3]], DOCUMENTS).cache()


@pytest.fixture(scope="module")
def folder(spark):
    found = default_root(spark, "pipeline_test")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{found}/benchmark.parquet")
    return found


def kept(df):
    return sorted(row.doc_id for row in df.select("doc_id").collect())


def test_language_stage_drops_texts_in_no_language(spark, documents, texts, folder):
    found = corpus_pipeline.known_language(spark, documents, folder)
    assert found.columns == documents.columns
    assert kept(found) == sorted([*(texts.keys() - {70, 71, 72}), 3])
    assert {row.lang for row in found.where("doc_id in (40, 41)").collect()} == {"en"}


def test_one_document_of_each_group_stays(spark, documents, texts, folder):
    found = corpus_pipeline.one_of_each_group(spark, documents, folder)
    # the three texts without a word are alike
    assert found.columns == documents.columns
    assert not {50, 71} & set(kept(found)) and set(kept(found)) >= texts.keys() - {50, 51, 71, 72}
    assert len(kept(found)) == len(set(kept(found)))


def test_a_shared_passage_stays_once(spark, documents, texts, folder):
    pair = documents.where("doc_id in (40, 41, 70, 71, 5)")
    found = {row.doc_id: row for row in corpus_pipeline.passages_once(spark, pair, folder).collect()}
    assert sorted(found) == [5, 40, 41] and found[5].text == texts[5][0]
    assert sorted(len(found[i].text.split()) for i in (40, 41))[1] == 140 and min(len(found[i].text.split()) for i in (40, 41)) <= 80
    assert all(row.n_chars == len(row.text) for row in found.values())


def test_documents_with_a_benchmark_item_go(spark, documents, texts, folder):
    found = corpus_pipeline.without_benchmarks(spark, documents, folder)
    assert found.columns == documents.columns and kept(found) == sorted([*(texts.keys() - {60}), 3])


def test_tokens_count_every_document(spark, documents, texts, folder):
    found = corpus_pipeline.token_ids(spark, documents, folder).collect()
    assert sorted(row.doc_id for row in found) == sorted([*texts, 3])
    assert all(len(np.frombuffer(row.ids, "<u4")) == row.n_tokens for row in found)
    assert {row.n_tokens for row in found if row.doc_id in (70, 71)} == {0}


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_an_empty_table_stays_empty(spark, documents, folder, name):
    assert dict(corpus_pipeline.STAGES)[name](spark, documents.where("false"), folder).count() == 0
