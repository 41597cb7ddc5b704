"""The corpus pipeline, stage by stage and as a whole. All texts are made up."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(["ba", "ko", "ri", "tun", "ser", "mil"], k=3)) for _ in range(words))


def corpus(spark, lang):
    texts = [*(prose(i, 60) for i in range(12)), None, "", "123 ... 456", prose(3, 60) + " more",
             "Это предложение написано на другом языке.", f"{prose(20, 40)}\n{prose(0, 60)}"]
    return spark.createDataFrame([(i, t, lang, f"s{i % 2}", len(t or "")) for i, t in enumerate(texts)], SCHEMA)


@pytest.mark.parametrize("lang,foreign_stays", [("xx", False), (None, True)])
def test_language_stage(spark, lang, foreign_stays):
    docs = corpus(spark, lang)
    learned = docs.where("doc_id != 16").union(docs.where("doc_id = 16").selectExpr("doc_id", "text", "NULL", "source", "n_chars"))
    kept = pipeline.known_language(spark, learned, "")
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {*range(12), 15, 17} | ({16} if foreign_stays else set())


def test_all_stages_in_order(spark, scratch):
    corpus(spark, "xx").write.parquet(f"{scratch}/documents.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    lines = pipeline.own_lines(spark, docs, scratch)
    assert lines.columns == docs.columns and {r.doc_id: r.text for r in lines.collect()}[17] == prose(20, 40)
    single = pipeline.one_of_each(spark, docs, scratch)
    assert single.columns == docs.columns and 15 not in {r.doc_id for r in single.collect()}
    rows = pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in rows} <= {*range(12), 16, 17} and len(rows) > 6
    assert all(r.n_tokens == len(r.token_ids) > 0 and r.text for r in rows)
