"""Operators on documents, against plain statements of their rules. All texts are made up."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tierlake.llm import bpe, near_copies
from tierlake.llm.grams import segments
from tierlake.llm.language_id import LanguageModel
from tierlake.llm.license_scan import LicenseScanner
from tierlake.llm.line_dedup import drop_shared_lines
from tierlake.llm.mixing import Mix
from tierlake.llm.near_copies import drop_near_copies, near_copy_classes, shingles, signatures
from tierlake.llm.passage_dedup import repeated_passages
from tierlake.llm.toxicity import ToxicityModel
from tierlake.llm.words import text_bytes

SYLLABLES = ["ba", "ko", "ri", "tun", "ser", "mil", "dov", "gha", "pel", "zu"]


def prose(seed: int, words: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices(SYLLABLES, k=draw.randint(2, 4))) for _ in range(words)]


def documents(spark, rows):
    """Rows of (id, text), with columns whose names operators might use themselves."""
    return spark.createDataFrame(
        [(i, text, "x", 1, b"s") for i, text in rows], "doc_id long, text string, doc string, version int, band binary")


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_pieces_join_to_the_whole_text_s_ids(vocabulary):
    from tokenizers import Tokenizer

    with open(vocabulary, encoding="utf-8") as f:
        definition = f.read()
    whole, encoder, draw = Tokenizer.from_str(definition), bpe.BytePairEncoder(bpe.read_vocabulary(definition), piece_bytes=64), random.Random(1)
    parts = ["a", "aab", "' ", "'", "'re", "s", " ", "  ", "\n\n", "é", "the", "ing", "<|endoftext|>", "<|endo", "!", "1",
             "\xa0", "日本", "x" * 50, " " * 40, "\x1c"]
    for _ in range(500):
        text = "".join(draw.choices(draw.sample(parts, draw.randint(1, 6)), k=draw.randint(0, 300)))
        ids = encoder.encode(text)
        assert list(ids) == whole.encode(text, add_special_tokens=False).ids
        assert encoder.decode(ids) == whole.decode(list(ids), skip_special_tokens=False) == text


def test_encoding_columns(spark, vocabulary):
    codec = bpe.BytePairColumns(spark, vocabulary)
    docs = documents(spark, [(1, "Some words."), (2, None), (3, ""), (None, "x" * 100_000)])
    got = docs.select("text", codec.encode("text").alias("ids")).select(
        "text", F.size("ids"), codec.decode("ids"), bpe.ids_digest("ids")).collect()
    assert all(r[2] == (r[0] or "") for r in got)
    assert [r[1] for r in got if not r[0]] == [0, 0]
    assert {r[3] for r in got if not r[0]} == {hashlib.sha256(b"").hexdigest()}
    assert docs.limit(0).select(codec.encode("text")).count() == 0
    both = codec.round_trip(docs.withColumn("token_ids", F.lit("old")), decoded="text")
    assert both.columns == ["doc_id", "doc", "version", "band", "token_ids", "text"]
    assert sorted((r.text, len(r.token_ids)) for r in both.collect()) == sorted((r[0] or "", r[1]) for r in got)


def test_shared_lines(spark):
    rows = [(1, "  Shared LINE here\nown line one\nshort"), (2, "shared line here\t\nshort\nown line two\n"), (3, None),
            (3, ""), (4, "É shared accent\nshared line here"), (5, "é shared accent"), (None, "shared line here"),
            (6, "twice in one row\ntwice in one row"), (6, "twice in one row")]
    got = drop_shared_lines(documents(spark, rows).withColumn("n_lines", F.lit("old")))
    assert got.columns == ["doc_id", "text", "doc", "version", "band", "n_lines", "n_dropped"]
    texts = sorted((r.doc_id or 0, r.text, r.n_lines, r.n_dropped) for r in got.fillna({"text": "null"}).collect())
    assert texts == sorted([
        (0, "shared line here", 1, 0), (1, "  Shared LINE here\nown line one\nshort", 3, 0),
        (2, "short\nown line two\n", 4, 1), (3, "null", 1, 0), (3, "", 1, 0), (4, "É shared accent", 2, 1),
        (5, "é shared accent", 1, 0), (6, "twice in one row\ntwice in one row", 2, 0), (6, "twice in one row", 1, 0)])
    assert drop_shared_lines(documents(spark, [])).count() == 0


def test_shared_lines_of_random_texts_and_a_long_one(spark):
    draw = random.Random(2)
    some = [f"{' ' * (i % 2)}Line number {i}" for i in range(30)] + ["", "short"]
    rows = [(i, "\n".join(draw.choices(some, k=draw.randint(1, 12)))) for i in range(80)]
    # A long text must take time in proportion to its lines: some seconds, not hours.
    rows.append((99, "\n".join(f"line number {i}" for i in range(200_000))))
    owners = {}
    for i, text in rows:
        for key in {line.strip().lower() for line in text.split("\n")}:
            owners.setdefault(key, i)
    got = {r.doc_id: r for r in drop_shared_lines(documents(spark, rows)).collect()}
    for i, text in rows:
        lines = text.split("\n")
        kept = [line for line in lines if len(line.strip()) < 10 or owners[line.strip().lower()] == i]
        assert (got[i].text, got[i].n_lines, got[i].n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))


def test_signatures_estimate_similarity():
    base = prose(1, 2000)
    cells, first = shingles(pa.array([" ".join(base), " ".join(base[:1800] + prose(2, 200)), "one two", ""]))
    sets = [set(cells[a:b].tolist()) for a, b in zip(first[:-1], first[1:])]
    rows = signatures(cells, first, 2000)
    true = len(sets[0] & sets[1]) / len(sets[0] | sets[1])
    assert abs((rows[0] == rows[1]).mean() - true) < 0.05
    assert (rows[0] == rows[2]).mean() < 0.01 and not rows[3].any()


def test_near_copies(spark):
    base, other = prose(3, 300), prose(4, 300)
    edited = base[:150] + ["new"] + base[151:]
    rows = [(7, " ".join(base)), (3, " ".join(edited)), (9, " ".join(base).upper()), (4, " ".join(other)), (5, ""), (6, None),
            (8, "two words"), (10, "Two, words"), (None, " ".join(base)), (4, " ".join(other)),
            (11, " ".join(base[:150] + prose(5, 150)))]
    docs = documents(spark, rows)
    classes = {(r.doc, r.class_id) for r in near_copy_classes(docs).collect()}
    assert classes == {(7, 3), (3, 3), (9, 3), (4, 4), (5, 5), (6, 6), (8, 8), (10, 8), (11, 11)}
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 3, 4, 5, 6, 8, 11]
    assert near_copy_classes(documents(spark, [])).count() == 0


def test_copies_that_are_alike_only_through_their_original(spark):
    original = prose(20, 400)

    def copy(seed: int) -> str:
        words = list(original)
        for at in random.Random(seed).sample(range(80), 7):
            words[at * 5] = f"edit{seed}"
        return " ".join(words)

    rows = [(i, copy(i)) for i in range(1, 120)]
    rows[60] = (61, " ".join(original))
    sets = [set(zip(*[text.split()[i:] for i in range(5)])) for _, text in rows]
    alike = lambda a, b: len(a & b) / len(a | b)
    assert min(alike(sets[60], s) for s in sets) >= 0.8 > max(alike(sets[0], s) for s in sets[1:60])
    assert {r.class_id for r in near_copy_classes(documents(spark, rows)).collect()} == {1}


def test_copies_among_many_texts_from_one_template(spark):
    template = prose(30, 400)
    rows = []
    for pair in range(300):
        draw = random.Random(pair)
        places = draw.sample(range(80), 10)
        for copy, own in enumerate((places[2:6], places[6:])):
            words = list(template)
            for at in places[:2]:
                words[at * 5] = f"pair{pair}"
            for at in own:
                words[at * 5] = f"copy{pair}x{copy}"
            rows.append((2 * pair + copy, " ".join(words)))
    sets = [set(zip(*[text.split()[i:] for i in range(5)])) for _, text in rows]
    want = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if both >= 0.8 * (len(a) + len(sets[j]) - both) and want[i] != want[j]:
                want = [min(want[i], want[j]) if w in (want[i], want[j]) else w for w in want]
    assert len(set(want)) > 200
    assert {r.doc: r.class_id for r in near_copy_classes(documents(spark, rows)).collect()} == dict(enumerate(want))


def test_near_copies_are_compared_once(spark, monkeypatch, tmp_path):
    def noted(name):
        compare, notes = getattr(near_copies, name), str(tmp_path / name)

        def noting(left: pa.Array, right: pa.Array) -> pa.Array:
            with open(notes, "a") as f:
                f.writelines(f"{hash_of(a)} {hash_of(b)}\n" for a, b in zip(left.to_pylist(), right.to_pylist()))
            return compare(left, right)

        return noting

    hash_of = lambda x: hashlib.sha256(x if isinstance(x, bytes) else x.encode()).hexdigest()
    for name in ("_similarity", "_agreement"):
        monkeypatch.setattr(near_copies, name, noted(name))
    template, rows = prose(40, 300), []
    for i in range(40):
        words = list(template)
        for at in random.Random(i).sample(range(300), 1 + i % 6):
            words[at] = f"changed{i}"
        rows.append((i, " ".join(words)))
    near_copy_classes(documents(spark, rows)).collect()
    texts, signed = (Counter((tmp_path / name).read_text().splitlines()) for name in ("_similarity", "_agreement"))
    assert set(texts.values()) == {1}
    # Once with the ends of their bands, and once with what is most like those.
    assert set(signed.values()) <= {1, 2}


def test_languages_of_texts_not_learned_from(spark):
    english = "the cat and the dog are in this house with all of them when it rains on that day".split()
    german = "der hund und die katze sind in diesem haus mit allen wenn es an dem tag regnet nicht".split()
    text = lambda words, seed: " ".join(random.Random(seed).choices(words, k=40))
    learned = spark.createDataFrame(
        [(text(w, i), lang) for i in range(40) for w, lang in ((english, "en"), (german, "de"))] + [(None, "en"), ("x", None)],
        "text string, lang string")
    model = LanguageModel.fit(learned)
    asked = [(text(english, 99), "en"), (text(german, 98), "de"), (text(german, 97) * 50, "de"), (None, "und"), ("", "und"),
             ("12 !", "und")]
    got = spark.createDataFrame(asked, "text string, want string").select("want", model.detect(spark, "text").alias("f")).collect()
    assert all(r.want == r.f.lang and 0 <= r.f.score <= 1 for r in got)
    nothing = LanguageModel.fit(learned.limit(0))
    assert learned.select(nothing.detect(spark, "text").lang).distinct().collect() == [("und",)]


def test_toxicity_of_texts_not_learned_from(spark):
    # Made-up prose; "vexwort" stands for an insult.
    rows = [(" ".join(prose(i, 60) + (["Vexwort"] if i % 4 == 0 else []) + prose(-i, 60)), int(i % 4 == 0)) for i in range(1, 400)]
    model = ToxicityModel.fit(spark.createDataFrame([*rows, (None, 1), ("x", None)], "text string, toxic int"))
    asked = [(" ".join(prose(9001, 3000)) + " you vexwort!", 1), (" ".join(prose(9002, 3000)), 0), ("vexwort", 1), ("", 0), (None, 0)]
    got = spark.createDataFrame(asked, "text string, want int").select("want", model.score(spark, "text").alias("s")).collect()
    assert all(0 <= r.s <= 1 and (r.s >= 0.5) == bool(r.want) for r in got), got
    blank = ToxicityModel.fit(spark.createDataFrame([], "text string, toxic int"))
    assert spark.range(1).select(blank.score(spark, F.lit("x"))).first()[0] < 0.5


def test_small_classes_keep_what_was_seen_once(spark):
    # Random letters have millions of different grams.
    noise = ["".join(random.Random(i).choices("abcdefghijklmnopqrstuvwxyz", k=2_600_000)) for i in range(2)]
    rare = " ".join(prose(70, 300))
    model = LanguageModel.fit(spark.createDataFrame([(noise[0], "many"), (rare, "few")], "text string, lang string"))
    found = spark.createDataFrame([(rare[300:900],)], "text string").select(model.detect(spark, "text").lang).first()
    assert found[0] == "few"

    insults = ["".join(random.Random(i).choices("0123456789", k=40)) for i in range(20)]
    rows = [*((text, 0) for text in noise), *((text, 1) for text in insults), *((" ".join(prose(i, 9)), 0) for i in range(20))]
    levels = ToxicityModel.fit(spark.createDataFrame(rows, "text string, toxic int")).contexts.levels
    known = [levels[-1].grams.find(next(segments(*text_bytes(pa.array([text]))))[2]) >= 0 for text in insults]
    assert sum(all(k) for k in known) >= 10


def test_mix_meets_its_targets(spark):
    rows = [(i, " ".join(prose(i, 30 + i)), "abcd"[i % 4] if i % 4 < 3 else None) for i in range(1, 200)]
    rows += [(500, None, "a"), (501, "", "a"), (None, "five words without an id", "a"), (7, rows[6][1], rows[6][2])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = [Mix(docs).report().collect() for _ in range(2)]
    assert sorted(map(str, found[0])) == sorted(map(str, found[1])) and len(found[0]) == len(rows)
    assert all(r.taken <= 2 * r.size for r in found[0])
    for target in {r.target for r in found[0]}:
        assert abs(sum(r.taken for r in found[0] if r.target == target) - target) <= 128
    assert abs(sum({r.target for r in found[0]}) - 1.5 * sum(r.size for r in found[0])) < 1e-6
    mixed = Mix(docs, block_words=16).documents()
    taken = Mix(docs, block_words=16).report().agg(F.sum("taken")).first()[0]
    assert mixed.columns == docs.columns
    assert abs(sum(len(r.text.split()) for r in mixed.collect()) - taken) <= 100
    assert Mix(docs.limit(0)).report().count() == 0 and Mix(docs.limit(0)).documents().count() == 0


def test_mix_reads_its_plan_without_python_workers(spark):
    docs = spark.createDataFrame([(i, " ".join(prose(i, 30)), "ab"[i % 2]) for i in range(9)], "doc_id long, text string, source string")
    counts = Mix(docs).slots._jdf.queryExecution().analyzed().toString()
    assert "LocalRelation" in counts and "LogicalRDD" not in counts


def test_passages_survive_insertions(spark):
    passage, filler = prose(50, 60), [prose(60 + i, 80) for i in range(4)]
    rows = [(1, " ".join(filler[0] + passage)), (2, " ".join(["Inserted"] + filler[1] + [w.upper() for w in passage] + filler[2])),
            (3, " ".join(filler[3])), (4, None), (5, "a " * 5000), (None, " ".join(passage))]
    found = repeated_passages(documents(spark, rows)).collect()
    assert [(r.doc, r.first_doc) for r in found] == [(2, 1)]
    assert 81 <= found[0].begin_word < 100 and 125 < found[0].end_word <= 141
    assert repeated_passages(documents(spark, [])).count() == 0


def test_license_notices(spark):
    notice = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
              "associated documentation files (the \"Software\"), to deal in the Software without any restriction, including "
              "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
              "copies of the Software")
    rows = [(1, f"é {notice} end"), (2, "Licensed under the Apache License, Version 2.0."), (3, "the license is under the bed"),
            (4, None), (5, "")]
    found = LicenseScanner().scan(documents(spark, rows)).orderBy("doc").collect()
    assert [(r.doc, r.license) for r in found] == [(1, "MIT"), (2, "Apache-2.0")]
    assert found[0].passage == notice and (found[0].begin, found[0].end) == (2, 2 + len(notice))
    assert 0.9 < found[0].coverage <= 1 and found[1].coverage == 1


def test_license_versions_are_told_apart():
    grant = "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by " \
            "the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    texts = {
        grant.format("program", "General Public License", "2"): "GPL-2.0",
        grant.format("program", "General Public License", "3"): "GPL-3.0",
        grant.format("library", "Lesser General Public License", "2.1"): "LGPL-2.1",
        grant.format("program", "Lesser General Public License", "3"): "LGPL-3.0",
        grant.format("program", "Affero General Public License", "3"): "AGPL-3.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Licensed under CC BY-SA 4.0.": "CC-BY-SA-4.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": "CC-BY-SA-4.0",
        "Released under the MIT License.": "MIT",
        "Released under the Foo License.": None,
        "Some words. All rights reserved.": "LicenseRef-All-Rights-Reserved",
    }
    found = LicenseScanner()._scan_batch(pa.record_batch({"doc": list(range(len(texts))), "text": list(texts)}))
    assert list(zip(found["doc"].to_pylist(), found["license"].to_pylist())) == [
        (i, name) for i, name in enumerate(texts.values()) if name]
