"""Packing documents into sequences. All texts are made up."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tierlake.llm import packing
from tierlake.llm.packing import best_fit, evolve, fewest, pack_documents


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_every_token_has_one_place(spark, tokenizer_file):
    from tokenizers import Tokenizer

    texts = [None, "", "One.", "two words " * 3, "a b c d e f g " * 11, "x" * 4000, *("word " * n for n in range(60))]
    rows = [*enumerate(texts), (None, "no id"), (2, "One.")]
    docs = spark.createDataFrame([(i, t, 1, "x", b"") for i, t in rows], "doc_id long, text string, lot int, piece string, number binary")
    got = pack_documents(docs, tokenizer_file, room=32)
    assert got.columns == ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    got = got.collect()
    codec, wanted = Tokenizer.from_file(tokenizer_file), Counter()
    for i, text in rows:
        ids = np.array([*codec.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        first = len(ids) % 32 or 32
        for piece, end in enumerate(range(first, len(ids) + 1, 32)):
            start = max(0, end - 32) if piece else 0
            wanted[i, piece, start, end - start, zlib.crc32(ids[start:end].tobytes())] += 1
    assert Counter(tuple(r)[:5] for r in got) == wanted
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        ends = np.cumsum([length for _, length in sorted(places)])
        assert [offset for offset, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 32
    assert len(sequences) <= 1 + -(-sum(r.length for r in got) // 32)
    assert pack_documents(docs.limit(0), tokenizer_file).count() == 0


def test_lots_are_packed_apart(spark, tokenizer_file, monkeypatch):
    monkeypatch.setattr(packing, "LOT", 50)
    docs = spark.range(400).selectExpr("id AS doc_id", "repeat('a ', int(id % 37)) AS text")
    got = pack_documents(docs, tokenizer_file, room=64).collect()
    used = Counter()
    for r in got:
        used[r.sequence_id] += r.length
    assert len(got) == 400 and max(used.values()) <= 64 and len({i >> 32 for i in used}) > 5
    assert len(used) <= sum(used.values()) / 64 + 9


def test_evolution_beats_best_fit_where_lengths_are_awkward():
    lengths = np.random.default_rng(1).integers(250, 520, 1000)
    fitted = best_fit([], sorted(lengths.tolist(), reverse=True), 1024)
    population: list = []
    for epoch in range(3):
        population = evolve(lengths, population, 1024, epoch)
        for found in population:
            assert Counter(n for pieces in found for n in pieces) == Counter(lengths.tolist())
            assert max(map(sum, found)) <= 1024
    assert fewest(lengths, 1024) <= len(population[0]) < 0.97 * len(fitted)


def test_lower_bound():
    assert fewest(np.array([6, 6, 6, 4]), 10) == 3
    assert fewest(np.array([5, 5, 5]), 10) == 2
    assert fewest(np.array([7, 7, 4, 4]), 10) == 3
    assert fewest(np.array([1]), 10) == 1
