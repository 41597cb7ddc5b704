"""Drawing documents that resemble a target, against a plain statement of the rule. All texts are made up."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from tierlake.llm import target_sampling
from tierlake.llm.target_sampling import draw_like_target, rank_by_target

SCHEMA = "doc_id long, text string, rank string, place int, features binary"


def buckets_of(text, longest, buckets):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode())
    runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % buckets for r in runs]


def expected(docs, target, percent, least, longest, buckets):
    read = [(i, *buckets_of(t, longest, buckets)) for i, t in docs]
    s = Counter(b for _, _, found in read for b in found)
    t = Counter(b for text in target for b in buckets_of(text, longest, buckets)[1])
    many, few = sum(s.values()) + buckets, sum(t.values()) + buckets
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * many / ((s[b] + 1) * few))) for b in s}
    rows = []
    for i, n, found in read:
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        rows.append((i, n, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    able = sorted((r for r in rows if r[1] >= least), key=lambda r: (-r[4], -1 if r[0] is None else r[0]))
    places = {r[0]: k + 1 for k, r in enumerate(able[: len(able) * percent // 100])}
    return {(i, *rest, places.get(i)) for i, _, *rest in rows}


@pytest.mark.parametrize("longest", [1, 3])
def test_long_texts_are_read_in_stretches(monkeypatch, longest):
    monkeypatch.setattr(target_sampling, "STRETCH", 10)
    text = "Ab, cd éfgh\n" * 9 + "x" * 50 + " Y z" + "." * 30 + "日本 end"
    n_words, found = target_sampling.FeatureBuckets(97).of(text, longest)
    wanted, runs = buckets_of(text, longest, 97)
    assert n_words == wanted and sorted(found.tolist()) == sorted(runs)


@pytest.mark.parametrize("longest", [1, 3])
def test_draw_equals_its_rule(spark, longest):
    letters = ["Ab", "cd", "Éf", "gH", "日本", "x1", "é", "0"]
    texts = ["".join(letters[(i * k + k * k) % 8] + " ,\n.-"[(i + k) % 5] * (k % 3 > 0) for k in range(i * 3)) for i in range(60)]
    docs = [*enumerate(texts), (None, "ab cd ab cd ab"), (60, None), (61, ""), (62, "..."), (63, "ab" * 500)]
    target = ["ab cd ab", "cd éf", None, ""]
    frame = spark.createDataFrame([(i, t, "x", 1, b"") for i, t in docs], SCHEMA)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    got = rank_by_target(frame, wanted, percent=30, least_words=5, longest=longest, buckets=97)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert set(map(tuple, got.collect())) == expected(docs, target, 30, 5, longest, 97)


def test_odd_tables(spark):
    text = "one two three"
    frame = spark.createDataFrame([(1, text, "x", 1, b"")] * 4 + [(2, text, "y", 2, b"")], SCHEMA)
    wanted = spark.createDataFrame([("two",)], "text string")
    ranked = rank_by_target(frame, wanted.limit(0), percent=40, least_words=1)
    assert ranked.count() == 5 and ranked.where("rank IS NOT NULL").count() == 2
    drawn = draw_like_target(frame, wanted, percent=100, least_words=1)
    assert drawn.columns == frame.columns and drawn.count() == 5
    assert rank_by_target(frame.limit(0), wanted).count() == 0
