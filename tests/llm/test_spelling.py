"""Spelling variants against plain statements of the rules. All words are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from tierlake.llm import spelling
from tierlake.llm.spelling import Subtree, one_edit, spelling_variants, text_words


def near(a: str, b: str) -> bool:
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def some_words(letters: str, count: int, longest: int, seed: int) -> list[str]:
    draw = random.Random(seed)
    words = {"".join(draw.choices(letters, k=draw.randint(1, longest))) for _ in range(count)}
    for word in sorted(words):
        cut = draw.randrange(len(word))
        words.add(word[:cut] + draw.choice(letters) + word[cut + draw.randint(0, 1) :])
    return sorted(words)


@pytest.mark.parametrize("letters,longest,leaf", [("ab", 8, 1), ("enié日z", 9, 4), ("a", 300, 2), ("abcdefghij", 40, 48)])
def test_search_finds_all_near_words(monkeypatch, letters, longest, leaf):
    monkeypatch.setattr(spelling, "LEAF_WORDS", leaf)
    words = some_words(letters, 150, longest, 3)
    a, b = Subtree(words, np.zeros(len(words), int), 0).near()
    got = Counter(frozenset((words[i], words[j])) for i, j in zip(a, b))
    assert got == Counter(frozenset((v, w)) for v in words for w in words if v < w and near(v, w))


def test_one_edit():
    assert one_edit("word", "ward") and one_edit("word", "wor") and one_edit("aab", "ab")
    assert not one_edit("word", "word") and not one_edit("word", "wxyd") and not one_edit("word", "wxd")


@pytest.mark.parametrize("subtree_words", [1 << 15, 20])
def test_variants_equal_their_rule(spark, monkeypatch, subtree_words):
    monkeypatch.setattr(spelling, "SUBTREE_WORDS", subtree_words)
    draw = random.Random(5)
    counts = {w: draw.choice((1, 2, 3, 25, 400)) for w in some_words("enéx", 120, 7, 4)}
    rows = [(w, 1, "x", b"") for w, n in counts.items() for _ in range(n)] + [(None, 1, "x", b"")] * 3
    frame = spark.createDataFrame(draw.sample(rows, len(rows)), "word string, n int, form string, place binary")
    got = spelling_variants(frame, least_letters=3)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    kept = {w: n for w, n in counts.items() if len(w) >= 3 and n >= 2}
    forms, beside = {}, {w: [v for v in kept if near(v, w)] for w in kept}
    for w, found in beside.items():
        best = min(found, key=lambda v: (-kept[v], v), default=None)
        if best and kept[best] >= 10 * kept[w]:
            forms[w] = best

    def root(word):
        return root(forms[word]) if word in forms else word

    assert any(forms.get(f) for f in forms.values())
    assert Counter(map(tuple, got.collect())) == Counter(
        (w, forms.get(w), root(w), n, len(beside[w]), kept.get(forms.get(w))) for w, n in kept.items())


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([("short",), (None,)], "word string")).count() == 0


def test_words_of_texts(spark):
    long = "Wörd, über×x " * 9000 + "y" * 70_000 + "\n" + "z" * 70_000
    rows = [(1, "One2two É'à\nA"), (2, None), (3, ""), (None, "x-y"), (4, long)]
    docs = spark.createDataFrame([(i, t, "w", 1) for i, t in rows], "doc_id long, text string, word string, piece int")
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    wanted = Counter((i, w.translate(fold)) for i, t in rows for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    assert Counter(map(tuple, text_words(docs).collect())) == wanted
