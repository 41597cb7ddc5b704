"""Operators on vectors, against brute force over rows that the tests draw."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tierlake.llm import vector_dedup
from tierlake.llm.top_vectors import top_inner_products
from tierlake.llm.vector_dedup import near_copy_vectors


def test_top_inner_products(spark):
    rows = np.random.default_rng(1).integers(-50, 50, (700, 8))
    rows[10] = rows[11] = rows[12]
    table = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(rows)], "id long, vector array<long>")
    found = top_inner_products(table, table.where("id % 50 = 0"), k=10, part_rows=200, query_rows=5)
    got = [tuple(r) for r in found.orderBy("query_id", "rank").collect()]
    want = []
    for q in range(0, 700, 50):
        scores = rows @ rows[q]
        best = [i for i in np.lexsort((np.arange(700), -scores)) if i != q][:10]
        want += [(q, n + 1, int(i), int(scores[i])) for n, i in enumerate(best)]
    assert got == want
    few = table.where("id < 3")
    assert top_inner_products(few, few).count() == 6
    assert top_inner_products(few.limit(0), few.limit(0)).count() == 0


def test_near_copy_vectors(spark):
    draw = np.random.default_rng(2)
    base = draw.standard_normal((30, 32))
    # Groups of different spread, a chain, copies, and vectors that link with nothing.
    rows = [b + draw.standard_normal(32) * spread for b, spread in zip(base, np.linspace(0, 0.5, 30)) for _ in range(12)]
    rows += [np.cos(a) * base[0] / np.linalg.norm(base[0]) + np.sin(a) * np.eye(32)[0] for a in np.arange(0, 1.5, 0.25)]
    odd = [None, [], [0.0] * 32, [None] * 32, [float("nan")] * 32, [float("inf")] * 32, [1.0, 2.0]]
    table = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)] + [(1000 + i, r) for i, r in enumerate(odd)],
                                  "vec_id long, embedding array<double>")
    unit = np.stack(rows) / np.linalg.norm(rows, axis=1, keepdims=True)
    links = unit @ unit.T >= 0.95
    np.fill_diagonal(links, False)
    least = np.arange(len(rows))
    for _ in rows:
        least = np.minimum(least, np.where(links, least, len(rows)).min(axis=1))
    want = {i: (int(links[i].sum()), int(least[i])) for i in range(len(rows))} | {1000 + i: (0, 1000 + i) for i in range(len(odd))}
    got = {r.id: (r.n_links, r.component_id) for r in near_copy_vectors(table, part_rows=8).collect()}
    assert got.keys() == want.keys()
    assert sum(n for n, _ in got.values()) >= 0.98 * sum(n for n, _ in want.values())
    assert all(got[i][0] <= want[i][0] for i in want)
    assert sum(got[i][1] != want[i][1] for i in want) <= 2
    assert near_copy_vectors(table.limit(0)).count() == 0


def test_near_copy_vectors_with_repeated_and_missing_ids(spark):
    a, b, c = [1.0, 0.0, 0.0, 0.0], [1.0, 0.1, 0.0, 0.0], [0.0, 0.0, 1.0, 0.0]
    rows = [(1, a), (1, a), (2, b), (2, c), (3, c), (None, a), (4, None), (4, a), (5, [None, 1.0, 0.0, 0.0]), (6, [1.0, 0.0])]
    found = near_copy_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert sorted(tuple(r) for r in found.collect()) == [
        (1, 3, 1), (1, 3, 1), (2, 3, 1), (2, 4, 1), (3, 4, 1), (4, 0, 4), (4, 3, 1), (5, 0, 5), (6, 0, 6)]


def test_groups_of_one_length_share_a_rotation(monkeypatch):
    made, rotation = [], vector_dedup.rotation
    monkeypatch.setattr(vector_dedup, "rotation", lambda length, number: made.append(length) or rotation(length, number))
    keys = ["length", "band", "key", "p", "q"]

    def batch(length, key, p, q):
        """Rows 0 and 1 are alike and in different parts if there are two; row 2 is unlike them."""
        unit = np.eye(length)[[0, 0, 1]]
        same = dict(zip(keys, (length, 0, key, p, q)))
        return pa.RecordBatch.from_pylist([
            same | {"id": 10 * key + i, "part": (p, q, q)[i], "copies": i + 1, "unit": unit[i].tolist(), "earlier": [i]} for i in range(3)])

    groups = [batch(8, 1, 0, 0), batch(8, 2, 0, 0), batch(8, 3, 0, 1), batch(16, 4, 0, 0), batch(16, 5, 0, 1)]
    found = [b.to_pylist() for b in vector_dedup.group_links(groups, keys, 0.95)]
    assert found == [[{"id": 10 * k, "label": 10 * k, "n": 2}, {"id": 10 * k + 1, "label": 10 * k, "n": 1}] for k in range(1, 6)]
    assert made == [8, 16]


def test_pairs_link_in_the_first_band_that_they_share():
    keys = ["length", "band", "key", "p", "q"]
    # All are alike. In an earlier band rows 0 and 1 met, and so did rows 2 and 3.
    for p, q in ((0, 0), (0, 1)):
        rows = [dict(zip(keys, (2, 1, 7, p, q))) | {"id": i, "part": (p, q)[i % 2], "copies": 1, "unit": [1.0, 0.0], "earlier": [i // 2]}
                for i in range(4)]
        found = [r for b in vector_dedup.group_links([pa.RecordBatch.from_pylist(rows)], keys, 0.95) for r in b.to_pylist()]
        links = {0: (2, 3), 1: (2, 3), 2: (0, 1), 3: (0, 1)} if p == q else {0: (3,), 1: (2,), 2: (1,), 3: (0,)}
        assert [(r["id"], r["n"]) for r in found] == [(i, len(links[i])) for i in range(4)]
        assert [r["label"] for r in found] == ([0, 0, 0, 0] if p == q else [0, 1, 1, 0])
