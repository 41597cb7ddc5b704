"""As-of join and exact percentiles against brute force, on generated rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from tierlake.operators.asof import asof_join
from tierlake.operators.percentiles import exact_percentiles

START = dt.datetime(1969, 12, 31, 23, 0)


@pytest.mark.parametrize("slot_seconds", [7, 600, 10**6])
def test_asof_join_equals_a_search(spark, slot_seconds):
    draw = random.Random(slot_seconds)

    def at():
        return draw.choice([None, *(START + dt.timedelta(seconds=draw.randrange(0, 7200, 5)) for _ in range(9))])

    left = [(draw.choice([1, 1, 1, 2, 3, None]), i, at()) for i in range(300)]
    right = [(draw.choice([1, 1, 1, 2, None]), at(), draw.choice([1, 2, None]), draw.choice("ab")) for _ in range(120)]
    found = asof_join(spark.createDataFrame(left, "k int, id int, seen timestamp"),
                      spark.createDataFrame(right, "k int, started timestamp, rank int, name string"),
                      ["k"], "seen", "started", ties=["rank"], slot_seconds=slot_seconds)
    assert found.columns == ["k", "id", "seen", "started", "rank", "name"]
    wanted = Counter()
    for k, i, seen in left:
        earlier = [(s, r is not None, r or 0, n) for key, s, r, n in right if None not in (k, seen, s) and key == k and s <= seen]
        s, known, r, n = max(earlier, default=(None, False, None, None))
        wanted[k, i, seen, s, r if known else None, n] += 1
    assert Counter(map(tuple, found.collect())) == wanted


def test_asof_join_over_empty_tables(spark):
    left = spark.createDataFrame([(1, START)], "k int, seen timestamp")
    right = spark.createDataFrame([], "k int, started timestamp")
    assert [tuple(r) for r in asof_join(left, right, ["k"], "seen", "started").collect()] == [(1, START, None)]
    assert asof_join(left.limit(0), right, ["k"], "seen", "started").count() == 0
    with pytest.raises(ValueError):
        asof_join(left, left, ["k"], "seen", "seen")


@pytest.mark.parametrize("width", [1, 10, 10**6])
def test_percentiles_equal_a_sort(spark, width):
    draw = random.Random(width)
    rows = [(draw.choice(["x", "y", None]), draw.choice([None, draw.randint(-40, 40), 7])) for _ in range(400)] + [("z", -5)]
    groups = defaultdict(list)
    for g, v in rows:
        if v is not None:
            groups[g].append(v)
    wanted = {(g, len(v), *(sorted(v)[-(-len(v) * share // 100) - 1] for share in (1, 50, 100))) for g, v in groups.items()}
    frame = spark.createDataFrame(rows, "g string, v long")
    got = exact_percentiles(frame, ["g"], "v", {"low": 1, "mid": 50, "top": 100}, width)
    assert set(map(tuple, got.collect())) == wanted
