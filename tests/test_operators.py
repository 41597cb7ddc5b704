"""Operators on small hand-built rows, odd rows included."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.conftest import as_multiset
from tierlake.functions.parse import text_amount, text_id, text_instant
from tierlake.functions.ttl import instant
from tierlake.operators.components import connected_components
from tierlake.operators.dedupe import distinct_rows, latest_per_key
from tierlake.operators.expiry import ttl_expire, ttl_expire_columns
from tierlake.operators.joins import key_join, schema_merge_join
from tierlake.operators.ordering import global_row_number, top_n_per_group
from tierlake.operators.profile import column_profile
from tierlake.operators.unions import tier_union, union_strict
from tierlake.operators.upsert import settle_batch, upsert

UTC = dt.timezone.utc


def test_text_rules(spark):
    df = spark.createDataFrame(
        [("3",), ("03",), (" 7 ",), ("x",), ("NaN",), ("1e3",), ("-",), ("",), (None,), ("+4",), ("99999999999999999999",)],
        "s string",
    )
    got = [r[0] for r in df.select(text_id("s")).collect()]
    assert got == [3, 3, 7, None, None, None, None, None, None, None, None]
    times = spark.createDataFrame(
        [("2026-02-01T17:02:12.283+0000",), ("2026-02-11T19:50:55+0000",), ("2026-02-30T00:00:00+0000",),
         ("N/A",), ("yesterday",), (" 2026-03-01T00:00:00.000+0000",), ("2026-03-01T00:00:00.0+0000",)],
        "s string",
    )
    got = [r[0] for r in times.select(text_instant("s")).collect()]
    assert got[0] == dt.datetime(2026, 2, 1, 17, 2, 12, 283000)
    assert got[1] == dt.datetime(2026, 2, 11, 19, 50, 55)
    assert got[2:5] == [None, None, None]
    assert got[5] == dt.datetime(2026, 3, 1)
    assert got[6] is None
    amounts = spark.createDataFrame([("12.50",), ("7",), (" 3.1",), ("12,50",), ("n/a",), ("--",), ("",), ("1.234",)],
                                    "s string")
    got = [r[0] for r in amounts.select(text_amount("s")).collect()]
    assert got == [Decimal("12.50"), Decimal("7.00"), Decimal("3.10"), None, None, None, None, None]


def test_full_join_null_and_duplicate_keys(spark):
    left = spark.createDataFrame([(1, 10, "a"), (None, 11, "b"), (2, 12, "c"), (2, 12, "c2")], "u long, s long, x string")
    right = spark.createDataFrame([(1, 10, "p"), (None, 11, "q"), (2, 12, "r"), (2, 12, "r2"), (2, 12, "r3")],
                                  "u long, s long, y string")
    out = key_join(left, right, ["u", "s"])
    assert out.columns == ["u", "s", "x", "y"]
    rows = out.collect()
    # NULL keys never match: one unmatched row per side; 2 x 3 duplicates give 6.
    assert len(rows) == 1 + 2 + 6
    assert sum(1 for r in rows if r.u is None) == 2


def test_union_strict_refuses_column_count_mismatch(spark):
    nine = spark.createDataFrame([tuple(range(9))], ", ".join(f"c{i} long" for i in range(9)))
    eight = spark.createDataFrame([tuple(range(8))], ", ".join(f"c{i} long" for i in range(8)))
    assert union_strict(eight, eight).count() == 2
    with pytest.raises(AnalysisException, match="NUM_COLUMNS_MISMATCH"):
        union_strict(nine, eight)


def test_schema_merge_join_and_tier_union(spark):
    wide = spark.createDataFrame([(1, "p", "n"), (2, None, "m")], "a long, b string, c string")
    narrow = spark.createDataFrame([(1, "p"), (2, None)], "a long, b string")
    assert schema_merge_join(wide, narrow).count() == 3
    assert schema_merge_join(wide, narrow, null_safe=True).count() == 2
    assert tier_union(wide, narrow).count() == 4
    # Hot row wins on its key; lake rows with a NULL key part stay.
    lake = spark.createDataFrame([(1, "old"), (3, "x"), (None, "y")], "a long, b string")
    out = tier_union(wide, lake, ["a"])
    assert sorted((r.a or 0, r.b) for r in out.collect()) == [(0, "y"), (1, "p"), (2, None), (3, "x")]
    assert out.columns == ["a", "b", "c"]
    two = spark.createDataFrame([(1, "p")] * 2, "a long, b string")
    three = spark.createDataFrame([(1, "p", "z")] * 3, "a long, b string, c string")
    assert schema_merge_join(three, two).count() == 6


def test_schema_merge_join_rejects_disjoint_columns(spark):
    a = spark.createDataFrame([(1,)], "a long")
    b = spark.createDataFrame([(1,)], "b long")
    with pytest.raises(ValueError):
        schema_merge_join(a, b)


def test_settle_and_upsert(spark):
    t0 = dt.datetime(2026, 4, 1, 0, 10, tzinfo=UTC)
    t1 = dt.datetime(2026, 4, 1, 0, 20, tzinfo=UTC)
    # Made-up key-value writes for the test: a tie on the write time, a NULL v, a NULL key.
    batch = spark.createDataFrame(
        [("a", 1, "x", t0, 10), ("a", 5, None, t1, 10), ("a", 7, "y", t1, 10), ("b", None, "w", t0, None),
         ("b", None, "w", t0, None), ("c", 2, "q", t0, 5), ("c", None, "z", t0, 5), (None, 9, "n", t1, 1)],
        "k string, v long, w string, written_at timestamp, ttl_seconds int",
    )
    settled = settle_batch(batch, ["k"], ["written_at", "v", "w"])
    got = {r.k: (r.v, r.w) for r in settled.collect()}
    assert got == {"a": (7, "y"), "b": (None, "w"), "c": (2, "q")}
    current = spark.createDataFrame([("a", 0, "old", t0, 1), ("d", 4, "keep", t0, 1), ("A", 3, "case", t0, 1)],
                                    "k string, v long, w string, written_at timestamp, ttl_seconds int")
    once = upsert(current, settled, ["k"])
    twice = upsert(once, settled, ["k"])
    assert as_multiset(once.collect()) == as_multiset(twice.collect())
    assert {r.k: r.v for r in once.collect()} == {"a": 7, "b": None, "c": 2, "d": 4, "A": 3}


def test_expiry_boundaries(spark):
    as_of = dt.datetime(2026, 4, 1, tzinfo=UTC)
    rows = spark.createDataFrame(
        [(1, as_of - dt.timedelta(seconds=10), 10), (2, as_of - dt.timedelta(seconds=10), 11),
         (3, dt.datetime(2026, 2, 1, tzinfo=UTC), None), (4, as_of - dt.timedelta(days=3), 86400)],
        "id long, written_at timestamp, ttl_seconds int",
    )
    live = sorted(r.id for r in ttl_expire(rows, "written_at", "ttl_seconds", instant(as_of)).collect())
    assert live == [2, 3]
    kv = spark.createDataFrame(
        [("a", 1, as_of - dt.timedelta(seconds=5), 10, "w", as_of - dt.timedelta(seconds=50), 10),
         ("b", None, as_of - dt.timedelta(seconds=5), 10, None, None, None),
         ("c", 3, as_of - dt.timedelta(seconds=50), 10, "gone", as_of - dt.timedelta(seconds=50), 10),
         (" c", 4, as_of - dt.timedelta(seconds=50), 10, "kept", as_of - dt.timedelta(seconds=50), None)],
        "k string, v long, written_at timestamp, ttl_seconds int, w string, w_written_at timestamp, w_ttl_seconds int",
    )
    out = ttl_expire_columns(kv, ["k"], {"v": ("written_at", "ttl_seconds"), "w": ("w_written_at", "w_ttl_seconds")},
                             instant(as_of))
    assert {r.k: (r.v, r.w) for r in out.collect()} == {"a": (1, None), "b": (None, None), " c": (None, "kept")}


def test_distinct_and_latest(spark):
    df = spark.createDataFrame([(1, 1, None), (1, 1, None), (1, 2, "x"), (2, 1, "y")], "k long, t long, v string")
    assert distinct_rows(df).count() == 3
    latest = latest_per_key(df, ["k"], "t").collect()
    assert sorted((r.k, r.t) for r in latest) == [(1, 2), (2, 1)]


def test_top_n_per_group_bounds_ranks(spark):
    rows = [(1 if i % 3 else 2, i, i % 7) for i in range(200)]
    df = spark.createDataFrame(rows, "u long, id long, t long")
    out = top_n_per_group(df, ["u"], [F.col("t").desc(), F.col("id").desc()], 3)
    got = sorted((r.u, r.rank, r.id) for r in out.collect())
    want = []
    for u in (1, 2):
        ranked = sorted([r for r in rows if r[0] == u], key=lambda r: (-r[2], -r[1]))[:3]
        want += [(u, i + 1, r[1]) for i, r in enumerate(ranked)]
    assert got == sorted(want)


def test_global_row_number_matches_sort(spark):
    rnd = random.Random(7)
    rows = [(rnd.randint(0, 50), i) for i in range(500)]
    df = spark.createDataFrame(rows, "t long, id long").repartition(7)
    out = global_row_number(df, [F.col("t").desc(), F.col("id").asc()], "seq").collect()
    want = {r[1]: i + 1 for i, r in enumerate(sorted(rows, key=lambda r: (-r[0], r[1])))}
    assert {r.id: r.seq for r in out} == want


def test_connected_components_against_brute_force(spark):
    rnd = random.Random(3)
    edges = [(rnd.randint(1, 60), rnd.randint(1, 60)) for _ in range(45)] + [(100, 100), (7, 7)]
    # A long chain needs several rounds.
    edges += [(200 + i, 201 + i) for i in range(30)]
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r.node: r.component for r in connected_components(df).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = set(itertools.chain.from_iterable(edges))
    comp = {n: find(n) for n in nodes}
    least = {}
    for n, c in comp.items():
        least[c] = min(least.get(c, n), n)
    assert got == {n: least[comp[n]] for n in nodes}


def test_column_profile_counts(spark):
    df = spark.createDataFrame([("1",), ("1",), (" ",), ("",), ("x",), (None,), ("02",)], "a string")
    row = column_profile(df, {"a": text_id("a")}).collect()[0]
    assert (row.rows, row.nulls, row.blanks, row.bad, row.distinct_values) == (7, 1, 2, 1, 5)


def test_store_addresses_tables_and_carries_connection_settings():
    from tierlake.sources.store import Store, file_store

    # The host and keyspace are made up for the test; nothing is contacted.
    remote = Store(format="org.apache.spark.sql.cassandra", keyspace="shop").with_connection(
        host="10.1.2.3", port=9042, consistency="local_quorum")
    opts = remote.table_options("user_sessions")
    assert opts["table"] == "user_sessions" and opts["keyspace"] == "shop"
    assert opts["spark.cassandra.connection.host"] == "10.1.2.3"
    assert opts["spark.cassandra.connection.port"] == "9042"
    assert opts["spark.cassandra.input.consistency.level"] == "LOCAL_QUORUM"
    # The settings belong to this store's reads only; the original is unchanged.
    assert "spark.cassandra.connection.host" not in Store(format="x").table_options("t")
    with pytest.raises(ValueError):
        remote.with_connection(consistency="SOMETIMES")
    assert file_store("/data/shop").table_options("kv_store")["path"] == "/data/shop/kv_store.parquet"


def test_upsert_into_rewrites_only_touched_buckets(spark, scratch):
    import glob
    import os

    from tierlake.operators.upsert import upsert_into, write_keyed_table

    table = spark.createDataFrame([(f"k{i}", i) for i in range(200)], "k string, v long")
    path = f"{scratch}/kv"
    write_keyed_table(table, path, ["k"], 16)
    before = {f: os.path.getmtime(f) for f in glob.glob(f"{path}/key_bucket=*/*.parquet")}
    batch = spark.createDataFrame([("k7", 700)], "k string, v long")
    assert upsert_into(spark, path, batch, ["k"]) == 1
    after = {f: os.path.getmtime(f) for f in glob.glob(f"{path}/key_bucket=*/*.parquet")}
    changed = {os.path.dirname(f) for f in before if after.get(f) != before[f]}
    changed |= {os.path.dirname(f) for f in after if f not in before}
    assert len(changed) == 1
    got = {r.k: r.v for r in spark.read.parquet(path).collect()}
    assert got == {**{f"k{i}": i for i in range(200)}, "k7": 700}
    assert upsert_into(spark, path, batch, ["k"]) == 1
    assert {r.k: r.v for r in spark.read.parquet(path).collect()} == got


def test_store_append_adds_rows(spark, scratch):
    from tierlake.sources.store import file_store

    store = file_store(scratch)
    first = spark.createDataFrame([("a", 1)], "k string, v long")
    store.append(first, "kv")
    store.append(spark.createDataFrame([("b", 2)], "k string, v long"), "kv")
    assert sorted(tuple(r) for r in store.table(spark, "kv").collect()) == [("a", 1), ("b", 2)]


def test_conflicting_column_types_need_a_declared_schema(spark, scratch):
    from tierlake.sources.files import parquet_scan, parquet_with_schema

    spark.createDataFrame([(1,)], "v int").write.parquet(f"{scratch}/t/part=a")
    spark.createDataFrame([(2**40,)], "v bigint").write.parquet(f"{scratch}/t/part=b")
    with pytest.raises(Exception, match="(?i)merg|incompatible|conflict"):
        parquet_scan(spark, f"{scratch}/t", merge_schema=True).collect()
    back = parquet_with_schema(spark, f"{scratch}/t", "v bigint, part string")
    assert sorted(r.v for r in back.collect()) == [1, 2**40]


def test_session_settings_point_the_hot_tier_at_a_connector(spark):
    from tierlake.plans.tables import HOT_FORMAT_CONF, HOT_KEYSPACE_CONF, hot_store

    assert hot_store("/data/shop", spark).root == "/data/shop"
    spark.conf.set(HOT_FORMAT_CONF, "org.apache.spark.sql.cassandra")
    spark.conf.set(HOT_KEYSPACE_CONF, "shop")
    try:
        store = hot_store("/data/shop", spark)
        assert store.root is None and store.format == "org.apache.spark.sql.cassandra"
        assert store.table_options("user_sessions") == {"table": "user_sessions", "keyspace": "shop"}
    finally:
        spark.conf.unset(HOT_FORMAT_CONF)
        spark.conf.unset(HOT_KEYSPACE_CONF)
    assert hot_store("/data/shop", spark).root == "/data/shop"
