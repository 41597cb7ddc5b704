"""Property tests: parsing rules against a plain-Python statement of them, and
the invariants of upserts, dedupe and expiry on generated rows."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.conftest import as_multiset
from tierlake.functions.parse import text_amount, text_id
from tierlake.functions.ttl import instant
from tierlake.operators.dedupe import distinct_rows
from tierlake.operators.expiry import ttl_expire
from tierlake.operators.upsert import settle_batch, upsert

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
UTC = dt.timezone.utc
BASE = dt.datetime(2026, 4, 1, tzinfo=UTC)

id_text = st.one_of(
    st.none(),
    st.from_regex(r"\A *[0-9]{1,6} *\Z"),
    st.sampled_from(["x", "NaN", "-", "1e3", "", " ", "+1", "0x1", "١٢"]),
)
amount_text = st.one_of(
    st.none(),
    st.from_regex(r"\A *[0-9]{1,5}(\.[0-9]{1,3})? *\Z"),
    st.sampled_from(["n/a", "12,50", "--", "", "1.", ".5"]),
)


def py_id(s):
    if s is None:
        return None
    t = s.strip(" ")
    return int(t) if re.fullmatch(r"[0-9]+", t) and int(t) < 2**63 else None


def py_amount(s):
    if s is None:
        return None
    t = s.strip(" ")
    return Decimal(t).quantize(Decimal("0.01")) if re.fullmatch(r"[0-9]+(\.[0-9]{1,2})?", t) else None


@SETTINGS
@given(st.lists(st.tuples(id_text, amount_text), min_size=1, max_size=40))
def test_parse_rules_match_python(spark, rows):
    df = spark.createDataFrame(rows, "i string, a string")
    got = [(r[0], r[1]) for r in df.select(text_id("i"), text_amount("a")).collect()]
    assert got == [(py_id(i), py_amount(a)) for i, a in rows]


kv_rows = st.lists(
    st.tuples(
        st.one_of(st.none(), st.sampled_from(["a", "A", " a", "b", "é"])),
        st.one_of(st.none(), st.integers(-3, 3)),
        st.one_of(st.none(), st.sampled_from(["x", "y"])),
        st.integers(0, 3),
    ),
    min_size=1,
    max_size=30,
)
KV_SCHEMA = "k string, v long, w string, written_at timestamp"


def _batch(spark, rows):
    return spark.createDataFrame([(k, v, w, BASE + dt.timedelta(seconds=s)) for k, v, w, s in rows], KV_SCHEMA)


@SETTINGS
@given(kv_rows, kv_rows)
def test_upsert_is_repeatable_and_keyed(spark, stored_rows, batch_rows):
    stored = settle_batch(_batch(spark, stored_rows), ["k"], ["written_at", "v", "w"])
    settled = settle_batch(_batch(spark, batch_rows), ["k"], ["written_at", "v", "w"])
    once = upsert(stored, settled, ["k"])
    twice = upsert(once, settled, ["k"])
    assert as_multiset(once.collect()) == as_multiset(twice.collect())
    keys = [r.k for r in once.collect()]
    assert None not in keys and len(keys) == len(set(keys))
    # Python statement of the rule: latest write, then greater v, then greater w (NULL lowest).
    best = {}
    for k, v, w, s in batch_rows:
        if k is None:
            continue
        rank = (s, v is not None, v if v is not None else 0, w is not None, w or "")
        if k not in best or rank > best[k][0]:
            best[k] = (rank, v, w)
    got = {r.k: (r.v, r.w) for r in once.collect()}
    for k, (_, v, w) in best.items():
        assert got[k] == (v, w)


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 3), st.one_of(st.none(), st.sampled_from(["p", "q"]))), max_size=30))
def test_distinct_rows_is_a_set(spark, rows):
    df = spark.createDataFrame(rows, "a long, b string")
    assert as_multiset(distinct_rows(df).collect()) == as_multiset(set(rows))


@SETTINGS
@given(st.lists(st.tuples(st.integers(-100, 100), st.one_of(st.none(), st.integers(0, 120))), max_size=30))
def test_expiry_partitions_rows(spark, rows):
    df = spark.createDataFrame(
        [(i, BASE + dt.timedelta(seconds=off), ttl) for i, (off, ttl) in enumerate(rows)],
        "id long, written_at timestamp, ttl_seconds int",
    )
    live = {r.id for r in ttl_expire(df, "written_at", "ttl_seconds", instant(BASE)).collect()}
    want = {i for i, (off, ttl) in enumerate(rows) if ttl is None or off + ttl > 0}
    assert live == want


join_side = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(0, 3)), st.one_of(st.none(), st.integers(0, 2)), st.integers(0, 9)),
    max_size=25,
)


@SETTINGS
@given(join_side, join_side)
def test_full_joins_equal_spark_full_outer_join(spark, left_rows, right_rows):
    from tierlake.operators.joins import full_outer_by_parts, key_join

    left = spark.createDataFrame(left_rows, "u long, s long, x long")
    right = spark.createDataFrame(right_rows, "u long, s long, y long")
    want = left.join(right, ["u", "s"], "full")
    for got in (full_outer_by_parts(left, right, ["u", "s"]), key_join(left, right, ["u", "s"])):
        assert got.columns == want.columns
        assert as_multiset(got.collect()) == as_multiset(want.collect())


archive_rows = st.lists(
    st.tuples(
        st.integers(1, 2), st.integers(1, 4),                 # user_id, transaction_id
        st.one_of(st.none(), st.integers(1, 3)),               # session_id
        st.one_of(st.none(), st.sampled_from(["m1", "m2"])),   # merchant
        st.integers(0, 2),                                     # written_at offset
    ),
    max_size=20,
)


@SETTINGS
@given(archive_rows, st.sets(st.tuples(st.integers(1, 2), st.integers(1, 4)), max_size=4))
def test_unified_transactions_rule(spark, lake_rows, hot_keys):
    from tierlake.plans.tables import ARCHIVE_COLUMNS, HOT_TRANSACTION_COLUMNS
    from tierlake.plans.tiers import unified_transactions

    day = dt.date(2026, 3, 1)

    def row(u, t, s, m, w, status=None):
        return (u, t, day, BASE, s, Decimal("1.00"), m, status, BASE + dt.timedelta(seconds=w), None)

    schema = ("user_id long, transaction_id long, transaction_day date, transaction_date timestamp, "
              "session_id long, amount decimal(12,2), merchant string, status string, written_at timestamp, "
              "ttl_seconds int")
    hot_df = spark.createDataFrame([row(u, t, 9, "hot", 5, "completed") for u, t in hot_keys], schema)
    lake_df = spark.createDataFrame([row(*r) for r in lake_rows], schema).select(*ARCHIVE_COLUMNS)
    got = {(r.user_id, r.transaction_id): (r.source, r.session_id, r.merchant)
           for r in unified_transactions(hot_df, lake_df).collect()}
    assert len(got) == len(set(got))
    want = {k: ("hot", 9, "hot") for k in hot_keys}
    for u, t, s, m, w in lake_rows:
        if (u, t) in want and want[(u, t)][0] == "hot":
            continue
        # Latest write first, then the smaller values in column order, NULL smallest.
        rank = (-w, s is not None, s or 0, m is not None, m or "")
        if (u, t) not in want or rank < want[(u, t)][3]:
            want[(u, t)] = ("lake", s, m, rank)
    assert got == {k: v[:3] for k, v in want.items()}
    assert list(unified_transactions(hot_df, lake_df).columns) == [*HOT_TRANSACTION_COLUMNS, "source"]
    # A report on fewer columns sees the same copies.
    assert {(r.user_id, r.transaction_id): r.merchant
            for r in unified_transactions(hot_df, lake_df, ["merchant"]).collect()} == {k: v[2] for k, v in got.items()}


column_ttls = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(0, 5)),                                            # v
        st.integers(-30, 30), st.one_of(st.none(), st.integers(0, 40)),                      # v write offset, ttl
        st.one_of(st.none(), st.sampled_from(["x", "y"])),                                  # w
        st.one_of(st.none(), st.integers(-30, 30)), st.one_of(st.none(), st.integers(0, 40)),  # w write offset, ttl
    ),
    max_size=25,
)


@SETTINGS
@given(column_ttls)
def test_column_expiry_rule(spark, rows):
    from tierlake.operators.expiry import ttl_expire_columns

    def at(offset):
        return None if offset is None else BASE + dt.timedelta(seconds=offset)

    df = spark.createDataFrame(
        [(f"k{i}", v, at(vw), vt, w, at(ww), wt) for i, (v, vw, vt, w, ww, wt) in enumerate(rows)],
        "k string, v long, written_at timestamp, ttl_seconds int, w string, w_written_at timestamp, "
        "w_ttl_seconds int",
    )
    got = {r.k: (r.v, r.w) for r in ttl_expire_columns(
        df, ["k"], {"v": ("written_at", "ttl_seconds"), "w": ("w_written_at", "w_ttl_seconds")}, instant(BASE)
    ).collect()}

    def live(offset, ttl):
        return offset is not None and (ttl is None or offset + ttl > 0)

    want = {}
    for i, (v, vw, vt, w, ww, wt) in enumerate(rows):
        lv, lw = live(vw, vt), live(ww, wt)
        if lv or lw:
            want[f"k{i}"] = (v if lv else None, w if lw else None)
    assert got == want


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from([1, 1, 1, 2, 3]), st.integers(0, 5)), max_size=40), st.integers(1, 4))
def test_top_n_per_group_rule(spark, rows, n):
    from pyspark.sql import functions as F

    from tierlake.operators.ordering import top_n_per_group

    df = spark.createDataFrame([(u, t, i) for i, (u, t) in enumerate(rows)], "u long, t long, id long")
    got = {(r.u, r.rank, r.id) for r in top_n_per_group(df, ["u"], [F.col("t").desc(), F.col("id").desc()], n).collect()}
    want = set()
    for u in {u for u, _ in rows}:
        ranked = sorted(((t, i) for i, (g, t) in enumerate(rows) if g == u), reverse=True)[:n]
        want |= {(u, k + 1, i) for k, (_, i) in enumerate(ranked)}
    assert got == want


@SETTINGS
@given(join_side, join_side)
def test_left_and_right_joins_equal_spark(spark, left_rows, right_rows):
    from tierlake.operators.joins import key_join

    left = spark.createDataFrame(left_rows, "u long, s long, x long")
    right = spark.createDataFrame(right_rows, "u long, s long, y long")
    for how in ("left", "right"):
        want = left.join(right, ["u", "s"], how)
        got = key_join(left, right, ["u", "s"], how)
        assert got.columns == want.columns
        assert as_multiset(got.collect()) == as_multiset(want.collect())
