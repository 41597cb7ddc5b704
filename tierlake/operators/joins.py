"""Equi-joins across tiers.

The tiers are compared with outer equi-joins on named key columns: each key
appears once (the non-NULL side), then the other left columns, then the other
right columns. NULL keys never match and duplicate keys multiply.

Outer joins are planned for skew: rows whose key has a NULL part are spread
over all tasks at no extra cost. For inputs with a hot matching key, a full
outer join can run as a left outer join plus an anti join, which adaptive
execution can split and whose small sides it can broadcast. When both inputs
are bucketed on the keys the join runs over the buckets and moves no rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


_FULL = ("full", "outer", "fullouter", "full_outer")
_LEFT = ("left", "leftouter", "left_outer")
_RIGHT = ("right", "rightouter", "right_outer")


def _default(dtype: T.DataType) -> Column | None:
    """A non-NULL literal of ``dtype`` to stand in for a NULL key part."""
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
                          T.DecimalType)):
        return F.lit(0).cast(dtype)
    if isinstance(dtype, T.StringType):
        return F.lit("")
    if isinstance(dtype, T.BooleanType):
        return F.lit(False)
    if isinstance(dtype, T.DateType):
        return F.lit(dt.date(1970, 1, 1))
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.lit(dt.datetime(1970, 1, 1)).cast(dtype)
    return None


def _any_null(keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        term = F.col(k).isNull()
        cond = term if cond is None else cond | term
    return cond


def _salt(df: DataFrame, keys: Sequence[str], parts: int) -> Column:
    """1..parts from the keys and one narrow column, so that no wide column is read for it."""
    narrow = (T.NumericType, T.DatetimeType, T.BooleanType, T.TimestampNTZType)
    more = [f.name for f in df.schema.fields if f.name not in keys and isinstance(f.dataType, narrow)][:1]
    return F.pmod(F.xxhash64(*[F.col(c) for c in [*keys, *more]]), F.lit(parts)) + 1


def _join_key(df: DataFrame, keys: Sequence[str], side: int, parts: int) -> Column:
    """One non-NULL struct per row to join on.

    Rows with a full key get (key parts, 0). A row with a NULL key part can
    match nothing, so it gets a salt from a hash instead: 1..parts
    on one side and -1..-parts on the other, so such rows spread over all
    tasks and never meet each other. A struct (never NULL, never split into
    parts by the optimizer) keeps the join from growing inferred filters,
    which lets both joins of a side read one shared shuffle.
    """
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    salt = _salt(df, keys, parts) * F.lit(side)
    salt = F.coalesce(F.when(_any_null(keys), salt), F.lit(0).cast("bigint"))
    parts_ = [F.coalesce(F.col(k), _default(types[k])).alias(f"k{i}") for i, k in enumerate(keys)]
    return F.struct(*parts_, salt.alias("s"))


def _full_key(df: DataFrame, keys: Sequence[str]) -> Column:
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    parts_ = [F.coalesce(F.col(k), _default(types[k])).alias(f"k{i}") for i, k in enumerate(keys)]
    return F.struct(*parts_, F.lit(0).cast("bigint").alias("s"))


def _outer_join(left: DataFrame, right: DataFrame, keys: Sequence[str], full: bool) -> DataFrame:
    """Left outer (or, with ``full``, full outer) equi-join on ``keys``; keys once,
    then the other left columns, then the other right columns."""
    parts = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left_cols = [c for c in left.columns if c not in keys]
    right_cols = [c for c in right.columns if c not in keys]
    lhs = left.select(_join_key(left, keys, 1, parts).alias("__key"), *[F.col(c).alias(f"__l_{c}") for c in left.columns])
    rhs = right.select(_join_key(right, keys, -1, parts).alias("__key"), *[F.col(c).alias(f"__r_{c}") for c in right.columns])
    # Every right column is referenced here and below, so both joins see the
    # same right-hand plan and its shuffle is written once and reused.
    matched = lhs.join(rhs, "__key", "left").select(
        *[F.coalesce(F.col(f"__l_{k}"), F.col(f"__r_{k}")).alias(k) for k in keys],
        *[F.col(f"__l_{c}").alias(c) for c in left_cols],
        *[F.col(f"__r_{c}").alias(c) for c in right_cols],
    )
    if not full:
        return matched
    left_keys = left.where(~_any_null(keys)).select(_full_key(left, keys).alias("__key"))
    types = dict((f.name, f.dataType) for f in left.schema.fields)
    right_only = rhs.join(left_keys, "__key", "left_anti").select(
        *[F.col(f"__r_{k}").alias(k) for k in keys],
        *[F.lit(None).cast(types[c]).alias(c) for c in left_cols],
        *[F.col(f"__r_{c}").alias(c) for c in right_cols],
    )
    return matched.unionByName(right_only)


def full_outer_by_parts(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """A full outer equi-join written as a left outer join plus the right rows
    that match nothing.

    The result equals ``left.join(right, keys, "full")`` row for row (NULL
    keys never match, duplicates multiply). Spark can neither split a skewed
    partition of a full outer join nor broadcast either side of one; a left
    outer join and an anti join can do both, so a key holding a large share
    of the rows is split across tasks (hot left keys in the outer join, hot
    right keys in the anti join) and a side under the broadcast threshold
    (checked by Spark from its size) is broadcast. Each side's rows are
    shuffled once: the right side's shuffle is shared by both joins, and the
    anti join reads only the left side's key columns. Put the larger input on
    the left. Key types without a stand-in literal fall back to Spark's own
    full outer join.
    """
    if any(_default(f.dataType) is None for f in left.schema.fields if f.name in keys):
        return left.join(right, list(keys), "full")
    return _outer_join(left, right, keys, full=True)


def _salted(df: DataFrame, keys: Sequence[str], side: int, parts: int, prefix: str) -> DataFrame:
    """``df`` with non-NULL join columns ``__k<i>`` and ``__s`` and its own
    columns renamed with ``prefix``; see :func:`_join_key` for the salt."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    salt = _salt(df, keys, parts) * F.lit(side)
    return df.select(
        *[F.coalesce(F.col(k), _default(types[k])).alias(f"__k{i}") for i, k in enumerate(keys)],
        F.coalesce(F.when(_any_null(keys), salt), F.lit(0).cast("bigint")).alias("__s"),
        *[F.col(c).alias(f"{prefix}{c}") for c in df.columns],
    )


def _spread_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """One full or left outer join on non-NULL key columns plus a salt that
    spreads rows with a NULL key part (which never match) over all tasks."""
    parts = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    on = [f"__k{i}" for i in range(len(keys))] + ["__s"]
    joined = _salted(left, keys, 1, parts, "__l_").join(_salted(right, keys, -1, parts, "__r_"), on, how)
    key_cols = (
        [F.coalesce(F.col(f"__l_{k}"), F.col(f"__r_{k}")).alias(k) for k in keys]
        if how == "full" else [F.col(f"__l_{k}").alias(k) for k in keys]
    )
    return joined.select(
        *key_cols,
        *[F.col(f"__l_{c}").alias(c) for c in left.columns if c not in keys],
        *[F.col(f"__r_{c}").alias(c) for c in right.columns if c not in keys],
    )


def key_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "full",
             colocated: bool = False, split_hot_keys: bool = False) -> DataFrame:
    """Join on ``keys`` by name; the output carries each key once, then the other
    left columns, then the other right columns.

    Outer joins run on non-NULL join columns with a salt for rows whose key
    has a NULL part: such rows can never match, and instead of hashing every
    one of them to the same task (a heavy user's purchases outside any session,
    say) they spread over all tasks. This costs no extra shuffle.

    ``split_hot_keys`` runs a full outer join by parts
    (:func:`full_outer_by_parts`): adaptive execution can then split a hot key
    and broadcast a small side, for the price of a second join and a key-only
    shuffle of the left side. Use it when one key holds a large share of the
    rows. With ``colocated`` (both inputs already bucketed on ``keys``) the
    join runs as Spark's own sort-merge join over the buckets, with no
    exchange.
    """
    missing = [k for k in keys if k not in left.columns or k not in right.columns]
    if missing:
        raise ValueError(f"join keys missing from an input: {missing}")
    how = how.lower()
    plain = colocated or any(_default(f.dataType) is None for f in left.schema.fields if f.name in keys)
    if plain or how not in _FULL + _LEFT + _RIGHT:
        return left.join(right, list(keys), how)
    if how in _FULL:
        return _outer_join(left, right, keys, full=True) if split_hot_keys else _spread_join(left, right, keys, "full")
    if how in _LEFT:
        return _spread_join(left, right, keys, "left")
    swapped = _spread_join(right, left, keys, "left")
    return swapped.select(*keys, *[c for c in left.columns if c not in keys],
                          *[c for c in right.columns if c not in keys])


def filtered_key_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_filter: Column,
    right_filter: Column,
    how: str = "full",
) -> DataFrame:
    """Filter each input first, then join.

    A filter written after a full outer join reaches neither scan, so the
    predicate is applied to both inputs before the join, where Spark can hand
    it to each source.
    """
    return key_join(left.where(left_filter), right.where(right_filter), keys, how)


def shared_columns(left: DataFrame, right: DataFrame) -> list[str]:
    """Columns present in both inputs, in the narrower input's order."""
    narrow, wide = (left, right) if len(left.columns) <= len(right.columns) else (right, left)
    wide_names = set(wide.columns)
    return [c for c in narrow.columns if c in wide_names]


def schema_merge_join(left: DataFrame, right: DataFrame, null_safe: bool = False) -> DataFrame:
    """Merge two versions of a table by a full outer join on their shared columns.

    Rows equal in every shared column fuse into one; other rows stay apart and
    read NULL in the columns only the other version has. With ``null_safe``
    NULLs compare equal, so a row present in both versions fuses even when a
    shared column is NULL. Output: shared columns, then the remaining left
    columns, then the remaining right columns.
    """
    on = shared_columns(left, right)
    if not on:
        raise ValueError("the two tables share no column")
    types = dict(left.dtypes)
    rtypes = dict(right.dtypes)
    for c in on:
        if types[c].startswith("map") or rtypes[c].startswith("map"):
            raise ValueError(f"map column {c!r} cannot be compared")
    if not null_safe:
        return key_join(left, right, on, "full")
    lft = left.select(*[F.col(c).alias(f"__l_{c}") for c in left.columns])
    rgt = right.select(*[F.col(c).alias(f"__r_{c}") for c in right.columns])
    cond = None
    for c in on:
        term = F.col(f"__l_{c}").eqNullSafe(F.col(f"__r_{c}"))
        cond = term if cond is None else cond & term
    joined = lft.join(rgt, cond, "full")
    out = [
        F.coalesce(F.col(f"__l_{c}"), F.col(f"__r_{c}")).alias(c) for c in on
    ]
    out += [F.col(f"__l_{c}").alias(c) for c in left.columns if c not in on]
    out += [F.col(f"__r_{c}").alias(c) for c in right.columns if c not in on]
    return joined.select(*out)
