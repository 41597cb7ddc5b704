"""Time-to-live expressions.

A stored value written at ``written_at`` with ``ttl_seconds`` expires at
``written_at + ttl_seconds``. It is live while that instant is later than the
instant ``as_of``; equal means expired. A NULL TTL never expires. ``as_of`` is
always a parameter, never the clock, so results are repeatable.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def instant(value: str | dt.datetime) -> Column:
    """A timestamp literal for an instant given as ISO 8601 text or a datetime.

    Text without an offset is read as UTC. The literal does not depend on the
    session time zone.
    """
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value)


def expires_at(written_at: Column | str, ttl_seconds: Column | str) -> Column:
    """The instant a value expires; NULL when it never does."""
    w = F.col(written_at) if isinstance(written_at, str) else written_at
    t = F.col(ttl_seconds) if isinstance(ttl_seconds, str) else ttl_seconds
    return F.timestamp_add("SECOND", t, w)


def is_live(written_at: Column | str, ttl_seconds: Column | str, as_of: Column) -> Column:
    """True while the value is live at ``as_of``; NULL TTL means always live.

    A NULL write time (a value never written) is not live.
    """
    w = F.col(written_at) if isinstance(written_at, str) else written_at
    t = F.col(ttl_seconds) if isinstance(ttl_seconds, str) else ttl_seconds
    return w.isNotNull() & (t.isNull() | F.coalesce(expires_at(w, t) > as_of, F.lit(False)))
