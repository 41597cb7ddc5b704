"""Parsing rules for the all-string lake exports.

The CSV exports were converted to Parquet with every column a string, so ids,
times and amounts must be typed before they can meet the hot tier. Each rule
trims spaces first, accepts only the text shapes below and yields NULL for
anything else (junk never raises, even with ANSI mode on).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text shapes the exports use: ids are digit strings (leading zeros allowed),
# instants are ISO 8601 with optional milliseconds and a +0000 offset, and
# amounts are digits with an optional point and one or two decimals. (\z is the
# very end; $ would also match before a final line break.)
ID_PATTERN = r"^[0-9]+\z"
INSTANT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{3})?\+0000\z"
INSTANT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSS]Z"
AMOUNT_PATTERN = r"^[0-9]+(\.[0-9]{1,2})?\z"
AMOUNT_TYPE = "decimal(12,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_id(c: Column | str) -> Column:
    """A digit string (after trimming spaces) as bigint; anything else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(ID_PATTERN), t.try_cast("bigint"))


def text_instant(c: Column | str) -> Column:
    """An ISO 8601 instant with a +0000 offset as a UTC timestamp; else NULL.

    Impossible calendar dates (2026-02-30) also give NULL.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(INSTANT_PATTERN), F.try_to_timestamp(t, F.lit(INSTANT_FORMAT)))


def text_amount(c: Column | str) -> Column:
    """Digits with an optional point and one or two decimals as decimal(12,2)."""
    t = F.trim(_col(c))
    return F.when(t.rlike(AMOUNT_PATTERN), t.try_cast(AMOUNT_TYPE))


def fails(raw: Column | str, parsed: Column) -> Column:
    """True where a non-NULL text value did not parse."""
    return _col(raw).isNotNull() & parsed.isNull()
