"""The export parsing rules as portable SQL fragments.

Plain-SQL statements of a job's result (for another engine to check it
against) need the same rules as :mod:`tierlake.functions.parse`;
these helpers spell them out once.
"""

from __future__ import annotations

from tierlake.functions.parse import AMOUNT_PATTERN, ID_PATTERN, INSTANT_PATTERN


def _bare(pattern: str) -> str:
    return pattern.removeprefix("^").removesuffix(r"\z")


def sql_id(col: str) -> str:
    """A trimmed digit string as BIGINT, else NULL."""
    return (f"(CASE WHEN regexp_full_match(trim({col}), '{_bare(ID_PATTERN)}') "
            f"THEN TRY_CAST(trim({col}) AS BIGINT) END)")


def sql_instant(col: str) -> str:
    """An ISO 8601 instant with a +0000 offset as TIMESTAMPTZ, else NULL."""
    return (f"(CASE WHEN regexp_full_match(trim({col}), '{_bare(INSTANT_PATTERN)}') "
            f"THEN try_strptime(trim({col}), ['%Y-%m-%dT%H:%M:%S.%g%z', '%Y-%m-%dT%H:%M:%S%z']) END)")


def sql_amount(col: str) -> str:
    """Digits with an optional point and one or two decimals as DECIMAL(12,2)."""
    return (f"(CASE WHEN regexp_full_match(trim({col}), '{_bare(AMOUNT_PATTERN)}') "
            f"THEN TRY_CAST(trim({col}) AS DECIMAL(12,2)) END)")


def typed_lake_sessions_sql(table: str = "lake_sessions") -> str:
    """The session export typed, as a SELECT over ``table``."""
    return f"""SELECT {sql_id('user_id')} AS user_id, {sql_instant('session_date')} AS session_date,
       ip_address, mac_address, {sql_instant('session_end')} AS session_end,
       {sql_id('session_id')} AS session_id, {sql_instant('session_start')} AS session_start, user_agent
FROM {table}"""
