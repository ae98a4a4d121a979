"""DuckDB SQL fragments that state the date-text rules independently of Spark.

The reference SQL beside each query (``*_SQL`` constants) is written for DuckDB over views
named after the feeds, and tests compare each Spark query with it.  These fragments spell
out the shared rules in DuckDB's own functions so that the oracle does not reuse the Spark
expressions it checks.  All results are naive UTC timestamps.
"""

from __future__ import annotations

DATE_RE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
DATETIME_RE = "[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}"
FULL_RE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?"


def date10(x: str) -> str:
    """Date in the first 10 characters, NULL when not a real date."""
    return (
        f"(CASE WHEN regexp_full_match(substr({x}, 1, 10), '{DATE_RE}') "
        f"THEN CAST(try_strptime(substr({x}, 1, 10), '%Y-%m-%d') AS DATE) END)"
    )


def ts19(x: str) -> str:
    """First 19 characters as a timestamp; a bare date is midnight."""
    head = f"substr({x}, 1, 19)"
    return (
        f"(CASE WHEN regexp_full_match({head}, '{DATE_RE}') "
        f"THEN CAST(try_strptime({head}, '%Y-%m-%d') AS TIMESTAMP) "
        f"WHEN regexp_full_match({head}, '{DATETIME_RE}') "
        f"THEN CAST(try_strptime(replace({head}, 'T', ' '), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END)"
    )


def valid_text(x: str) -> str:
    """True when the text is a valid date (and optional time) per the feed rules."""
    return (
        f"(regexp_full_match(substr({x}, 1, 10), '{DATE_RE}') "
        f"AND try_strptime(substr({x}, 1, 10), '%Y-%m-%d') IS NOT NULL "
        f"AND (length({x}) = 10 OR (regexp_full_match(substr({x}, 1, 19), '{DATETIME_RE}') "
        f"AND try_strptime(replace(substr({x}, 1, 19), 'T', ' '), '%Y-%m-%d %H:%M:%S') IS NOT NULL)))"
    )


def full_ts(x: str) -> str:
    """Whole text as a UTC timestamp: fraction kept, an offset or 'Z' applied."""
    local = f"TRY_CAST(regexp_replace({x}, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$', '') AS TIMESTAMP)"
    offset = (
        f"(CASE WHEN regexp_matches({x}, '[+-][0-9]{{2}}:[0-9]{{2}}$') THEN "
        f"(CASE WHEN substr({x}, -6, 1) = '-' THEN -1 ELSE 1 END) * "
        f"(CAST(substr({x}, -5, 2) AS INTEGER) * 60 + CAST(substr({x}, -2, 2) AS INTEGER)) ELSE 0 END)"
    )
    return (
        f"(CASE WHEN regexp_full_match({x}, '{FULL_RE}') "
        f"THEN {local} - to_minutes(CAST({offset} AS BIGINT)) END)"
    )


def utc(x: str) -> str:
    """A zoned timestamp column as naive UTC."""
    return f"({x} AT TIME ZONE 'UTC')"


def utc_date(x: str) -> str:
    return f"CAST({x} AT TIME ZONE 'UTC' AS DATE)"


def round9(x: str) -> str:
    return f"CAST(CAST({x} AS DECIMAL(38,9)) AS DOUBLE)"
