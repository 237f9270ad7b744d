"""SQL text fragments for the DuckDB statements that restate each job's result.

Each job that can be stated in SQL carries that statement next to its code; tests
run it with DuckDB over the same tables and compare. These helpers spell out the
shared rules (folder site, ISO time parsing, good status, exact rounded means) once.
"""

from __future__ import annotations

ISO_RE = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?([Zz]|[+-]\d{2}:\d{2})?$"


def site(col: str) -> str:
    return f"split_part({col}, '/', 1)"


def strip(col: str) -> str:
    return f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"


def norm_status(col: str) -> str:
    return f"lower({strip(col)})"


def good(col: str) -> str:
    return f"coalesce({norm_status(col)} = 'ok', false)"


def ts(col: str) -> str:
    """ISO 8601 text to a naive UTC TIMESTAMP; null when not ISO 8601."""
    s = strip(col)
    with_off = (
        f"CASE WHEN regexp_matches({s}, '[Zz]$') THEN regexp_replace({s}, '[Zz]$', '') || '+00:00' "
        f"WHEN regexp_matches({s}, '[+-]\\d\\d:\\d\\d$') THEN {s} ELSE {s} || '+00:00' END"
    )
    return (
        f"(CASE WHEN regexp_full_match({s}, '{ISO_RE}') "
        f"THEN timezone('UTC', TRY_CAST({with_off} AS TIMESTAMPTZ)) END)"
    )


def local_date(ts_expr: str) -> str:
    return f"CAST({ts_expr} + INTERVAL 330 MINUTE AS DATE)"


def local_hour(ts_expr: str) -> str:
    return f"CAST(hour({ts_expr} + INTERVAL 330 MINUTE) AS INTEGER)"


def bucket(ts_expr: str, minutes: int) -> str:
    return f"time_bucket(INTERVAL '{minutes} minutes', {ts_expr}, TIMESTAMP '2000-01-01 00:00:00')"


def usable(x: str) -> str:
    return f"(NOT isnan({x}))"


def half_even_ratio(total: str, count: str, decimals: int = 3) -> str:
    """total (micro-units) / count rounded half to even to ``decimals``, exactly."""
    d = f"(CAST({10 ** (6 - decimals)} AS HUGEINT) * ({count}))"
    r = f"(((({total}) % {d}) + {d}) % {d})"
    q = f"((({total}) - {r}) // {d})"
    return (
        f"(CASE WHEN ({count}) = 0 THEN NULL ELSE CAST({q} + CASE WHEN 2 * {r} > {d} "
        f"OR (2 * {r} = {d} AND ((({q}) % 2) + 2) % 2 = 1) THEN 1 ELSE 0 END AS DOUBLE) / {float(10 ** decimals)} END)"
    )


def micros(x: str) -> str:
    return f"(CASE WHEN {usable(x)} THEN CAST(round({x} * 1000000) AS HUGEINT) END)"


def mean3(x: str) -> str:
    """Aggregate: exact mean of usable values rounded half to even to 3 decimals."""
    return half_even_ratio(f"sum({micros(x)})", f"count({micros(x)})")
