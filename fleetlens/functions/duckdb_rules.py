"""The field rules restated in DuckDB SQL.

Queries keep an independent SQL statement of what they return, next to their
code, so that the Spark plan can be checked against a second engine over the
same tables (registered as views under their table names). These helpers
write the shared parts of that SQL. Working days are counted here by brute
force over a generated calendar, a different method from the jobs' closed
form, so that one mistake cannot appear on both sides.
"""

from __future__ import annotations

DATE_SHAPE = "'[0-9]{4}-[0-9]{2}-[0-9]{2}'"
TIMESTAMP_SHAPE = "'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}'"
PLATE_RULE = (
    "'([京津沪渝冀豫云辽黑湘皖鲁新苏浙赣鄂桂甘晋蒙陕吉闽贵粤青藏川宁琼][A-Z0-9]{5,7}|[0-9]{6})[A-Z0-9]'"
)
ID_FORMS = (
    ("id18", "'[0-9]{17}[0-9Xx]'"),
    ("id15", "'[0-9]{15}'"),
    ("hk", r"'[A-Z][0-9]{6}\([0-9A]\)'"),
    ("mo", r"'[157][0-9]{6}\([0-9]\)'"),
    ("tw", "'[A-Z][0-9]{9}'"),
    ("other_valid", "'[a-zA-Z0-9]{5,17}'"),
)


def valid_date(c: str) -> str:
    return (
        f"coalesce(regexp_full_match({c}, {DATE_SHAPE}) AND substr({c}, 1, 4) <> '0000' "
        f"AND try_cast({c} AS DATE) IS NOT NULL, false)"
    )


def typed_date(c: str) -> str:
    return f"(CASE WHEN {valid_date(c)} THEN try_cast({c} AS DATE) END)"


def valid_ts(c: str) -> str:
    return (
        f"coalesce(regexp_full_match({c}, {TIMESTAMP_SHAPE}) "
        f"AND substr({c}, 1, 4) BETWEEN '2000' AND '2039' "
        f"AND try_strptime({c}, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false)"
    )


def typed_ts(c: str) -> str:
    return f"(CASE WHEN {valid_ts(c)} THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END)"


def ts_date(c: str) -> str:
    return f"CAST({typed_ts(c)} AS DATE)"


def blank(c: str) -> str:
    return f"({c} IS NULL OR trim({c}) = '')"


def valid_plate(c: str) -> str:
    return f"coalesce(NOT {blank(c)} AND regexp_full_match({c}, {PLATE_RULE}), false)"


def valid_id(c: str) -> str:
    forms = " OR ".join(f"regexp_full_match({c}, {p})" for _, p in ID_FORMS)
    return f"coalesce(NOT {blank(c)} AND ({forms}), false)"


def vin_key(c: str) -> str:
    return f"nullif(upper(trim({c})), '')"


def percent(n: str, d: str) -> str:
    """Exact half-away-from-zero percentage to two places."""
    return (
        f"(CASE WHEN ({d}) <> 0 THEN CAST(sign(({n}) * ({d})) * "
        f"((abs({n}) * 20000 + abs({d})) // (2 * abs({d}))) AS DOUBLE) / 100 END)"
    )


def share(n: str, d: str) -> str:
    return f"(CASE WHEN ({d}) > 0 THEN {percent(n, d)} ELSE 0.0 END)"


def growth(cur: str, prev: str) -> str:
    return (
        f"(CASE WHEN ({cur}) > 0 AND ({prev}) > 0 THEN {percent(f'({cur}) - ({prev})', prev)} "
        f"WHEN ({cur}) > 0 THEN NULL WHEN ({prev}) > 0 THEN -100.0 ELSE 0.0 END)"
    )


def holidays_cte() -> str:
    """``hol(holiday, type)``: the latest row per listed date."""
    return (
        "hol AS (SELECT holiday, type FROM (SELECT holiday, type, row_number() OVER "
        "(PARTITION BY holiday ORDER BY updated_at DESC, type DESC) AS rn "
        "FROM work_calendar WHERE holiday IS NOT NULL) WHERE rn = 1)"
    )


def calendar_cte(lo: str, hi: str) -> str:
    """``cal(d, w)``: every date in ``[lo, hi]`` with its working flag.
    ``lo`` and ``hi`` are scalar SQL expressions (may be subqueries)."""
    return (
        f"cal AS (SELECT s.d, CASE WHEN isodow(s.d) <= 5 THEN coalesce(h.type, 0) <> 1 "
        f"ELSE coalesce(h.type, 0) = 2 END AS w FROM (SELECT CAST(unnest(generate_series("
        f"CAST(({lo}) AS DATE), CAST(({hi}) AS DATE), INTERVAL 1 DAY)) AS DATE) AS d) s "
        f"LEFT JOIN hol h ON h.holiday = s.d)"
    )


def working_days(a: str, b: str) -> str:
    """Correlated count of working calendar days in ``[a, b)``."""
    return f"(SELECT count(*) FROM cal WHERE cal.w AND cal.d >= {a} AND cal.d < {b})"
