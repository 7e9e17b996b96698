"""Configuration rules as Column expressions over the monitors table."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from probelake.functions.text import trim_ws

# Monitor types that can be probed.
SUPPORTED_TYPES = ("http", "tcp", "icmp", "redis", "postgres", "mysql", "mssql", "clickhouse")

# Target field that implies a type when none is given, in precedence order.
TYPE_BY_TARGET = (
    ("postgres_dsn", "postgres"),
    ("mysql_dsn", "mysql"),
    ("mssql_dsn", "mssql"),
    ("clickhouse_dsn", "clickhouse"),
    ("redis_address", "redis"),
    ("icmp_host", "icmp"),
    ("tcp_address", "tcp"),
)

# Target field each type must have.
TARGET_OF_TYPE = {
    "http": "url",
    "tcp": "tcp_address",
    "icmp": "icmp_host",
    "redis": "redis_address",
    "postgres": "postgres_dsn",
    "mysql": "mysql_dsn",
    "mssql": "mssql_dsn",
    "clickhouse": "clickhouse_dsn",
}

DEFAULT_EXPECTED_CODES = (200,)
DEFAULT_INTERVAL_SECONDS = 60


def effective_type_sql() -> str:
    whens = " ".join(f"WHEN {column} != '' THEN '{kind}'" for column, kind in TYPE_BY_TARGET)
    return f"CASE WHEN type IS NOT NULL AND type != '' THEN type {whens} ELSE 'http' END"


def effective_type() -> Column:
    """Explicit type, else the type implied by the first target set, else http."""
    return F.expr(effective_type_sql())


def effective_method() -> Column:
    return F.expr("coalesce(nullif(http.method, ''), nullif(method, ''), 'GET')")


def effective_url() -> Column:
    return F.expr("coalesce(nullif(http.url, ''), url)")


def effective_codes_sql() -> str:
    default = ", ".join(str(c) for c in DEFAULT_EXPECTED_CODES)
    return ("CASE WHEN size(http.expected_status_codes) > 0 THEN http.expected_status_codes "
            "WHEN size(expected_status_codes) > 0 THEN expected_status_codes "
            f"ELSE array({default}) END")


def effective_codes() -> Column:
    """Nested codes if any, else legacy codes if any, else [200]; order and repeats kept."""
    return F.expr(effective_codes_sql())


def clean_names_sql(column: str) -> str:
    cleaned = (f"array_distinct(filter(transform({column}, x -> regexp_replace(x, '(?U)^\\\\s+|\\\\s+$', '')), "
               "x -> x != ''))")
    return f"CASE WHEN size({cleaned}) > 0 THEN {cleaned} END"


def clean_names(names: Column) -> Column:
    """Trim, drop blanks, keep the first of repeats; nothing left -> NULL (route to all)."""
    cleaned = F.array_distinct(F.filter(F.transform(names, trim_ws), lambda x: x != ""))
    return F.when(F.size(cleaned) > 0, cleaned)


# One part of a duration text: number and unit ('1h30m' has two parts).
_DURATION_PART = r"(\d+(?:\.\d+)?)(ns|us|µs|ms|s|m|h)"
_DURATION_FULL = r"^(\d+(\.\d+)?(ns|us|µs|ms|s|m|h))+$"
_UNIT_SECONDS = {"ns": 1e-9, "us": 1e-6, "µs": 1e-6, "ms": 1e-3, "s": 1.0, "m": 60.0, "h": 3600.0}


def duration_seconds(text: Column, default: int = DEFAULT_INTERVAL_SECONDS) -> Column:
    """Whole seconds of a duration text such as '30s', '5m' or '1h30m'; blank or unparsable -> default."""
    numbers = F.regexp_extract_all(text, F.lit(_DURATION_PART), 1)
    units = F.regexp_extract_all(text, F.lit(_DURATION_PART), 2)
    factor = F.create_map(*[F.lit(x) for kv in _UNIT_SECONDS.items() for x in kv])
    parts = F.zip_with(numbers, units, lambda n, u: n.cast("double") * F.element_at(factor, u))
    total = F.aggregate(parts, F.lit(0.0), lambda acc, x: acc + x)
    return F.when(text.rlike(_DURATION_FULL), total.cast("int")).otherwise(F.lit(default))
