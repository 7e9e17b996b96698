"""Text helpers as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Surrounding white space, Unicode aware (tabs, newlines, no-break spaces).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def trim_ws(col: Column) -> Column:
    """Trim surrounding white space of any kind, not only ASCII blanks."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def blank_to_null(col: Column) -> Column:
    """'' -> NULL, other values unchanged."""
    return F.when(col != "", col)


def is_blank(col: Column) -> Column:
    """NULL or ''."""
    return F.coalesce(col == "", F.lit(True))


def rfc3339(ts: Column) -> Column:
    """UTC timestamp as RFC 3339 text, fraction only when present, without trailing zeros."""
    base = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    frac = F.regexp_replace(F.date_format(ts, "SSSSSS"), "0+$", "")
    return F.when(ts.isNull(), None).otherwise(
        F.concat(base, F.when(frac != "", F.concat(F.lit("."), frac)).otherwise(F.lit("")), F.lit("Z"))
    )


def sha256_hex(col: Column) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 text."""
    return F.sha2(col, 256)


def shorten(text: Column, length: int) -> Column:
    """At most ``length`` characters (not bytes); longer text ends in '...' where that leaves room for text."""
    mark = "..." if length > 3 else ""
    return F.when(F.char_length(text) <= length, text).otherwise(
        F.concat(F.substring(text, 1, length - len(mark)), F.lit(mark)))


def day_of(text: Column) -> Column:
    """The day a text names, as a date ('2026-02-01') or an RFC 3339 time; NULL for anything else.

    A time counts for the day written in it, whatever its offset from UTC.
    """
    t = trim_ws(text)
    written = F.when(t.rlike(r"^\d{4}-\d\d-\d\d$"), t).when(
        t.rlike(r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d([.,]\d+)?(Z|[+-]\d\d:\d\d)$")
        & F.substring(t, 12, 8).rlike(r"^([01]\d|2[0-3])(:[0-5]\d){2}$"), F.substring(t, 1, 10))
    return written.try_cast("date")
