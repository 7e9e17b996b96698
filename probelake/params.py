"""Parameters shared by the operators: the evaluation clock and thresholds.

Nothing in the library reads the wall clock; every job takes ``as_of``.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Evaluation instant of the shipped tables (their history ends here).
AS_OF = datetime(2026, 3, 1, tzinfo=timezone.utc)

# Days of history kept for display and start-up re-aggregation.
RETENTION_DAYS = 90


@dataclass(frozen=True)
class Thresholds:
    """Verdict thresholds.

    width_minutes     bucket width
    per_region        a region is healthy while failures/total < per_region/100
    multi_region      share of failing regions that makes an outage global
    degraded_count    consecutive degraded buckets that promote a degradation
    degraded_minutes  minutes of consecutive degradation that promote it
    lookback_minutes  evaluation window before as_of
    """

    width_minutes: int = 1
    per_region: float = 40.0
    multi_region: float = 50.0
    degraded_count: int = 5
    degraded_minutes: int = 10
    lookback_minutes: int = 10

    @property
    def width_micros(self) -> int:
        return self.width_minutes * 60 * 1_000_000


DEFAULT_THRESHOLDS = Thresholds()


def ts_lit(value: datetime) -> Column:
    """Timestamp literal for an aware (or UTC-naive) datetime."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return F.lit(value)


def date_lit(value: date | datetime) -> Column:
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc)
        value = value.date()
    return F.lit(value)


def minus_minutes(value: datetime, minutes: int) -> datetime:
    return value - timedelta(minutes=minutes)
