"""Time expressions on naive wall-clock (``timestamp_ntz``) columns.

``date_trunc`` returns a session-zoned timestamp and ``window`` adds a not-null filter,
so hour buckets are rebuilt from their parts: the result stays ``timestamp_ntz`` and no
daylight-saving shift can move a bucket.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz_literal(value) -> Column:
    """A naive wall-clock literal. Built from text, because a Python ``datetime`` literal
    passes through the session time zone on its way to ``timestamp_ntz``."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def floor_to_bucket(ts, bucket_hours: int = 1) -> Column:
    """Start of the ``bucket_hours``-wide bucket holding ``ts`` (widths must divide a day)."""
    if 24 % bucket_hours:
        raise ValueError("bucket_hours must divide 24")
    t = _col(ts)
    hour = F.hour(t) if bucket_hours == 1 else F.hour(t) - F.hour(t) % bucket_hours
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), hour, F.lit(0), F.lit(0))


def add_hours(ts, n) -> Column:
    """``ts`` plus ``n`` hours (``n`` may be a column or an int)."""
    n = F.lit(n) if isinstance(n, int) else n
    return _col(ts) + F.make_dt_interval(F.lit(0), n.cast("int"), F.lit(0), F.lit(0))


def hour_index(ts) -> Column:
    """Hours from 1970-01-01 00:00 to the hour holding ``ts``, on the naive clock (days x 24
    plus the hour, so no session time zone or daylight-saving rule takes part)."""
    t = _col(ts)
    return (F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("long") * 24
            + F.hour(t).cast("long"))


def from_hour_index(idx) -> Column:
    """Inverse of :func:`hour_index`: the bucket start ``idx`` hours after the epoch."""
    i = _col(idx)
    days = F.floor(i / 24)
    return F.make_timestamp_ntz(F.lit(1970), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0)) \
        + F.make_dt_interval(days.cast("int"), (i - days * 24).cast("int"), F.lit(0), F.lit(0))


def hours_between(later, earlier) -> Column:
    """Whole hours from ``earlier`` to ``later`` (both bucket starts)."""
    return (hour_index(later) - hour_index(earlier)).cast("long")


def day_of_week(ts, base: int = 1) -> Column:
    """Weekday number: base 1 gives ISO Monday = 1 .. Sunday = 7; base 0 gives Monday = 0."""
    return (F.weekday(_col(ts)) + F.lit(base)).cast("int")


def is_weekend(ts, base: int = 1) -> Column:
    """``day_of_week >= 5`` in the given base: Friday-Sunday for ISO, Saturday-Sunday for 0."""
    return day_of_week(ts, base) >= 5


def calendar_columns(ts, base: int = 1, weekend_as_int: bool = False) -> list[Column]:
    weekend = is_weekend(ts, base)
    if weekend_as_int:
        weekend = weekend.cast("int")
    return [
        F.hour(_col(ts)).cast("int").alias("hour_of_day"),
        day_of_week(ts, base).alias("day_of_week"),
        weekend.alias("is_weekend"),
    ]


def cyclical_hour(hour_col) -> list[Column]:
    """Sine and cosine of the hour of day on a 24-hour circle."""
    angle = _col(hour_col).cast("double") * F.lit(2 * math.pi / 24)
    return [F.sin(angle).alias("hour_sin"), F.cos(angle).alias("hour_cos")]
