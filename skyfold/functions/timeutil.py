"""Time arithmetic on zone-less (UTC wall-clock) timestamps.

Spark's ``date_trunc`` and ``timestamp_diff`` pass zone-less timestamps
through the session time zone, so across a daylight-saving change they shift
buckets and differences by an hour.  These helpers work from the timestamp's
own fields instead: a bucket or a difference is the same whatever the
session's zone, buckets stay zone-less, and they rise with their input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(ts: Column | str) -> Column:
    return F.col(ts) if isinstance(ts, str) else ts


def epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def utc_instant(ts: Column | str) -> Column:
    """A zone-less UTC wall-clock time as an instant (``TIMESTAMP``), whatever the session zone."""
    c = _col(ts)
    seconds = F.date_part(F.lit("SECOND"), c)
    return F.make_timestamp(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), seconds, F.lit("UTC"))


def utc_wall_clock(instant: Column) -> Column:
    """An instant as zone-less UTC wall-clock time."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), epoch())


def micros(ts: Column | str) -> Column:
    """Microseconds since the epoch of a zone-less timestamp."""
    return F.unix_micros(utc_instant(ts))


def micros_between(earlier: Column | str, later: Column | str) -> Column:
    """``later - earlier`` in microseconds."""
    return micros(later) - micros(earlier)


def seconds_between(earlier: Column | str, later: Column | str) -> Column:
    """``later - earlier`` in (fractional) seconds."""
    return micros_between(earlier, later) / F.lit(1_000_000.0)


def floor_time(ts: Column | str, unit: str) -> Column:
    """The start of the ``unit`` (second, minute, hour or day) holding ``ts``, zone-less."""
    c = _col(ts)
    zero = F.lit(0)
    fields = {
        "day": (zero, zero, zero),
        "hour": (F.hour(c), zero, zero),
        "minute": (F.hour(c), F.minute(c), zero),
        "second": (F.hour(c), F.minute(c), F.second(c)),
    }[unit]
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), *fields)
