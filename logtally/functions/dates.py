"""Day arithmetic on zone-less timestamps.

Times are ``TIMESTAMP_NTZ`` and are taken as stored, so day boundaries never
depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The report-day cut: searches strictly inside this minute count for the day before.
REPORT_CUT_START = dt.time(19, 53, 0)
REPORT_CUT_END = dt.time(19, 54, 0)


def _micros(t: dt.time) -> int:
    return ((t.hour * 60 + t.minute) * 60 + t.second) * 1_000_000 + t.microsecond


def _to_micros(time: Column, hours: Column) -> Column:
    minutes = hours * 60 + F.date_part(F.lit("MINUTE"), time)
    seconds = F.date_part(F.lit("SECOND"), time)
    return minutes.cast("bigint") * 60_000_000 + (seconds * 1_000_000).cast("bigint")


def time_of_day_micros(ts: Column) -> Column:
    """Microseconds since midnight of a timestamp."""
    return _to_micros(ts, F.date_part(F.lit("HOUR"), ts))


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from ``start`` to ``end``, as the zone-less times say."""
    passed = end - start
    days = F.date_part(F.lit("DAY"), passed)
    return _to_micros(passed, days * 24 + F.date_part(F.lit("HOUR"), passed))


def hour_number(ts: Column) -> Column:
    """Hours since the start of 1970, as the zone-less time says."""
    return F.unix_date(F.to_date(ts)) * 24 + F.hour(ts)


def report_day(
    ts: Column, start: dt.time = REPORT_CUT_START, end: dt.time = REPORT_CUT_END
) -> Column:
    """Calendar date of ``ts``, or the previous date when its time of day lies
    strictly between ``start`` and ``end``."""
    tod = time_of_day_micros(ts)
    day = F.to_date(ts)
    inside = (tod > F.lit(_micros(start))) & (tod < F.lit(_micros(end)))
    return F.when(inside, F.date_sub(day, 1)).otherwise(day)


DAY_FORMAT = "yyyy-MM-dd"
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def day_of(ts: Column) -> Column:
    """Midnight of the day of ``ts``, without a zone."""
    return F.to_date(ts).cast("timestamp_ntz")


def day_text(ts: Column) -> Column:
    """The day of ``ts`` written ``yyyy-MM-dd``."""
    return F.date_format(ts, DAY_FORMAT)


def time_text(ts: Column) -> Column:
    """``ts`` written ``yyyy-MM-dd HH:mm:ss``."""
    return F.date_format(ts, TIME_FORMAT)


def shift_time(ts: Column, days: int = 0, hours: int = 0, minutes: int = 0) -> Column:
    """``ts`` moved by a day-time offset (negative values move it back)."""
    return ts + F.make_dt_interval(F.lit(days), F.lit(hours), F.lit(minutes))
