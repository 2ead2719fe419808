"""Clock arithmetic: clock-hour boundaries, lookbacks, elapsed time, dates in file names."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def wall_clock(value: datetime) -> Column:
    """A timestamp-without-time-zone literal holding exactly ``value``'s wall-clock time, whatever
    the session's or the Python process's time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def hour_floor(col: Column | str) -> Column:
    """The time truncated to its clock hour, as a timestamp without time zone, computed from its
    calendar fields so no time zone is involved."""
    c = _c(col)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def _epoch_days(c: Column) -> Column:
    return F.datediff(F.to_date(c), F.lit("1970-01-01").cast("date")).cast("bigint")


def wall_hours(col: Column | str) -> Column:
    """Index of the time's clock hour counted from 1970-01-01 00:00 on the wall clock."""
    c = _c(col)
    return _epoch_days(c) * 24 + F.hour(c)


def wall_micros(col: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00 on the wall clock, read from the calendar fields so no
    time zone (and no daylight-saving gap) is involved."""
    c = _c(col)
    seconds = F.date_part(F.lit("SECOND"), c)
    return (_epoch_days(c) * 86_400_000_000 + F.hour(c).cast("bigint") * 3_600_000_000
            + F.minute(c).cast("bigint") * 60_000_000 + (seconds * 1_000_000).cast("bigint"))


def hour_boundaries(earlier: Column | str, later: Column | str) -> Column:
    """Clock-hour boundaries crossed from ``earlier`` to ``later``: 10:59 to 11:00 is 1, the same
    hour is 0, and a later ``earlier`` gives a negative count."""
    return wall_hours(later) - wall_hours(earlier)


def lookback_start(watermark: datetime, hours: int) -> datetime:
    """Earliest time whose clock-hour distance to ``watermark`` is below ``hours``.

    ``hour_boundaries(t, watermark) < hours`` holds exactly when ``t >= lookback_start``, which
    lets the lookback run as a plain range predicate that reaches the Parquet scan."""
    floor = watermark.replace(minute=0, second=0, microsecond=0)
    return floor - timedelta(hours=hours - 1)


def within_lookback(ts: Column | str, watermark: datetime, hours: int) -> Column:
    """Rows whose time lies fewer than ``hours`` clock hours before the watermark, or later."""
    return _c(ts) >= wall_clock(lookback_start(watermark, hours))


_UNIT_MICROS = {"minutes": 60_000_000, "hours": 3_600_000_000, "days": 86_400_000_000}


def elapsed(start: Column | str, end: Column | str, unit: str = "hours", digits: int | None = None) -> Column:
    """Fractional time from ``start`` to ``end`` in minutes, hours or days, optionally rounded."""
    micros = wall_micros(end) - wall_micros(start)
    value = micros.cast("double") / F.lit(float(_UNIT_MICROS[unit]))
    return F.bround(value, digits) if digits is not None else value


def date_from_name(col: Column | str, start: int = 21) -> Column:
    """Parse a ``ddmmyyyy`` date at 1-based character ``start`` of a file name; bad text is null."""
    return F.try_to_date(F.substring(_c(col), start, 8), "ddMMyyyy")


def format_time(col: Column | str, pattern: str) -> Column:
    """Format a date or time with a Spark datetime pattern, e.g. ``ddMMyyyy`` or ``yyyy-MM-dd HH:mm:ss``."""
    return F.date_format(_c(col), pattern)


def completed_years(birth: Column | str, death: Column | str) -> Column:
    """Whole years from birth to death: the year difference, less one when the death's
    (month, day) comes before the birth's."""
    b, d = _c(birth), _c(death)
    before = (F.month(d) < F.month(b)) | ((F.month(d) == F.month(b)) & (F.dayofmonth(d) < F.dayofmonth(b)))
    return (F.year(d) - F.year(b) - F.when(before, 1).otherwise(0)).cast("int")
