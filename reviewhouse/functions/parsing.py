"""Column expressions that read typed values out of loosely formatted text.

All of them are built from Spark's own functions, so they run inside
whole-stage code generation, and none of them can fail a job: text that is
not a value becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd, optionally followed by a space or 'T' and HH:mm or HH:mm:ss.
DATETIME_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})(?:[ T](\d{2}):(\d{2})(?::(\d{2}))?)?\z"

# An optionally signed decimal number: 3, -3, 3.0, 1.7, .5
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)\z"


def _group(text: Column, index: int) -> Column:
    return F.regexp_extract(text, DATETIME_PATTERN, index)


def _part(text: Column, index: int) -> Column:
    return F.coalesce(_group(text, index).try_cast("int"), F.lit(0))


def parse_datetime(text: Column | str) -> Column:
    """Read ``yyyy-MM-dd[( |T)HH:mm[:ss]]`` as a time-zone-free timestamp.

    A bare date gives midnight.  The calendar is checked, so 2019-02-30 and
    25:61 are NULL, as is any other layout.  The result never depends on the
    session time zone.
    """
    text = F.col(text) if isinstance(text, str) else text
    seconds = _part(text, 6)
    stamp = F.try_make_timestamp_ntz(
        _group(text, 1).try_cast("int"),
        _group(text, 2).try_cast("int"),
        _group(text, 3).try_cast("int"),
        _part(text, 4),
        _part(text, 5),
        seconds,
    )
    # make_timestamp_ntz rolls second 60 into the next minute; a clock
    # reading of :60 is not a valid time here.
    return F.when(text.rlike(DATETIME_PATTERN) & (seconds < 60), stamp)


def day_of(stamp: Column | str) -> Column:
    """Midnight of the calendar day of a time-zone-free timestamp."""
    stamp = F.col(stamp) if isinstance(stamp, str) else stamp
    return F.to_date(stamp).cast("timestamp_ntz")


def month_of(stamp: Column | str) -> Column:
    """Midnight of the first day of the month of a time-zone-free timestamp."""
    stamp = F.col(stamp) if isinstance(stamp, str) else stamp
    return F.trunc(F.to_date(stamp), "month").cast("timestamp_ntz")


def parse_whole_number(text: Column | str) -> Column:
    """Integer part, toward zero, of a decimal number written as text.

    Spaces around the number are ignored; '3.0' gives 3, '1.7' gives 1,
    '-2.5' gives -2.  Anything else ('n/a', '', NULL) and values outside the
    int range give NULL.
    """
    text = F.col(text) if isinstance(text, str) else text
    trimmed = F.trim(text)
    digits = F.regexp_extract(trimmed, r"^[+-]?(\d*)", 1)
    sign = F.when(trimmed.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    whole = F.concat(sign, F.when(digits == "", F.lit("0")).otherwise(digits))
    return F.when(trimmed.rlike(DECIMAL_PATTERN), whole.try_cast("int"))


def floor_days_between(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end``, rounded toward negative infinity.

    Works on time-zone-free timestamps without converting them to instants,
    so daylight-saving rules of the session zone cannot shift the result.
    """
    days = F.datediff(F.to_date(end), F.to_date(start)).cast("long")
    return days - F.when(_time_of_day(end) < _time_of_day(start), 1).otherwise(0)


def _time_of_day(stamp: Column) -> Column:
    return (
        F.hour(stamp).cast("decimal(12,6)") * 3600
        + F.minute(stamp).cast("decimal(12,6)") * 60
        + F.date_part(F.lit("SECOND"), stamp)
    )

