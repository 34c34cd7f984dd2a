"""Time expressions that never depend on the session or host time zone.

All wall-clock values are ``TIMESTAMP_NTZ``. Arithmetic on them is plain
calendar arithmetic, so results are the same whatever
``spark.sql.session.timeZone`` a caller runs with.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattline.catalogue import DEFAULT_TZ


def epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def epoch_ms_to_local(ms: Column | str, tz: str = DEFAULT_TZ) -> Column:
    """Epoch milliseconds (a UTC instant) -> wall-clock time in ``tz``, keeping ms.

    ``convert_timezone`` would look both zones up again for every row.
    """
    return micros_to_ntz(local_micros(ms, tz))


def local_micros(ms: Column | str, tz: str = DEFAULT_TZ) -> Column:
    """Epoch milliseconds -> microseconds from 1970-01-01 00:00 to the wall-clock time in ``tz``, as a long."""
    ms = F.col(ms) if isinstance(ms, str) else ms
    return F.unix_micros(F.from_utc_timestamp(F.timestamp_millis(ms), tz))


def micros_to_ntz(micros: Column | str) -> Column:
    """The wall-clock time that many microseconds after 1970-01-01 00:00."""
    micros = F.col(micros) if isinstance(micros, str) else micros
    return epoch_ntz() + micros * F.expr("INTERVAL '0.000001' SECOND")


def _days_since_epoch(ts: Column) -> Column:
    return F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long")


def ntz_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a wall-clock time, as a long.

    Built from the calendar day and clock fields, which Spark reads from a
    ``TIMESTAMP_NTZ`` without any time zone; ``timestamp_diff`` would first
    cast to a session-zone ``TIMESTAMP`` and shift times in DST gaps.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    clock = (F.hour(ts) * 3600 + F.minute(ts) * 60).cast("long") * 1_000_000
    sub_minute = (F.date_part(F.lit("SECOND"), ts) * 1_000_000).cast("long")
    return _days_since_epoch(ts) * 86_400_000_000 + clock + sub_minute


def ntz_seconds(ts: Column | str) -> Column:
    """Whole seconds since 1970-01-01 00:00 of a wall-clock time, as a long."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return _days_since_epoch(ts) * 86_400 + (F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)).cast("long")


def floor_hour(ts: Column | str) -> Column:
    """Start of the clock hour holding wall-clock time ``ts``."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    hours = _days_since_epoch(ts) * 24 + F.hour(ts).cast("long")
    return F.timestamp_add("HOUR", hours, epoch_ntz())


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds as a double, to the microsecond."""
    return (ntz_micros(end) - ntz_micros(start)).cast("double") / F.lit(1e6)


def parse_yyyymmdd(text: Column | str) -> Column:
    """``yyyyMMdd`` text -> date; text that is not such a date gives NULL."""
    text = F.col(text) if isinstance(text, str) else text
    ok = text.rlike(r"^[0-9]{8}$")
    parsed = F.make_date(
        text.substr(1, 4).cast("int"), text.substr(5, 2).cast("int"), text.substr(7, 2).cast("int")
    )
    valid = ok & (F.date_format(F.try_to_timestamp(text, F.lit("yyyyMMdd")), "yyyyMMdd") == text)
    return F.when(valid, parsed)


def parse_clock(date_text: Column | str, clock_text: Column | str) -> Column:
    """Page date (``yyyyMMdd``) + 12-hour clock (``h:mm AM``) -> local timestamp.

    ``12:00 AM`` is midnight and ``12:30 PM`` half past noon. Text that does not
    parse raises an error instead of yielding NULL, whatever the ANSI setting.
    """
    date_text = F.col(date_text) if isinstance(date_text, str) else date_text
    clock_text = F.col(clock_text) if isinstance(clock_text, str) else clock_text
    text = F.concat_ws(" ", date_text, clock_text)
    parsed = F.to_timestamp_ntz(text, F.lit("yyyyMMdd h:mm a"))
    bad = parsed.isNull() & date_text.isNotNull() & clock_text.isNotNull()
    return F.when(bad, F.raise_error(F.concat(F.lit("cannot parse weather time: "), text))).otherwise(parsed)
