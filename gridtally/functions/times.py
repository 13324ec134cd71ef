"""Time-zone handling that does not depend on the session time zone.

Instants are kept as ``TimestampType``; local wall-clock values are derived
as separate ``TimestampNTZType`` columns.  Every conversion goes through epoch
microseconds and the zone shifts of ``from_utc_timestamp`` /
``to_utc_timestamp`` applied to instants, so results are the same whatever
``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Sequence
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, TimestampNTZType, TimestampType

from gridtally.settings import BUSINESS_TZ

# Time columns converted after reading, when present.
READ_TIME_COLUMNS = (
    "deviceTime",
    "timestamp",
    "starttime",
    "endtime",
    "rundate",
    "startTime",
    "endTime",
    "createdAt",
)

# Time columns localised before writing, when present.
WRITE_TIME_COLUMNS = (
    "timestamp",
    "starttime",
    "endtime",
    "rundate",
    "insert_datetime",
    "updatedAt",
    "createdAt",
    "start_time",
    "end_time",
)

_EPOCH = _dt.datetime(1970, 1, 1)
# Text that goes on behind its time of day, with an offset or a zone's name, carries its own zone.
_ZONE_PATTERN = r"[0-9]:[0-9]{2}(:[0-9]{2}([.][0-9]*)?)? *[A-Za-z+-]"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds since the epoch of an instant (``TimestampType``)."""
    return F.unix_micros(_col(ts))


def utc_wall_clock(ts: str | Column) -> Column:
    """The UTC wall-clock reading of an instant, as ``TimestampNTZType``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), _epoch_ntz())


def local_wall_micros(ts: str | Column, tz: str = BUSINESS_TZ) -> Column:
    """Wall-clock time of an instant in ``tz``, as microseconds since
    1970-01-01 00:00 of that wall clock.

    ``from_utc_timestamp`` on an instant shifts it by the zone's offset at
    that instant (zone rules are cached, so this is cheap), and
    ``unix_micros`` reads the result back without the session zone.
    """
    return F.unix_micros(F.from_utc_timestamp(_col(ts), tz))


def local_wall_clock(ts: str | Column, tz: str = BUSINESS_TZ) -> Column:
    """Wall-clock time of an instant in ``tz``, with no zone attached."""
    return F.timestamp_add("MICROSECOND", local_wall_micros(ts, tz), _epoch_ntz())


def instant_from_wall_clock(ntz: str | Column, tz: str = BUSINESS_TZ) -> Column:
    """The instant at which the clocks of ``tz`` show ``ntz``."""
    as_utc = F.timestamp_micros(F.timestamp_diff("MICROSECOND", _epoch_ntz(), _col(ntz)))
    return F.to_utc_timestamp(as_utc, tz)


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast(TimestampNTZType())


def local_date_hour(
    df: DataFrame,
    ts: str = "createdAt",
    tz: str = BUSINESS_TZ,
    date_col: str = "Date",
    hour_col: str = "hour",
) -> DataFrame:
    """Adds the local calendar date and hour (0-23) of ``ts`` in ``tz``."""
    micros = local_wall_micros(ts, tz)
    day = F.lit(86_400_000_000)
    return df.withColumns(
        {
            date_col: F.date_from_unix_date(F.floor(micros / day).cast("int")),
            hour_col: F.floor(F.pmod(micros, day) / F.lit(3_600_000_000)).cast("int"),
        }
    )


def _present(df: DataFrame, cols: Iterable[str]) -> list[str]:
    """Listed columns present in ``df``, matched by exact name.

    A frame holding two listed names that differ only by case is rejected,
    since Spark resolves names case-insensitively by default.
    """
    names = list(df.columns)
    wanted = [c for c in cols if c in names]
    lowered = [c.lower() for c in wanted]
    if len(set(lowered)) != len(lowered):
        raise ValueError(f"time columns differ only by case: {wanted}")
    return wanted


def _parsed_text(text: Column, naive_tz: str) -> Column:
    """The instant that a time or date text means; null where it doesn't parse.

    An offset or a zone's name behind a time of day counts (an unknown name
    doesn't parse); other times, and dates as their midnight, are wall-clock
    times in ``naive_tz``.
    """
    text = F.trim(text)
    naive = instant_from_wall_clock(text.try_cast(TimestampNTZType()), naive_tz)
    return F.when(text.rlike(_ZONE_PATTERN), text.try_cast(TimestampType())).otherwise(naive)


def to_local_time(
    df: DataFrame,
    cols: Sequence[str] = READ_TIME_COLUMNS,
    tz: str = BUSINESS_TZ,
    suffix: str = "_local",
) -> DataFrame:
    """Parses time columns after reading and adds their local wall-clock time.

    For each listed column present: text is parsed (text that is not a time
    becomes null), an offset or zone name in it counts, naive values are read
    as UTC, instants are kept, and
    ``<col><suffix>`` holds the wall-clock time in ``tz``.  The source
    columns are left as they are, so applying this twice changes nothing.
    """
    out = {}
    for name in _present(df, cols):
        dtype = df.schema[name].dataType
        if isinstance(dtype, TimestampType):
            out[name + suffix] = local_wall_clock(name, tz)
        else:
            if isinstance(dtype, StringType):
                instant = _parsed_text(F.col(name), "UTC")
            else:
                instant = instant_from_wall_clock(F.col(name).cast(TimestampNTZType()), "UTC")
            out[name + suffix] = local_wall_clock(instant, tz)
    return df.withColumns(out) if out else df


def localize_for_write(
    df: DataFrame,
    cols: Sequence[str] = WRITE_TIME_COLUMNS,
    tz: str = BUSINESS_TZ,
) -> DataFrame:
    """Turns time columns into instants before writing.

    Naive values (wall-clock text or ``TimestampNTZType``) are read as local
    times in ``tz``; text carrying an offset or a zone's name means that; instants are
    unchanged.  Text that does not parse fails the job.
    """
    out = {}
    for name in _present(df, cols):
        dtype = df.schema[name].dataType
        c = F.col(name)
        if isinstance(dtype, TimestampType):
            continue
        if isinstance(dtype, TimestampNTZType):
            out[name] = instant_from_wall_clock(c, tz)
            continue
        text = c.cast(StringType())
        parsed = _parsed_text(text, tz)
        out[name] = F.when(
            c.isNotNull() & parsed.isNull(),
            F.raise_error(F.concat(F.lit(f"unparseable time in {name}: "), text)),
        ).otherwise(parsed).cast(TimestampType())
    return df.withColumns(out) if out else df


def day_bounds(run_date: _dt.date, tz: str = BUSINESS_TZ) -> tuple[_dt.datetime, _dt.datetime]:
    """Cold-start lower bound and upper bound of a run on ``run_date``.

    Both are 23:59:59 local time: on the day before ``run_date`` and on
    ``run_date``.  Returned as UTC-aware datetimes.
    """
    zone = ZoneInfo(tz)
    end = _dt.time(23, 59, 59)
    lo = _dt.datetime.combine(run_date - _dt.timedelta(days=1), end, zone)
    hi = _dt.datetime.combine(run_date, end, zone)
    return lo.astimezone(_dt.timezone.utc), hi.astimezone(_dt.timezone.utc)


def day_bound_columns(run_date: str | Column, tz: str = BUSINESS_TZ) -> tuple[Column, Column]:
    """Column form of :func:`day_bounds` for a date column."""
    last_second = F.expr("INTERVAL '23:59:59' HOUR TO SECOND")
    d = _col(run_date)
    lo = instant_from_wall_clock(F.date_sub(d, 1).cast(TimestampNTZType()) + last_second, tz)
    hi = instant_from_wall_clock(d.cast(TimestampNTZType()) + last_second, tz)
    return lo, hi


def utc(dt: _dt.datetime) -> _dt.datetime:
    """An aware UTC datetime.

    Naive values are read as the Python process's local time, which is how
    PySpark both returns collected timestamps and reads naive literals.
    """
    return dt.astimezone(_dt.timezone.utc)


def instant_literal(dt: _dt.datetime) -> Column:
    """A ``TimestampType`` literal for an instant, independent of session zone."""
    micros = (utc(dt) - _EPOCH.replace(tzinfo=_dt.timezone.utc)) // _dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))
