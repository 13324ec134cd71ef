"""Row filters and projections, written so that Catalyst can push them down.

Equality, prefix and range predicates on stored columns reach the Parquet scan
as pushed filters; derived predicates (local hour) run right after the scan,
before any shuffle.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Sequence
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from gridtally.functions.times import local_date_hour
from gridtally.settings import BUSINESS_TZ


def filter_equals(df: DataFrame, **fields) -> DataFrame:
    """Keeps rows where every named column equals its value (null never matches)."""
    cond: Column | None = None
    for name, value in fields.items():
        c = F.col(name) == F.lit(value)
        cond = c if cond is None else cond & c
    return df if cond is None else df.where(cond)


def filter_prefix(df: DataFrame, prefix: str, col: str = "Topic") -> DataFrame:
    """Keeps rows whose ``col`` starts with ``prefix``: case-sensitive, untrimmed.

    ``startswith`` becomes a pushed-down ``StringStartsWith`` filter on the
    Parquet scan; null ids drop out.
    """
    return df.where(F.col(col).startswith(prefix))


#: Longest list of ids that becomes part of a filter; longer ones are joined.
LISTED_IDS = 1000


def select_devices(
    df: DataFrame, prefix: str | None = None, devices: Iterable[str] | None = None, col: str = "Topic"
) -> DataFrame:
    """Keeps the rows of the listed ``devices``, else those of a family ``prefix``, else all with an id.

    Ids must match exactly; their order, repeated ones and unknown ones make no
    difference.  Null ids always drop out.
    """
    if devices is None:
        return filter_prefix(df, prefix, col) if prefix else df.where(F.col(col).isNotNull())
    ids = sorted({d for d in devices if d is not None})
    if len(ids) <= LISTED_IDS:
        return df.where(F.col(col).isin(ids))
    listed = df.sparkSession.createDataFrame([(d,) for d in ids], f"`{col}` string")
    return df.join(listed, col, "left_semi")


def filter_time_range(
    df: DataFrame,
    lo: _dt.datetime | Column | None,
    hi: _dt.datetime | Column | None,
    col: str = "createdAt",
) -> DataFrame:
    """Keeps ``lo <= col <= hi``, both ends inclusive; a missing end is open."""
    c = F.col(col)
    cond = None
    if lo is not None:
        cond = c >= (lo if isinstance(lo, Column) else _literal(lo))
    if hi is not None:
        upper = c <= (hi if isinstance(hi, Column) else _literal(hi))
        cond = upper if cond is None else cond & upper
    return df if cond is None else df.where(cond)


#: Separate day ranges that become part of a filter; above that, one range covers all.
DAY_RANGES = 50


def filter_local_days(df: DataFrame, dates: Iterable[_dt.date], tz: str = BUSINESS_TZ, ts: str = "createdAt") -> DataFrame:
    """Keeps rows whose time can lie on one of the local ``dates``.

    Neighbouring dates form one range of instants, and the ranges reach the
    scan as pushed filters.  With very many ranges, their hull is kept, so
    filter by the exact date as well.
    """
    days = sorted(set(dates))
    runs = [[d, d] for d in days[:1]]
    for d in days[1:]:
        if d - runs[-1][1] == _dt.timedelta(days=1):
            runs[-1][1] = d
        else:
            runs.append([d, d])
    if len(runs) > DAY_RANGES:
        runs = [[days[0], days[-1]]]
    cond = F.lit(False)
    for first, last in runs:
        start, end = (_dt.datetime.combine(d, _dt.time(), ZoneInfo(tz)) for d in (first, last + _dt.timedelta(days=1)))
        cond = cond | ((F.col(ts) >= _literal(start)) & (F.col(ts) < _literal(end)))
    return df.where(cond)


def _literal(value: _dt.datetime) -> Column:
    # A plain Python datetime literal keeps the predicate pushable.  PySpark
    # converts aware values exactly and reads naive ones as process-local
    # time, the same way it returns collected timestamps.
    return F.lit(value)


def select_fields(
    df: DataFrame,
    keep: Sequence[str] | None = None,
    drop: Iterable[str] = (),
) -> DataFrame:
    """Keeps the ``keep`` columns (in that order) and drops ``drop`` ones.

    Dropping a column that is absent is not an error.
    """
    out = df.select(*keep) if keep is not None else df
    present = [c for c in drop if c in out.columns]
    return out.drop(*present) if present else out


def nan_to_null(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """Turns NaN into null in floating columns, so that comparisons behave."""
    names = [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, (DoubleType, FloatType)) and (cols is None or f.name in cols)
    ]
    if not names:
        return df
    return df.withColumns({n: F.nanvl(F.col(n), F.lit(None).cast(df.schema[n].dataType)) for n in names})


def drop_singleton_batch(df: DataFrame, batch_cols: Sequence[str] = ()) -> DataFrame:
    """Empties a batch holding exactly one row in total, keeping its columns.

    With ``batch_cols`` each distinct value combination (null included) is a
    batch.  Batch sizes are counted with a partial aggregate, and the
    one-row batches are removed with an anti join, so a large batch is never
    gathered into one task.  Without ``batch_cols`` the whole frame is one
    batch: at most two rows are counted (one small job).
    """
    if batch_cols:
        singles = (
            df.groupBy(*batch_cols)
            .agg(F.count(F.lit(1)).alias("_batch_rows"))
            .where(F.col("_batch_rows") == 1)
            .select(*[F.col(c).alias(f"_single_{c}") for c in batch_cols])
        )
        cond = None
        for c in batch_cols:
            eq = df[c].eqNullSafe(singles[f"_single_{c}"])
            cond = eq if cond is None else cond & eq
        return df.join(singles, cond, "left_anti")
    return df.limit(0) if df.limit(2).count() == 1 else df


def filter_local_hours(
    df: DataFrame,
    start: int = 5,
    end: int = 19,
    tz: str = BUSINESS_TZ,
    ts: str = "createdAt",
    keep_date_hour: bool = True,
) -> DataFrame:
    """Keeps local hours ``start <= hour < end`` and adds ``Date`` and ``hour``."""
    out = df if "hour" in df.columns and "Date" in df.columns else local_date_hour(df, ts, tz)
    out = out.where((F.col("hour") >= start) & (F.col("hour") < end))
    return out if keep_date_hour else out.drop("Date", "hour")
