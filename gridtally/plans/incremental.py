"""The incremental job: keep stored daily totals current, run after run.

One run:

1. Takes its turn on the totals table; one run writes to it at a time.
2. Puts back what earlier runs left half done (see ``sources.totals_store``).
3. Reads the resume point from the run log: the latest ``endtime`` of a
   successful run, or 23:59:59 local time on the day before the run date.
4. Fetches the samples of its devices from the resume point to 23:59:59 local
   on the run date, both inclusive (the filters reach the scan) and writes
   that batch to the run's stage folder, which cuts its lineage.
5. A batch of zero rows or exactly one row writes nothing.
6. Computes daily energy on the batch alone, tags and keys the totals.
7. Folds them into the stored rows of the same keys (numbers added, first
   known text kept) and stages the merged rows.
8. Upserts the merged rows by key, rewriting only the touched partitions.
9. Appends the run log row last; it carries the next resume point.

So energy is never added twice, and a retry never brings back an old state of
rows that others wrote since.  A failed upsert is undone at once, appends a
failure row (the resume point does not move) and raises.

Energy between the last sample of one batch and the first of the next belongs
to neither.  A run that is given a readings table carries every device's last
two readings to the next run, so that nothing is lost at the cut.
"""

from __future__ import annotations

import datetime as _dt
import time
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.functions.energy import record_key, tag_rows
from gridtally.functions.times import day_bounds, utc
from gridtally.operators.aggregates import batch_extent, merge_additive, resume_point
from gridtally.operators.filters import filter_equals, filter_time_range, select_devices, select_fields
from gridtally.plans.daily import daily_energy
from gridtally.plans.readings import carried_readings, save_readings
from gridtally.settings import (
    LOG_TYPE,
    STATUS_FAILURE,
    STATUS_SUCCESS,
    TOTALS_TYPE,
    EnergyParams,
)
from gridtally.sources.lease import exclusive
from gridtally.sources.schemas import (
    MERGED_TOTALS_COLUMNS,
    NEW_TOTALS_COLUMNS,
    RUN_LOG_SCHEMA,
    TELEMETRY_FIELDS,
)
from gridtally.sources.tables import append_run_log, read_folder, remove_own
from gridtally.sources.totals_store import (
    close_run,
    create_totals_table,
    open_run,
    read_totals_table,
    settle_runs,
    stored_for_keys,
    touched_dates,
    undo_run,
    upsert_rows,
)

Hook = Callable[[], None]


@dataclass
class RunResult:
    """What one run did.

    status: ``success``, ``failure`` or ``empty`` (zero or one row: nothing
        written).
    merged: the rows written to the totals table (None when empty).
    log_row: the run log row appended (None when empty).
    resume_from, upper: the data window of the run.
    """

    status: str
    merged: DataFrame | None
    log_row: dict | None
    resume_from: _dt.datetime
    upper: _dt.datetime


def read_run_log(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The run log table, or an empty one when it does not exist yet."""
    return read_folder(spark, path, RUN_LOG_SCHEMA, fmt)


def current_resume_point(
    spark: SparkSession,
    log_path: str,
    run_date: _dt.date,
    tz: str,
    log_filter: Callable[[DataFrame], DataFrame] | None = None,
    fmt: str = "parquet",
) -> _dt.datetime:
    log = read_run_log(spark, log_path, fmt)
    if log_filter is not None:
        log = log_filter(log)
    return utc(resume_point(log, run_date, tz, LOG_TYPE).first()["resume_at"])


def run_log_row(summary: dict, status: str, error: str | None, run_time: float, now: _dt.datetime) -> dict:
    """The audit row of one run.

    ``summary`` holds the batch extent (``first_at``, ``last_at``) and the
    shape of the rows written (``written`` rows of ``columns`` columns).
    """
    return {
        "starttime": summary["first_at"],
        "endtime": summary["last_at"],
        "shape": f"({summary['written']}, {summary['columns']})",
        "type": LOG_TYPE,
        "status": status,
        "error": error,
        "run_time": max(0.0, float(run_time)),
        "insert_datetime": utc(now),
    }


def write_and_log(
    spark: SparkSession,
    totals_path: str,
    dates: Sequence,
    write: Hook,
    log_path: str | None,
    summary: dict,
    now: _dt.datetime,
    minutes: Callable[[], float],
    tz: str,
    fmt: str = "parquet",
    hooks: Mapping[str, Hook] | None = None,
) -> dict | None:
    """Rewrites the partitions ``dates`` of the totals table and logs it, or leaves the table as it was.

    ``write`` does the writing.  The success row comes after it; when it
    fails, the partitions are put back, a failure row is logged and the error
    raised.  Returns the success row.  With a ``log_path`` of None nothing is
    logged.
    """
    hooks = hooks or {}

    def log(status: str, error: str | None) -> dict | None:
        if log_path is None:
            return None
        row = run_log_row(summary, status, error, minutes(), now)
        append_run_log(spark.createDataFrame([row], RUN_LOG_SCHEMA), log_path, tz, fmt)
        return row

    if not dates:
        return log(STATUS_SUCCESS, None)
    known = {"starttime": summary["first_at"], "endtime": summary["last_at"], "insert_datetime": utc(now)}
    entry = open_run(spark, totals_path, dates, known, log_path, fmt)
    try:
        if "before_upsert" in hooks:
            hooks["before_upsert"]()
        write()
    except Exception as exc:
        log(STATUS_FAILURE, f"{type(exc).__name__}: {exc}")
        undo_run(spark, totals_path, entry, fmt)
        close_run(spark, entry)
        raise
    if "after_upsert" in hooks:
        hooks["after_upsert"]()
    row = log(STATUS_SUCCESS, None)
    close_run(spark, entry)
    return row


def new_totals_for(
    batch: DataFrame,
    now: _dt.datetime,
    key_suffix: str,
    params: EnergyParams,
    before: DataFrame | None = None,
) -> DataFrame:
    """Daily energy of a batch, tagged and keyed for storing."""
    daily = tag_rows(daily_energy(batch, None, params, before=before), now)
    return record_key(daily, key_suffix).select(*NEW_TOTALS_COLUMNS)


def incremental_run(
    spark: SparkSession,
    samples: DataFrame,
    totals_path: str,
    log_path: str,
    work: str,
    run_date: _dt.date,
    now: _dt.datetime,
    prefix: str | None,
    key_suffix: str,
    params: EnergyParams = EnergyParams(),
    window: tuple[_dt.datetime, _dt.datetime] | None = None,
    log_filter: Callable[[DataFrame], DataFrame] | None = None,
    hooks: Mapping[str, Hook] | None = None,
    run_time: float | None = None,
    devices: Sequence[str] | None = None,
    fmt: str = "parquet",
    readings_path: str | None = None,
    until: _dt.datetime | None = None,
) -> RunResult:
    """Runs the incremental job once; see the module docstring.

    The batch holds the devices whose id starts with ``prefix`` or, when given,
    exactly the listed ``devices``; with neither, all devices.  ``window``
    replaces the resume point and upper bound (a manual catch-up run; the log
    is then not read), ``until`` the upper bound alone.  ``log_filter``
    restricts the log rows the resume point is read from.  ``hooks`` may hold
    callables run at ``before_upsert`` (inside the upsert: an error there is a
    failed upsert) and ``after_upsert`` (after it, before the log row).
    ``run_time`` fixes the logged minutes; by default the wall clock is
    measured.  ``fmt`` is the file format of the totals table and the run log.

    ``readings_path`` names the table of last readings.  If the run that set
    the resume point left its readings there, this run goes on from them, with
    the rows after the resume point.  Devices must be selected alike each time.
    """
    with exclusive(spark, totals_path):
        started = time.monotonic()
        settle_runs(spark, totals_path, fmt)
        if window is None:
            lo = current_resume_point(spark, log_path, run_date, params.tz, log_filter, fmt)
            hi = utc(until) if until else day_bounds(run_date, params.tz)[1]
        else:
            lo, hi = utc(window[0]), utc(window[1])
        stage = f"{work.rstrip('/')}/runs/{uuid.uuid4().hex}"
        batch_path, new_path, merged_path = (f"{stage}/{part}" for part in ("batch", "new", "merged"))
        before = carried_readings(spark, readings_path, lo) if readings_path else None

        fields = [c for c in TELEMETRY_FIELDS if c in samples.columns]
        fetched = filter_time_range(select_devices(select_fields(samples, fields), prefix, devices), lo, hi)
        if before is not None:
            fetched = fetched.where(F.col("createdAt") > F.lit(lo))
        fetched.write.parquet(batch_path)
        batch = spark.read.parquet(batch_path)
        ext = batch_extent(batch).first()
        if ext["rows"] <= 1:
            remove_own(spark, stage)
            return RunResult("empty", None, None, lo, hi)
        # the new totals are staged once: both the key lookup and the merge
        # read them, and neither should recompute the daily energy plan
        new_totals_for(batch, now, key_suffix, params, before).write.parquet(new_path)
        new = spark.read.parquet(new_path)
        old = filter_equals(stored_for_keys(spark, totals_path, new, fmt), type=TOTALS_TYPE)
        matched = not old.isEmpty()
        merge_additive(old, new, "key").select(*MERGED_TOTALS_COLUMNS).write.parquet(merged_path)
        merged = spark.read.parquet(merged_path).select(*MERGED_TOTALS_COLUMNS)
        if readings_path:
            save_readings(batch, before, readings_path, lo, ext["last_at"], params)

        summary = {
            "first_at": ext["first_at"],
            "last_at": ext["last_at"],
            "written": merged.count(),
            "columns": len(MERGED_TOTALS_COLUMNS) if matched else len(NEW_TOTALS_COLUMNS),
        }
        row = write_and_log(
            spark,
            totals_path,
            touched_dates(merged),
            lambda: upsert_rows(merged, totals_path, f"{stage}/upsert", fmt),
            log_path,
            summary,
            now,
            lambda: run_time if run_time is not None else (time.monotonic() - started) / 60.0,
            params.tz,
            fmt,
            hooks,
        )
        # the merged rows stay for the caller
        for part in ("batch", "new", "upsert"):
            remove_own(spark, f"{stage}/{part}")
        return RunResult(STATUS_SUCCESS, merged, row, lo, hi)


def log_rows_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Run log rows as a DataFrame with the log's schema."""
    return spark.createDataFrame(rows, RUN_LOG_SCHEMA)


__all__ = [
    "RunResult",
    "create_totals_table",
    "current_resume_point",
    "incremental_run",
    "log_rows_frame",
    "new_totals_for",
    "read_run_log",
    "read_totals_table",
    "run_log_row",
]
