"""Corrects stored totals by recomputing device-days instead of adding to them.

Batch cuts, late samples and overlapping runs leave stored totals that no
later run mends.  Here a recomputed device-day takes the place of every stored
row of the same device and date, whatever key those have.  What people added
to the old rows (id, note, first write time) is kept, and doing it again
changes nothing.
"""

from __future__ import annotations

import datetime as _dt
import time
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridtally.functions.energy import record_key, tag_rows
from gridtally.functions.times import utc
from gridtally.operators.aggregates import batch_extent, missed_rows, resume_point
from gridtally.operators.filters import filter_local_days, filter_time_range, select_devices
from gridtally.plans.daily import batch_interval, daily_energy, kept_samples
from gridtally.plans.incremental import read_run_log, write_and_log
from gridtally.settings import EnergyParams
from gridtally.sources.lease import exclusive
from gridtally.sources.schemas import MERGED_TOTALS_COLUMNS
from gridtally.sources.tables import remove_own
from gridtally.sources.totals_store import PARTITION, replace_device_days, replaced_days, settle_runs, touched_dates

DEVICE_DAY = ["Topic", "Date"]
#: Columns whose first known value outlives a replacement.
INHERITED = ("insert_datetime", "id", "note")


def restated_rows(daily: DataFrame, replaced: DataFrame, now: _dt.datetime, key_suffix: str) -> DataFrame:
    """New totals rows for recomputed device-days.

    Each inherits the first non-null insert_datetime, id and note of the rows
    it replaces, in (insert_datetime, id) order; without any, it is new at ``now``.
    """
    new = record_key(tag_rows(daily, now), key_suffix)
    rank = F.struct("insert_datetime", "id")
    first = replaced.groupBy(*DEVICE_DAY).agg(
        *[F.min_by(c, F.when(F.col(c).isNotNull(), rank)).alias(f"_{c}") for c in INHERITED]
    )
    both = new.join(first, DEVICE_DAY, "left")
    both = both.withColumns(
        {"insert_datetime": F.coalesce("_insert_datetime", "insert_datetime"), "id": F.col("_id"), "note": F.col("_note")}
    )
    return both.select(*MERGED_TOTALS_COLUMNS)


def _replace(spark, daily, totals_path, log_path, stage, last, now, key_suffix, params, fmt, started, run_time) -> DataFrame:
    daily.write.parquet(f"{stage}/daily")
    daily = spark.read.parquet(f"{stage}/daily")
    replaced = replaced_days(spark, totals_path, daily, fmt)
    replaced.write.parquet(f"{stage}/replaced")
    replaced = spark.read.schema(replaced.schema).parquet(f"{stage}/replaced")
    restated_rows(daily, replaced, now, key_suffix).write.parquet(f"{stage}/new")
    new = spark.read.parquet(f"{stage}/new")
    dates = list({*touched_dates(new), *[r[0] for r in replaced.select(PARTITION).distinct().collect()]})
    write_and_log(
        spark,
        totals_path,
        dates,
        lambda: replace_device_days(new, totals_path, dates, f"{stage}/content", fmt),
        log_path,
        {"first_at": last["first_at"], "last_at": last["last_at"], "written": new.count(), "columns": len(new.columns)},
        now,
        lambda: run_time if run_time is not None else (time.monotonic() - started) / 60.0,
        params.tz,
        fmt,
    )
    for part in ("daily", "replaced", "content"):
        remove_own(spark, f"{stage}/{part}")
    return new


def restate_totals(
    spark: SparkSession,
    samples: DataFrame,
    totals_path: str,
    log_path: str,
    work: str,
    now: _dt.datetime,
    prefix: str | None,
    key_suffix: str,
    params: EnergyParams = EnergyParams(),
    fmt: str = "parquet",
    run_time: float | None = None,
) -> DataFrame:
    """Recomputes the totals of all ``samples`` of a family and replaces the stored ones.

    Appends a success row to the run log whose endtime is the latest sample
    read, so the next incremental run goes on from there.  Returns the rows
    written.  Without samples nothing is written.
    """
    with exclusive(spark, totals_path):
        started = time.monotonic()
        settle_runs(spark, totals_path, fmt)
        own = select_devices(samples, prefix)
        last = batch_extent(own).first()
        stage = f"{work.rstrip('/')}/runs/{uuid.uuid4().hex}"
        return _replace(
            spark, daily_energy(own, None, params), totals_path, log_path if last["rows"] else None, stage, last, now,
            key_suffix, params, fmt, started, run_time,
        )


def late_device_days(samples: DataFrame, log: DataFrame, run_date: _dt.date, params: EnergyParams = EnergyParams()) -> DataFrame:
    """Device-days (Topic, Date) in whose daylight hours samples came too late to be counted."""
    late = missed_rows(samples, log, run_date, params.tz)
    return kept_samples(late, None, params).select(*DEVICE_DAY).distinct()


def energy_of_days(samples: DataFrame, days: DataFrame, params: EnergyParams = EnergyParams()) -> DataFrame:
    """Daily energy of the device-days ``days`` alone, as computed over all ``samples``.

    Only the rows of these days go through the computation, besides the one
    row before each that its first gap needs.  The batch-wide sampling
    interval still comes from all samples.
    """
    kept = kept_samples(samples, None, params)
    wanted = days.select(*DEVICE_DAY).distinct()
    # the last row of each day: the previous one of a wanted day is where its first gap starts
    ends = kept.join(wanted.select("Topic").distinct(), "Topic", "left_semi").groupBy(*DEVICE_DAY).agg(F.max("createdAt").alias("createdAt"))
    after = Window.partitionBy("Topic").orderBy("Date")
    marked = ends.join(wanted.withColumn("_wanted", F.lit(True)), DEVICE_DAY, "left")
    before = marked.withColumn("_next", F.lead("_wanted").over(after)).where("_next and _wanted is null")
    dates = [r[0] for r in wanted.select("Date").distinct().collect()]  # one value per day, not per device
    touched = kept_samples(filter_local_days(samples, dates, params.tz), None, params).join(wanted, DEVICE_DAY, "left_semi")
    rows = touched.unionByName(before.select("Topic", "createdAt"), allowMissingColumns=True).drop("Date", "hour")
    interval = batch_interval(kept, None, params)
    if interval is None or interval <= 0:
        return daily_energy(samples, None, params).join(wanted, DEVICE_DAY, "left_semi")
    return daily_energy(rows, None, params, interval).join(wanted, DEVICE_DAY, "left_semi")


def repair_late_days(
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
    fmt: str = "parquet",
) -> DataFrame:
    """Restates only the device-days that late samples touch; returns the rows written.

    A sample is late if it arrived after the run that set the resume point,
    with a time before it.  The days are recomputed from the samples up to the
    resume point, where the next run starts.  The run log stays as it is.
    """
    with exclusive(spark, totals_path):
        started = time.monotonic()
        settle_runs(spark, totals_path, fmt)
        stage = f"{work.rstrip('/')}/runs/{uuid.uuid4().hex}"
        log, own = read_run_log(spark, log_path, fmt), select_devices(samples, prefix)
        late_device_days(own, log, run_date, params).write.parquet(f"{stage}/days")
        days = spark.read.parquet(f"{stage}/days")
        reached = utc(resume_point(log, run_date, params.tz).first()["resume_at"])
        daily = energy_of_days(filter_time_range(own, None, reached), days, params)
        last = {"first_at": None, "last_at": None}
        new = _replace(spark, daily, totals_path, None, stage, last, now, key_suffix, params, fmt, started, None)
        remove_own(spark, f"{stage}/days")
        return new
