"""Reports on the raw samples, the stored totals and the run log.

Filters and projections of the samples, local time views, checkpoint and
run-log health, stored-totals summaries and data-quality counts.  Each
function takes a Spark session and the store folder.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally import fleet
from gridtally.functions.energy import record_key, tag_rows
from gridtally.functions.times import (
    day_bound_columns,
    day_bounds,
    instant_from_wall_clock,
    local_date_hour,
    local_wall_clock,
    utc,
)
from gridtally.operators.aggregates import (
    batch_extent,
    lookup_by_keys,
    merge_additive,
    missed_rows,
    resume_point,
    successful_runs,
    union_by_name,
)
from gridtally.operators.filters import (
    drop_singleton_batch,
    filter_equals,
    filter_local_hours,
    filter_prefix,
    filter_time_range,
    nan_to_null,
    select_fields,
)
from gridtally.plans.daily import kept_samples
from gridtally.plans.energy_reports import PARAMS, daily_energy_report
from gridtally.settings import BUSINESS_TZ, KWH_COLUMNS, STATUS_FAILURE, STATUS_SUCCESS, TOTALS_TYPE
from gridtally.sources.schemas import MERGED_TOTALS_COLUMNS, NEW_TOTALS_COLUMNS, TELEMETRY_FIELDS, TOTALS_SCHEMA

UTC = _dt.timezone.utc


# ---------------------------------------------------------------- samples


def load_samples_report(spark: SparkSession, folder: str) -> DataFrame:
    """Telemetry fields with NaN as null and the local wall-clock time."""
    s = nan_to_null(select_fields(fleet.samples(spark, folder), TELEMETRY_FIELDS))
    s = s.withColumn("createdAt_local", local_wall_clock("createdAt", BUSINESS_TZ))
    return s.select("seq", "Topic", "createdAt", "createdAt_local", *TELEMETRY_FIELDS[3:])


def local_date_hour_report(spark: SparkSession, folder: str) -> DataFrame:
    """Local date and hour of every stored sample."""
    s = fleet.samples(spark, folder).select("seq", "createdAt")
    return local_date_hour(s, "createdAt", BUSINESS_TZ)


def daylight_samples_report(spark: SparkSession, folder: str) -> DataFrame:
    """Samples taken from 05:00 to 19:00 local time, end excluded."""
    s = fleet.samples(spark, folder).select("seq", "Topic", "createdAt")
    return filter_local_hours(s, PARAMS.first_hour, PARAMS.end_hour, BUSINESS_TZ)


def family_filter_report(spark: SparkSession, folder: str) -> DataFrame:
    """On-grid samples, selected by a case-sensitive id prefix."""
    return filter_prefix(fleet.samples(spark, folder), fleet.ONGRID_PREFIX).select("seq", "Topic", "createdAt")


def time_window_filter_report(spark: SparkSession, folder: str) -> DataFrame:
    """Samples in a closed time range, as an incremental run fetches them."""
    lo = _dt.datetime(2026, 3, 5, 0, 0, 0, tzinfo=UTC)
    hi = _dt.datetime(2026, 3, 6, 12, 0, 0, tzinfo=UTC)
    return filter_time_range(fleet.samples(spark, folder), lo, hi).select("seq", "Topic", "createdAt")


def project_telemetry_fields_report(spark: SparkSession, folder: str) -> DataFrame:
    """Only the telemetry fields and the tie-breaker."""
    return select_fields(
        fleet.samples(spark, folder), None, drop=("ingestedAt", "status_text", "_id")
    ).select(*TELEMETRY_FIELDS)


def singleton_batch_guard_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per-device batches of one UTC day; a batch of exactly one row is emptied."""
    s = filter_prefix(fleet.samples(spark, folder), fleet.ONGRID_PREFIX)
    start = _dt.datetime(2026, 3, 10, tzinfo=UTC)
    day = (F.col("createdAt") >= F.lit(start)) & (F.col("createdAt") < F.lit(start + _dt.timedelta(days=1)))
    batches = s.where(day).select(F.col("Topic").alias("batch"), "seq", "createdAt")
    return drop_singleton_batch(batches, ["batch"])


def future_clock_samples_report(spark: SparkSession, folder: str) -> DataFrame:
    """Devices with samples stamped later than their arrival."""
    s = fleet.samples(spark, folder).where(F.col("Topic").isNotNull())
    lead = (F.unix_micros("createdAt") - F.unix_micros("ingestedAt")) / F.lit(1e6)
    return (
        s.groupBy("Topic")
        .agg(
            F.count_if(F.col("createdAt") > F.col("ingestedAt")).alias("ahead_rows"),
            F.count(F.lit(1)).alias("total_rows"),
            F.max(lead).alias("max_lead_s"),
        )
        .where(F.col("ahead_rows") > 0)
    )


def duplicate_sample_report(spark: SparkSession, folder: str) -> DataFrame:
    """Redelivered copies and instants shared by two messages, per device.

    Both counts are built from partial aggregates on (Topic, seq) and
    (Topic, createdAt), so a device with very many rows is still spread over
    many tasks before its final, already reduced, group.
    """
    s = fleet.samples(spark, folder).select("Topic", "seq", "createdAt")
    per_seq = s.groupBy("Topic", "seq").agg(F.count(F.lit(1)).alias("_copies"))
    seqs = per_seq.groupBy("Topic").agg(
        F.sum("_copies").alias("rows"), (F.sum("_copies") - F.count(F.lit(1))).alias("redelivered")
    )
    instants = (
        s.groupBy("Topic", "createdAt", "seq")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("Topic", "createdAt")
        .agg(F.count(F.lit(1)).alias("_seqs"))
        .groupBy("Topic")
        .agg(F.count_if(F.col("_seqs") >= 2).alias("shared_instants"))
    )
    return seqs.join(instants, seqs["Topic"].eqNullSafe(instants["Topic"]), "left").select(
        seqs["Topic"], "rows", "redelivered", F.coalesce("shared_instants", F.lit(0)).cast("long").alias("shared_instants")
    )


def approx_devices_per_day_report(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct reporting devices and exact rows per local day."""
    s = local_date_hour(fleet.samples(spark, folder).select("Topic", "createdAt").where(F.col("Topic").isNotNull()))
    return s.groupBy("Date").agg(
        F.approx_count_distinct("Topic", 0.01).alias("devices"), F.count(F.lit(1)).alias("rows")
    )


# ---------------------------------------------------------------- run log


def successful_runs_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run log rows of finished, successful runs."""
    return successful_runs(fleet.run_log(spark, folder))


def resume_point_report(spark: SparkSession, folder: str) -> DataFrame:
    """Where the next run starts (run date 2026-03-10)."""
    return resume_point(fleet.run_log(spark, folder), fleet.REPORT_RUN_DATE, BUSINESS_TZ)


def run_day_bounds_report(spark: SparkSession, folder: str) -> DataFrame:
    """Cold-start and upper bounds for every run date in the log."""
    log = fleet.run_log(spark, folder)
    dates = log.select(F.to_date(local_wall_clock("insert_datetime", BUSINESS_TZ)).alias("run_date")).distinct()
    lo, hi = day_bound_columns("run_date", BUSINESS_TZ)
    return dates.select("run_date", lo.alias("lower_at"), hi.alias("upper_at"))


def _resume_at(spark: SparkSession, folder: str) -> _dt.datetime:
    return resume_point_report(spark, folder).first()["resume_at"]


def _batch(spark: SparkSession, folder: str, lo) -> DataFrame:
    _, hi = day_bounds(fleet.REPORT_RUN_DATE, BUSINESS_TZ)
    s = filter_prefix(fleet.samples(spark, folder), fleet.ONGRID_PREFIX)
    return filter_time_range(s, lo, hi)


def batch_extent_report(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and first and last sample time of the next batch."""
    return batch_extent(_batch(spark, folder, _resume_at(spark, folder)))


def checkpoint_lag_report(spark: SparkSession, folder: str) -> DataFrame:
    """How far the checkpoint trails the newest data and what is pending.

    The checkpoint is read first (a one-row aggregate) and enters the
    sample aggregate as a literal.
    """
    c = _resume_at(spark, folder)
    _, hi = day_bounds(fleet.REPORT_RUN_DATE, BUSINESS_TZ)
    s = filter_prefix(fleet.samples(spark, folder), fleet.ONGRID_PREFIX).select("createdAt")
    pending = (F.col("createdAt") >= F.lit(c)) & (F.col("createdAt") <= F.lit(hi))
    latest = F.max("createdAt")
    return s.agg(
        F.lit(c).alias("resume_at"),
        latest.alias("latest_created"),
        ((F.unix_micros(latest) - F.lit(_micros(c))) / F.lit(1e6)).alias("lag_s"),
        F.count_if(pending).alias("pending_rows"),
    )


def _micros(ts: _dt.datetime) -> int:
    return (utc(ts) - _dt.datetime(1970, 1, 1, tzinfo=UTC)) // _dt.timedelta(microseconds=1)


def late_samples_missed_report(spark: SparkSession, folder: str) -> DataFrame:
    """Samples that arrived after a run had moved past their sample time."""
    s = filter_prefix(fleet.samples(spark, folder), fleet.ONGRID_PREFIX).select("Topic", "createdAt", "ingestedAt")
    missed = missed_rows(s, fleet.run_log(spark, folder), fleet.REPORT_RUN_DATE)
    delay = (F.unix_micros("ingestedAt") - F.unix_micros("createdAt")) / F.lit(1e6)
    return missed.groupBy("Topic").agg(
        F.count(F.lit(1)).alias("missed"), F.min("createdAt").alias("first_missed"), F.max(delay).alias("max_delay_s")
    )


def run_health_daily_report(spark: SparkSession, folder: str) -> DataFrame:
    """Runs, failures, run times and progress per local day of the log."""
    log = fleet.run_log(spark, folder)
    day = F.to_date(local_wall_clock("insert_datetime", BUSINESS_TZ))
    ok = F.col("status") == F.lit(STATUS_SUCCESS)
    return log.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status") == F.lit(STATUS_FAILURE)).alias("failures"),
        F.median("run_time").alias("median_run_time"),
        F.max("run_time").alias("max_run_time"),
        F.max(F.when(ok, F.col("endtime"))).alias("last_endtime"),
    )


def run_log_record_report(spark: SparkSession, folder: str) -> DataFrame:
    """The audit row of one batch per local day, 2026-03-07 to 2026-03-10.

    The row count of daily energy on a one-day batch is the number of
    devices with a daylight sample that day, so the totals themselves are
    not computed.
    """
    s = filter_prefix(fleet.samples(spark, folder), fleet.ONGRID_PREFIX).select("Topic", "createdAt")
    first, last = _dt.date(2026, 3, 7), _dt.date(2026, 3, 10)
    # the range of instants reaches the scan; the local date then decides
    s = filter_time_range(s, day_bounds(first, BUSINESS_TZ)[0], day_bounds(last + _dt.timedelta(days=1), BUSINESS_TZ)[1])
    s = local_date_hour(s).where(F.col("Date").between(F.lit(first), F.lit(last)))
    day = (F.col("hour") >= PARAMS.first_hour) & (F.col("hour") < PARAMS.end_hour)
    per_device = s.groupBy("Date", "Topic").agg(
        F.min("createdAt").alias("_first"), F.max("createdAt").alias("_last"), F.max(day.cast("int")).alias("_kept")
    )
    per_day = per_device.groupBy("Date").agg(
        F.min("_first").alias("starttime"), F.max("_last").alias("endtime"), F.sum("_kept").alias("_r")
    )
    midnight_after = instant_from_wall_clock(F.date_add("Date", 1).cast("timestamp_ntz"), BUSINESS_TZ)
    return per_day.select(
        F.col("Date").alias("batch_date"),
        "starttime",
        "endtime",
        F.format_string("(%d, 12)", F.col("_r")).alias("shape"),
        F.lit("OnGrid_report_metrics_log").alias("type"),
        F.lit(STATUS_SUCCESS).alias("status"),
        F.lit(None).cast("string").alias("error"),
        F.lit(0.0).alias("run_time"),
        midnight_after.alias("insert_datetime"),
    )


# ---------------------------------------------------------------- stored totals


def stored_device_totals_report(spark: SparkSession, folder: str) -> DataFrame:
    """Period totals per device from the stored daily totals."""
    t = fleet.totals(spark, folder)
    return t.groupBy("Topic").agg(
        F.count_distinct("Date").alias("days"),
        F.count(F.lit(1)).alias("stored_rows"),
        F.min("Date").alias("first_date"),
        F.max("Date").alias("last_date"),
        *[F.sum(c).alias(c) for c in KWH_COLUMNS],
    )


def duplicate_stored_keys_report(spark: SparkSession, folder: str) -> DataFrame:
    """Stored keys held by more than one row."""
    t = fleet.totals(spark, folder).where(F.col("key").isNotNull())
    return (
        t.groupBy("key")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.array_sort(F.collect_list("id")).alias("ids"),
            F.min("insert_datetime").alias("first_insert"),
        )
        .where(F.col("rows") >= 2)
    )


def new_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Today's daily totals over all samples, tagged and keyed for storing."""
    daily = tag_rows(daily_energy_report(spark, folder), fleet.REPORT_NOW)
    return record_key(daily, fleet.KEY_SUFFIX).select(*NEW_TOTALS_COLUMNS)


def _stored_for(spark: SparkSession, folder: str, new: DataFrame) -> DataFrame:
    stored = filter_equals(fleet.totals(spark, folder), type=TOTALS_TYPE)
    return lookup_by_keys(stored, new, "key")


def stored_totals_for_batch_report(spark: SparkSession, folder: str) -> DataFrame:
    """Stored totals whose key occurs among the new keys."""
    return _stored_for(spark, folder, new_totals(spark, folder))


def union_old_new_totals_report(spark: SparkSession, folder: str) -> DataFrame:
    """Stored and new totals stacked by column name, with their origin."""
    new = new_totals(spark, folder)
    old = _stored_for(spark, folder, new)
    cols = [f.name for f in TOTALS_SCHEMA.fields] + ["origin"]
    return union_by_name(old, new, "origin").select(*cols)


def merge_additive_totals_report(spark: SparkSession, folder: str) -> DataFrame:
    """Stored and new totals of the same key folded into one row per key."""
    stored = filter_equals(fleet.totals(spark, folder), type=TOTALS_TYPE).where(F.col("key").isNotNull())
    merged = merge_additive(stored, new_totals(spark, folder), "key", only_new=True)
    return merged.select(*[f.name for f in TOTALS_SCHEMA.fields])


def totals_reconciliation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Stored daily totals against totals recomputed from all samples."""
    stored = fleet.totals(spark, folder).groupBy("Topic", "Date").agg(
        F.count(F.lit(1)).alias("stored_rows"), *[F.sum(c).alias(f"_s_{c}") for c in KWH_COLUMNS]
    )
    daily = daily_energy_report(spark, folder)
    j = stored.join(daily, ["Topic", "Date"], "inner")
    return j.select(
        "Topic",
        "Date",
        "stored_rows",
        *[(F.col(f"_s_{c}") - F.col(c)).alias(f"d_{c}") for c in KWH_COLUMNS],
    )


__all__ = [n for n in dir() if n.endswith("_report")] + ["new_totals", "MERGED_TOTALS_COLUMNS", "kept_samples"]
