"""Daily energy per device: raw samples to six kWh totals per local day.

The plan, in evaluation order:

1. Keep the family's rows (prefix filter, pushed to the scan) taken between
   05:00 and 19:00 local time; NaN readings become null.
2. Per device, in (createdAt, seq) order: the gap to the previous kept row,
   across days, and within each device-day the counter steps, dips,
   recoveries and the believable-step ceiling (see ``operators.series``).
3. One sampling interval for the whole batch: the exact median of the gaps
   of the last 100 rows in (Topic, createdAt, seq) order; if that is null
   or not positive, the exact median of all gaps.  Gaps above
   ``1.3 * interval`` are replaced by the interval.
4. One ``groupBy(Topic, Date)``: generation integrates panel power over the
   capped gaps; output sums clean steps clamped to the ceiling; import and
   export sum clean steps, counting those above the ceiling as zero.
5. Balances, then Wh to kWh rounded half to even.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridtally.functions.energy import energy_balance, kwh_to_wh, wh_to_kwh
from gridtally.operators.aggregates import counter_total_clamp, counter_total_drop, exact_median, integrate_power
from gridtally.operators.filters import filter_local_hours, filter_prefix, nan_to_null, select_fields
from gridtally.operators.series import (
    cap_gaps,
    clean_counter,
    day_extents,
    elapsed_in_day,
    last_gaps,
    last_rows,
    sample_gaps,
    series_context,
    split_plan,
    step_ceiling,
)
from gridtally.settings import COUNTER_WH_NAMES, EnergyParams
from gridtally.sources.schemas import TELEMETRY_FIELDS
from gridtally.sources.tables import work_root

COUNTERS = tuple(wh for _, wh in COUNTER_WH_NAMES)
ROLLUP_COLUMNS = ("Topic", "Date", "PV_Wh", "OP_Wh", "Grid_to_load_Wh", "PV_to_grid_Wh")
DAILY_COLUMNS = (
    "Topic",
    "Date",
    "PV_kWh",
    "OP_kWh",
    "Grid_to_load_kWh",
    "PV_to_grid_kWh",
    "PV_to_load_kWh",
    "Total_Load_kWh",
)


def kept_samples(samples: DataFrame, prefix: str | None, params: EnergyParams = EnergyParams()) -> DataFrame:
    """Telemetry rows the computation uses: the family's daylight rows.

    Projects the telemetry fields (column pruning reaches the scan), filters
    the family by prefix (pushed down), turns NaN into null and adds the
    local ``Date`` and ``hour``.  Repeated rows are kept.
    """
    df = select_fields(samples, [c for c in TELEMETRY_FIELDS if c in samples.columns])
    if prefix is not None:
        df = filter_prefix(df, prefix)
    df = nan_to_null(df)
    return filter_local_hours(df, params.first_hour, params.end_hour, params.tz)


def energy_context(
    kept: DataFrame,
    params: EnergyParams = EnergyParams(),
    counters: bool = True,
    plan=None,
    days: DataFrame | None = None,
) -> DataFrame:
    """Kept rows with gaps, elapsed time, ceilings and clean counter steps."""
    rows = kwh_to_wh(kept) if counters else kept
    ctx = series_context(rows, COUNTERS if counters else (), params, plan, days)
    ctx = elapsed_in_day(sample_gaps(ctx))
    if counters:
        ctx = step_ceiling(ctx, params.capacity_kw, params.ceiling_factor)
        for name in COUNTERS:
            ctx = clean_counter(ctx, name)
    return ctx


def last_rows_median(
    kept: DataFrame, params: EnergyParams = EnergyParams(), before: DataFrame | None = None, days: DataFrame | None = None
) -> float | None:
    """Exact median of the gaps of the last ``interval_sample`` kept rows in
    (Topic, createdAt, seq) order (one top-n job; None without rows)."""
    gaps = sorted(last_gaps(kept, params.interval_sample, before, days))
    if not gaps:
        return None
    lo, hi = gaps[(len(gaps) - 1) // 2], gaps[len(gaps) // 2]
    # the interpolation an exact Spark or DuckDB median uses
    return lo + (hi - lo) * 0.5


def batch_interval(
    kept: DataFrame,
    ctx: DataFrame | None,
    params: EnergyParams = EnergyParams(),
    before: DataFrame | None = None,
    days: DataFrame | None = None,
) -> float | None:
    """The batch-wide interval as a number (two small actions at most).

    The median of the last rows' gaps is computed first; the median of all
    gaps runs only when that is null or not positive.
    """
    m = last_rows_median(kept, params, before, days)
    if m is not None and m > 0:
        return float(m)
    if ctx is None:
        return None if m is None else float(m)
    row = exact_median(ctx, [], "gap_s", "m").first()
    return None if row is None or row["m"] is None else float(row["m"])


def daily_rollup_wh(ctx: DataFrame, interval: float | None, params: EnergyParams = EnergyParams()) -> DataFrame:
    """One row per device-day with kept rows: PV, output, import, export in Wh."""
    if interval is None:
        capped = ctx.withColumn("dt_s", F.col("gap_s"))
    else:
        capped = cap_gaps(ctx, interval, params.gap_tolerance)
    return capped.groupBy("Topic", "Date").agg(
        integrate_power("PV1_POWER", "dt_s").alias("PV_Wh"),
        counter_total_clamp("OP_Wh_clean").alias("OP_Wh"),
        counter_total_drop("Grid_to_load_Wh_clean").alias("Grid_to_load_Wh"),
        counter_total_drop("PV_to_grid_Wh_clean").alias("PV_to_grid_Wh"),
    )


def finish_daily(rollup: DataFrame, params: EnergyParams = EnergyParams()) -> DataFrame:
    """Balances and kWh rounding of a Wh rollup."""
    return wh_to_kwh(energy_balance(rollup), params.digits).select(*DAILY_COLUMNS)


def daily_energy(
    samples: DataFrame,
    prefix: str | None,
    params: EnergyParams = EnergyParams(),
    interval: float | None = None,
    before: DataFrame | None = None,
) -> DataFrame:
    """Six daily kWh totals per device and local day.

    ``interval`` skips detection when the caller knows the cadence.
    ``before`` may hold earlier rows of the same devices (the last two of each
    are enough): gaps, steps and dips then go on from them, but they add no
    energy themselves.
    One pass first counts the device-days (``day_extents``); detection then
    reads the last devices only (and, rarely, runs a median over all rows).
    The returned frame itself is lazy and scans the samples once.
    """
    kept = kept_samples(samples, prefix, params)
    rows = kept
    if before is not None:
        before = kept_samples(before, prefix, params)
        rows = kept.withColumn("_own", F.lit(True)).unionByName(before.withColumn("_own", F.lit(False)))
    days = day_extents(rows)
    plan = split_plan(rows, params, days)
    ctx = energy_context(rows, params, True, plan, days)
    if before is not None:
        ctx = ctx.where("_own").drop("_own")
    if interval is None:
        interval = batch_interval(kept, ctx, params, before, days if before is None else None)
    return finish_daily(daily_rollup_wh(ctx, interval, params), params)


BATCH_SEPARATOR = "\u001f"


def batch_intervals(kept: DataFrame, ctx: DataFrame, batch: str, params: EnergyParams = EnergyParams()) -> DataFrame:
    """The detected interval of every batch: median gap of its last rows in
    (device, time) order, else of all its gaps.

    ``row_number() <= n + 1`` per batch is planned with a group limit before
    the shuffle, so each task sends at most ``n + 1`` rows per batch.  These
    medians are computed at once, and the median of all gaps is planned only
    if a batch needs it.
    """
    n = params.interval_sample
    w = Window.partitionBy(batch).orderBy(F.desc("Topic"), F.desc("createdAt"), F.desc("seq"))
    top = kept.select(batch, "Topic", "createdAt", "seq").withColumn("_pos", F.row_number().over(w)).where(
        F.col("_pos") <= n + 1
    )
    wt = Window.partitionBy(batch, "Topic").orderBy("createdAt", "seq")
    us = F.unix_micros("createdAt")
    gaps = top.withColumn("gap_s", F.coalesce((us - F.lag(us).over(wt)) / F.lit(1e6), F.lit(0.0))).where(
        F.col("_pos") <= n
    )
    work_root(kept.sparkSession)
    last = gaps.groupBy(batch).agg(F.median("gap_s").alias("_m")).checkpoint(eager=True)
    needed = last.where(F.col("_m").isNull() | (F.col("_m") <= 0)).select(batch)
    if needed.isEmpty():
        return last.withColumnRenamed("_m", "interval_s")
    fallback = exact_median(
        ctx.select(batch, "gap_s").join(F.broadcast(needed), batch, "left_semi"),
        [batch],
        "gap_s",
        "_f",
        materialize=False,
    )
    return last.join(fallback, batch, "left").select(
        batch,
        F.when(F.col("_m").isNull() | (F.col("_m") <= 0), F.col("_f")).otherwise(F.col("_m")).alias("interval_s"),
    )


def daily_energy_batched(rows: DataFrame, batch: str, params: EnergyParams = EnergyParams()) -> DataFrame:
    """Daily energy of many independent batches in one plan.

    Each batch is computed as if it were run alone, with its own detected
    interval.  The batch value is put in front of the device id, so every
    per-device window of the series engine becomes per batch and device, and
    the batch's last rows in (device, time) order stay its own.  Returns the
    batch column (as a string) and the daily columns.
    """
    sep = BATCH_SEPARATOR
    keyed = rows.withColumn("Topic", F.concat(F.col(batch).cast("string"), F.lit(sep), F.col("Topic"))).drop(batch)
    kept = kept_samples(keyed, None, params).withColumn("_batch", F.substring_index(F.col("Topic"), sep, 1))
    days = day_extents(kept)
    plan = split_plan(kept, params, days)
    ctx = energy_context(kept, params, True, plan, days)
    intervals = batch_intervals(kept, ctx, "_batch", params)
    capped = cap_gaps(ctx.join(F.broadcast(intervals), "_batch", "left"), F.col("interval_s"), params.gap_tolerance)
    rollup = capped.groupBy("Topic", "Date").agg(
        integrate_power("PV1_POWER", "dt_s").alias("PV_Wh"),
        counter_total_clamp("OP_Wh_clean").alias("OP_Wh"),
        counter_total_drop("Grid_to_load_Wh_clean").alias("Grid_to_load_Wh"),
        counter_total_drop("PV_to_grid_Wh_clean").alias("PV_to_grid_Wh"),
    )
    daily = finish_daily(rollup, params)
    return daily.select(
        F.substring_index(F.col("Topic"), sep, 1).alias(batch),
        F.substring_index(F.col("Topic"), sep, -1).alias("Topic"),
        *DAILY_COLUMNS[1:],
    )


def family_daily_energy(samples: DataFrame, prefixes, params: EnergyParams = EnergyParams()) -> DataFrame:
    """Daily energy of several device families in one job.

    A device belongs to the family whose prefix its id starts with
    (case-sensitive); each family is computed as its own batch with its own
    interval, exactly as the daily energy job run once per family.
    """
    fields = [c for c in TELEMETRY_FIELDS if c in samples.columns]
    family, known = F.lit(None).cast("string"), F.lit(False)
    for p in reversed(prefixes):
        hit = F.col("Topic").startswith(p)
        family, known = F.when(hit, F.lit(p)).otherwise(family), hit | known
    rows = select_fields(samples, fields).where(known).withColumn("family", family)
    return daily_energy_batched(rows, "family", params)
