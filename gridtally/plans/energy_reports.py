"""Reports over the daily energy computation, one function per report.

Each function takes a Spark session and the store folder and returns a lazy
DataFrame (interval detection and the split pre-pass run small actions while
the plan is built).  They show every stage of the computation on the
on-grid family: kept rows, gaps, counter cleaning, the batch interval, the
Wh rollup, the balances and the rounded kWh totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally import fleet
from gridtally.functions.energy import energy_balance, kwh_to_wh, record_key, tag_rows, wh_to_kwh
from gridtally.operators.aggregates import counter_total_clamp, counter_total_drop, exact_median, integrate_power
from gridtally.operators.filters import nan_to_null
from gridtally.operators.series import cap_gaps, last_rows, series_positions
from gridtally.plans.daily import (
    DAILY_COLUMNS,
    batch_interval,
    daily_energy,
    daily_rollup_wh,
    energy_context,
    family_daily_energy,
    finish_daily,
    kept_samples,
    last_rows_median,
)
from gridtally.settings import KWH_COLUMNS, EnergyParams

PARAMS = EnergyParams()


def _kept(spark: SparkSession, folder: str, prefix: str = fleet.ONGRID_PREFIX) -> DataFrame:
    return kept_samples(fleet.samples(spark, folder), prefix, PARAMS)


def _context(spark: SparkSession, folder: str, counters: bool = True):
    kept = _kept(spark, folder)
    return kept, energy_context(kept, PARAMS, counters)


def _rollup(spark: SparkSession, folder: str) -> DataFrame:
    kept, ctx = _context(spark, folder)
    return daily_rollup_wh(ctx, batch_interval(kept, ctx, PARAMS), PARAMS)


def daily_energy_report(spark: SparkSession, folder: str) -> DataFrame:
    """Six daily kWh totals per on-grid device and local day."""
    return daily_energy(fleet.samples(spark, folder), fleet.ONGRID_PREFIX, PARAMS)


def family_daily_energy_report(spark: SparkSession, folder: str) -> DataFrame:
    """Daily energy of the on-grid, hybrid and meter families in one job,
    each family with its own batch interval."""
    prefixes = (fleet.ONGRID_PREFIX, fleet.HYBRID_PREFIX, fleet.METER_PREFIX)
    return family_daily_energy(fleet.samples(spark, folder), prefixes, PARAMS)


def hybrid_daily_energy_report(spark: SparkSession, folder: str) -> DataFrame:
    """The daily energy job for the hybrid family (its own batch interval)."""
    return daily_energy(fleet.samples(spark, folder), fleet.HYBRID_PREFIX, PARAMS)


def daily_energy_5kw_report(spark: SparkSession, folder: str) -> DataFrame:
    """The daily energy job with a 5 kW capacity for all three counters."""
    return daily_energy(fleet.samples(spark, folder), fleet.ONGRID_PREFIX, PARAMS.with_(capacity_kw=5.0))


def daily_rollup_wh_report(spark: SparkSession, folder: str) -> DataFrame:
    """Unrounded Wh of generation, output, import and export per device-day."""
    return _rollup(spark, folder)


def pv_energy_report(spark: SparkSession, folder: str) -> DataFrame:
    """Panel power integrated over capped gaps, Wh per device-day."""
    kept, ctx = _context(spark, folder, counters=False)
    interval = batch_interval(kept, ctx, PARAMS)
    capped = cap_gaps(ctx, interval, PARAMS.gap_tolerance)
    return capped.groupBy("Topic", "Date").agg(integrate_power("PV1_POWER", "dt_s").alias("PV_Wh"))


def import_export_report(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned grid import and export per device-day; spikes count as zero."""
    _, ctx = _context(spark, folder)
    return ctx.groupBy("Topic", "Date").agg(
        counter_total_drop("Grid_to_load_Wh_clean").alias("Grid_to_load_Wh"),
        counter_total_drop("PV_to_grid_Wh_clean").alias("PV_to_grid_Wh"),
    )


def inverter_output_report(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned inverter output per device-day; spikes clamp to the ceiling."""
    _, ctx = _context(spark, folder)
    return ctx.groupBy("Topic", "Date").agg(counter_total_clamp("OP_Wh_clean").alias("OP_Wh"))


def energy_balance_report(spark: SparkSession, folder: str) -> DataFrame:
    """Self-consumption and daytime load per device-day, unrounded Wh."""
    return energy_balance(_rollup(spark, folder)).select("Topic", "Date", "PV_to_load_Wh", "Total_Load_Wh")


def round_to_kwh_report(spark: SparkSession, folder: str) -> DataFrame:
    """The Wh rollup with its balances, rounded to kWh (equals daily energy)."""
    return wh_to_kwh(energy_balance(_rollup(spark, folder)), PARAMS.digits).select(*DAILY_COLUMNS)


def record_keys_report(spark: SparkSession, folder: str) -> DataFrame:
    """The upsert key of every daily total."""
    daily = daily_energy_report(spark, folder).withColumn("solar_flag", F.lit("solar"))
    return record_key(daily, fleet.KEY_SUFFIX).select("Topic", "Date", "key")


def tag_totals_report(spark: SparkSession, folder: str) -> DataFrame:
    """Daily totals with their constant tags and write time."""
    return tag_rows(daily_energy_report(spark, folder), fleet.REPORT_NOW)


def negative_balance_days_report(spark: SparkSession, folder: str) -> DataFrame:
    """Device-days whose rounded self-consumption or load is negative."""
    d = daily_energy_report(spark, folder)
    return d.where((F.col("PV_to_load_kWh") < 0) | (F.col("Total_Load_kWh") < 0))


def fleet_daily_energy_report(spark: SparkSession, folder: str) -> DataFrame:
    """Devices reporting and summed totals per local day."""
    d = daily_energy_report(spark, folder)
    return d.groupBy("Date").agg(
        F.count(F.lit(1)).alias("devices"), *[F.sum(c).alias(c) for c in KWH_COLUMNS]
    )


def counters_to_wh_report(spark: SparkSession, folder: str) -> DataFrame:
    """The three counters in Wh under their output names, every stored row."""
    s = nan_to_null(fleet.samples(spark, folder).select("seq", "ENERGY_TODAY_AC", "ENERGY_EXP_IN", "ENERGY_EXP_OUT"))
    return kwh_to_wh(s).select("seq", "OP_Wh", "Grid_to_load_Wh", "PV_to_grid_Wh")


def sample_gaps_report(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds since each device's previous kept sample, across days."""
    _, ctx = _context(spark, folder, counters=False)
    return ctx.select("seq", "Topic", "createdAt", "gap_s")


def capped_gaps_report(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps with outages replaced by the batch interval."""
    kept, ctx = _context(spark, folder, counters=False)
    interval = batch_interval(kept, ctx, PARAMS)
    return cap_gaps(ctx, interval, PARAMS.gap_tolerance).select("seq", "Topic", "createdAt", "gap_s", "dt_s")


def counter_steps_report(spark: SparkSession, folder: str) -> DataFrame:
    """Output counter step and elapsed seconds within each device-day."""
    _, ctx = _context(spark, folder)
    return ctx.select("seq", "Topic", "createdAt", "Date", F.col("OP_Wh_step").alias("step_wh"), "elapsed_s")


def masked_dips_report(spark: SparkSession, folder: str) -> DataFrame:
    """Negative output steps flagged as dips and counted as zero."""
    _, ctx = _context(spark, folder)
    return ctx.select(
        "seq", "Topic", "createdAt", "Date", F.col("OP_Wh_dip").alias("dip"), F.col("OP_Wh_kept").alias("kept_wh")
    )


def masked_recoveries_report(spark: SparkSession, folder: str) -> DataFrame:
    """The step right after a dip, zeroed."""
    _, ctx = _context(spark, folder)
    return ctx.select(
        "seq",
        "Topic",
        "createdAt",
        "Date",
        F.col("OP_Wh_recovery").alias("recovery"),
        F.col("OP_Wh_clean").alias("clean_wh"),
    )


def step_ceilings_report(spark: SparkSession, folder: str) -> DataFrame:
    """Largest believable counter step per sample."""
    _, ctx = _context(spark, folder)
    return ctx.select("seq", "Topic", "createdAt", "Date", "ceiling_wh")


def ordered_series_report(spark: SparkSession, folder: str) -> DataFrame:
    """Kept rows numbered in (Topic, createdAt, seq) order."""
    kept = _kept(spark, folder).select("seq", "Topic", "createdAt")
    return series_positions(kept).select("seq", "Topic", "createdAt", "pos")


def last_samples_report(spark: SparkSession, folder: str) -> DataFrame:
    """The last hundred kept rows in device-then-time order, with gaps."""
    return last_rows(_kept(spark, folder), PARAMS.interval_sample).select("seq", "Topic", "createdAt", "gap_s")


def logging_interval_report(spark: SparkSession, folder: str) -> DataFrame:
    """The batch-wide sampling interval, with the all-gaps fallback."""
    kept, ctx = _context(spark, folder, counters=False)
    interval = batch_interval(kept, ctx, PARAMS)
    return spark.createDataFrame([(interval,)], "interval_s double")


def approx_logging_interval_report(spark: SparkSession, folder: str) -> DataFrame:
    """Batch interval with an approximate all-gaps median (for huge batches)."""
    kept, ctx = _context(spark, folder, counters=False)
    last = last_rows_median(kept, PARAMS)
    return ctx.agg(
        F.percentile_approx("gap_s", 0.5, 10000).alias("all_gaps_median_s"),
        F.lit(last).cast("double").alias("last100_median_s"),
    )


def outage_gaps_report(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps long enough to count as outages, with the previous sample time."""
    kept, ctx = _context(spark, folder, counters=False)
    interval = batch_interval(kept, ctx, PARAMS)
    limit = PARAMS.gap_tolerance * (interval or 0.0)
    return ctx.where(F.col("gap_s") > F.lit(limit)).select("seq", "Topic", "createdAt", "prev_at", "gap_s")


def device_intervals_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each device's own median gap next to the batch-wide interval."""
    kept, ctx = _context(spark, folder, counters=False)
    interval = batch_interval(kept, ctx, PARAMS)
    samples = ctx.groupBy("Topic").agg(F.count(F.lit(1)).alias("samples"))
    medians = exact_median(ctx.where(F.col("prev_at").isNotNull()), ["Topic"], "gap_s", "median_gap_s")
    return samples.join(medians, "Topic", "left").select(
        "Topic", "samples", "median_gap_s", F.lit(interval).cast("double").alias("batch_interval_s")
    )


def approx_gap_quantiles_report(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate p50, p90 and p99 gaps per device (partial aggregation)."""
    _, ctx = _context(spark, folder, counters=False)
    q = F.percentile_approx("gap_s", [0.5, 0.9, 0.99], 10000)
    return (
        ctx.where(F.col("prev_at").isNotNull())
        .groupBy("Topic")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("Topic", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p50_s", "p90_s", "p99_s"))])
    )


def counter_fault_counts_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per device-day counts of dips, masked recoveries and over-ceiling steps."""
    _, ctx = _context(spark, folder)
    aggs = []
    for short, name in (("op", "OP_Wh"), ("in", "Grid_to_load_Wh"), ("out", "PV_to_grid_Wh")):
        aggs += [
            F.count_if(F.col(f"{name}_dip")).alias(f"{short}_dips"),
            F.count_if(F.col(f"{name}_recovery")).alias(f"{short}_recoveries"),
            F.count_if(F.col(f"{name}_clean") > F.col("ceiling_wh")).alias(f"{short}_over_cap"),
        ]
    return ctx.groupBy("Topic", "Date").agg(*aggs)


__all__ = [n for n in dir() if n.endswith("_report")] + ["finish_daily"]
