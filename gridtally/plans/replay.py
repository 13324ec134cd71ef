"""Replaying a run schedule over the arrival history in one Spark plan.

Running the incremental job every ten minutes over days of history means
hundreds of sequential runs.  Their combined effect is computed here in one
plan instead, with the same result as running them one by one:

1. Every sample gets the index ``e`` of the first run that can see it: it
   has arrived (``ingestedAt <= r``) and lies before the run's upper bound
   (23:59:59 local on the run date).
2. A run's batch is the visible rows from its resume point ``c`` on.  It
   has two or more rows exactly when the second-latest visible sample time
   is ``>= c``, and then the next resume point is the latest visible sample
   time.  So the two latest sample times per ``e`` (a small aggregate with
   one row per run) decide, run by run, which runs write and where each one
   starts.  That walk runs on the driver over the schedule, not over samples.
3. Each sample is assigned to the first writing run at or after ``e`` if it
   is not older than that run's resume point, and to every later writing run
   whose resume point equals its time (the inclusive bound re-reads it).
4. Daily energy is computed per batch, each with its own detected interval
   (``plans.daily.daily_energy_batched``).  The per-run
   results are rounded, then folded into the stored totals in run order by
   one additive merge (numbers added, first known text kept).

The schedule tables hold one row per run and are broadcast; their size is
fixed by the schedule before anything runs.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.functions.energy import record_key, tag_rows
from gridtally.functions.times import day_bounds, utc
from gridtally.operators.aggregates import lookup_by_keys, merge_additive, successful_runs
from gridtally.operators.filters import filter_equals, filter_prefix, select_fields
from gridtally.plans.daily import daily_energy_batched
from gridtally.settings import LOG_TYPE, STATUS_SUCCESS, TOTALS_TYPE, EnergyParams
from gridtally.sources.schemas import MERGED_TOTALS_COLUMNS, NEW_TOTALS_COLUMNS, TELEMETRY_FIELDS, TOTALS_SCHEMA

_EPOCH = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)


def _us(ts: _dt.datetime) -> int:
    return (utc(ts) - _EPOCH) // _dt.timedelta(microseconds=1)


def _ts(us: int) -> _dt.datetime:
    return _EPOCH + _dt.timedelta(microseconds=us)


@dataclass
class Replay:
    """Outcome of a replayed schedule.

    writes: one dict per writing run (index, run time, resume point, upper
        bound, end time).
    new_totals: every writing run's tagged daily totals, with ``batch``.
    merged: the rows the last run leaves for every key written.
    totals: the whole totals table after the last run.
    log_rows: the log row of every writing run.

    The frames are lazy over ``stored``: write them out before rewriting the
    table ``stored`` was read from.
    """

    writes: list[dict]
    new_totals: DataFrame
    merged: DataFrame
    totals: DataFrame
    log_rows: DataFrame


def schedule(start: _dt.datetime, end: _dt.datetime, step: _dt.timedelta) -> list[_dt.datetime]:
    """Run times from ``start`` to ``end`` inclusive, every ``step``."""
    out, t = [], utc(start)
    while t <= utc(end):
        out.append(t)
        t += step
    return out


def _visible_from(fam: DataFrame, runs: list[_dt.datetime], uppers: list[_dt.datetime], step: _dt.timedelta) -> Column:
    """Index of the first run that sees a sample (len(runs) when none)."""
    start, step_us, n = _us(runs[0]), step // _dt.timedelta(microseconds=1), len(runs)
    arrived = F.greatest(
        F.lit(0).cast("long"),
        F.ceil((F.unix_micros("ingestedAt") - F.lit(start)) / F.lit(step_us)).cast("long"),
    )
    # first run whose upper bound is not before the sample: one branch per
    # distinct upper bound (a day of schedule), tested in order
    first_for_upper: Column = F.lit(n).cast("long")
    seen = []
    for i, u in enumerate(uppers):
        if not seen or seen[-1][0] != u:
            seen.append((u, i))
    for u, i in reversed(seen):
        first_for_upper = F.when(F.unix_micros("createdAt") <= F.lit(_us(u)), F.lit(i).cast("long")).otherwise(
            first_for_upper
        )
    return F.greatest(arrived, first_for_upper)


def _latest_two(fam_e: DataFrame) -> dict[int, tuple[int, int | None]]:
    """Per first-visible run: the latest and second-latest sample time (in
    micros, counting repeated times separately)."""
    top = fam_e.groupBy("e").agg(F.max("_t").alias("m1"))
    second = (
        fam_e.join(F.broadcast(top), "e")
        .groupBy("e")
        .agg(
            F.first("m1").alias("m1"),
            F.count_if(F.col("_t") == F.col("m1")).alias("n1"),
            F.max(F.when(F.col("_t") < F.col("m1"), F.col("_t"))).alias("below"),
        )
    )
    out = {}
    for r in second.collect():
        m2 = r["m1"] if r["n1"] >= 2 else r["below"]
        out[int(r["e"])] = (int(r["m1"]), None if m2 is None else int(m2))
    return out


def _walk(
    runs: list[_dt.datetime],
    uppers: list[_dt.datetime],
    run_dates: list[_dt.date],
    latest: dict[int, tuple[int, int | None]],
    start_resume: int | None,
    tz: str,
) -> list[dict]:
    """Decides run by run which runs write and where each starts."""
    writes = []
    t1 = t2 = None
    last_end = start_resume
    for i, r in enumerate(runs):
        if i in latest:
            cand = [v for v in (t1, t2, *latest[i]) if v is not None]
            cand.sort(reverse=True)
            t1 = cand[0] if cand else None
            t2 = cand[1] if len(cand) > 1 else None
        c = last_end if last_end is not None else _us(day_bounds(run_dates[i], tz)[0])
        if t2 is not None and t2 >= c:
            writes.append({"k": len(writes), "i": i, "run": r, "resume": c, "upper": _us(uppers[i]), "end": t1})
            last_end = t1 if last_end is None else max(last_end, t1)
    return writes


def replay_schedule(
    spark: SparkSession,
    samples: DataFrame,
    stored: DataFrame,
    log: DataFrame,
    runs: list[_dt.datetime],
    step: _dt.timedelta,
    prefix: str,
    key_suffix: str,
    params: EnergyParams = EnergyParams(),
    run_time: float = 0.0,
) -> Replay:
    """Replays incremental runs at ``runs`` (every ``step``), each seeing only
    the samples that had arrived by its run time; see the module docstring."""
    zone = ZoneInfo(params.tz)
    run_dates = [r.astimezone(zone).date() for r in runs]
    uppers = [day_bounds(d, params.tz)[1] for d in run_dates]
    n = len(runs)

    fields = [c for c in TELEMETRY_FIELDS if c in samples.columns] + ["ingestedAt"]
    fam = filter_prefix(select_fields(samples, fields), prefix)
    fam_e = fam.withColumns({"e": _visible_from(fam, runs, uppers, step), "_t": F.unix_micros("createdAt")}).where(
        F.col("e") < n
    )
    last = successful_runs(log, LOG_TYPE).agg(F.max("endtime")).first()[0]
    writes = _walk(runs, uppers, run_dates, _latest_two(fam_e), None if last is None else _us(last), params.tz)

    w_schema = "k long, i long, run timestamp, resume long, upper long, end_us long"
    w_rows = [(w["k"], w["i"], w["run"], w["resume"], w["upper"], w["end"]) for w in writes]
    w_df = spark.createDataFrame(w_rows, w_schema)
    # first writing run at or after each run index
    nxt, j = [], 0
    for i in range(n):
        while j < len(writes) and writes[j]["i"] < i:
            j += 1
        if j < len(writes):
            nxt.append((i, writes[j]["k"], writes[j]["resume"]))
    next_df = spark.createDataFrame(nxt, "e long, k long, resume long")

    first = fam_e.join(F.broadcast(next_df), "e").where(F.col("_t") >= F.col("resume"))
    again = (
        first.select(*fields, "_t", F.col("k").alias("_k0"))
        .join(F.broadcast(w_df.select("k", F.col("resume").alias("_t"))), "_t")
        .where(F.col("k") > F.col("_k0"))
    )
    batches = first.select(*fields, "k").unionByName(again.select(*fields, "k"))

    extents = batches.groupBy("k").agg(F.min("createdAt").alias("starttime"))
    daily = daily_energy_batched(
        batches.withColumn("k", F.lpad(F.col("k").cast("string"), 12, "0")), "k", params
    ).withColumn("batch", F.col("k").cast("long")).drop("k")
    tagged = daily.join(F.broadcast(w_df.select(F.col("k").alias("batch"), "run")), "batch")
    tagged = tag_rows(tagged, _EPOCH).withColumn("insert_datetime", F.col("run")).drop("run")
    new = record_key(tagged, key_suffix).select("batch", *NEW_TOTALS_COLUMNS)

    stored_all = stored.select(*[f.name for f in TOTALS_SCHEMA.fields])
    old = lookup_by_keys(filter_equals(stored_all, type=TOTALS_TYPE), new, "key")
    merged = merge_additive(old, new.drop("batch"), "key").select(*MERGED_TOTALS_COLUMNS)
    untouched = stored_all.join(new.select("key").distinct(), "key", "left_anti")
    totals = untouched.select(*MERGED_TOTALS_COLUMNS).unionByName(merged)

    # shape of each run's write: 14 columns once a stored row matched
    first_write = new.groupBy("key").agg(F.min("batch").alias("_first"))
    had_old = old.select("key").distinct().withColumn("_old", F.lit(True))
    per_run = (
        new.join(first_write, "key")
        .join(had_old, "key", "left")
        .groupBy("batch")
        .agg(
            F.count(F.lit(1)).alias("_r"),
            F.max((F.col("_old").isNotNull() | (F.col("_first") < F.col("batch"))).cast("int")).alias("_m"),
        )
    )
    log_rows = (
        w_df.join(extents, "k", "left")
        .join(per_run.withColumnRenamed("batch", "k"), "k", "left")
        .select(
            "starttime",
            F.timestamp_micros("end_us").alias("endtime"),
            F.format_string(
                "(%d, %d)", F.coalesce("_r", F.lit(0)), F.when(F.col("_m") == 1, F.lit(14)).otherwise(F.lit(12))
            ).alias("shape"),
            F.lit(LOG_TYPE).alias("type"),
            F.lit(STATUS_SUCCESS).alias("status"),
            F.lit(None).cast("string").alias("error"),
            F.lit(float(run_time)).alias("run_time"),
            F.col("run").alias("insert_datetime"),
        )
    )
    return Replay(writes, new, merged, totals, log_rows)
