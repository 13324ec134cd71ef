"""Per-device series windows that stay balanced when one device is huge.

Every per-device computation of the job needs at most the two previous rows
of the same device (the gap needs the previous row across days; counter
steps need the previous two rows within the device-day).  A window
partitioned by device alone would move a device's whole history into one
task, and a single device id can hold a large share of all rows (a factory
default serial shared by many units, say).  So the windows here are
partitioned by *segment* = (device, local date, time slice):

1. A cheap pre-pass counts kept rows per device-day.  Device-days above
   ``rows_per_segment`` are split into equal time slices; all others form a
   single slice.  The list of split device-days is bounded by
   ``total_rows / rows_per_segment``; it is broadcast only when it holds at
   most ``max_split_keys`` entries, and joined by a shuffle otherwise.
2. One window pass over the segments computes row number, segment size and
   the in-segment lags (one shuffle, one sort).
3. The last two rows of every segment are reduced to a one-row-per-segment
   boundary table.  Small windows over it give each segment the rows that
   precede it: the previous segment of the device (any day) for gaps, and
   the previous one or two rows within the device-day for counter steps.
4. The boundary table is joined back on the segment key (the large side is
   already partitioned by that key, so it is not shuffled again) and the
   first two rows of each segment take their predecessors from it.

The result equals a plain ``lag`` over ``partitionBy(device)`` /
``partitionBy(device, date)`` windows ordered by ``(createdAt, seq)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtally.functions.times import local_wall_micros
from gridtally.settings import EnergyParams
from gridtally.sources.tables import new_folder, work_root

SEGMENT = ("Topic", "Date", "_slice")
ORDER = ("createdAt", "seq")
_DAY_MICROS = 86_400_000_000


def order_series(df: DataFrame) -> DataFrame:
    """Global ascending (Topic, createdAt, seq) order, for display only.

    The per-device computations order rows inside their own windows and
    never need this sort.
    """
    return df.orderBy("Topic", "createdAt", "seq")


def series_positions(df: DataFrame) -> DataFrame:
    """Numbers rows 1, 2, ... in ascending (Topic, createdAt, seq) order.

    A range-partitioned sort puts ordered key ranges in consecutive tasks
    (the range bounds are sampled, so one large device is spread over
    several tasks); per-partition counts give each partition its starting
    offset, and a within-partition ``monotonically_increasing_id`` offset
    gives the row's place.  No window without a partition key.
    """
    ordered = df.repartitionByRange("Topic", "createdAt", "seq").sortWithinPartitions(
        "Topic", "createdAt", "seq"
    )
    # range bounds are sampled anew each time the plan runs: the counts and the
    # numbering below must read one and the same layout
    work_root(df.sparkSession)
    ordered = ordered.checkpoint()
    tagged = ordered.withColumns(
        {"_part": F.spark_partition_id(), "_mid": F.monotonically_increasing_id()}
    )
    # monotonically_increasing_id puts the partition id in the upper 31 bits,
    # so the offset of a row inside its partition is _mid - (_part << 33).
    tagged = tagged.withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_part").cast("long"), 33))
    # one count per partition (bounded by the partition count) comes back to
    # the driver and is turned into starting offsets
    counts = sorted(tuple(r) for r in tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).collect())
    starts, total = [], 0
    for part, n in counts:
        starts.append((part, total))
        total += n
    offsets = df.sparkSession.createDataFrame(starts, "_part int, _start long")
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn("pos", F.col("_start") + F.col("_local") + F.lit(1))
        .drop("_part", "_mid", "_local", "_start")
    )


def last_rows(df: DataFrame, n: int = 100) -> DataFrame:
    """The last ``n`` rows in ascending (Topic, createdAt, seq) order.

    These come from the alphabetically last devices, not the newest samples.
    ``orderBy(...).limit(n + 1)`` plans as a per-partition top-n (no full
    sort); ``gap_s`` is computed from those ``n + 1`` rows, which hold every
    predecessor the last ``n`` rows can have.
    """
    cols = ["seq", "Topic", "createdAt"] + [c for c in df.columns if c not in ("seq", "Topic", "createdAt")]
    ordered = df.select(*cols).orderBy(F.desc("Topic"), F.desc("createdAt"), F.desc("seq"))
    # At most n + 1 rows come back: they are brought in once as a local
    # relation so that the top-n scan is not repeated below.
    top = df.sparkSession.createDataFrame(ordered.limit(n + 1).collect(), schema=ordered.schema)
    total = min(top.count(), n + 1)
    w = Window.partitionBy("Topic").orderBy(*ORDER)
    us = F.unix_micros("createdAt")
    g = top.withColumns(
        {
            "gap_s": F.coalesce((us - F.lag(us).over(w)) / F.lit(1e6), F.lit(0.0)),
            "_rn": F.row_number().over(w),
        }
    )
    if total <= n:
        return g.drop("_rn")
    first_topic = top.agg(F.min("Topic")).first()[0]
    earliest = (F.col("Topic") == F.lit(first_topic)) & (F.col("_rn") == 1)
    return g.where(~earliest).drop("_rn")


def _newest_part(df: DataFrame, days: DataFrame, n: int) -> DataFrame:
    """The device-days at the end of the (Topic, Date) order that hold the last ``n`` rows."""
    held = 0
    ends = days.orderBy(F.desc("Topic"), F.desc("Date")).select("Topic", "Date", "_rows").limit(n).collect()
    for topic, date, rows in ends:
        held += rows
        if held >= n and topic is not None:
            # the plain bound on Topic reaches the scan
            return df.where((F.col("Topic") >= topic) & ((F.col("Topic") > topic) | (F.col("Date") >= F.lit(date))))
    return df


def last_gaps(df: DataFrame, n: int = 100, before: DataFrame | None = None, days: DataFrame | None = None) -> list[float]:
    """``gap_s`` of the last ``n`` rows in (Topic, createdAt, seq) order.

    Same rows and gaps as :func:`last_rows`, computed from the ``n + 1``
    collected rows without further Spark jobs.  ``before`` may hold rows that
    precede those of ``df``; they only end gaps.  With the :func:`day_extents`
    of ``df`` only the last devices are read.
    """
    if days is not None:
        df = _newest_part(df, days, n + 1)
    ordered = df.select("Topic", F.unix_micros("createdAt").alias("us"), "seq").orderBy(
        F.desc("Topic"), F.desc("us"), F.desc("seq")
    )
    rows = ordered.limit(n + 1).collect()
    after = rows[1:] + [None]
    first = [r[0] for r, nxt in zip(rows, after) if nxt is None or nxt[0] != r[0]]
    known = {}
    if before is not None and first:  # at most n + 1 devices
        own = before.where(F.col("Topic").isin(first)).groupBy("Topic").agg(F.max(F.unix_micros("createdAt")))
        known = dict(tuple(r) for r in own.collect())
    gaps = []
    for (topic, us, _), nxt in list(zip(rows, after))[:n]:
        previous = nxt[1] if nxt is not None and nxt[0] == topic else known.get(topic, us)
        gaps.append((us - previous) / 1e6)
    return gaps


def day_extents(kept: DataFrame) -> DataFrame:
    """Number of rows (``_rows``) and last time (``_last_us``) of every device-day, as a saved table.

    One pass over the samples then serves the split, the gaps across days and
    the search for the last rows.
    """
    path = new_folder(kept.sparkSession, "device-days")
    last = F.max(F.unix_micros("createdAt")).alias("_last_us")
    days = kept.groupBy("Topic", "Date").agg(F.count(F.lit(1)).alias("_rows"), last)
    days.write.parquet(path)
    return kept.sparkSession.read.schema(days.schema).parquet(path)


def split_plan(kept: DataFrame, params: EnergyParams, days: DataFrame | None = None) -> tuple[DataFrame | None, bool]:
    """Device-days to split into time slices, and whether to broadcast them.

    Returns ``(None, False)`` when no device-day exceeds ``rows_per_segment``.
    The count is pre-aggregated per task before its shuffle, or taken from
    ``days``, and at most ``max_split_keys + 1`` rows reach the driver.
    """
    if days is None:
        days = kept.groupBy("Topic", "Date").agg(F.count(F.lit(1)).alias("_rows"))
    per_day = (
        days.where(F.col("_rows") > params.rows_per_segment)
        .select(
            "Topic",
            "Date",
            F.ceil(F.col("_rows") / F.lit(params.rows_per_segment)).cast("int").alias("_slices"),
        )
    )
    rows = per_day.limit(params.max_split_keys + 1).collect()
    if not rows:
        return None, False
    if len(rows) <= params.max_split_keys:
        local = kept.sparkSession.createDataFrame(rows, schema=per_day.schema)
        return local, True
    return per_day, False


def with_slices(kept: DataFrame, params: EnergyParams, plan: tuple[DataFrame | None, bool] | None = None) -> tuple[DataFrame, bool]:
    """Adds ``_slice``: 0 for ordinary device-days, a time slice for split ones."""
    if plan is None:
        plan = split_plan(kept, params)
    table, bcast = plan
    if table is None:
        return kept.withColumn("_slice", F.lit(0)), False
    wall = local_wall_micros("createdAt", params.tz)
    day_micros = F.pmod(wall, F.lit(_DAY_MICROS))
    if bcast:
        joined = kept.join(F.broadcast(table), ["Topic", "Date"], "left")
    else:
        # joined by the hour as well: a layout by device and day alone would
        # serve the windows too, and keep a whole device-day in one task
        hours = table.select("*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("_hour"))
        hour = F.floor(day_micros / F.lit(_DAY_MICROS // 24)).cast("int")
        joined = kept.withColumn("_hour", hour).join(hours, ["Topic", "Date", "_hour"], "left").drop("_hour")
    piece = F.floor(day_micros * F.col("_slices") / F.lit(_DAY_MICROS)).cast("int")
    return (
        joined.withColumn("_slice", F.when(F.col("_slices").isNull(), F.lit(0)).otherwise(piece)).drop("_slices"),
        True,
    )


def series_context(
    kept: DataFrame,
    values: Sequence[str] = (),
    params: EnergyParams = EnergyParams(),
    plan: tuple[DataFrame | None, bool] | None = None,
    days: DataFrame | None = None,
) -> DataFrame:
    """Adds each row's predecessors.

    ``_us``: epoch micros of createdAt; ``_prev_us_dev``: of the device's
    previous row on any day; ``_prev_us_day``: of the previous row within the
    device-day; for each ``v`` in ``values``: ``_p1_v`` and ``_p2_v``, the
    values of the previous two rows within the device-day (null when there
    is no such row).  ``days`` may hold the :func:`day_extents` of ``kept``,
    which saves a scan.  Requires ``Topic`` (non-null), ``Date``, ``createdAt``
    and ``seq``.
    """
    rows, split = with_slices(kept.where(F.col("Topic").isNotNull()), params, plan)
    rows = rows.withColumn("_us", F.unix_micros("createdAt"))
    w = Window.partitionBy(*SEGMENT).orderBy(*ORDER)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    lags = {"_rn": F.row_number().over(w), "_l1_us": F.lag("_us", 1).over(w)}
    if split:
        lags["_cnt"] = F.count(F.lit(1)).over(whole)
    for v in values:
        lags[f"_l1_{v}"] = F.lag(v, 1).over(w)
        lags[f"_l2_{v}"] = F.lag(v, 2).over(w)
    rows = rows.withColumns(lags)

    w_dev = Window.partitionBy("Topic").orderBy("Date", "_slice")
    if not split:
        # One segment per device-day: the only boundary value needed is the
        # day's last sample time, a plain max that is reduced before its
        # shuffle.  The small per-day table is then windowed per device.
        if days is None:
            days = kept.groupBy("Topic", "Date").agg(F.max(F.unix_micros("createdAt")).alias("_last_us"))
        seg = days.where(F.col("Topic").isNotNull()).withColumn("_slice", F.lit(0))
        bounds: dict[str, Column] = {"_b_prev_us_dev": F.lag("_last_us").over(w_dev)}
    else:
        tail = F.struct(F.col("_us").alias("us"), *[F.col(v).alias(f"v{i}") for i, v in enumerate(values)])
        seg = (
            rows.where(F.col("_rn") >= F.col("_cnt") - 1)
            .groupBy(*SEGMENT)
            .agg(
                F.max("_cnt").alias("_cnt"),
                F.max_by(tail, F.col("_rn")).alias("_last"),
                F.min_by(tail, F.col("_rn")).alias("_second"),
            )
        )
        w_day = Window.partitionBy("Topic", "Date").orderBy("_slice")
        prev_cnt = F.lag("_cnt").over(w_day)
        bounds = {
            "_b_prev_us_dev": F.lag("_last.us").over(w_dev),
            "_b_prev_us_day": F.lag("_last.us").over(w_day),
        }
        for i, v in enumerate(values):
            bounds[f"_b_p1_{v}"] = F.lag(f"_last.v{i}").over(w_day)
            bounds[f"_b_p2_{v}"] = F.when(prev_cnt >= 2, F.lag(f"_second.v{i}").over(w_day)).otherwise(
                F.lag(f"_last.v{i}", 2).over(w_day)
            )
    seg = seg.select(*SEGMENT, *[c.alias(k) for k, c in bounds.items()])
    rows = rows.join(seg, list(SEGMENT), "left")

    first = F.col("_rn") == 1
    second = F.col("_rn") == 2
    null = F.lit(None)
    out: dict[str, Column] = {
        "_prev_us_dev": F.when(first, F.col("_b_prev_us_dev")).otherwise(F.col("_l1_us")),
        "_prev_us_day": F.when(first, F.col("_b_prev_us_day") if split else null).otherwise(F.col("_l1_us")),
    }
    for v in values:
        b1 = F.col(f"_b_p1_{v}") if split else null
        b2 = F.col(f"_b_p2_{v}") if split else null
        out[f"_p1_{v}"] = F.when(first, b1).otherwise(F.col(f"_l1_{v}"))
        out[f"_p2_{v}"] = F.when(first, b2).when(second, b1).otherwise(F.col(f"_l2_{v}"))
    rows = rows.withColumns(out)
    helpers = [c for c in rows.columns if c.startswith("_l1_") or c.startswith("_l2_") or c.startswith("_b_")]
    return rows.drop("_rn", *([c for c in ("_cnt",) if c in rows.columns]), *helpers)


def sample_gaps(ctx: DataFrame) -> DataFrame:
    """``gap_s``: seconds since the device's previous kept row, across days; 0
    on its first row.  ``prev_at``: that row's createdAt."""
    return ctx.withColumns(
        {
            "gap_s": F.coalesce((F.col("_us") - F.col("_prev_us_dev")) / F.lit(1e6), F.lit(0.0)),
            "prev_at": F.timestamp_micros(F.col("_prev_us_dev")),
        }
    )


def cap_gaps(df: DataFrame, interval: float | Column | None, tolerance: float = 1.3) -> DataFrame:
    """``dt_s``: the interval where ``gap_s > tolerance * interval``, else gap_s.

    An empty batch has no interval (None) and no rows to cap.
    """
    if interval is None:
        return df.withColumn("dt_s", F.col("gap_s"))
    iv = interval if isinstance(interval, Column) else F.lit(float(interval))
    limit = iv * F.lit(float(tolerance)) if isinstance(interval, Column) else F.lit(float(tolerance) * float(interval))
    return df.withColumn("dt_s", F.when(F.col("gap_s") > limit, iv).otherwise(F.col("gap_s")))


def elapsed_in_day(ctx: DataFrame) -> DataFrame:
    """``elapsed_s``: seconds since the previous row in the device-day, else 0."""
    return ctx.withColumn(
        "elapsed_s", F.coalesce((F.col("_us") - F.col("_prev_us_day")) / F.lit(1e6), F.lit(0.0))
    )


def counter_steps(ctx: DataFrame, value: str, prefix: str | None = None) -> DataFrame:
    """``<p>step``: change from the previous row in the device-day; 0 on the
    first row or when either reading is null."""
    p = f"{value}_" if prefix is None else prefix
    return ctx.withColumn(f"{p}step", F.coalesce(F.col(value) - F.col(f"_p1_{value}"), F.lit(0.0)))


def mask_resets(df: DataFrame, value: str, prefix: str | None = None) -> DataFrame:
    """``<p>dip``: step < 0; ``<p>kept``: 0 on dips, else the step."""
    p = f"{value}_" if prefix is None else prefix
    step = F.col(f"{p}step")
    return df.withColumns({f"{p}dip": step < 0, f"{p}kept": F.when(step < 0, F.lit(0.0)).otherwise(step)})


def mask_recovery(df: DataFrame, value: str, prefix: str | None = None) -> DataFrame:
    """``<p>recovery``: the previous row in the device-day was a dip (its step,
    previous minus the one before, was negative); ``<p>clean``: 0 there,
    else the kept step.  Only one step after a dip is masked."""
    p = f"{value}_" if prefix is None else prefix
    prev_step = F.col(f"_p1_{value}") - F.col(f"_p2_{value}")
    recovery = F.coalesce(prev_step < 0, F.lit(False))
    return df.withColumns(
        {f"{p}recovery": recovery, f"{p}clean": F.when(recovery, F.lit(0.0)).otherwise(F.col(f"{p}kept"))}
    )


def step_ceiling(df: DataFrame, capacity_kw: float = 3.3, factor: float = 20.0, name: str = "ceiling_wh") -> DataFrame:
    """Largest believable step: ``capacity * 1000 * elapsed_s / 3600 * factor``
    (left to right), on the uncapped elapsed time."""
    c = F.lit(float(capacity_kw)) * F.lit(1000.0) * F.col("elapsed_s") / F.lit(3600.0) * F.lit(float(factor))
    return df.withColumn(name, c)


def clean_counter(ctx: DataFrame, value: str, prefix: str | None = None) -> DataFrame:
    """Steps, dips, recoveries and clean steps of one counter."""
    return mask_recovery(mask_resets(counter_steps(ctx, value, prefix), value, prefix), value, prefix)
