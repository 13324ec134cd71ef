"""Metered import and export per device and local day, as bills need them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.functions.times import local_wall_micros
from gridtally.operators.series import SEGMENT, with_slices
from gridtally.settings import EnergyParams
from gridtally.sources.tables import new_folder

METERS = {"ENERGY_EXP_IN": "import_kWh", "ENERGY_EXP_OUT": "export_kWh"}
_DAY, _HOUR = 86_400_000_000, 3_600_000_000
_ROWS = f"IGNORE NULLS OVER (PARTITION BY {', '.join(SEGMENT)} ORDER BY createdAt, seq)"
_SEGMENTS = "IGNORE NULLS OVER (PARTITION BY Topic ORDER BY Date, _slice)"


def _edge(pick, value: str) -> Column:
    """The first (``min_by``) or last (``max_by``) known value of a segment."""
    return pick(value, F.when(F.col(value).isNotNull(), F.struct("createdAt", "seq")))


def _with_neighbours(rows: DataFrame, values: dict[str, str], after: bool) -> DataFrame:
    """Adds ``before_<name>``, and ``after_<name>`` if asked: the nearest known values of the device.

    Rows are ordered within segments only.  One row per segment carries its
    first and last known value over to the segments around it.
    """
    ends, met, near = [], [], {}
    for name, value in values.items():
        ends += [_edge(F.max_by, value).alias(f"last_{name}")] + [_edge(F.min_by, value).alias(f"first_{name}")] * after
        met += [F.expr(f"lag(last_{name}) {_SEGMENTS}").alias(f"earlier_{name}")]
        near[f"before_{name}"] = F.coalesce(F.expr(f"lag({value}) {_ROWS}"), F.col(f"earlier_{name}"))
        if after:
            met += [F.expr(f"lead(first_{name}) {_SEGMENTS}").alias(f"later_{name}")]
            near[f"after_{name}"] = F.coalesce(F.expr(f"lead({value}) {_ROWS}"), F.col(f"later_{name}"))
    edges = rows.groupBy(*SEGMENT).agg(*ends).select(*SEGMENT, *met)
    drop = [f"{side}_{name}" for name in values for side in ("earlier", "later")]
    return rows.join(edges, list(SEGMENT)).withColumns(near).drop(*drop)


def _spread(name: str, step: Column, since: Column, until: Column) -> Column:
    """One entry for each day that a step touches, with the day's share of it."""

    def share(day: Column) -> Column:
        part = F.least((day + 1) * F.lit(_DAY), until) - F.greatest(day * F.lit(_DAY), since)
        energy = [(step * part / (until - since) if own == name else F.lit(0.0)).alias(own) for own in METERS.values()]
        return F.struct(day.alias("day"), F.lit(0).cast("long").alias("samples"), *energy)

    first, last = (F.floor(t / F.lit(_DAY)).cast("int") for t in (since, until))
    return F.transform(F.sequence(first, last), share)


def metered_energy(clean: DataFrame, params: EnergyParams = EnergyParams()) -> DataFrame:
    """Import and export of every device on every local day from its first to its last sample.

    ``clean`` holds usable samples, one row per message.  Each counter is read
    on its own, across days and outages.  A reading below both its neighbours
    or above both is a fault and left out.  The change between the readings
    that remain counts unless it is negative or above the believable ceiling
    (``capacity_kw * ceiling_factor`` per elapsed hour), and is spread evenly
    over the time it spans, so that a device's days add up to its counted
    changes.  Days without samples have a row too; an empty table gives none.
    """
    spark = clean.sparkSession
    path = new_folder(spark, "meter-readings")  # the split, the segment ends and the steps read it
    wall = local_wall_micros("createdAt", params.tz)
    date = F.date_from_unix_date(F.floor(wall / F.lit(_DAY)).cast("int"))
    clean.select("Topic", date.alias("Date"), "createdAt", "seq", *METERS).write.parquet(path)
    rows, _ = with_slices(spark.read.parquet(path), params)

    rows = _with_neighbours(rows, {c: c for c in METERS}, after=True)
    points = {}
    for c in METERS:
        value, before, after = F.col(c), F.col(f"before_{c}"), F.col(f"after_{c}")
        fault = F.coalesce(((value < before) & (value < after)) | ((value > before) & (value > after)), F.lit(False))
        points[f"point_{c}"] = F.when(value.isNotNull() & ~fault, F.struct("createdAt", value.alias("kWh")))
    rows = rows.select(*SEGMENT, "createdAt", "seq", *[p.alias(name) for name, p in points.items()])
    rows = _with_neighbours(rows, {c: f"point_{c}" for c in METERS}, after=False)

    day, zero = F.unix_date("Date"), F.lit(0.0)
    within, across = [], []
    for c, name in METERS.items():
        start, point = F.col(f"before_{c}"), F.col(f"point_{c}")
        step = point["kWh"] - start["kWh"]
        hours = (F.unix_micros("createdAt") - F.unix_micros(start["createdAt"])) / F.lit(float(_HOUR))
        counts = (step > 0) & (step <= F.lit(params.capacity_kw * params.ceiling_factor) * hours)
        since = local_wall_micros(start["createdAt"], params.tz)
        first = F.floor(since / F.lit(_DAY)).cast("int")
        within.append(F.when(counts & (first == day), step).otherwise(zero).alias(name))
        across.append(F.when(counts & (first < day), _spread(name, step, since, wall)).otherwise(F.array()))
    own = F.array(F.struct(day.alias("day"), F.lit(1).cast("long").alias("samples"), *within))
    parts = rows.select("Topic", F.explode(F.concat(own, *across)).alias("part")).select("Topic", "part.*")
    days = parts.groupBy("Topic", "day").agg(*[F.sum(c).alias(c) for c in ("samples", *METERS.values())])

    # a day without samples or energy follows from the next day that has some
    last = F.coalesce(F.expr("lead(day) OVER (PARTITION BY Topic ORDER BY day)") - 1, F.col("day"))
    filled = days.withColumn("last", last).select("*", F.explode(F.sequence("day", "last")).alias("own"))
    known = F.col("own") == F.col("day")
    return filled.select(
        "Topic", F.date_from_unix_date("own").alias("Date"), F.when(known, F.col("samples")).otherwise(0).alias("samples"),
        *[F.when(known, F.col(c)).otherwise(zero).alias(c) for c in METERS.values()],
    )
