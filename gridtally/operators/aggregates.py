"""Aggregates of the job: energy sums, checkpoints, extents and merges."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from gridtally.functions.times import day_bounds, instant_literal
from gridtally.operators.filters import filter_equals
from gridtally.settings import BUSINESS_TZ, LOG_TYPE, STATUS_SUCCESS
from gridtally.sources.tables import work_root


def integrate_power(power: str = "PV1_POWER", dt: str = "dt_s") -> Column:
    """Wh of a gauge: sum of ``power * dt / 3600`` using each row's own power
    (not a trapezoid).  Nulls are skipped; all null gives 0."""
    return F.coalesce(F.sum(F.col(power) * F.col(dt) / F.lit(3600.0)), F.lit(0.0))


def counter_total_drop(clean: str, ceiling: str = "ceiling_wh") -> Column:
    """Sum of clean steps; a step above the ceiling counts as zero."""
    c = F.col(clean)
    return F.coalesce(F.sum(F.when(c > F.col(ceiling), F.lit(0.0)).otherwise(c)), F.lit(0.0))


def counter_total_clamp(clean: str, ceiling: str = "ceiling_wh") -> Column:
    """Sum of clean steps; a step above the ceiling counts as the ceiling."""
    c = F.col(clean)
    return F.coalesce(F.sum(F.when(c > F.col(ceiling), F.col(ceiling)).otherwise(c)), F.lit(0.0))


def successful_runs(log: DataFrame, log_type: str = LOG_TYPE) -> DataFrame:
    """Run log rows of finished, successful runs (exact equality on both)."""
    return filter_equals(log, type=log_type, status=STATUS_SUCCESS)


def resume_point(
    log: DataFrame,
    run_date: _dt.date,
    tz: str = BUSINESS_TZ,
    log_type: str = LOG_TYPE,
) -> DataFrame:
    """One row ``resume_at``: the latest endtime of a successful run, or, with
    none, 23:59:59 local time on the day before ``run_date``."""
    default, _ = day_bounds(run_date, tz)
    return successful_runs(log, log_type).agg(
        F.coalesce(F.max("endtime"), instant_literal(default)).alias("resume_at")
    )


def missed_rows(
    samples: DataFrame, log: DataFrame, run_date: _dt.date, tz: str = BUSINESS_TZ, log_type: str = LOG_TYPE
) -> DataFrame:
    """Samples that no incremental run can count any more.

    Their time lies before the resume point, and they arrived after the run
    that set it was logged.  Both bounds are read first (two one-row
    aggregates), so that they reach the sample scan as pushed filters.
    """
    reached = resume_point(log, run_date, tz, log_type).first()[0]
    done = successful_runs(log, log_type).where(F.col("endtime") == F.lit(reached)).agg(F.min("insert_datetime")).first()[0]
    if done is None:
        return samples.limit(0)
    return samples.where((F.col("createdAt") < F.lit(reached)) & (F.col("ingestedAt") > F.lit(done)))


def batch_extent(batch: DataFrame, ts: str = "createdAt") -> DataFrame:
    """One row: ``rows``, ``first_at`` and ``last_at`` of a batch."""
    return batch.agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(ts).alias("first_at"),
        F.max(ts).alias("last_at"),
    )


def union_by_name(old: DataFrame, new: DataFrame, origin: str = "origin") -> DataFrame:
    """All rows of both, matched by column name; a column missing on one side
    is null there.  ``origin`` is 0 on old rows and 1 on new rows."""
    return old.withColumn(origin, F.lit(0)).unionByName(new.withColumn(origin, F.lit(1)), allowMissingColumns=True)


def lookup_by_keys(stored: DataFrame, new: DataFrame, key: str = "key") -> DataFrame:
    """Stored rows whose key occurs among the new keys (left semi join).

    Each stored row appears at most once; null keys never match.  The keys
    are never collected: Spark picks broadcast or shuffle by their size.
    """
    return stored.join(new.select(key).where(F.col(key).isNotNull()), key, "left_semi")


def merge_additive(
    old: DataFrame,
    new: DataFrame,
    key: str = "key",
    never_summed: Sequence[str] = ("id",),
    order: Sequence[str] = ("insert_datetime", "id"),
    only_new: bool = False,
) -> DataFrame:
    """Folds old and new rows of the same key into one row per key.

    Numeric columns other than ``never_summed`` are summed (nulls skipped, all
    null gives 0).  Every other column takes its first non-null value, old
    rows first in ``order``, new rows last.  One ``groupBy(key)``; no
    ordering of the groups is assumed, the first value is picked with
    ``min_by`` over an explicit rank.  With ``only_new``, keys without a new
    row are left out, so ``old`` can be the whole stored table.
    """
    both = union_by_name(old, new, "_origin")
    rank_fields = [F.col("_origin")] + [F.col(c) for c in order if c in both.columns]
    rank = F.struct(*rank_fields)
    aggs = []
    for f in both.schema.fields:
        name = f.name
        if name in (key, "_origin"):
            continue
        if isinstance(f.dataType, NumericType) and name not in never_summed:
            aggs.append(F.coalesce(F.sum(name), F.lit(0).cast(f.dataType)).alias(name))
        else:
            aggs.append(F.min_by(F.col(name), F.when(F.col(name).isNotNull(), rank)).alias(name))
    merged = both.groupBy(key).agg(*aggs, F.max("_origin").alias("_newest"))
    return (merged.where(F.col("_newest") == 1) if only_new else merged).drop("_newest")


def exact_median(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    out: str = "median",
    band: float = 0.0002,
    accuracy: int = 100_000,
    materialize: bool = True,
    crowded: int = 1_000_000,
) -> DataFrame:
    """Exact median of ``value`` per group (mean of the two middle values,
    interpolated as Spark's ``median``), without gathering a large group's
    values into one task.

    1. A mergeable quantile sketch (partial aggregation) brackets the median
       between the ``0.5 - band`` and ``0.5 + band`` quantiles.
    2. The brackets are joined to the values.  Groups of more than ``crowded``
       values are few, so theirs are broadcast and the values stay where they
       are; all other groups meet their brackets in a shuffle.
    3. One count (partial aggregation) of the values below the bracket and of
       each distinct value inside; only these are ordered per group to find
       the two middle ranks.
    The sketch's rank error is at most ``1 / accuracy``, and ``band`` is widened
    to twice that where it is smaller, so the bracket holds the middle ranks.
    A group for which it did not would fail with an error.
    With ``materialize`` the (group, value) pairs are first written with a
    reliable ``checkpoint`` (``spark.checkpoint.dir``), so that an expensive
    input plan runs once and its lineage is cut.
    Nulls are ignored; a group with no values has a null median.
    """
    keyed = list(groups)
    if not keyed:
        df = df.withColumn("_all", F.lit(0))
        keyed = ["_all"]
    base = df.select(*keyed, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    if materialize:
        # the stages below read the values several times: write them once to
        # the session's checkpoint folder instead of recomputing their plan
        work_root(df.sparkSession)
        base = base.checkpoint(eager=True)
    band = max(band, 2 / accuracy)
    sketch = base.groupBy(*keyed).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("_v", [max(0.0, 0.5 - band), min(1.0, 0.5 + band)], accuracy).alias("_b"),
    )
    bounds = sketch.select(*keyed, "_n", F.col("_b")[0].alias("_lo"), F.col("_b")[1].alias("_hi"))
    large = bounds.where(F.col("_n") > crowded)
    others = base.join(F.broadcast(large.select(*keyed)), keyed, "left_anti")
    others = others.join(bounds.where(F.col("_n") <= crowded), keyed)
    tagged = base.join(F.broadcast(large), keyed).unionByName(others).where(F.col("_v") <= F.col("_hi"))
    # all values below the bracket count as one null, which is ordered first
    inside = F.when(F.col("_v") >= F.col("_lo"), F.col("_v")).alias("_v")
    cand = tagged.groupBy(*keyed, "_n", inside).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*keyed).orderBy(F.asc_nulls_first("_v")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lower, upper = F.floor((F.col("_n") - 1) / 2), F.floor(F.col("_n") / 2)
    picked = cand.withColumn("_cum", F.sum("_c").over(w)).groupBy(*keyed, "_n").agg(
        F.coalesce(F.max(F.when(F.col("_v").isNull(), F.col("_c"))), F.lit(0)).alias("_below"),
        F.sum("_c").alias("_upto"),
        F.min(F.when(F.col("_cum") > lower, F.col("_v"))).alias("_a"),
        F.min(F.when(F.col("_cum") > upper, F.col("_v"))).alias("_z"),
    )
    ok = (F.col("_below") <= lower) & (F.col("_upto") > upper)
    middle = F.lit(0.5) * F.col("_a") + F.lit(0.5) * F.col("_z")
    missed = F.raise_error(F.lit("the quantile sketch missed a median: raise accuracy")).cast("double")
    result = picked.select(*keyed, F.when(ok, middle).otherwise(missed).alias(out))
    if not groups:
        return result.drop("_all")
    return result
