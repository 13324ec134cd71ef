"""Each device's last readings, carried from one run to the next.

A gap needs the device's previous row, and a counter step the previous two of
its day.  A run that knows the last two rows of every device therefore loses
nothing at the cut between batches.

The table has two slots.  A run goes on from the slot that the last logged run
wrote and writes the other one, so a run that breaks off harms nothing.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from gridtally.plans.daily import kept_samples
from gridtally.settings import EnergyParams
from gridtally.sources.schemas import SAMPLES_SCHEMA, TELEMETRY_FIELDS
from gridtally.sources.tables import is_complete

SLOTS = ("a", "b")
READINGS_SCHEMA = StructType([SAMPLES_SCHEMA[c] for c in TELEMETRY_FIELDS] + [StructField("until", TimestampType())])


def last_readings(rows: DataFrame, n: int = 2) -> DataFrame:
    """The last ``n`` rows of every device; a hot device is cut down before the shuffle."""
    newest = Window.partitionBy("Topic").orderBy(F.desc("createdAt"), F.desc("seq"))
    return rows.withColumn("_place", F.row_number().over(newest)).where(F.col("_place") <= n).drop("_place")


def _slot(spark: SparkSession, path: str, until: _dt.datetime) -> str | None:
    for slot in SLOTS:
        folder = f"{path.rstrip('/')}/{slot}"
        if is_complete(spark, folder):
            rows = spark.read.schema(READINGS_SCHEMA).parquet(folder)
            if not rows.where(F.col("until") == F.lit(until)).isEmpty():
                return slot
    return None


def carried_readings(spark: SparkSession, path: str, until: _dt.datetime) -> DataFrame | None:
    """The readings left by the run that took all rows up to ``until``; None if there are none."""
    slot = _slot(spark, path, until)
    if slot is None:
        return None
    rows = spark.read.schema(READINGS_SCHEMA).parquet(f"{path.rstrip('/')}/{slot}")
    return rows.where(F.col("Topic").isNotNull()).select(*TELEMETRY_FIELDS)


def save_readings(
    batch: DataFrame,
    before: DataFrame | None,
    path: str,
    resumed_at: _dt.datetime,
    until: _dt.datetime,
    params: EnergyParams = EnergyParams(),
) -> None:
    """Leaves the last readings for the run that goes on from ``until``.

    Devices without new rows keep their older readings.  A row without a device
    marks the slot even when no device has been seen.
    """
    spark = batch.sparkSession
    rows = kept_samples(batch, None, params).where(F.col("Topic").isNotNull()).select(*TELEMETRY_FIELDS)
    if before is not None:
        rows = rows.unionByName(before)
    mark = spark.createDataFrame([(None,) * len(TELEMETRY_FIELDS)], StructType(READINGS_SCHEMA.fields[:-1]))
    used = _slot(spark, path, resumed_at)
    target = SLOTS[1] if used == SLOTS[0] else SLOTS[0]
    left = last_readings(rows).unionByName(mark).withColumn("until", F.lit(until))
    left.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{target}")
