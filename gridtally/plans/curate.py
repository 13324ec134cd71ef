"""Clean sample tables: one row per message, readable ids, and hourly history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.functions.times import local_wall_micros
from gridtally.operators.aggregates import exact_median
from gridtally.settings import BUSINESS_TZ
from gridtally.sources.schemas import READINGS, SAMPLES_SCHEMA
from gridtally.sources.tables import new_folder, save_folder

# Readings that stand for "no value" in the devices' firmware.
ERROR_CODES = {"PV1_POWER": 65535.0, "ENERGY_TODAY_AC": 6553.5}
LETTERS = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
SAMPLE_COLUMNS = [f.name for f in SAMPLES_SCHEMA.fields]
NO_DEVICE, FUTURE_TIME = "no device", "future time"
_HOUR = 3_600_000_000


def device_id(topic: str | Column = "Topic") -> Column:
    """A device id without outer white space, its letters a to z in upper case."""
    c = F.col(topic) if isinstance(topic, str) else topic
    return F.translate(F.btrim(c, F.lit(" \t\n\r")), *LETTERS)


def known_reading(name: str) -> Column:
    """A reading, or null where it is NaN or an error code."""
    c = F.nanvl(F.col(name), F.lit(None).cast("double"))
    return F.when(c != F.lit(ERROR_CODES[name]), c) if name in ERROR_CODES else c


def distinct_messages(samples: DataFrame) -> DataFrame:
    """One row per message: a redelivered copy keeps its ``seq`` and is equal in all columns.

    Copies are rare, so the rows are shuffled first: looking for copies before
    that would sort everything that a task scans in its memory.
    """
    return samples.repartition("seq").dropDuplicates(["seq"])


def curated_samples(samples: DataFrame) -> DataFrame:
    """Messages with ids spelled alike and error codes removed, and why a row is unusable.

    ``reason`` is ``no device`` (no id), ``future time`` (stamped later than it
    arrived) or null for a usable row.  Curating the result again changes
    nothing.
    """
    rows = distinct_messages(samples.select(*SAMPLE_COLUMNS))
    rows = rows.withColumns({"Topic": device_id(), **{c: known_reading(c) for c in READINGS}})
    reason = F.when(F.coalesce(F.col("Topic"), F.lit("")) == "", NO_DEVICE).when(F.col("createdAt") > F.col("ingestedAt"), FUTURE_TIME)
    return rows.withColumn("reason", reason)


def write_curated(samples: DataFrame, path: str) -> None:
    """Writes the curated samples as two tables in one pass.

    ``<path>/rows=clean`` holds the usable rows, ``<path>/rows=quarantine`` the
    others with their reasons.
    """
    kind = F.when(F.col("reason").isNull(), "clean").otherwise("quarantine")
    curated_samples(samples).withColumn("rows", kind).write.mode("errorifexists").partitionBy("rows").parquet(path)


def read_curated(spark: SparkSession, path: str, kind: str | None = None) -> DataFrame:
    """The ``clean`` or the ``quarantine`` table, or both."""
    schema = SAMPLES_SCHEMA.simpleString()[len("struct<"):-1].replace(":", " ") + ", reason string, rows string"
    rows = spark.read.schema(schema).parquet(path)
    return (rows if kind is None else rows.where(F.col("rows") == kind)).drop("rows")


def hour_start(ts: str = "createdAt", tz: str = BUSINESS_TZ) -> Column:
    """The instant at which the local clock hour of ``ts`` began."""
    return F.timestamp_micros(F.unix_micros(ts) - F.pmod(local_wall_micros(ts, tz), F.lit(_HOUR)))


def hourly_means(samples: DataFrame, tz: str = BUSINESS_TZ) -> DataFrame:
    """Messages and plain mean readings per device and local clock hour.

    All families, day and night; copies of a message count once.  Unknown
    readings are skipped, and an hour that knows none has a null mean.  The
    means are summed up per task before their shuffle, so a busy device-hour
    is not gathered in one place.
    """
    rows = samples.where(F.col("Topic").isNotNull()).select("seq", "Topic", "createdAt", "PAC", "CT_POWER", "PV1_POWER")
    rows = distinct_messages(rows).withColumn("hour_start", hour_start(tz=tz))
    means = [F.avg(known_reading(c)).alias(name) for c, name in (("PAC", "PAC_W"), ("CT_POWER", "CT_W"), ("PV1_POWER", "PV_W"))]
    return rows.groupBy("Topic", "hour_start").agg(F.count(F.lit(1)).alias("samples"), *means)


def write_hourly(hourly: DataFrame, path: str) -> None:
    """Writes hourly means by UTC date.  Dates that the rows hold are replaced, all others stay."""
    day = F.date_from_unix_date(F.floor(F.unix_micros("hour_start") / F.lit(24 * _HOUR)).cast("int"))
    save_folder(hourly.withColumn("day", day), path, mode="overwrite", partition_by="day")


def repaired_clocks(samples: DataFrame, step_s: int = 1800) -> DataFrame:
    """Messages with the lead of fast device clocks taken off ``createdAt``.

    A device's lead is the exact median of createdAt minus ingestedAt over its
    messages.  ``offset_s`` is the nearest multiple of ``step_s`` seconds (the
    higher one on a tie), at least 0, and is taken off all its messages.  Rows
    without a device stay as they are.  A second pass finds only offsets of 0.
    """
    rows = distinct_messages(samples.select(*SAMPLE_COLUMNS)).withColumn("_device", device_id())
    lead = (F.unix_micros("createdAt") - F.unix_micros("ingestedAt")).alias("_lead")
    medians = exact_median(rows.where("_device <> ''").select("_device", lead), ["_device"], "_lead", "_median")
    offset = F.greatest(F.floor(F.col("_median") / F.lit(step_s * 1e6) + 0.5) * step_s, F.lit(0)).cast("long")
    # the few devices with fast clocks are saved first: Spark then knows how small their table is
    # and broadcasts it, so a busy device's messages are not gathered in one task
    spark, path = samples.sparkSession, new_folder(samples.sparkSession, "clock-offsets")
    medians.select("_device", offset.alias("offset_s")).where("offset_s > 0").write.parquet(path)
    rows = rows.join(spark.read.parquet(path), "_device", "left")
    rows = rows.withColumn("offset_s", F.coalesce("offset_s", F.lit(0).cast("long")))
    shifted = F.timestamp_micros(F.unix_micros("createdAt") - F.col("offset_s") * 1_000_000)
    return rows.withColumn("createdAt", shifted).select(*SAMPLE_COLUMNS, "offset_s")
