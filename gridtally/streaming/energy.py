"""Live daily output, import and export per device, without losses at micro-batch cuts.

Counter steps need a device's previous two samples, and those may have come in
an earlier micro-batch.  The query therefore keeps one small state row per
device in its checkpoint folder: the latest counted samples and the running
sums of the device's open day.  A sample counts only if it is later than all
counted before it, so a device never returns to an earlier day, and one open
day is enough.

Each micro-batch reads the state its predecessor left, and writes its own
beside it.  A micro-batch that is run again after a failure starts from the
same state and writes the same rows, so nothing is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType, TimestampType

from gridtally.functions.energy import energy_balance, wh_to_kwh
from gridtally.functions.times import local_date_hour
from gridtally.operators.aggregates import counter_total_clamp, counter_total_drop
from gridtally.plans.daily import energy_context, kept_samples
from gridtally.plans.readings import last_readings
from gridtally.operators.series import split_plan
from gridtally.settings import EnergyParams
from gridtally.sources.schemas import SAMPLES_SCHEMA, TELEMETRY_FIELDS
from gridtally.sources.tables import child_names, is_complete, read_folder, remove_own, upsert_by_key

SUMS = ("OP_Wh", "Grid_to_load_Wh", "PV_to_grid_Wh")
DAY_SCHEMA = StructType(
    [StructField("Topic", StringType()), StructField("Date", DateType()), StructField("samples", LongType())]
    + [StructField(c, DoubleType()) for c in SUMS]
)
TABLE_SCHEMA = StructType([*DAY_SCHEMA.fields, StructField("key", StringType())])
READINGS_SCHEMA = StructType([SAMPLES_SCHEMA[c] for c in TELEMETRY_FIELDS])
REACHED_SCHEMA = StructType([StructField("Topic", StringType()), StructField("reached", TimestampType())])
_HOUR = 3_600_000_000


def counted_samples(rows: DataFrame, before: DataFrame) -> DataFrame:
    """Rows that are later than all rows of their device that arrived before them.

    ``before`` holds earlier counted rows.  The running latest time is computed
    per device and hour of arrival, and carried over from hour to hour through
    one small row each, so no task needs a device's whole batch.
    """
    rows = rows.withColumn("_hour", F.floor(F.unix_micros("ingestedAt") / F.lit(_HOUR)))
    hours = rows.groupBy("Topic", "_hour").agg(F.max("createdAt").alias("_latest"))
    earlier = Window.partitionBy("Topic").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("Topic", "_hour", F.max("_latest").over(earlier).alias("_latest"))
    reached = before.groupBy("Topic").agg(F.max("createdAt").alias("_reached"))
    arrival = Window.partitionBy("Topic", "_hour").orderBy("ingestedAt", "seq").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_running", F.max("createdAt").over(arrival))
    rows = rows.join(hours, ["Topic", "_hour"]).join(reached, "Topic", "left")
    latest = F.greatest("_running", "_latest", "_reached")  # nulls are skipped
    return rows.where(latest.isNull() | (F.col("createdAt") > latest)).drop("_hour", "_latest", "_running", "_reached")


def counter_sums(counted: DataFrame, before: DataFrame, params: EnergyParams) -> DataFrame:
    """Samples and cleaned counter energy per device-day of ``counted``; steps go on from ``before``."""
    own = kept_samples(counted, None, params).withColumn("_own", F.lit(True))
    rows = own.unionByName(kept_samples(before, None, params).withColumn("_own", F.lit(False)))
    steps = energy_context(rows, params, True, split_plan(rows, params)).where("_own")
    return steps.groupBy("Topic", "Date").agg(
        F.count(F.lit(1)).alias("samples"),
        counter_total_clamp("OP_Wh_clean").alias("OP_Wh"),
        counter_total_drop("Grid_to_load_Wh_clean").alias("Grid_to_load_Wh"),
        counter_total_drop("PV_to_grid_Wh_clean").alias("PV_to_grid_Wh"),
    )


def start_counter_energy(
    spark: SparkSession,
    source_dir: str,
    out_path: str,
    checkpoint: str,
    prefix: str,
    params: EnergyParams = EnergyParams(),
    max_files_per_trigger: int = 1,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Starts the stream over a folder of sample files that arrive in order.

    The running sums go to the table ``out_path``, partitioned by Date; read
    it with :func:`read_counter_energy`.  Without ``processing_time`` the query
    processes what is available and stops.
    """
    source = spark.readStream.schema(SAMPLES_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir)
    states, made = f"{checkpoint.rstrip('/')}/devices", []

    def handle(batch: DataFrame, batch_id: int) -> None:
        done = [int(n) for n in child_names(spark, states) if int(n) < batch_id and is_complete(spark, f"{states}/{n}/days")]
        old = f"{states}/{max(done, default=-1)}"
        before = read_folder(spark, f"{old}/readings", READINGS_SCHEMA)
        open_days = read_folder(spark, f"{old}/days", DAY_SCHEMA)
        new = f"{states}/{batch_id}"

        family = batch.where(F.col("Topic").startswith(prefix))
        daylight = local_date_hour(family, "createdAt", params.tz).where(F.col("hour").between(params.first_hour, params.end_hour - 1))
        counted_samples(daylight.drop("Date", "hour"), before).write.mode("overwrite").parquet(f"{new}/counted")
        counted = spark.read.schema(SAMPLES_SCHEMA).parquet(f"{new}/counted")
        last_readings(counted.select(*TELEMETRY_FIELDS).unionByName(before)).write.mode("overwrite").parquet(f"{new}/readings")

        sums = counter_sums(counted, before, params).unionByName(open_days.withColumn("_old", F.lit(1)), allowMissingColumns=True)
        days = sums.groupBy("Topic", "Date").agg(
            *[F.sum(c).alias(c) for c in ("samples", *SUMS)], F.count_if(F.col("_old").isNull()).alias("_new")
        )
        days.write.mode("overwrite").parquet(f"{new}/all_days")
        days = spark.read.parquet(f"{new}/all_days")
        changed = days.where("_new > 0").withColumn("key", F.concat("Topic", F.lit("|"), F.date_format("Date", "yyyy-MM-dd")))
        upsert_by_key(changed.drop("_new"), out_path, TABLE_SCHEMA, f"{new}/upsert", "key", "Date")
        latest = days.groupBy("Topic").agg(F.max("Date").alias("Date"))
        days.join(latest, ["Topic", "Date"], "left_semi").select(*DAY_SCHEMA.names).write.mode("overwrite").parquet(f"{new}/days")
        # a replay needs the state before this one; older ones that this query wrote can go
        for part in ("counted", "all_days", "upsert"):
            remove_own(spark, f"{new}/{part}")
        made.append(new)
        while len(made) > 2:
            remove_own(spark, made.pop(0))

    writer = source.writeStream.foreachBatch(handle).option("checkpointLocation", f"{checkpoint.rstrip('/')}/query")
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def read_counter_energy(spark: SparkSession, out_path: str, params: EnergyParams = EnergyParams()) -> DataFrame:
    """Samples, output, import, export and their balances per device-day, in kWh."""
    days = read_folder(spark, out_path, TABLE_SCHEMA).drop("key")
    return wh_to_kwh(energy_balance(days), params.digits)
