"""Live count of samples per device and local day.

The aggregation state (count, first and last sample time per device-day)
lives in the query's checkpoint folder.  There is no watermark, so no row is
dropped as late however old it is; the state holds one small row per
device-day.  In update mode each micro-batch emits the current values of the
device-days it changed, and ``foreachBatch`` replaces those rows by key in a
Date-partitioned table, touching only their partitions.  A micro-batch that
is retried after a failure emits the same rows and stages its upsert under
its batch id, so the table ends up the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType, TimestampType

from gridtally.functions.times import local_date_hour
from gridtally.operators.filters import filter_prefix
from gridtally.settings import BUSINESS_TZ
from gridtally.sources.schemas import SAMPLES_SCHEMA
from gridtally.sources.tables import exists
from gridtally.streaming.upserts import upsert_batch

COUNTS_SCHEMA = StructType(
    [
        StructField("Topic", StringType()),
        StructField("Date", DateType()),
        StructField("samples", LongType()),
        StructField("first_at", TimestampType()),
        StructField("last_at", TimestampType()),
        StructField("key", StringType()),
    ]
)


def device_day_counts(stream: DataFrame, prefix: str, tz: str = BUSINESS_TZ) -> DataFrame:
    """Samples, first and last sample time per device and local day."""
    s = local_date_hour(filter_prefix(stream, prefix).select("Topic", "createdAt"), "createdAt", tz)
    return s.groupBy("Topic", "Date").agg(
        F.count(F.lit(1)).alias("samples"), F.min("createdAt").alias("first_at"), F.max("createdAt").alias("last_at")
    )


def start_device_day_counts(
    spark: SparkSession,
    source_dir: str,
    out_path: str,
    checkpoint: str,
    prefix: str,
    tz: str = BUSINESS_TZ,
    max_files_per_trigger: int = 1,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Starts the counting stream over a folder of sample files.

    Without ``processing_time`` the query processes what is available, in
    micro-batches of ``max_files_per_trigger`` files, and stops.
    """
    stream = (
        spark.readStream.schema(SAMPLES_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir)
    )
    counts = device_day_counts(stream, prefix, tz)

    def write(batch: DataFrame, batch_id: int) -> None:
        keyed = batch.withColumn("key", F.concat(F.col("Topic"), F.lit("|"), F.date_format("Date", "yyyy-MM-dd")))
        upsert_batch(keyed, out_path, COUNTS_SCHEMA, f"{checkpoint}/upserts/{batch_id}", "key", "Date")

    writer = counts.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", f"{checkpoint}/state")
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def read_device_day_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """The running result table (empty before the first micro-batch)."""
    cols = ["Topic", "Date", "samples", "first_at", "last_at"]
    if not exists(spark, out_path):
        return spark.createDataFrame([], COUNTS_SCHEMA).select(*cols)
    return spark.read.schema(COUNTS_SCHEMA).parquet(out_path).select(*cols)
