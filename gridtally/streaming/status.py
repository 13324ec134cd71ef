"""The current state of every device: the last known value of each reading.

A plain streaming aggregation.  Each reading is the value of the newest
message that knows it, so neither the order of arrival nor repeated messages
make a difference, and a late message only fills what no newer one knows.  The
state holds one row per device, in the query's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampType

from gridtally.plans.curate import device_id, known_reading
from gridtally.sources.schemas import READINGS, SAMPLES_SCHEMA
from gridtally.sources.tables import read_folder
from gridtally.streaming.upserts import upsert_batch

STATUS_SCHEMA = StructType(
    [StructField("Topic", StringType()), StructField("last_at", TimestampType()), StructField("last_arrival", TimestampType())]
    + [StructField(c, DoubleType()) for c in READINGS]
    + [StructField("status_text", StringType())]
)
#: Parts of the status table; an update rewrites only those of the devices it touches.
PARTS = 64
TABLE_SCHEMA = StructType([*STATUS_SCHEMA.fields, StructField("part", LongType())])


def device_status(samples: DataFrame) -> DataFrame:
    """One row per device, over a batch or a stream of samples."""
    rows = samples.withColumns({"Topic": device_id(), **{c: known_reading(c) for c in READINGS}}).where(F.col("Topic") != "")
    age = F.struct("createdAt", "seq")

    def newest(column: str):
        return F.max_by(F.col(column), F.when(F.col(column).isNotNull(), age)).alias(column)

    return rows.groupBy("Topic").agg(
        F.max("createdAt").alias("last_at"),
        F.max_by("ingestedAt", age).alias("last_arrival"),
        *[newest(c) for c in (*READINGS, "status_text")],
    )


def start_device_status(
    spark: SparkSession,
    source_dir: str,
    out_path: str,
    checkpoint: str,
    max_files_per_trigger: int = 1,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keeps the status table ``out_path`` current from a folder that samples land in."""
    source = spark.readStream.schema(SAMPLES_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        keyed = batch.withColumn("part", F.pmod(F.xxhash64("Topic"), F.lit(PARTS)))
        upsert_batch(keyed, out_path, TABLE_SCHEMA, f"{checkpoint.rstrip('/')}/upserts/{batch_id}", "Topic", "part")

    writer = device_status(source).writeStream.outputMode("update").foreachBatch(write)
    writer = writer.option("checkpointLocation", f"{checkpoint.rstrip('/')}/query")
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def read_device_status(spark: SparkSession, out_path: str) -> DataFrame:
    return read_folder(spark, out_path, TABLE_SCHEMA).drop("part")
